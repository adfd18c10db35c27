"""Learn how much each candidate feature should count in linking."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlink.operators.linking import KEY
from spanlink.session import ensure_checkpoint_dir

RIDGE = 0.001


def _sums(batches: Iterator[pa.RecordBatch], w: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Loss, gradient and curvature, each summed over the examples of one task."""
    k = len(w)
    total = np.zeros(1 + k + k * k)
    for batch in batches:
        rows = batch.column("rows")
        if not len(rows):
            continue
        begins = np.r_[0, np.cumsum(rows.value_lengths().to_numpy())[:-1]]
        x = np.stack([f.to_numpy(zero_copy_only=False) for f in rows.flatten().flatten()], axis=1)  # less the chosen candidate's features
        scores = x @ w
        sizes = np.diff(np.r_[begins, len(x)])
        top = np.maximum.reduceat(scores, begins)
        share = np.exp(scores - np.repeat(top, sizes))
        norm = np.add.reduceat(share, begins)
        share /= np.repeat(norm, sizes)
        mean = np.add.reduceat(share[:, None] * x, begins)
        total += np.r_[(np.log(norm) + top).sum(), mean.sum(axis=0), ((share[:, None] * x).T @ x - mean.T @ mean).ravel()]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["i", "v"])


def fit_weights(candidates: DataFrame, features: list[str], chosen: str, ridge: float = RIDGE, tolerance: float = 1e-6) -> DataFrame:
    """``feature, weight, loss, examples``: the weights under which the chosen candidates are likeliest.

    ``candidates`` has a row per mention key and candidate, with numeric
    ``features`` and the boolean ``chosen``, true for one candidate at most.
    Mentions without a chosen candidate are no examples; without examples
    there are no rows.  A candidate's share is the softmax of its weighted
    features; the loss is the mean negative logarithm of the chosen one's
    share plus ``ridge`` times the squared weights.  All examples count in
    every step (Newton's method); only sums leave the tasks.  The loss ends
    within about ``tolerance`` of its minimum, as a share of it.
    """
    spark = candidates.sparkSession
    ensure_checkpoint_dir(spark)
    own = F.struct(*(F.col(f).cast("double").alias(f) for f in features))
    grouped = candidates.groupBy(*KEY).agg(F.collect_list(own).alias("all"), F.max(F.when(F.col(chosen), own)).alias("best"))
    less = lambda c: F.struct(*((c[f] - F.col("best")[f]).alias(f) for f in features))
    examples = grouped.where("best is not null").select(F.transform("all", less).alias("rows")).checkpoint()
    n, k = examples.count(), len(features)

    def at(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        parts = examples.mapInArrow(lambda batches: _sums(batches, w), "i int, v double").groupBy("i").agg(F.sum("v").alias("v"))
        sums = np.array([r.v for r in parts.orderBy("i").collect()]) / n
        return sums[0] + ridge * w @ w, sums[1:k + 1] + 2 * ridge * w, sums[k + 1:].reshape(k, k) + 2 * ridge * np.eye(k)

    rows = []
    if n:
        w = np.zeros(k)
        loss, slope, curve = at(w)
        while (gain := slope @ (step := np.linalg.solve(curve, slope))) > tolerance * loss:
            scale = 1.0
            while (tried := at(w - scale * step))[0] > loss - 0.25 * scale * gain:
                scale /= 2
            w, (loss, slope, curve) = w - scale * step, tried
        rows = [(f, float(v), float(loss), n) for f, v in zip(features, w, strict=True)]
    return spark.createDataFrame(rows, "feature string, weight double, loss double, examples bigint")
