"""Turn scores into the share of right answers among rows that score alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlink.session import share

_POOL = "from_score double, examples bigint, right bigint"


def _pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours in order of their score, joined wherever the share of right ones doesn't rise."""
    begins, sizes, rights = [], [], []
    for batch in batches:
        for begin, size, right in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            while sizes and rights[-1] * size >= right * sizes[-1]:
                begin, size, right = begins.pop(), size + sizes.pop(), right + rights.pop()
            begins.append(begin)
            sizes.append(size)
            rights.append(right)
    yield pa.RecordBatch.from_arrays([pa.array(begins, pa.float64()), pa.array(sizes, pa.int64()), pa.array(rights, pa.int64())],
                                     ["from_score", "examples", "right"])


def fit_curve(examples: DataFrame, score: str, right: str) -> DataFrame:
    """The never-falling curve with the least squared error: ``from_score, examples, right, share``, a row for each step.

    ``right`` is a boolean column.  A step holds from its score up to the next
    one's.  Without examples there are no rows.

    Equal scores are counted first.  Each task then pools its range of scores,
    and a last one pools what is left, which gives the same steps as pooling
    all examples at once.  Shares that rise from step to step are different
    fractions, so n examples leave fewer than n^(2/3) steps.
    """
    counts = examples.groupBy(F.col(score).alias("from_score")).agg(F.count("*").alias("examples"), F.count_if(right).alias("right"))
    parts = counts.repartitionByRange("from_score").sortWithinPartitions("from_score").mapInArrow(_pooled, _POOL)
    steps = parts.repartition(1).sortWithinPartitions("from_score").mapInArrow(_pooled, _POOL)
    return steps.withColumn("share", F.col("right") / F.col("examples"))


def apply_curve(rows: DataFrame, curve: DataFrame, score: str, name: str = "calibrated") -> DataFrame:
    """Add the curve's share at each row's score as ``name``; null without a curve.

    Scores below the first step get its share.  The steps, few by
    construction, are sent to the tasks.
    """
    steps = curve.orderBy("from_score").select("from_score", "share").toArrow()
    if not steps.num_rows:
        return rows.withColumn(name, F.lit(None).cast("double"))
    sent = share(rows.sparkSession, tuple(c.to_numpy() for c in steps.columns))

    @F.arrow_udf("double")
    def calibrated(scores: pa.Array) -> pa.Array:
        begins, shares = sent()
        at = np.searchsorted(begins, scores.to_numpy(zero_copy_only=False), side="right") - 1
        return pa.array(shares[np.maximum(at, 0)], mask=scores.is_null().to_numpy(zero_copy_only=False))

    return rows.withColumn(name, calibrated(score))
