"""Joint disambiguation of a field's mentions by repeated message passing.

Beliefs start as the softmax of prior and local context; each round every
candidate receives, from each neighbouring mention, its best
belief-weighted vector agreement with that neighbour's candidates, and
beliefs are recomputed.  Rounds stop when no belief moves more than a
tolerance or after a round limit.  Messages never leave a field, so its
candidates are gathered in one row and all rounds run there, in numpy; only
the largest change of each round is compared across fields.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlink.operators.linking import KEY, NEIGHBOURS, _begins, _matrix
from spanlink.session import broadcast_if_small, ensure_checkpoint_dir

#: Fields are worked out together up to so many candidates.
TOGETHER = 20_000


def _exchange(cands: pa.ListArray, neighbours: int, rounds: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Beliefs and mean messages of all candidates after so many rounds, and the largest change by field and round, for some fields at a time."""
    begins, first = _begins(cands), 0
    while first < len(cands):
        last = max(first + 1, int(np.searchsorted(begins, begins[first] + TOGETHER, "right")) - 1)
        flat = cands.slice(first, last - first).flatten()
        owner = np.repeat(np.arange(last - first), np.diff(begins[first:last + 1]))
        place = np.stack([owner, flat.field("start_pos").to_numpy(), flat.field("end_pos").to_numpy()])
        new = np.r_[True, (place[:, 1:] != place[:, :-1]).any(axis=0)]
        mention, field = np.cumsum(new) - 1, owner[new]
        slot = np.arange(len(mention)) - np.flatnonzero(new)[mention]
        n, width, vectors = len(field), int(slot.max()) + 1, _matrix(flat.field("ev"))
        padded, unary = np.zeros((n, width, vectors.shape[1])), np.full((n, width), -np.inf)
        padded[mention, slot], unary[mention, slot] = vectors, flat.field("unary").to_numpy()
        absent, count, near = np.where(np.isinf(unary), -np.inf, 0.0), np.zeros(n), []
        for apart in range(1, neighbours + 1):
            a = np.flatnonzero(field[:-apart] == field[apart:])
            near.append((a, a + apart, padded[a] @ padded[a + apart].transpose(0, 2, 1)))
            count[a] += 1
            count[a + apart] += 1
        shares = lambda score: (lambda e: e / e.sum(axis=1, keepdims=True))(np.exp(score - score.max(axis=1, keepdims=True)))
        belief, pairwise, moved = shares(unary), np.zeros((n, width)), np.zeros((last - first, rounds))
        for number in range(rounds):
            total = np.zeros((n, width))
            for a, b, dots in near:
                total[a] += (dots * belief[b][:, None, :] + absent[b][:, None, :]).max(axis=2)
                total[b] += (dots * belief[a][:, :, None] + absent[a][:, :, None]).max(axis=1)
            pairwise = total / np.maximum(count, 1)[:, None]
            before, belief = belief, shares(unary + pairwise)
            np.maximum.at(moved[:, number], field, np.abs(belief - before).max(axis=1))
        yield belief[mention, slot], pairwise[mention, slot], moved
        first = last


def iterate_coherence(scored: DataFrame, entity_vectors: DataFrame, neighbours: int = NEIGHBOURS,
                      max_rounds: int = 10, tolerance: float = 1e-4) -> DataFrame:
    """Settled beliefs per candidate.

    ``scored`` has the mention key, ``entity`` and ``unary`` (for example
    log prior plus local score).  Returns the key, ``entity``, ``belief``,
    ``pairwise`` (last round's message sum) and ``rounds``.
    """
    @F.arrow_udf("array<double>")
    def moves(cands: pa.Array) -> pa.Array:
        return pa.array([row for _, _, moved in _exchange(cands, neighbours, max_rounds) for row in moved], pa.list_(pa.float64()))

    ensure_checkpoint_dir(scored.sparkSession)
    ev = broadcast_if_small(entity_vectors.select("entity", F.col("vector").alias("ev")))
    fields = (scored.join(ev, "entity", "left").groupBy("identifier", "field")
              .agg(F.sort_array(F.collect_list(F.struct("start_pos", "end_pos", "entity", "unary", "ev"))).alias("cands")).checkpoint())
    largest = fields.select(F.posexplode(moves("cands")).alias("n", "moved")).groupBy("n").agg(F.max("moved").alias("moved")).orderBy("n").collect()
    rounds = next((r.n + 1 for r in largest if r.moved < tolerance), max_rounds if largest else 1)
    if largest and largest[rounds - 1].moved >= tolerance:
        warnings.warn(f"beliefs still moved by {largest[-1].moved:.2g} after {rounds} rounds; raise max_rounds to settle them", stacklevel=2)

    @F.arrow_udf("array<struct<belief:double,pairwise:double>>")
    def settled(cands: pa.Array) -> pa.Array:
        found = [(belief, pairwise) for belief, pairwise, _ in _exchange(cands, neighbours, rounds)]
        columns = [pa.array(np.concatenate([np.zeros(0), *column])) for column in (zip(*found) if found else ((), ()))]
        return pa.ListArray.from_arrays(pa.array(_begins(cands), pa.int32()), pa.StructArray.from_arrays(columns, ["belief", "pairwise"]))

    zipped = F.inline(F.zip_with("cands", "settled", lambda c, s: F.struct(
        *(c[name].alias(name) for name in ("start_pos", "end_pos", "entity")), s["belief"].alias("belief"), s["pairwise"].alias("pairwise"))))
    return (fields.withColumn("settled", settled("cands")).select("identifier", "field", zipped)
            .select(*KEY, "entity", "belief", "pairwise", F.lit(rounds).alias("rounds")))
