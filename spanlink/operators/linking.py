"""Candidate selection and disambiguation over mention tables.

Stages, each a DataFrame function:

1. ``mention_surfaces``: one row per mention key, surface cut from the
   source text (the mention's own ``text`` column is not trusted).
2. ``generate_candidates``: alias lookup, exact then lower-case, top-k by prior.
3. ``resolve_person_mentions``: short names borrow the candidates of longer
   person mentions of the same field.
4. ``mention_context``: tokens left and right of each mention.
5. ``prune_candidates``: 4 by prior plus 3 by context-vector similarity.
6. ``score_local_context``: attention over the most relevant context words.
7. ``score_coherence``: agreement with neighbouring mentions' candidates.
8. ``select_links``: one entity per mention with a softmax confidence.

Knowledge-base tables (priors, entity and word vectors) are broadcast only
after their size is checked; per-mention work runs inside one row per
mention or per field, with vector algebra in numpy over Arrow batches, so no
step emits all pairs of a field.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlink.functions.text import TOKEN_PATTERN
from spanlink.operators.spans import FIELD_COLUMNS, span_slices
from spanlink.operators.tokens import tokens_of, with_pieces
from spanlink.session import broadcast_if_small, is_small, share

KEY = ["identifier", "field", "start_pos", "end_pos"]

# Default limits of the candidate stages.
CANDIDATES_BEFORE_RANK = 30
KEEP_BY_PRIOR = 4
KEEP_BY_CONTEXT = 3
CONTEXT_WINDOW = 100
TOP_CONTEXT_WORDS = 25
NEIGHBOURS = 5


def best_mention_rows(mentions: DataFrame) -> DataFrame:
    """One row per mention key, from the row with the largest score, then smallest tag (null last), then text.

    Adds ``copies``, the number of input rows with the key.
    """
    order = F.struct((-F.col("score")).alias("a"), F.col("tag").isNull().alias("b"), F.col("tag").alias("c"),
                     F.col("text").alias("d"))
    return (mentions.groupBy(*KEY)
            .agg(F.min_by(F.struct("text", "score", "tag"), order).alias("_b"), F.count(F.lit(1)).alias("copies"))
            .select(*KEY, "_b.text", "_b.score", "_b.tag", "copies"))


def mark_mentions(docs: DataFrame, mentions: DataFrame, fields: dict[str, int] | None = None) -> DataFrame:
    """Each mentioned document in one row, with its texts and its mentions.

    ``marks`` holds one (field, start_pos, end_pos, tag, score, surface) per
    mention key, with the detector's columns of ``best_mention_rows``;
    ``surface`` is null where the offsets don't fit the field.  ``known``
    tells if there is such a document.  Mentions are gathered by document
    and meet its texts once, so that neither is shuffled again for what
    later steps find around a mention.
    """
    columns = {code: name for name, code in fields.items()} if fields else FIELD_COLUMNS
    row = F.struct(*KEY[1:], (-F.col("score")).alias("low"), F.col("tag").isNull().alias("untagged"), "tag", "score")
    rows = mentions.groupBy("identifier").agg(F.collect_list(row).alias("_s")).select("identifier", F.sort_array("_s").alias("_s"))

    def is_first(mention: Column, i: Column) -> Column:
        before = F.get("_s", i - 1)
        same = [before[name].eqNullSafe(mention[name]) for name in KEY[1:]]
        return (i == 0) | ~(same[0] & same[1] & same[2])

    keys = rows.select("identifier", F.filter("_s", is_first).alias("_s"))
    known = docs.select(F.col("docid").alias("identifier"), *dict.fromkeys(columns.values()), F.lit(True).alias("known"))
    placed = F.transform(span_slices(columns), lambda r: F.struct(
        *(r["x"][name].alias(name) for name in (*KEY[1:], "tag", "score")), r["surface"].alias("surface")))
    return (keys.join(known, "identifier", "left")
            .select("identifier", F.coalesce("known", F.lit(False)).alias("known"), *dict.fromkeys(columns.values()), placed.alias("marks")))


def mention_surfaces(docs: DataFrame, mentions: DataFrame | None = None,
                     fields: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Surfaces of distinct mention keys whose offsets fit their field.

    ``fields`` maps a document text column to its field code (default
    title 0, headings 1, body 2).  Without ``mentions``, ``docs`` comes from
    ``mark_mentions``.  Returns ``(surfaces, rejected)``:
    surfaces have ``identifier, field, start_pos, end_pos, surface, tag,
    score``; rejected keys carry ``reason`` ``unknown_document`` or
    ``bad_offsets``.
    """
    marked = docs if mentions is None else mark_mentions(docs, mentions, fields)
    each = marked.select("identifier", "known", F.inline("marks"))
    reason = F.when(F.col("known"), "bad_offsets").otherwise("unknown_document")
    return (each.where(F.col("surface").isNotNull()).select(*KEY, "surface", "tag", "score"),
            each.where(F.col("surface").isNull()).select(*KEY, reason.alias("reason")))


def generate_candidates(surfaces: DataFrame, priors: DataFrame, limit: int = CANDIDATES_BEFORE_RANK) -> DataFrame:
    """Top ``limit`` entities by prior for each mention surface; NIL gives no row.

    The exact surface is looked up first, its lower-case form only when the
    exact one is no alias (``matched_lower``).  Columns
    ``identifier, field, start_pos, end_pos, entity, prior, rank, matched_lower``.
    """
    known = broadcast_if_small(priors.select("surface").distinct().withColumn("_exact", F.lit(True)))
    keyed = (surfaces.join(known, "surface", "left")
             .withColumn("matched_lower", F.col("_exact").isNull())
             .withColumn("lookup", F.when(F.col("_exact"), F.col("surface")).otherwise(F.lower("surface"))))
    top = broadcast_if_small(priors.where(F.col("rank") <= limit)
                             .select(F.col("surface").alias("lookup"), "entity", "prior", "rank"))
    return keyed.join(top, "lookup").select(*KEY, "entity", "prior", F.col("rank").cast("int"), "matched_lower")


def with_detector_columns(chosen: DataFrame, surfaces: DataFrame) -> DataFrame:
    """Eight-column links from each mention's ``entity`` and ``ed_score``; tag and score of the mention are the detector's."""
    return (chosen.join(surfaces.select(*KEY, "tag", "score"), KEY)
            .select(F.col("identifier").alias("doc_id"), "field", "start_pos", "end_pos", "entity", "ed_score",
                    "tag", F.col("score").alias("md_score")))


def link_by_prior(surfaces: DataFrame, candidates: DataFrame) -> DataFrame:
    """Eight-column links: every mention with candidates takes its rank-1 entity."""
    top = candidates.where(F.col("rank") == 1).select(*KEY, "entity", F.col("prior").alias("ed_score"))
    return with_detector_columns(top, surfaces)


def parts_of_names(surface: str) -> F.Column:
    """The distinct shorter phrases of a name that begin and end at its ends or at spaces."""
    words = f"split({surface}, ' ', -1)"
    return F.expr(f"""array_distinct(filter(flatten(transform(sequence(1, size({words})), i ->
                          transform(sequence(1, size({words}) - i + 1), n -> array_join(slice({words}, i, n), ' ')))),
                      s -> length(s) < length({surface}) AND s != ''))""")


def resolve_person_mentions(surfaces: DataFrame, candidates: DataFrame, kb_entities: DataFrame,
                            limit: int = CANDIDATES_BEFORE_RANK) -> DataFrame:
    """Short names take the averaged candidates of longer person mentions.

    For a mention m, L holds the other mentions of its field whose surface
    is longer, contains m's surface bounded by the surface ends or spaces,
    and whose rank-1 candidate is a person.  All of this depends on surfaces
    alone, so each field's distinct surfaces are compared, weighted by their
    mentions, and a name repeated many times in a field costs one row.  The
    containment test is an equi-join on the space-bounded parts of each
    person's name, so pairs are only formed where a part equals a surface.
    """
    persons = broadcast_if_small(kb_entities.where("is_person").select("entity"))
    field = ["identifier", "field"]
    names = surfaces.groupBy(*field, "surface").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("start_pos", "end_pos")).alias("_at"))
    own = names.select(*field, "_at.*", "surface", "n").join(candidates, KEY)
    long = (own.where(F.col("rank") == 1).join(persons, "entity", "left_semi")
            .select(*field, F.col("surface").alias("long"), "n", F.explode(parts_of_names("surface")).alias("surface")))
    pairs = long.join(names.select(*field, "surface"), [*field, "surface"])
    sizes = pairs.groupBy(*field, "surface").agg(F.sum("n").alias("n_l"))
    borrowed = (pairs.join(own.select(*field, F.col("surface").alias("long"), "entity", "prior"), [*field, "long"])
                .groupBy(*field, "surface", "entity").agg(F.sum(F.col("prior") * F.col("n")).alias("_sum"))
                .join(sizes, [*field, "surface"])
                .select(*field, "surface", "entity", (F.col("_sum") / F.col("n_l")).alias("prior")))
    rank = F.row_number().over(Window.partitionBy(*field, "surface").orderBy(F.desc("prior"), "entity"))
    borrowed = borrowed.withColumn("rank", rank.cast("int")).where(F.col("rank") <= limit)
    keys = surfaces.select(*KEY, "surface")
    resolved = keys.join(borrowed, [*field, "surface"]).select(*KEY, "entity", "prior", "rank", F.lit(True).alias("resolved"))
    kept = (candidates.join(keys.join(sizes, [*field, "surface"], "left_semi"), KEY, "left_anti")
            .select(*KEY, "entity", "prior", "rank", F.lit(False).alias("resolved")))
    return kept.unionByName(resolved)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _smaller(sorted_numbers: pa.Array, numbers: pa.Array) -> pa.Array:
    """For each of a row's ``numbers``, how many of its ``sorted_numbers`` are smaller."""
    among, ends, own, places = sorted_numbers.flatten().to_numpy(), _begins(sorted_numbers), numbers.flatten().to_numpy(), _begins(numbers)
    found = [np.searchsorted(among[a:b], own[c:d]) for a, b, c, d in zip(ends[:-1], ends[1:], places[:-1], places[1:], strict=True)]
    return pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(np.concatenate([np.zeros(0), *found]).astype(np.int32)))


def mention_context(fields: DataFrame, surfaces: DataFrame | None = None, window: int = CONTEXT_WINDOW) -> DataFrame:
    """Up to ``window / 2`` token texts on each side of every mention of ``fields`` (``identifier, field, field_text``).

    ``left`` ends at or before ``start_pos`` and ``right`` starts at or after
    ``end_pos``, nearest first kept, in text order; tokens overlapping the
    span are in neither.  Mentions meet the text of their field, which is cut
    into tokens in that one row, so tokens are neither shuffled nor sorted.
    Without ``surfaces``, fields carry the ``marks`` of their document, as
    ``mark_mentions`` gives them, and nothing is shuffled at all.
    """
    half = window // 2
    part = ["identifier", "field"]
    if surfaces is None:
        own = F.filter("marks", lambda m: (m["field"] == F.col("field")) & m["surface"].isNotNull())
        marked = fields.select(*part, "field_text", own.alias("_m")).where(F.size("_m") > 0)
    else:
        marked = fields.join(surfaces.groupBy(*part).agg(F.collect_list(F.struct("start_pos", "end_pos", "surface")).alias("_m")), part)
    toks = with_pieces(marked, TOKEN_PATTERN, *part, "_m").select(*part, "_m", tokens_of(F.col("pieces")).alias("_t"))
    starts = F.transform("_t", lambda t: t["start_pos"])
    placed = toks.select(*part, "_m", "_t", _smaller(starts, F.col("_m.start_pos")).alias("_l"), _smaller(starts, F.col("_m.end_pos")).alias("_r"))

    def sides(m: Column, k: Column) -> Column:
        last = F.get("_l", k) - 1
        before = last + F.when(F.get("_t", last)["end_pos"] > m["start_pos"], 0).otherwise(1)  # without a token that reaches into the span
        texts = lambda first, n: F.transform(F.slice("_t", first, n), lambda t: t["text"])
        return F.struct(m["start_pos"].alias("start_pos"), m["end_pos"].alias("end_pos"), m["surface"].alias("surface"),
                        texts(F.greatest(before - half, F.lit(0)) + 1, F.least(before, F.lit(half))).alias("left"), texts(F.get("_r", k) + 1, F.lit(half)).alias("right"))

    return placed.select(*part, F.inline(F.transform("_m", sides))).select(*KEY, "surface", "left", "right")


class WordVectors:
    """Word vectors as one matrix, small enough to be sent to every executor."""

    def __init__(self, table: pa.Table):
        self.words = table["word"].combine_chunks()
        self.matrix = _matrix(table["vector"].combine_chunks())

    @classmethod
    def send(cls, word_vectors: DataFrame) -> Callable[[], WordVectors] | None:
        """Shares the vectors with all tasks, or returns None if they are too large for that."""
        known = word_vectors.where(F.col("vector").isNotNull()).select("word", "vector")
        return share(known.sparkSession, cls(known.toArrow())) if is_small(known) else None


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per vector; null vectors and elements are zeros."""
    known = vectors.is_valid().to_numpy(zero_copy_only=False)
    values = np.nan_to_num(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(vectors), len(values) // known.sum() if known.any() else 0))
    out[known] = values.reshape(known.sum(), -1)
    return out


def _begins(lists: pa.ListArray) -> np.ndarray:
    """Where each list begins among all elements, and where the last one ends."""
    return np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64))]


def context_items(context: DataFrame, word_vectors: DataFrame, sent: Callable[[], WordVectors] | None = None) -> DataFrame:
    """Context words per mention key as ``its``, lower-cased and sorted by (word, distance, side), one per occurrence.

    ``side`` is 0 for left and 1 for right; ``distance`` counts tokens from
    the span (1 = adjacent).  If the vectors were ``sent`` to the executors,
    an item is just the row of its word there, and nothing is shuffled.  Else
    each item carries its ``vector``, joined by word.
    """
    item = lambda side: lambda word, i: F.struct(F.lower(word).alias("word"), (i + 1).alias("distance"), F.lit(side).alias("side"))
    items = F.concat(F.transform(F.reverse("left"), item(0)), F.transform("right", item(1)))
    if sent is not None:
        @F.arrow_udf("array<int>")
        def known_rows(words: pa.Array) -> pa.Array:
            rows = pc.fill_null(pc.index_in(words.flatten(), value_set=sent().words), -1).to_numpy(zero_copy_only=False)
            begins = np.r_[0, np.cumsum(rows >= 0)][_begins(words)]
            return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(rows[rows >= 0], pa.int32()))

        return context.select(*KEY, known_rows(F.sort_array(F.transform(items, lambda i: i["word"]))).alias("its"))
    vectors = word_vectors.where(F.col("vector").isNotNull()).select("word", "vector")
    return (context.select(*KEY, F.inline(items)).join(vectors, "word")
            .groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("word", "distance", "side", "vector"))).alias("its")))


def _item_vectors(its: pa.ListArray, sent: Callable[[], WordVectors] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A matrix, the rows in it of all items with a vector, and where each mention's begin among those."""
    begins, items = _begins(its), its.flatten()
    if sent is None:
        return _matrix(items.field("vector")), np.arange(len(items)), begins
    return sent().matrix, items.to_numpy(), begins


def _with_vectors(candidates: DataFrame, entity_vectors: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """The candidates of each of ``keys`` as the sorted array ``cands`` of ``columns`` and the entity's vector ``ev``.

    Candidates are dealt out by ``keys`` before they get their vectors, so that no vector is shuffled where these are few enough to broadcast.
    """
    ev = broadcast_if_small(entity_vectors.select("entity", F.col("vector").alias("ev")))
    return (candidates.select(*keys, *columns).repartition(*keys).join(ev, "entity", "left")
            .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*columns, "ev"))).alias("cands")))


def prune_candidates(candidates: DataFrame, items: DataFrame, entity_vectors: DataFrame, keep_prior: int = KEEP_BY_PRIOR,
                     keep_context: int = KEEP_BY_CONTEXT, sent: Callable[[], WordVectors] | None = None) -> DataFrame:
    """At most ``keep_prior + keep_context`` candidates per mention.

    Ranks 1 to ``keep_prior`` are kept by prior; from the rest the
    ``keep_context`` with the highest ``ctx_sim`` (dot product of the
    entity vector and the summed context vector; 0 without a vector).
    """
    @F.arrow_udf("array<double>")
    def similar(cands: pa.Array, its: pa.Array) -> pa.Array:
        entities, ends = _matrix(cands.flatten().field("ev")), _begins(cands)
        matrix, rows, begins = _item_vectors(its, sent)
        sims = np.zeros(len(entities))
        if entities.shape[1] == matrix.shape[1]:
            for n in np.flatnonzero(np.diff(begins)):
                sims[ends[n]:ends[n + 1]] = entities[ends[n]:ends[n + 1]] @ matrix[rows[begins[n]:begins[n + 1]]].sum(axis=0)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(sims))

    cands = _with_vectors(candidates, entity_vectors, KEY, "entity", "prior", "rank")
    sims = cands.join(items, KEY, "left").select(*KEY, "cands.entity", "cands.prior", "cands.rank", similar("cands", "its").alias("ctx_sim"))
    by_prior = lambda c: c["rank"] <= keep_prior
    order = lambda c: F.struct((~by_prior(c)).alias("late"), (-c["ctx_sim"]).alias("far"), c["entity"].alias("entity"), c["prior"].alias("prior"), c["rank"].alias("rank"))
    ordered = sims.select(*KEY, F.array_sort(F.transform(F.arrays_zip("entity", "prior", "rank", "ctx_sim"), order)).alias("_c"))
    kept = F.filter("_c", lambda c, i: by_prior(c) | (i < keep_prior + keep_context))
    return (ordered.select(*KEY, F.inline(kept))
            .select(*KEY, "entity", "prior", (F.lit(0.0) - F.col("far")).alias("ctx_sim"), F.when(F.col("late"), "context").otherwise("prior").alias("kept_by")))


def score_local_context(pruned: DataFrame, items: DataFrame, entity_vectors: DataFrame,
                        top_n: int = TOP_CONTEXT_WORDS, sent: Callable[[], WordVectors] | None = None) -> DataFrame:
    """Local context score of each pruned candidate.

    Relevance of a context item is its best dot product with any candidate;
    the ``top_n`` most relevant items (ties: word, distance, left first) are
    weighted by a softmax of relevance, and a candidate's score is the
    weighted sum of its dot products with them.  Candidates and items are
    gathered into one row per mention (both bounded: at most seven
    candidates and the context window's items), and the dense vector
    algebra of each Arrow batch of mentions runs in numpy.
    """
    @F.arrow_udf("array<double>")
    def local_scores(cands: pa.Array, its: pa.Array) -> pa.Array:
        entities, ends = _matrix(cands.flatten().field("ev")), _begins(cands)
        matrix, rows, begins = _item_vectors(its, sent)
        out = []
        for n in range(len(cands)):
            own, near = entities[ends[n]:ends[n + 1]], matrix[rows[begins[n]:begins[n + 1]]]
            if not len(near) or not own.shape[1]:
                out.append(np.zeros(len(own)))
                continue
            dots = own @ near.T
            relevance = np.round(dots.max(axis=0), 12)
            kept = np.argsort(-relevance, kind="stable")[:top_n]
            w = np.exp(relevance[kept] - relevance[kept].max())
            out.append(dots[:, kept] @ (w / w.sum()))
        return pa.array(out, pa.list_(pa.float64()))

    cands = _with_vectors(pruned, entity_vectors, KEY, "entity")
    scored = cands.join(items, KEY, "left").select(*KEY, "cands.entity", local_scores("cands", "its").alias("local_score"))
    return scored.select(*KEY, F.inline(F.arrays_zip("entity", "local_score")))


def _coherence(vectors: np.ndarray, mention: np.ndarray, field: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """Summed best dot products with neighbouring mentions, and their number, for each candidate.

    ``mention`` numbers the candidates' mentions in order, ``field`` gives the field of each mention.
    """
    begins = np.flatnonzero(np.r_[True, mention[1:] != mention[:-1]])
    slot = np.arange(len(mention)) - begins[mention]
    width, n = int(slot.max()) + 1, len(field)
    total, count = np.zeros((n, width)), np.zeros(n, dtype=np.int32)
    for first in range(0, n, 4096):  # so many mentions at a time, and the neighbours behind them
        last = min(n, first + 4096 + neighbours)
        own = slice(begins[first], begins[last] if last < n else len(mention))
        padded, absent = np.zeros((last - first, width, vectors.shape[1])), np.full((last - first, width), -np.inf)
        padded[mention[own] - first, slot[own]] = vectors[own]
        absent[mention[own] - first, slot[own]] = 0
        for apart in range(1, neighbours + 1):
            a = np.arange(min(4096, last - first - apart))
            a = a[field[first + a] == field[first + a + apart]]
            dots = padded[a] @ padded[a + apart].transpose(0, 2, 1)
            total[first + a] += (dots + absent[a + apart][:, None, :]).max(axis=2)
            total[first + a + apart] += (dots + absent[a][:, :, None]).max(axis=1)
            count[first + a] += 1
            count[first + a + apart] += 1
    return total[mention, slot], count[mention]


def score_coherence(pruned: DataFrame, entity_vectors: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Coherence of each candidate with up to ``neighbours`` mentions on each side.

    coherence(e) = mean over neighbours n of the largest dot product of e's
    vector with a candidate vector of n; 0 without neighbours.  A field's
    candidates are gathered once, in text order, and each mention is compared
    with the few behind it, never all against all.
    """
    @F.arrow_udf("array<struct<coherence:double,n_neighbours:int>>")
    def scores(cands: pa.Array) -> pa.Array:
        begins, flat = _begins(cands), cands.flatten()
        place = np.stack([np.repeat(np.arange(len(cands)), np.diff(begins)), flat.field("start_pos").to_numpy(), flat.field("end_pos").to_numpy()])
        new = np.r_[True, (place[:, 1:] != place[:, :-1]).any(axis=0)][:len(flat)]
        vectors = _matrix(flat.field("ev"))
        total, count = _coherence(vectors, np.cumsum(new) - 1, place[0][new], neighbours) if len(flat) else (np.zeros(0), np.zeros(0, np.int32))
        both = pa.StructArray.from_arrays([pa.array(total / np.maximum(count, 1)), pa.array(count)], ["coherence", "n_neighbours"])
        return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), both)

    fields = _with_vectors(pruned, entity_vectors, ["identifier", "field"], "start_pos", "end_pos", "entity")
    zipped = F.inline(F.zip_with("cands", "scores", lambda c, s: F.struct(
        c["start_pos"].alias("start_pos"), c["end_pos"].alias("end_pos"), c["entity"].alias("entity"),
        s["coherence"].alias("coherence"), s["n_neighbours"].alias("n_neighbours"))))
    return fields.withColumn("scores", scores("cands")).select("identifier", "field", zipped)


def select_links(scored: DataFrame, surfaces: DataFrame, score_col: str = "score") -> DataFrame:
    """One link per mention: highest score (ties: smallest entity), softmax share as ``ed_score``.

    ``tag`` and ``md_score`` are the detector's, carried from ``surfaces``.
    Mentions without candidates give no row; no threshold is applied.
    """
    w = Window.partitionBy(*KEY)
    s = F.round(F.col(score_col), 12)
    ranked = (scored.withColumn("_s", s)
              .withColumn("_mx", F.max("_s").over(w))
              .withColumn("_z", F.sum(F.exp(F.col("_s") - F.col("_mx"))).over(w)))
    win = (ranked.groupBy(*KEY)
           .agg(F.min_by(F.struct("entity", "_s", "_mx", "_z"), F.struct(-F.col("_s"), F.col("entity"))).alias("w"))
           .select(*KEY, "w.entity", (F.exp(F.col("w._s") - F.col("w._mx")) / F.col("w._z")).alias("ed_score")))
    return with_detector_columns(win, surfaces)
