"""Rank documents for given queries by the words that they share.

Documents are indexed in segments: for every query term, which documents hold
it and how often.  A search adds up the terms' impacts from the rarest term on
and stops once the terms that are left cannot lift a new document into the
best.  What they can add at most is known for single terms, and more tightly
for pairs of terms that several queries share: the documents that hold both are
listed first, with the highest sum of their two impacts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlink.llm.decontamination import words_of
from spanlink.session import run_dir, share, write_table

BEST = 50
#: Text of queries that is sent to the tasks, and searched, at once; more takes further passes.
QUERY_BYTES = 16_000_000
#: Pairs of terms get a list of their own if so many queries have them next to each other, ordered by weight.
PAIR_QUERIES = 2
#: Before a list of more documents than this, the lowest score that counts is worked out anew.
_LONG = 256
_INDEX = "lengths array<int>, terms array<int>, held_by array<int>, docs array<int>, counts array<int>, n_docs bigint, n_terms bigint"


def index_segment(batch: pa.RecordBatch, terms: dict[bytes, int]) -> pa.RecordBatch:
    """One row that indexes a batch of documents (id, text) for the known terms.

    Documents are numbered in the order of their ids.  ``terms`` are the terms found, ``held_by`` tells how many
    documents hold each, and ``docs`` and ``counts`` list those documents and the term's occurrences, term by term.
    """
    batch = batch.take(pc.sort_indices(batch.column("id"), null_placement="at_end"))
    lengths, codes = [], [np.zeros(0, np.int64)]
    for doc, text in enumerate(batch.column("text").cast(pa.binary())):
        words = words_of(text.as_py() or b"")
        known = np.fromiter(map(terms.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        lengths.append(len(words))
        codes.append(known[known >= 0] * batch.num_rows + doc)
    postings, counts = np.unique(np.concatenate(codes), return_counts=True)
    found, held_by = np.unique(postings // max(batch.num_rows, 1), return_counts=True)
    row = [lengths, found, held_by, postings % max(batch.num_rows, 1), counts]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(np.asarray(v, dtype=np.int32))) for v in row]
    ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id"))
    totals = [pa.array([int(np.count_nonzero(lengths))], pa.int64()), pa.array([int(sum(lengths))], pa.int64())]
    return pa.RecordBatch.from_arrays([ids, *lists, *totals], ["ids", "lengths", "terms", "held_by", "docs", "counts", "n_docs", "n_terms"])


class Queries:
    """Queries as lists of term numbers, heaviest term first, and the pairs of terms that several of them share."""

    def __init__(self, texts: list[bytes | None], names: pa.Array):
        self.names = names
        self.numbers: dict[bytes, int] = {}
        self.terms = [[self.numbers.setdefault(w, len(self.numbers)) for w in dict.fromkeys(words_of(t or b""))] for t in texts]

    def weigh(self, held_by: dict[int, int], n_docs: int, n_terms: int) -> Queries:
        """Fix the weights by how many of all documents hold each term."""
        self.n_docs, self.n_terms = n_docs, n_terms
        self.weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by.get(t, 0) + 1))) for t in range(len(self.numbers))]
        self.terms = [sorted(own, key=lambda t: (-self.weights[t], t)) for own in self.terms]
        shared = Counter(pair for own in self.terms for pair in pairwise(own))
        self.pairs = sorted(pair for pair, n in shared.items() if n >= PAIR_QUERIES)
        return self


class Segment:
    """The documents and impacts of each term in one segment, and the highest impacts of terms and pairs."""

    def __init__(self, row: dict[str, np.ndarray], queries: Queries):
        self.size = len(row["lengths"])
        length = 50 + 50 * row["lengths"].astype(np.int64) * queries.n_docs // queries.n_terms
        counts, ends = row["counts"].astype(np.int64), np.cumsum(row["held_by"])
        impacts = 1_000_000_000 * counts // (1000 * counts + 20 * length[row["docs"]])
        impacts *= np.repeat(np.array(queries.weights, dtype=np.int64)[row["terms"]], row["held_by"])
        begins = ends - row["held_by"]
        self.lists = {t: (row["docs"][a:b], impacts[a:b]) for t, a, b in zip(row["terms"].tolist(), begins.tolist(), ends.tolist(), strict=True)}
        self.highest = dict(zip(row["terms"].tolist(), np.maximum.reduceat(impacts, begins).tolist() if len(begins) else [], strict=True))
        self.joint = dict(self._joint(queries.pairs))

    def _joint(self, pairs: list[tuple[int, int]]) -> Iterator[tuple[tuple[int, int], int]]:
        """The most that each pair of terms adds to one document."""
        spread, of = np.zeros(self.size, dtype=np.int64), None
        for a, b in pairs:
            if a not in self.lists or b not in self.lists:
                continue
            if a != of:  # pairs come sorted by their first term
                spread[:], of = 0, a
                spread[self.lists[a][0]] = self.lists[a][1]
            docs, impacts = self.lists[b]
            both = spread[docs]
            yield (a, b), max(self.highest[a], self.highest[b], int((both + impacts)[both > 0].max(initial=0)))

    def bounds(self, terms: list[int]) -> list[int]:
        """What the terms from each one on can add to a document at most, singly or in pairs."""
        out = [0, 0]
        for i in range(len(terms) - 1, -1, -1):
            single = self.highest[terms[i]] + out[-1]
            pair = self.joint.get((terms[i], terms[i + 1])) if i + 1 < len(terms) else None
            out.append(single if pair is None else min(single, pair + out[-2]))
        return out[:0:-1]

    def search(self, terms: list[int], best: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``best`` documents that score at least ``floor``, highest and then lowest number first."""
        terms = [t for t in terms if t in self.lists]
        bounds, scores, done = self.bounds(terms), np.zeros(self.size, dtype=np.int64), 0
        while done < len(terms) and bounds[done] >= floor:
            docs, impacts = self.lists[terms[done]]
            if done and len(docs) > _LONG and self.size > best:
                floor = max(floor, int(np.partition(scores, -best)[-best]))
                if bounds[done] < floor:
                    break
            scores[docs] += impacts
            done += 1
        found = np.flatnonzero(scores + bounds[done] >= max(floor, bounds[done] + 1))
        for i in range(done, len(terms)):  # no other document can get into the best, and few of these still can
            docs, impacts = self.lists[terms[i]]
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            scores[found] += np.where(docs[at] == found, impacts[at], 0)
            found = found[scores[found] + bounds[i + 1] >= floor]
        found = found[scores[found] >= floor]
        order = np.lexsort((found, -scores[found]))[:best]
        return found[order], scores[found[order]]


def _search(batches: Iterator[pa.RecordBatch], shared: Callable[[], Queries], best: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each segment for every query, without those that earlier segments of the task rule out."""
    queries = shared()
    leaders = [np.zeros(0, np.int64)] * len(queries.terms)
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("lengths", "terms", "held_by", "docs", "counts")}
            segment, ids = Segment(row, queries), batch.column("ids")[i].values
            numbers, docs, scores = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for n, terms in enumerate(queries.terms):
                floor = int(leaders[n][0]) if len(leaders[n]) == best else 1
                found, score = segment.search(terms, best, floor)
                leaders[n] = np.sort(np.concatenate([leaders[n], score]))[-best:]
                numbers.append(np.full(len(found), n))
                docs.append(found)
                scores.append(score)
            number = pa.array(np.concatenate([*numbers, np.zeros(0, np.int64)]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([number, queries.names.take(number), ids.take(pa.array(np.concatenate(docs).astype(np.int64))),
                                              pa.array(np.concatenate(scores))], ["query", "name", "id", "score"])


def _query_blocks(queries: DataFrame, query_col: str, text_col: str, block_bytes: int) -> Iterator[Queries]:
    items = queries.select(F.col(query_col).alias("name"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    for block in range(blocks):
        part = (items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items).toArrow()
        yield Queries(part["text"].cast(pa.binary()).to_pylist(), part["name"].combine_chunks())


def rank_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id",
                   query_text_col: str = "text", best: int = BEST, block_bytes: int = QUERY_BYTES) -> DataFrame:
    """``query_col, rank, id_col, score``: the ``best`` documents for each query, best first, equal scores by id.

    Terms are runs of digits, letters and everything beyond ASCII, with A to Z lower-cased.  With N documents that have
    a term, a term held by df of them weighs floor(1000 ln((2N + 2) / (2df + 1))).  A document that holds it tf times
    gets this weight times 10^9 tf / (1000 tf + 20m) in whole numbers, where m is 50 for an empty document and 100 for
    one of average length.  Documents without a term of the query aren't listed.  Null and empty texts have no terms.
    Each row of ``queries`` is a query of its own, and each row of ``docs`` a document; those without an id come last
    among equals.

    The index holds the queries' terms only and is stored in the shared folder.  Queries go to the tasks in blocks of
    about ``block_bytes``, each searched in a pass of its own.
    """
    spark, folder, found = docs.sparkSession, run_dir(docs.sparkSession, "lexical-index"), None
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    types = {"name": queries.schema[query_col].dataType, "id": docs.schema["id"].dataType}
    schema = T.StructType([T.StructField("query", T.LongType()), *(T.StructField(c, t) for c, t in types.items()), T.StructField("score", T.LongType())])
    segments = T.StructType([T.StructField("ids", T.ArrayType(types["id"])), *T.StructType.fromDDL(_INDEX)])
    for block, asked in enumerate(_query_blocks(queries, query_col, query_text_col, block_bytes)):
        numbers = share(spark, asked.numbers)
        index = docs.mapInArrow(lambda batches, numbers=numbers: (index_segment(b, numbers()) for b in batches if b.num_rows), segments)
        index = write_table(index, f"{folder}/{block}")
        n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        held_by = index.select(F.inline(F.arrays_zip("terms", "held_by"))).groupBy("terms").agg(F.sum("held_by")).collect()  # a row for each query term
        shared = share(spark, asked.weigh(dict(map(tuple, held_by)), n_docs or 0, n_terms or 1))
        hits = index.mapInArrow(lambda batches, shared=shared: _search(batches, shared, best), schema)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        hits = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        hits = hits.select(F.col("name").alias(query_col), "rank", F.col("id").alias(id_col), "score")
        found = hits if found is None else found.union(hits)
    return found
