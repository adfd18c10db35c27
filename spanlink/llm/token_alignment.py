"""Align the tokens that two tokenizers make of the same texts, and count which tokens go together.

Where tokens of both end at the same byte, a group ends.  Tokens whose bytes
overlap are linked.  How many documents link a pair of tokens shows which tokens
of one vocabulary stand for which of the other.

Pairs are counted by external merging.  Each block of documents gives its
distinct pairs, with the documents that link them, as sorted and compressed runs,
dealt by the first token.  Runs are merged with a heap, a limited number at a time,
until one is left for each deal.  In that one, all pairs of a first token
follow each other, which shows its most frequent partner.  The counts then go
back to the blocks and are added up for each document.
"""

from __future__ import annotations

import gc
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from heapq import merge
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlink.llm.bpe_stream import stretches
from spanlink.llm.token_counts import byte_symbols
from spanlink.session import ensure_checkpoint_dir, run_dir, share, write_table

#: Links of a block of documents; the last document may go over it.
BLOCK_LINKS = 2_000_000
#: Deals by the first token: each task merges the runs of one.
DEALS = 16
#: Runs that are merged, and blocks that get their counts back, in one task.
FAN_IN = 64
#: A link is one number: A's token, B's token and the document's place in its block, with so many bits for the last two.
TOKEN_BITS, DOC_BITS = 22, 20
#: Stretches of up to 64 characters whose alignment each Python worker remembers, from the second time on that they are new: most come only once.
REMEMBERED = 180_000
#: Places, a power of two, where a stretch leaves its mark when it comes for the first time.
MARKS = 1 << 22
#: Stretches that are encoded at once: what a tokenizer returns for one takes many times the memory of its tokens.
AT_ONCE = 2_000
#: Documents that are aligned, and passed on, together.
AT_A_TIME = 50
_DOCS = "block bigint, doc int, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"
_RUNS = "deal int, pairs binary, records binary"
_COLUMNS = {"block": pa.int64(), "doc": pa.int32(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
            "groups": pa.string(), "deal": pa.int32(), "pairs": pa.binary(), "records": pa.binary()}
_NO_TOKENS = ("", b"", 0, 0, 0)
_NONE = ((),) * 5


class Aligner:
    """Aligns a byte-level tokenizer (A, a JSON file) with a sentence-piece one (B, a model file) that puts a space before texts.

    No piece may hold a space behind another character: texts can then be cut at spaces, and both are asked only once
    for each stretch between them.
    """

    def __init__(self, a_path: str | Path, b_path: str | Path):
        self.a_file, self.b_file = Path(a_path).read_text(encoding="utf-8"), Path(b_path).read_bytes()
        self.remembered: dict[str, tuple] | None = None

    def _load(self) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a, self.b = Tokenizer.from_str(self.a_file), sentencepiece.SentencePieceProcessor(model_proto=self.b_file)
        self.a.encode_special_tokens = True
        self.a.no_padding()
        self.a.no_truncation()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the pieces of this tokenizer reach over spaces")
        byte_of = {c: b for b, c in enumerate(byte_symbols())}
        self.a_bytes = {i: bytes(byte_of.get(c, 0) for c in t) for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.space = [self.b.piece_to_id("▁")]
        self.remembered, self.marks = {}, bytearray(MARKS)

    def _align(self, stretch: str, a: list[int], b: list[int]) -> tuple:
        """``groups, links, n_a, n_b, n_groups`` of a space and ``stretch``; links are packed numbers with room for the document."""
        a_parts, b_parts, raw = [self.a_bytes[t] for t in a], [self.b_bytes[t] for t in b], b" " + stretch.encode()
        if b"".join(a_parts) != raw or b"".join(b_parts) != raw:
            return _NO_TOKENS
        i, j, a_end, b_end, end = 0, 0, len(a_parts[0]), len(b_parts[0]), len(raw)
        groups, links, a_begin, b_begin = [], [a[0] << TOKEN_BITS + DOC_BITS | b[0] << DOC_BITS], 0, 0
        while True:
            if a_end == b_end:
                i, j = i + 1, j + 1
                if i - a_begin == j - b_begin == 1:
                    groups.append(f"{a[a_begin]}|{b[b_begin]}")
                else:
                    groups.append(",".join(map(str, a[a_begin:i])) + "|" + ",".join(map(str, b[b_begin:j])))
                if a_end == end:
                    return ";".join(groups), array("Q", links).tobytes(), len(a), len(b), len(groups)
                a_begin, b_begin = i, j
                a_end += len(a_parts[i])
                b_end += len(b_parts[j])
            elif a_end < b_end:
                i += 1
                a_end += len(a_parts[i])
            else:
                j += 1
                b_end += len(b_parts[j])
            links.append(a[i] << TOKEN_BITS + DOC_BITS | b[j] << DOC_BITS)

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """``groups, links, n_a, n_b, n_groups`` of each whole text."""
        if self.remembered is None:
            self._load()
        cut = []
        for text in texts:
            first, others = stretches(" " + text) if text else ("", [])
            cut.append([first[1:], *others] if first else others)
        known = self.remembered
        new = list(set().union(*cut).difference(known))
        for begin in range(0, len(new), AT_ONCE):
            some = new[begin:begin + AT_ONCE]
            a = self.a.encode_batch_fast([" " + s for s in some], add_special_tokens=False)
            b = self.b.encode(some, num_threads=1)
            known.update((s, self._align(s, x.ids, y if s else self.space)) for s, x, y in zip(some, a, b, strict=True))
        for own in cut:
            groups, links, n_a, n_b, n_groups = zip(*map(known.__getitem__, own), strict=True) if own else _NONE
            yield (";".join(groups), b"".join(links), sum(n_a), sum(n_b), sum(n_groups)) if own and 0 not in n_a else _NO_TOKENS
        for s in new:
            place = hash(s) & MARKS - 1
            if len(s) > 64 or len(known) > REMEMBERED or not self.marks[place]:
                del known[s]
            self.marks[place] = 1


def pack(*rows: np.ndarray) -> bytes:
    """Rows of equally many numbers, compressed."""
    return zstandard.ZstdCompressor(level=1).compress(np.stack(rows).astype("<u8" if rows[0].itemsize == 8 else "<u4").tobytes())


def unpack(packed: bytes, rows: int, dtype: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=dtype).reshape(rows, -1)


def block_runs(links: list[bytes]) -> Iterator[tuple[int, bytes, bytes]]:
    """``deal, pairs, records`` of a block of documents.

    ``pairs`` has each distinct pair and how many documents link it, in order; ``records`` has those documents, and how
    often each links the pair, in the same order.
    """
    rows, end = np.empty(sum(map(len, links)) // 8, dtype="<u8"), 0
    for doc, own in enumerate(links):
        begin, end = end, end + len(own) // 8
        np.bitwise_or(np.frombuffer(own, dtype="<u8"), doc, out=rows[begin:end])
    rows.sort()
    records, times = _runs_of(rows)
    docs, times = (records & (1 << DOC_BITS) - 1).astype("<u4"), times.astype("<u4")
    records >>= DOC_BITS
    pairs, held_by = _runs_of(records)
    del rows, records
    deals = (pairs >> TOKEN_BITS) % DEALS
    for deal in np.unique(deals).tolist():
        own = deals == deal
        held = np.repeat(own, held_by)
        yield deal, pack(pairs[own], held_by[own].astype("<u8")), pack(docs[held], times[held])


def _runs_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of sorted values, and how often each occurs."""
    begins = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])
    return values[begins], np.diff(np.r_[begins, len(values)])


def _align_blocks(batches: Iterator[pa.RecordBatch], shared: Callable[[], Aligner]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one for each deal of each block.

    Documents are passed on as soon as they are aligned; of a block, only the links are held until it is full.
    """
    number, links, size, ids = TaskContext.get().partitionId() << 32, [], 0, pa.null()

    def rows(**own: pa.Array | Sequence) -> pa.RecordBatch:
        length = len(next(iter(own.values())))
        own["block"] = [number] * length
        arrays = [pa.array(own[c], t) if c in own else pa.nulls(length, t) for c, t in ({"id": ids} | _COLUMNS).items()]
        return pa.RecordBatch.from_arrays(arrays, ["id", *_COLUMNS])

    def documents(own_ids: pa.Array, found: list[tuple]) -> pa.RecordBatch:
        groups, own_links, n_a, n_b, n_groups = zip(*found, strict=True)
        return rows(id=own_ids, doc=range(len(links) - len(found), len(links)), n_a=n_a, n_b=n_b, n_groups=n_groups,
                    n_links=[len(own) // 8 for own in own_links], groups=groups)

    aligner = shared()
    gc.disable()  # it would look through all that is remembered again and again, and nothing here has cycles
    try:
        for batch in batches:
            texts, begin, found = batch.column("text"), 0, []
            ids = batch.column("id").type
            for at in range(0, len(texts), AT_A_TIME):
                for own in aligner.align(texts.slice(at, AT_A_TIME).to_pylist()):
                    found.append(own)
                    links.append(own[1])
                    size += len(own[1]) // 8
                    if size >= BLOCK_LINKS or len(links) == 1 << DOC_BITS:
                        yield documents(batch.column("id").slice(begin, len(found)), found)
                        begin, found = begin + len(found), []
                        for deal, pairs, records in block_runs(links):
                            yield rows(deal=[deal], pairs=[pairs], records=[records])
                        number, links, size = number + 1, [], 0
                if found:
                    yield documents(batch.column("id").slice(begin, len(found)), found)
                    begin, found = begin + len(found), []
        for deal, pairs, records in block_runs(links):
            yield rows(deal=[deal], pairs=[pairs], records=[records])
    finally:
        gc.enable()


def _run(packed: pa.Scalar) -> Iterator[tuple[int, int]]:
    """The pairs and counts of a run, a few thousand at a time."""
    run = unpack(packed.as_py(), 2, "<u8")
    for begin in range(0, run.shape[1], 4096):
        yield from zip(*run[:, begin:begin + 4096].tolist(), strict=True)


def merge_runs(runs: pa.Table) -> pa.Table:
    """One run out of several of the same deal; its third row has the highest count of each pair's first token."""
    counted = ((pair, sum(map(itemgetter(1), same))) for pair, same in groupby(merge(*map(_run, runs["pairs"])), itemgetter(0)))
    flat = np.fromiter((x for both in counted for x in both), dtype="<u8")
    pairs, counts = flat[::2], flat[1::2]
    begins = np.flatnonzero(np.r_[True, np.diff(pairs >> TOKEN_BITS) > 0][:len(pairs)])
    highest = np.repeat(np.maximum.reduceat(counts, begins) if len(begins) else counts, np.diff(np.r_[begins, len(pairs)]))
    return pa.table({"deal": runs["deal"][:1], "lot": runs["lot"][:1], "pairs": pa.array([pack(pairs, counts)], pa.binary()),
                     "highest": pa.array([pack(highest)], pa.binary())})


def count_pairs(runs: DataFrame, blocks: int) -> DataFrame:
    """``deal, pairs, highest``: one run for each deal, merged from those of all ``blocks`` of ``runs`` (deal, block, pairs)."""
    while True:
        lots = -(-blocks // FAN_IN)
        runs = runs.select("deal", F.pmod(F.xxhash64("block"), F.lit(max(lots, 1))).alias("lot"), "pairs")
        runs = runs.groupBy("deal", "lot").applyInArrow(merge_runs, "deal int, lot bigint, pairs binary, highest binary").checkpoint()
        if lots <= 1:
            return runs.select("deal", "pairs", "highest")
        runs, blocks = runs.withColumnRenamed("lot", "block"), lots


def _give_back(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """For each document of the runs, ``n_best`` and ``count_sum`` over its links of one deal."""
    out = [[np.zeros(0, np.int64)] for _ in range(4)]
    if runs.num_rows:
        pairs, total = unpack(counts["pairs"][0].as_py(), 2, "<u8")
        best = total == unpack(counts["highest"][0].as_py(), 1, "<u8")[0]
    for block, own, records in zip(runs["block"].to_pylist(), runs["pairs"], runs["records"], strict=True):
        own, held_by = unpack(own.as_py(), 2, "<u8").astype(np.int64)
        docs, times = unpack(records.as_py(), 2, "<u4").astype(np.int64)
        place = np.repeat(np.searchsorted(pairs, own.astype(np.uint64)), held_by)
        sums = np.zeros((2, docs.max() + 1), dtype=np.int64)
        np.add.at(sums[0], docs, best[place] * times)
        np.add.at(sums[1], docs, total[place].astype(np.int64) * times)
        linked = np.flatnonzero(sums[1])
        for column, values in zip(out, (np.full(len(linked), block), linked, *sums[:, linked]), strict=True):
            column.append(values)
    return pa.table([pa.array(np.concatenate(c).astype(np.int64)) for c in out], ["block", "doc", "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text",
                     groups_as: Callable[[Column], Column] | None = None) -> DataFrame:
    """Aligned tokens of each document, and how common its links are in all of them.

    ``id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``, one row for each row of ``docs``.  ``groups``
    lists the tokens of each group as ``a1,a2|b1;a3|b2,b3``; ``groups_as`` makes something shorter of it before it is
    shuffled.  A pair's count is the number of documents that link it.  ``count_sum`` adds up the counts of a document's
    links, and ``n_best`` tells how many of them have the highest count of their first token.

    A space is put before each text.  Texts that are null or empty, or whose tokens don't give back their bytes, have
    no tokens and no groups.  Repeated rows count as documents of their own.  Both files must be readable for the driver.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    shared = share(spark, Aligner(a_path, b_path))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([docs.schema["id"], *T.StructType.fromDDL(_DOCS), *T.StructType.fromDDL(_RUNS)])
    stored = docs.mapInArrow(lambda batches: _align_blocks(batches, shared), schema)
    stored = write_table(stored, f"{run_dir(spark, 'token-alignment')}/blocks")
    runs = stored.where("deal is not null").select("deal", "block", "pairs", "records")
    blocks = runs.select("block").distinct().count()
    counts, lots = count_pairs(runs, blocks), max(1, -(-blocks // FAN_IN))
    dealt = runs.withColumn("lot", F.pmod(F.xxhash64("block"), F.lit(lots)))
    spread = counts.withColumn("lot", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(lots - 1).cast("bigint"))))
    returned = (dealt.groupBy("deal", "lot").cogroup(spread.groupBy("deal", "lot")).applyInArrow(_give_back, "block bigint, doc bigint, n_best bigint, count_sum bigint")
                .groupBy("block", "doc").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    groups = F.col("groups") if groups_as is None else groups_as(F.col("groups"))
    aligned = stored.where("deal is null").select("id", "block", F.col("doc").cast("bigint").alias("doc"), "n_a", "n_b", "n_groups", "n_links", groups.alias("groups"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (aligned.join(returned, ["block", "doc"], "left")
            .select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups"))
