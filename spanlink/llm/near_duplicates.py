"""Group near-duplicate documents by the SimHash fingerprints of their word shingles.

Two fingerprints are linked if they differ in a few bits only.  To find the
links without comparing all pairs, the 64 bits are cut into so few segments
that one of them must differ by one bit at most.  Each fingerprint is indexed
under every segment with one bit left out.  Linked fingerprints then share an
index key, and those under one key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlink.operators.components import connected_components
from spanlink.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints under one key that are compared in one go; larger keys are cut into blocks of this size.
BLOCK = 8192
_STRETCH = 100_000
_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint: a bit is 1 if it is set in over half of the shingles' hashes.

    A to Z are lower-cased, words are what ASCII white space separates, and a
    text of fewer words than a shingle is one shingle.  No words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, dtype=np.int64)
    for begin in range(0, total, _STRETCH):
        part = words[begin:begin + _STRETCH + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """Add a column ``name`` with each text's fingerprint as a signed 64-bit number; null texts have no words."""
    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary())
        return pa.array(np.array([simhash(t.as_py() or b"", shingle_words) for t in raw], dtype=np.uint64).view(np.int64))

    return docs.withColumn(name, fingerprint(F.col(text_col)))


def segments(max_bits: int) -> list[tuple[int, int]]:
    """``(first bit, bits)`` of the fewest segments of which one differs by one bit at most."""
    n = max_bits // 2 + 1
    return [(64 * i // n, 64 * (i + 1) // n - 64 * i // n) for i in range(n)]


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together whatever the links among ``prints`` hold together: fewer than there are prints.

    Walks outward from one print at a time and never looks again at a print it has reached.
    """
    left, froms, tos = prints, [], []
    while len(left) > 1:
        edge, left = left[:1], left[1:]
        while len(edge) and len(left):
            reached = []
            for at in range(0, len(edge), 256):
                near = np.bitwise_count(edge[at:at + 256, None] ^ left[None, :]) <= max_bits
                hit = near.any(axis=0)
                if hit.any():
                    froms.append(edge[at + near[:, hit].argmax(axis=0)])
                    tos.append(left[hit])
                    reached.append(left[hit])
                    left = left[~hit]
                if not len(left):
                    break
            edge = np.concatenate(reached) if reached else left[:0]
    empty = prints[:0]
    return (np.concatenate(froms), np.concatenate(tos)) if froms else (empty, empty)


def _links_by_key(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among the prints of each key; rows come sorted by key."""
    held_keys, held = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[begins, len(keys)])
        a, b = [], []
        for apart in range(1, 8):  # keys of up to 8 prints, all at once
            at = np.repeat(begins, np.where(sizes <= 8, np.maximum(0, sizes - apart), 0))
            if not len(at):
                break
            counts = np.maximum(0, sizes - apart)[(sizes <= 8) & (sizes > apart)]
            at = at + np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
            near = np.bitwise_count((prints[at] ^ prints[at + apart]).view(np.uint64)) <= max_bits
            a.append(prints[at[near]])
            b.append(prints[at[near] + apart])
        for begin, size in zip(begins[sizes > 8], sizes[sizes > 8], strict=True):
            x, y = spanning_links(prints[begin:begin + size].view(np.uint64), max_bits)
            a.append(x.view(np.int64))
            b.append(y.view(np.int64))
        both = np.unique(np.stack([np.concatenate([*a, held[:0]]), np.concatenate([*b, held[:0]])]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], schema=_LINK)

    for batch in batches:
        keys = np.concatenate([held_keys, batch.column("key").to_numpy(zero_copy_only=False)])
        prints = np.concatenate([held, batch.column("print").to_numpy(zero_copy_only=False)])
        whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last key may go on
        held_keys, held = keys[whole:], prints[whole:]
        if whole:
            yield linked(keys[:whole], prints[:whole])
    yield linked(held_keys, held)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """``a, b``: links between the distinct values of ``prints.print`` that differ in up to ``max_bits`` bits.

    Not every link is returned, but enough that the same prints hold together.
    A key with more than ``block`` prints is cut into blocks by hash, and each
    pair of blocks is compared in a task of its own, so that no task holds more
    than about two blocks.
    """
    if not 0 <= max_bits <= 16:
        raise ValueError("max_bits must be from 0 to 16")
    ensure_checkpoint_dir(prints.sparkSession)
    distinct = prints.select("print").distinct()
    keys = []
    for first, bits in segments(max_bits):
        segment = F.shiftrightunsigned("print", first).bitwiseAND((1 << bits) - 1) if bits < 64 else F.col("print")
        for bit in range(bits):
            without = segment.bitwiseAND(~(1 << bit) if bit < 63 else (1 << 63) - 1)
            keys.append(F.xxhash64(F.lit(first + bit), without) if bits > 50 else F.shiftleft(without, 6) + (first + bit))
    indexed = distinct.select(F.explode(F.array(*keys)).alias("key"), "print")
    large = (indexed.groupBy("key").count().where(F.col("count") > block)
             .select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    large = large.checkpoint()
    if large.isEmpty():
        placed = indexed.select("key", "print")
    else:
        own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
        tiles = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
        spread = indexed.join(large, "key").select(F.explode(tiles).alias("key"), "print")
        placed = indexed.join(large, "key", "left_anti").select("key", "print").union(spread)
    return (placed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(lambda batches: _links_by_key(batches, max_bits), "a bigint, b bigint").distinct())


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id_col, fingerprint, component_id`` for each row: near-duplicates share the least id among them.

    Documents are near-duplicates if a chain of fingerprints connects them in
    which neighbours differ in up to ``max_bits`` bits.  Equal fingerprints are
    merged before the search, so large groups of copies cost one row.  Null
    and blank texts have fingerprint 0 and are linked like others.  A group
    without any id has a null component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    made = fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", shingle_words, "print")
    made = made.select("id", "print").checkpoint()
    groups = made.groupBy("print").agg(F.min("id").alias("least"))
    roots = connected_components(fingerprint_links(groups, max_bits)).withColumnRenamed("node", "print")
    groups = groups.join(roots, "print", "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    least = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    members = groups.join(least, "root").select("print", "component_id")
    return made.join(members, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near-duplicates: those with the group's least id.

    Rows without an id are kept.  If an id repeats, all its rows are kept or dropped together.
    """
    groups = group_near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    dropped = groups.groupBy(id_col).agg(F.min("component_id").alias("least")).where(F.col("least") < F.col(id_col)).select(id_col)
    return docs.join(dropped, id_col, "left_anti")
