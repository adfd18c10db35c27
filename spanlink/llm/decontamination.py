"""Find and cut passages of benchmark items that documents repeat.

Documents are indexed in shards of a few million characters.  Every run of ten
words of a benchmark item is searched in each shard's index and located there.
Words inside any match are hit; neighbouring hits merge into spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlink.llm.fm_index import FMIndex
from spanlink.session import share

WINDOW_WORDS = 10
#: Text bytes that one index covers, besides the rest of its last document.
SHARD_BYTES = 6_000_000
#: Benchmark text that is searched, and so broadcast, at once; more takes further passes.
PHRASE_BYTES = 16_000_000

#: Words are runs of digits, letters and everything beyond ASCII, with A to Z lower-cased.
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_RANGE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("word_spans", pa.list_(_RANGE)), ("spans", pa.list_(_RANGE))])
_FOUND_DDL = ("n_words bigint, n_hit bigint, items array<string>, word_spans array<struct<start:bigint,end:bigint>>, "
              "spans array<struct<start:bigint,end:bigint>>")


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(_WORD_BYTES).split()


@dataclass
class Phrases:
    """Distinct windows of benchmark items as rows of word numbers, flush right, and the items of each."""

    numbers: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    owners: list[list[str]]

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], size: int) -> Phrases:
        numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [numbers.setdefault(w, len(numbers) + 1) for w in words_of((text or "").encode())]
            for begin in range(max(1, len(words) - size + 1) if words else 0):
                owners.setdefault(tuple(words[begin:begin + size]), set()).update([item] if item is not None else [])
        windows = np.zeros((len(owners), size), dtype=np.int32)
        for row, window in zip(windows, owners, strict=True):
            row[size - len(window):] = window
        return cls(numbers, windows, np.array([len(w) for w in owners], dtype=np.int64), [sorted(o) for o in owners.values()])


def _runs(marked: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.r_[0, marked.astype(np.int8), 0]))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def search_shard(texts: list[bytes | None], phrases: Phrases, before: list[dict] | None = None) -> list[dict]:
    """What of ``phrases`` each text repeats, added to what was found ``before``."""
    unknown = len(phrases.numbers) + 1
    symbols, begins, at = [], [], 0
    for text in texts:
        words = words_of(text or b"")
        symbols.append(np.fromiter(map(phrases.numbers.get, words, repeat(unknown)), dtype=np.int64, count=len(words)))
        symbols.append(np.zeros(1, dtype=np.int64))
        begins.append(at)
        at += len(words) + 1
    starts, symbols = np.array([*begins, at]), np.concatenate(symbols)
    strange = symbols == unknown
    kept = np.flatnonzero(~(strange & np.r_[False, strange[:-1]]))  # a run of words that no phrase has is one symbol
    index = FMIndex(symbols[kept])
    low, high = index.search(phrases.windows, phrases.lengths)
    matched = np.flatnonzero(high > low)
    counts = (high - low)[matched]
    which = np.repeat(matched, counts)
    rows = np.repeat(low[matched] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    places = kept[index.locate(rows)]
    cover = np.zeros(at + 1, dtype=np.int64)
    np.add.at(cover, places, 1)
    np.add.at(cover, places + phrases.lengths[which], -1)
    hit = np.cumsum(cover) > 0
    items: dict[int, set[str]] = {}
    in_text = np.searchsorted(starts, places, side="right") - 1
    for n, window in np.unique(np.stack([in_text, which]), axis=1).T.tolist():
        items.setdefault(n, set()).update(phrases.owners[window])
    out = []
    for n, text in enumerate(texts):
        own = hit[starts[n]:starts[n + 1] - 1]
        found = items.get(n, set())
        if before:
            found |= set(before[n]["items"])
            for span in before[n]["word_spans"]:
                own[span["start"]:span["end"]] = True
        runs = _runs(own) if own.any() else []
        places_of = [m.span() for m in _WORD.finditer((text or b"").decode())] if runs else []
        out.append({"n_words": len(own), "n_hit": int(own.sum()), "items": sorted(found),
                    "word_spans": [{"start": a, "end": b} for a, b in runs],
                    "spans": [{"start": places_of[a][0], "end": places_of[b - 1][1]} for a, b in runs]})
    return out


def _search(batches: Iterator[pa.RecordBatch], phrases: Callable[[], Phrases], text_col: str, name: str, again: bool, keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(text_col)
        until = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // SHARD_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(until)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            part = batch.slice(a, b - a)
            raw = part.column(text_col).cast(pa.binary()).to_pylist()
            found = search_shard(raw, phrases(), part.column(name).to_pylist() if again else None)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(found, _FOUND)], [*keep, name])


def _phrase_blocks(benchmark: DataFrame, item_col: str, text_col: str, size: int, block_bytes: int) -> Iterator[Phrases]:
    items = benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).where(F.col(text_col).isNotNull())
    total = items.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64(text_col), F.lit(blocks)) == block) if blocks > 1 else items
        yield Phrases.of([tuple(r) for r in part.collect()], size)


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window_words: int = WINDOW_WORDS,
                       name: str = "contamination", block_bytes: int = PHRASE_BYTES) -> DataFrame:
    """The columns ``keep`` (all by default) of every document and a struct ``name`` of what it repeats.

    The struct has ``n_words``, ``n_hit`` (words inside a match), ``items``
    (ids of the matching items, as sorted strings), ``word_spans`` and
    ``spans`` (runs of hit words, by word and by code point, end exclusive).
    An item shorter than a window is one window.  Null, empty and wordless
    texts have no words, match nothing, and as items are not searched; items
    without an id are searched but not named.  A column called ``name`` is
    replaced.

    Documents are searched where they lie.  The benchmark goes to the tasks in
    blocks of about ``block_bytes``, each searched in a pass of its own.
    """
    own = [c for c in docs.columns if c != name and (keep is None or c in keep)]
    df = docs.select(*{c: None for c in [*own, text_col]})
    blocks, again = _phrase_blocks(benchmark, item_col, item_text_col, window_words, block_bytes), False
    phrases = next(blocks)
    while phrases is not None:
        following = next(blocks, None)
        out = own if following is None else [c for c in df.columns if c != name]
        schema = T.StructType([*(df.schema[c] for c in out), T.StructField(name, T.StructType.fromDDL(_FOUND_DDL))])
        shared = share(docs.sparkSession, phrases)
        df = df.mapInArrow(lambda batches, shared=shared, again=again, out=out: _search(batches, shared, text_col, name, again, out), schema)
        phrases, again = following, True
    return df


def remove_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every span that repeats benchmark items cut from the text; a line break takes its place.

    All rows and columns stay; texts without a match stay as they are.
    """
    name = "_contamination"
    found = find_contamination(docs, benchmark, None, text_col, name=name, **options)
    text, spans = F.col(text_col), F.col(f"{name}.spans")
    begins = F.concat(F.array(F.lit(0).cast("bigint")), spans["end"])
    ends = F.concat(spans["start"], F.array(F.char_length(text).cast("bigint")))
    rest = F.zip_with(begins, ends, lambda a, b: text.substr((a + 1).cast("int"), (b - a).cast("int")))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, F.array_join(rest, "\n")).otherwise(text)).select(*docs.columns)
