"""Count the tokens that a byte-pair vocabulary makes of each text.

The count is found without making the tokens.  A word starts as one symbol
per byte.  A heap holds the adjacent pairs that the vocabulary can merge, by
rank and then position, and a linked list holds the symbols that are left.
The lowest pair is merged until the heap is empty, so a word has as many
tokens as it had symbols at first less the merges.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush
from pathlib import Path
from unicodedata import normalize

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlink.session import share

#: Stretches without spaces whose count each Python worker remembers. The frequent ones come early; later ones are counted anew.
REMEMBERED = 1_000_000


class Vocabulary:
    """Merge ranks and text rules of a byte-level BPE tokenizer with word ends.

    Reads the JSON file of a tokenizer that composes characters (NFC), folds
    white space, lower-cases, and cuts words by a pattern that white space
    never matches.  Other kinds are refused.
    """

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        normal = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or normal != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            raise ValueError(f"{path} is no lower-casing byte-level BPE tokenizer")
        self.pattern: str = steps[0]["pattern"]["Regex"]
        self.special: list[str] = [t["content"] for t in spec["added_tokens"]]
        self.angled = all("<" in s for s in self.special)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        known: dict[str, int] = {}
        number = lambda symbol: known.setdefault(symbol, len(known))
        self.ranks = {number(a) << 32 | number(b): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [number(a + b) for a, b in pairs]
        #: The symbol of each byte, inside a word and at its end.
        self.inner = [number(c) for c in byte_symbols()]
        self.last = [number(c + (model["end_of_word_suffix"] or "")) for c in byte_symbols()]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes with a visible Latin-1 character keep it; the others take the code points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def count_merged(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> int:
    """How many symbols are left once every possible pair is merged, lowest rank and then leftmost first.

    ``ranks`` has the rank of a pair under ``left << 32 | right``, ``merged`` the symbol that each rank makes.
    """
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [rank << 32 | i for i in range(n - 1) if (rank := ranks.get(symbols[i] << 32 | symbols[i + 1], -1)) >= 0]
    heapify(heap)
    left = n
    while heap:
        entry = heappop(heap)
        rank, i = entry >> 32, entry & 0xFFFFFFFF
        j = after[i]
        if j >= n or symbols[i] < 0 or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
            continue  # one of the two has been merged with another symbol meanwhile
        symbols[i] = made = merged[rank]
        symbols[j] = -1
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (rank := ranks.get(made << 32 | symbols[k], -1)) >= 0:
                heappush(heap, rank << 32 | i)
        if (h := before[i]) >= 0 and (rank := ranks.get(symbols[h] << 32 | made, -1)) >= 0:
            heappush(heap, rank << 32 | h)
    return left


class TokenCounter(dict):
    """Counts tokens of texts; as a dict, it remembers the count of each stretch without spaces."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.words = regex.compile(vocabulary.pattern)
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")

    def __missing__(self, stretch: str) -> int:
        v, count = self.vocabulary, 0
        for word in self.words.findall(stretch):
            raw = word.encode()
            symbols = [v.inner[b] for b in raw]
            symbols[-1] = v.last[raw[-1]]
            count += count_merged(symbols, v.ranks, v.merged)
        if len(self) < REMEMBERED and len(stretch) <= 64:
            self[stretch] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's own string counts as that one token."""
        total, begin = 0, 0
        for m in self.special.finditer(text) if "<" in text or not self.vocabulary.angled else ():
            total += 1 + self._plain(text[begin:m.start()])
            begin = m.end()
        return total + self._plain(text[begin:] if begin else text)

    def _plain(self, text: str) -> int:
        if not text.isascii():
            # A capital sigma always becomes the same small letter here, also at the end of a word.
            text = normalize("NFC", text).replace("Σ", "σ")
        return sum(map(self.__getitem__, text.lower().replace("\n", " ").split(" ")))


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add a column ``name`` with the number of tokens of each whole text.

    ``tokenizer_path`` is a file that the driver can read; its merge ranks are
    broadcast, a few MB that depend on the vocabulary alone.  Begin and end
    tokens are not counted.  Null and empty texts have 0 tokens.  Rows are
    counted where they lie, so no data is shuffled, and an input column called
    ``name`` is replaced.
    """
    counter = share(docs.sparkSession, TokenCounter(Vocabulary(tokenizer_path)))  # one in each Python worker

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        count = counter().count
        return pa.array([count(t.as_py() or "") for t in texts], pa.int64())

    return docs.withColumn(name, tokens(F.col(text_col)))
