"""Encode texts with a byte-pair vocabulary as a stream, and decode tokens back to text.

Later text can only change the tokens near the end of what has been read so
far.  How near follows from the merge list alone: a merge across the end can
make the token before it free for another merge, but only for one of higher
rank, so such chains are short.  The encoder reads a window, emits the tokens
that lie further back than the longest chain, and reads on from there.  It holds
one window of a word at a time, however long the word is.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlink.llm.token_counts import byte_symbols
from spanlink.session import share

#: Words are cut as this family of vocabularies does: short endings behind an apostrophe, then letters, digits and other
#: characters with one space before them, then white space, whose last character is left to the next word.
_WORDS = (r"'(?:[smdt]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: White space before a space: the space then doesn't begin a new stretch.  Python's \s has a few more characters, which does no harm.
_BLANK_BEFORE_SPACE = re.compile(r"\s ")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
#: Stretches and words of up to 64 characters that each Python worker remembers; later ones are encoded anew.
REMEMBERED = 150_000
_DECODED_AT_ONCE = 65536
_SHORT = 64
_NONE = 1 << 29  # above every rank


def _packed(tokens: list[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)


def stretches(text: str) -> tuple[str, list[str]]:
    """``text`` cut before every space that follows a visible character.

    Returns the first stretch, and the others without the space that each begins with.  No word crosses a cut.
    """
    if _BLANK_BEFORE_SPACE.search(text):
        first, *others = _BEFORE_SPACE.split(text)
        return first, [s[1:] for s in others]
    first, *others = text.split(" ")
    return first, others


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """After how many further bytes no text can change a token any more, for merges by rising rank.

    Compare two texts that begin alike.  Their tokens agree up to some boundary, which moves back only when the last
    token before it merges with what one of the texts has behind it.  The next such merge has a higher rank, and its
    right part begins with the token that was the last one before.  The result is the longest such way back.
    """
    reached: dict[str, int] = {}  # the longest way back that ends with a merge of this left part
    left_of: dict[str, str] = {}
    longest = 0
    for left, right in merges:
        way, begin = 0, right
        while begin is not None:
            way, begin = max(way, reached.get(begin, 0)), left_of.get(begin)
        reached[left] = max(reached.get(left, 0), way + len(left))
        longest = max(longest, way + len(left))
        left_of[left + right] = left
    return longest


class BytePairCodec:
    """Encoder and decoder for the JSON file of a byte-level BPE tokenizer that leaves texts as they are.

    Other kinds of tokenizers are refused, and so are merge lists that use a symbol before it is made or make one
    twice, because tokens far back would then not be stable.
    """

    def __init__(self, path: str | Path, window: int | None = None):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or spec["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"]
                or not before.get("use_regex", True) or model.get("ignore_merges") or model.get("end_of_word_suffix")):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        number, known = model["vocab"], set(byte_symbols())
        for left, right in pairs:
            if left not in known or right not in known or left + right in known:
                raise ValueError(f"{path}: the merge of {left!r} and {right!r} is out of order")
            known.add(left + right)
        self.merges = {(number[a], number[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.made = [number[a + b] for a, b in pairs]
        self.first = [number[c] for c in byte_symbols()]
        byte_of = {c: b for b, c in enumerate(byte_symbols())}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (max([*number.values(), *self.special.values()]) + 1)
        for symbols, token in number.items():
            self.bytes_of[token] = bytes(map(byte_of.__getitem__, symbols))
        for text, token in self.special.items():
            self.bytes_of[token] = text.encode()
        self.lookahead = sufficient_lookahead(pairs)
        self.window = max(window or 4 * self.lookahead, self.lookahead + max(map(len, self.bytes_of)))
        self.words = regex.compile(_WORDS)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.remembered: dict[str, bytes] = {}  # by what follows the space that a stretch or word begins with
        self.remembered_words: dict[str, bytes] = {}  # words that begin without one

    def merge(self, raw: bytes) -> list[int]:
        """The tokens of a short byte string: the pair of lowest rank is merged, the leftmost first, until none is left."""
        symbols, rank_of, all_made = [self.first[b] for b in raw], self.merges.get, self.made
        n = len(symbols)
        if n <= _SHORT:  # looking through all pairs is faster than a heap here
            found = list(map(rank_of, zip(symbols, symbols[1:]), repeat(_NONE)))
            while found and (lowest := min(found)) != _NONE:
                i = found.index(lowest)
                symbols[i] = made = all_made[lowest]
                del found[i], symbols[i + 1]
                if i < len(found):
                    found[i] = rank_of((made, symbols[i + 1]), _NONE)
                if i:
                    found[i - 1] = rank_of((symbols[i - 1], made), _NONE)
            return symbols
        heap = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if j >= n or symbols[i] < 0 or rank_of((symbols[i], symbols[j])) != rank:
                continue  # one of the two has been merged with another symbol meanwhile
            symbols[i], symbols[j] = all_made[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of((symbols[i], symbols[k]))) is not None:
                    heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := rank_of((symbols[h], symbols[i]))) is not None:
                heappush(heap, (rank, h))
        return [s for s in symbols if s >= 0]

    def stream(self, pieces: Iterable[bytes]) -> Iterator[list[int]]:
        """The tokens of one word that arrives in pieces, each list as soon as nothing can change it any more."""
        held = b""
        for piece in pieces:
            held += piece
            if len(held) < self.window:
                continue
            tokens, end, stable = self.merge(held), 0, 0
            while end + (size := len(self.bytes_of[tokens[stable]])) <= len(held) - self.lookahead:
                end, stable = end + size, stable + 1
            yield tokens[:stable]
            held = held[end:]
        yield self.merge(held)

    def _word(self, word: str) -> bytes:
        """A word's packed tokens."""
        known, key = (self.remembered, word[1:]) if word[0] == " " else (self.remembered_words, word)
        if (found := known.get(key)) is not None:
            return found
        raw = word.encode()
        if len(raw) <= self.window:
            packed = _packed(self.merge(raw))
        else:
            step = self.window - self.lookahead
            packed = b"".join(map(_packed, self.stream(raw[i:i + step] for i in range(0, len(raw), step))))
        if len(key) <= 64 and len(known) < REMEMBERED:
            known[key] = packed
        return packed

    def _stretch(self, stretch: str, key: str | None = None) -> bytes:
        if key and key.isalpha():  # a single word
            return self._word(stretch)
        packed = b"".join(map(self._word, self.words.findall(stretch)))
        if key is not None and len(key) <= 64 and len(self.remembered) < REMEMBERED:
            self.remembered[key] = packed
        return packed

    def _plain(self, text: str) -> bytes:
        first, others = stretches(text)
        known = self.remembered.get
        return self._stretch(first) + b"".join([known(s) or self._stretch(" " + s, s) for s in others])

    def encode(self, text: str) -> bytes:
        """The tokens of a whole text as little-endian 32-bit numbers; a special token's own string is that token."""
        out, begin = [], 0
        for m in self.specials.finditer(text):
            out += [self._plain(text[begin:m.start()]), self.special[m[0]].to_bytes(4, "little")]
            begin = m.end()
        return b"".join([*out, self._plain(text[begin:])])

    def decode(self, tokens: np.ndarray) -> str:
        """The text of an array of tokens; unknown ones are left out.

        Bytes pass through an incremental UTF-8 decoder, which keeps the beginning of a character until its last token
        arrives.  What is no UTF-8 becomes U+FFFD.
        """
        state, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        tokens = tokens[(tokens >= 0) & (tokens < len(self.bytes_of))]
        for begin in range(0, len(tokens), _DECODED_AT_ONCE):
            part = tokens[begin:begin + _DECODED_AT_ONCE].tolist()
            out.append(state.decode(b"".join(map(self.bytes_of.__getitem__, part))))
        return "".join([*out, state.decode(b"", True)])


def load_codec(docs: DataFrame, tokenizer_path: str):
    """The codec of a tokenizer file that the driver can read, shared with all tasks: a few MB, whatever the input."""
    return share(docs.sparkSession, BytePairCodec(tokenizer_path))


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", name: str = "tokens") -> DataFrame:
    """Add a column ``name`` with the tokens of each whole text as an array of integers.

    Begin and end tokens aren't added.  Null and empty texts have no tokens.  Rows are encoded where they lie, and an
    input column called ``name`` is replaced.
    """
    codec = load_codec(docs, tokenizer_path)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        packed = [codec().encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int64)
        flat = b"".join(packed)
        del packed  # of a whole batch, as long as the result
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, dtype="<i4")))

    # Called nondeterministic, it isn't run again for every use of the new column.
    return docs.withColumn(name, encoded.asNondeterministic()(F.col(text_col)))


def _token_lists(tokens: pa.ListArray) -> Iterator[np.ndarray]:
    """The tokens of each row; null rows are empty, null tokens are -1."""
    ends = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False))]
    flat = pc.fill_null(tokens.flatten(), -1).to_numpy(zero_copy_only=False)
    return (flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))


def decode_tokens(docs: DataFrame, tokenizer_path: str, tokens_col: str = "tokens", name: str = "decoded") -> DataFrame:
    """Add a column ``name`` with the text that each array of tokens stands for; no tokens, or null, give an empty text."""
    codec = load_codec(docs, tokenizer_path)

    @F.arrow_udf("string")
    def decoded(tokens: pa.Array) -> pa.Array:
        return pa.array([codec().decode(t) for t in _token_lists(tokens)], pa.string())

    return docs.withColumn(name, decoded(F.col(tokens_col)))


@F.arrow_udf(T.BinaryType())
def packed_tokens(tokens: pa.Array) -> pa.Array:
    """Arrays of tokens as little-endian unsigned 32-bit numbers, the form that token files have."""
    return pa.array([t.astype("<u4").tobytes() for t in _token_lists(tokens)], pa.binary())
