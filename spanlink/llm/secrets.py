"""Find secrets in texts, also where they hide under layers of encoding.

Three kinds of secrets are recognised: values assigned to a credential name
(``assign``), cloud access keys (``access``) and long hexadecimal strings
(``hex``).  Every text is scanned as it stands.  Then a worklist unwraps what
it finds encoded (percent escapes, Unicode escapes, base64, and gzip or zlib
data inside base64) and scans each new layer, until nothing new appears.
Whatever turns up in a layer is reported at the place of the original text
that encodes it.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ASSIGN_NAMES = ("passw", "secret", "token", "apikey", "api_key")
MIN_VALUE_CHARS = 6

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"\\u[dD][89abAB][0-9A-Fa-f]{2}\\u[dD][c-fC-F][0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}"
                      r"|\\u\{[0-9A-Fa-f]{1,6}\}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|\\[\"\\/nrt]")
#: What the short escapes of JSON stand for; the other ones stand for themselves.
_SHORT_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
#: A base64 string, with the lines of nothing else that follow it.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]++(?=={0,2}[ \t]*(?:\r?\n|\Z)))*={0,2}")
_SYMBOLS = re.compile(r"[A-Za-z0-9+/_-]+")
#: Base64 symbols that also join words, once "-" and "_" are written as "+" and "/".
_JOINT = re.compile(r"[+/]")
#: The fewest readable characters that can hold a secret, in text and in other data, where each may take two bytes.
_READABLE = re.compile(r"[\t\n\r\x20-\x7e]{12}")
_READABLE_BYTES = re.compile(rb"(?:[\t\n\r\x20-\x7e]\0){12,}|[\t\n\r\x20-\x7e]{12,}")
#: Compressed layers are unfolded and scanned in pieces of so many bytes, which overlap.
PIECE_BYTES = 16 * 1024 * 1024
OVERLAP_BYTES = 1024 * 1024
#: Base64 symbols that are tried before the rest of a string is unfolded.
PROBE_SYMBOLS = 65536

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int32())])
RESULT = pa.struct([("spans", pa.list_(SPAN)), ("layers", pa.int32()), ("cut", pa.bool_())])
RESULT_DDL = "spans array<struct<kind:string,start:bigint,end:bigint,depth:int>>, layers int, cut boolean"


class _Everywhere:
    """A position that holds for every character of a layer."""

    def __init__(self, value: int):
        self.value = value

    def __getitem__(self, _: int) -> int:
        return self.value


class Layer:
    """A decoded text; character ``i`` comes from ``starts[i]:ends[i]`` of the original."""

    def __init__(self, text: str, starts: Sequence[int], ends: Sequence[int], depth: int, cut: bool = False):
        self.text, self.starts, self.ends, self.depth, self.cut = text, starts, ends, depth, cut

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[start], self.ends[end - 1]


def scan(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret that stands in ``text`` as it is."""
    found = []
    low = text.lower()
    if any(name in low for name in _ASSIGN_NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE_CHARS]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _percent(escapes: str) -> list[tuple[str, int]]:
    """Characters of a run of percent escapes with the length of the escapes behind each."""
    raw = bytes.fromhex(escapes.replace("%", ""))
    try:
        return [(c, 3 * len(c.encode())) for c in raw.decode()]
    except UnicodeDecodeError:
        return [(chr(b), 3) for b in raw]


def _unicode(escape: str) -> list[tuple[str, int]]:
    """The character of one escape, or of a surrogate pair of two."""
    if len(escape) == 2:
        return [(_SHORT_ESCAPES.get(escape[1], escape[1]), 2)]
    if len(escape) == 12:
        high, low = int(escape[2:6], 16), int(escape[8:], 16)
        code = 0x10000 + ((high - 0xD800) << 10) + (low - 0xDC00)
    else:
        code = int(escape[2:].strip("{}"), 16)
    valid = code < 0x110000 and not 0xD800 <= code < 0xE000
    return [(chr(code) if valid else "�", len(escape))]


def _unescape(layer: Layer, pattern: re.Pattern, decode: Callable[[str], list[tuple[str, int]]]) -> list[Layer]:
    """One new layer for every line that holds escapes, with them decoded."""
    out, text, at = [], layer.text, 0
    while m := pattern.search(text, at):
        begin = text.rfind("\n", 0, m.start()) + 1
        at = text.find("\n", m.end())
        at = len(text) if at < 0 else at
        chars, starts, ends, done = [], [], [], begin
        for m in pattern.finditer(text, begin, at):
            chars.append(text[done:m.start()])
            starts.extend(layer.starts[i] for i in range(done, m.start()))
            ends.extend(layer.ends[i] for i in range(done, m.start()))
            done = m.start()
            for char, length in decode(m[0]):
                chars.append(char)
                starts.append(layer.starts[done])
                ends.append(layer.ends[done + length - 1])
                done += length
        chars.append(text[done:at])
        starts.extend(layer.starts[i] for i in range(done, at))
        ends.extend(layer.ends[i] for i in range(done, at))
        out.append(Layer("".join(chars), starts, ends, layer.depth + 1))
    return out


def _is_compressed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or len(data) > 2 and data[0] & 15 == 8 and int.from_bytes(data[:2]) % 31 == 0


def _begins_stream(data: bytes) -> bool:
    """Whether the first bytes of ``data`` unfold; few of the data that only look compressed do."""
    try:
        return bool(zlib.decompressobj(wbits=47).decompress(data, 4096))
    except zlib.error:
        return False


def _inflate(chunks: Iterator[bytes | None]) -> Iterator[bytes | None]:
    """The data of gzip or zlib streams that follow each other, in chunks; None at the end if one is broken or unfinished."""
    stream = zlib.decompressobj(wbits=47)
    for chunk in chunks:
        if chunk is None:
            break
        more = True
        while chunk or more:
            try:
                out = stream.decompress(chunk, OVERLAP_BYTES)
            except zlib.error:
                yield None
                return
            if out:
                yield out
            chunk, more = stream.unconsumed_tail, len(out) == OVERLAP_BYTES
            if stream.eof:
                chunk, more = stream.unused_data, False
                if not _is_compressed(chunk):
                    return
                stream = zlib.decompressobj(wbits=47)
    yield None


def _unfold(data: bytes) -> Iterator[tuple[bytes, bool]]:
    """Decompress gzip or zlib data, nested ones too, in overlapping pieces; true with the last if the data is broken or unfinished."""
    head, chunks, seen = data, iter(()), set()
    while _is_compressed(head) and head not in seen:
        seen.add(head)
        inner = _inflate(chain([head], chunks))
        if (first := next(inner, None)) is None:
            break
        head, chunks = first, inner
    if head is data:
        return
    piece = bytearray(head)
    for chunk in chunks:
        if chunk is None:
            yield bytes(piece), True
            return
        if len(piece) >= PIECE_BYTES:
            yield bytes(piece), False
            del piece[:-OVERLAP_BYTES]
        piece += chunk
    yield bytes(piece), False


def _is_clean(text: str) -> bool:
    return text.isprintable() or all(c.isprintable() or c.isspace() for c in text)


def _as_text(data: bytes) -> tuple[str, Sequence[int]] | None:
    """The bytes as text, with the number of bytes up to the end of each character; None if nothing in them is readable.

    Of what is no UTF-8, only the readable stretches are kept; their characters may take two bytes each.
    """
    try:
        text = data.decode()
    except UnicodeDecodeError:
        text = None
    if text and "\0" not in text:
        if not (_READABLE.search(text) or _is_clean(text)):
            return None
        return text, range(1, len(data) + 1) if text.isascii() else list(accumulate(len(c.encode()) for c in text))
    parts, ends = [], []
    for m in _READABLE_BYTES.finditer(data):
        width = 2 if m[0][1] == 0 else 1
        parts += "\0", m[0][::width].decode()  # the mark parts it from what was before, and ends where it begins
        ends += range(m.start(), m.end() + 1, width)
    return ("".join(parts), ends) if parts else None


def _decode(symbols: str) -> bytes:
    """The bytes of base64 symbols of either alphabet; a last symbol that is too few for a byte is left out."""
    symbols = symbols[:len(symbols) - (len(symbols) % 4 == 1)]
    return base64.b64decode(symbols + "=" * (-len(symbols) % 4))


def _from_base64(layer: Layer) -> Iterator[Layer]:
    """New layers for every base64 string that holds text or compressed text.

    Other text may be joined to its front.  Wherever the string begins behind
    that, it is read right at one of four offsets.
    """
    for m in _BASE64.finditer(layer.text):
        lines = [range(*line.span()) for line in _SYMBOLS.finditer(layer.text, *m.span())]
        places = lines[0] if len(lines) == 1 else [*chain(*lines)]
        symbols = "".join(layer.text[line.start:line.stop] for line in lines).replace("-", "+").replace("_", "/")
        joints = (place.end() for place in _JOINT.finditer(symbols))
        for begin in sorted({*accumulate(map(len, lines[:-1]), initial=0), *joints}):
            if _is_compressed(_decode(symbols[begin:begin + 4])) and _begins_stream(_decode(symbols[begin:begin + PROBE_SYMBOLS])):
                start, end = layer.starts[places[begin]], layer.ends[m.end() - 1]
                for piece, cut in _unfold(_decode(symbols[begin:])):
                    if read := _as_text(piece):
                        yield Layer(read[0], _Everywhere(start), _Everywhere(end), layer.depth + 1, cut)
        for offset in range(4):
            data = _decode(symbols[offset:])
            if not (read := _as_text(data)):
                continue
            text, ends = read  # byte k comes from the symbols that hold bits 8k to 8k+8
            yield Layer(text, [layer.starts[places[offset + 8 * k // 6]] for k in chain([0], ends[:-1])],
                        [layer.ends[places[offset + (8 * k + 5) // 6 - 1]] for k in ends], layer.depth + 1)
            if _is_clean(text):
                break


def find_secrets(text: str | None) -> tuple[list[tuple[str, int, int, int]], int, bool]:
    """All secrets of one text as ``(kind, start, end, depth)``, the number of decoded layers, and whether one was broken off.

    Depth 0 is the text itself.  A place found at several depths counts once, at the least.
    """
    text = text or ""
    found: dict[tuple[str, int, int], int] = {}
    work, seen, cut = [iter([Layer(text, range(len(text)), range(1, len(text) + 1), 0)])], set(), False
    layers = -1
    while work:
        if (layer := next(work[-1], None)) is None:
            work.pop()
            continue
        cut |= layer.cut
        key = (hash(layer.text), layer.starts[0], layer.ends[len(layer.text) - 1]) if layer.text else None
        if key is None or key in seen:  # nothing to scan, or a layer that unfolds to itself
            layers += layer.depth == 0
            continue
        seen.add(key)
        layers += 1
        for kind, start, end in scan(layer.text):
            place = (kind, *layer.origin(start, end))
            found[place] = min(layer.depth, found.get(place, layer.depth))
        inside = [_from_base64(layer)]
        if "%" in layer.text:
            inside.append(_unescape(layer, _PERCENT, _percent))
        if "\\" in layer.text:
            inside.append(_unescape(layer, _UNICODE, _unicode))
        work.append(chain(*inside))
    spans = sorted(((*place, depth) for place, depth in found.items()), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return spans, layers, cut


def scan_secrets(docs: DataFrame, text_col: str = "text", name: str = "secrets") -> DataFrame:
    """Add a column ``name`` with the secrets of every text; an input column of that name is replaced.

    The column is a struct: ``spans`` (kind, start, end in code points with the
    end exclusive, depth of the layer), ``layers`` (decoded layers, large
    ones by piece) and ``cut`` (true if a compressed layer was broken or unfinished).  Null
    and empty texts have no spans.  Rows are independent of each other, so no
    data is shuffled and repeated rows give repeated results.
    """
    @F.arrow_udf(RESULT_DDL)
    def secrets(texts: pa.Array) -> pa.Array:
        keys = [f.name for f in SPAN]
        rows = ((find_secrets(t.as_py())) for t in texts)
        return pa.array([{"spans": [dict(zip(keys, s, strict=True)) for s in spans], "layers": layers, "cut": cut}
                         for spans, layers, cut in rows], RESULT)

    return docs.withColumn(name, secrets(F.col(text_col)))
