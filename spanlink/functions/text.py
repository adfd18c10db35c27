"""Text expressions that keep offsets in code points of the raw field.

Spark's ``length``, ``substring`` and ``translate`` count code points, and
Java regular expressions step over code points, so pieces cut by
``regexp_extract_all`` have exact code-point lengths.  Offsets are always
built as running sums of those lengths, never taken from ``regexp_instr``,
which counts UTF-16 units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three invisible characters removed from token text: zero width
# non-joiner U+200C, variation selector-16 U+FE0F, zero width no-break space
# (byte order mark) U+FEFF.
INVISIBLE = "\u200c\ufe0f\ufeff"
INVISIBLE_CLASS = r"\x{200C}\x{FE0F}\x{FEFF}"

# White space as Python's str.strip sees it: Unicode white space plus the
# separator controls U+001C to U+001F.
SPACE_CLASS = r"\s\x{1C}-\x{1F}"

# Letters or digits: the characters a dictionary match may not touch.
ALNUM_CLASS = r"\p{L}\p{N}"

# Pieces that cover every character of a text: runs of letters, digits and
# invisible characters; runs of white space; any other single character.
PIECE_PATTERN = (rf"(?sU)[{ALNUM_CLASS}][{ALNUM_CLASS}{INVISIBLE_CLASS}]*|[{SPACE_CLASS}][{SPACE_CLASS}{INVISIBLE_CLASS}]*"
                 rf"|.[{INVISIBLE_CLASS}]*")

# Raw tokens of the tokenizer: runs of letters, combining marks, decimal
# digits, underscore and the invisible characters; white space runs; any
# other single character.
TOKEN_PATTERN = rf"(?sU)[\p{{L}}\p{{M}}\p{{Nd}}_{INVISIBLE_CLASS}]+|[{SPACE_CLASS}]+|."

# White-space separated raw tokens and the gaps between them.
SPACE_TOKEN_PATTERN = rf"(?sU)[^{SPACE_CLASS}]+|[{SPACE_CLASS}]+"


def strip_invisible(c: Column) -> Column:
    """Remove U+200C, U+FE0F and U+FEFF."""
    return F.translate(c, INVISIBLE, "")


def strip_space(c: Column) -> Column:
    """Trim white space (and U+001C to U+001F) at both ends."""
    return F.regexp_replace(c, rf"(?U)^[{SPACE_CLASS}]+|[{SPACE_CLASS}]+$", "")


def is_space(c: Column) -> Column:
    """True when the whole string is white space."""
    return c.rlike(rf"(?U)^[{SPACE_CLASS}]+$")


def starts_alnum(c: Column) -> Column:
    return c.rlike(rf"(?U)^[{ALNUM_CLASS}]")


def ends_alnum(c: Column) -> Column:
    return c.rlike(rf"(?U)[{ALNUM_CLASS}]$")


def slice_text(text: Column, start: Column, end: Column) -> Column:
    """Code-point slice ``text[start:end]`` with 0-based, end-exclusive offsets."""
    return F.substring(text, start + 1, end - start)


def leading_invisible(c: Column) -> Column:
    """Number of invisible characters at the start of ``c``."""
    return F.length(F.regexp_extract(c, rf"^[{INVISIBLE_CLASS}]*", 0))


def trailing_invisible(c: Column) -> Column:
    """Number of invisible characters at the end of ``c``."""
    return F.length(F.regexp_extract(c, rf"[{INVISIBLE_CLASS}]*$", 0))


def decimal_or_null(c: Column) -> Column:
    """``c`` read as a decimal integer (digits only), null otherwise."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))
