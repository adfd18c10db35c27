"""Tokens and sentences with exact code-point offsets into the raw field.

Pieces come from one ``regexp_extract_all`` whose pattern covers every
character, so a piece's offset is the running sum of earlier piece lengths.
A field is cut inside its own row, and only finished tokens or sentences
become rows: nothing is shuffled or sorted, and a task holds one field at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlink.functions.text import SPACE_TOKEN_PATTERN, TOKEN_PATTERN, is_space, strip_invisible

# Abbreviations after which a full stop does not end a sentence.
ABBREVIATIONS = ["Mr", "Mrs", "Ms", "Dr", "Prof", "Sr", "Jr", "St", "Mt", "No", "vs", "etc", "e.g", "i.e",
                 "Inc", "Ltd", "Co", "Corp", "Jan", "Feb", "Mar", "Apr", "Jun", "Jul", "Aug", "Sep",
                 "Sept", "Oct", "Nov", "Dec"]

# A quote or bracket that can close a sentence behind its mark.
CLOSING = r"""^["'”’»)\]}]$"""


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def sums_before(numbers: pa.Array) -> pa.Array:
    """For each element of an array of 32-bit integers, the sum of those before it.

    A batch holds thousands of fields with all their pieces, so there is one running sum, changed in place.  It may
    wrap around, but what is left of it within a field doesn't.
    """
    begins = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(numbers), 0).to_numpy())]
    flat = numbers.flatten().to_numpy()
    sums = np.cumsum(flat, dtype=np.int32)
    sums -= flat
    for begin, end in zip(begins[:-1], begins[1:]):
        if begin < end:
            sums[begin:end] -= sums[begin]
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(sums))


def with_pieces(fields: DataFrame, pattern: str, *kept: str, counted: Callable[[Column], Column] = lambda raw: F.lit(1)) -> DataFrame:
    """``*kept, pieces``: the pieces (raw, start_pos, number) that ``pattern`` cuts each field into; it has to cover every character.

    ``number`` is how many pieces before this one are ``counted`` (1, else 0).
    """
    cut = fields.select(*kept, F.regexp_extract_all("field_text", F.lit(pattern), F.lit(0)).alias("_raw"))
    sums = cut.select(*kept, "_raw", sums_before(F.transform("_raw", F.length)).cast("array<bigint>").alias("_starts"),
                      sums_before(F.transform("_raw", counted)).cast("array<bigint>").alias("_numbers"))
    return sums.select(*kept, F.arrays_zip(F.col("_raw").alias("raw"), F.col("_starts").alias("start_pos"), F.col("_numbers").alias("number")).alias("pieces"))


def cut_behind(items: Column, ends: Column) -> Column:
    """``items`` cut into consecutive arrays, one behind each of the ascending 0-based positions ``ends``; what is left comes last."""
    first = lambda k: F.coalesce(F.get(ends, k - 1) + 1, F.lit(0))
    return F.transform(F.concat(ends, F.array(F.size(items) - 1)), lambda end, k: F.slice(items, first(k) + 1, end - first(k) + 1))


def tokens_of(pieces: Column) -> Column:
    """The tokens (text, start_pos, end_pos) among a field's pieces, in order."""
    placed = F.transform(pieces, lambda p: F.struct(strip_invisible(p["raw"]).alias("text"), p["start_pos"].alias("start_pos"),
                                                    (p["start_pos"] + F.length(p["raw"])).alias("end_pos")))
    return F.filter(placed, lambda t: (t["text"] != "") & ~is_space(t["text"]))


def tokenize(fields: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Tokens of every field: ``*keys, field, token_no, text, start_pos, end_pos``.

    A raw token is a run of letters, combining marks, decimal digits,
    underscore and invisible characters, or any other single non-space
    character.  ``text`` drops U+200C, U+FE0F and U+FEFF; tokens left empty
    are dropped and not numbered.  Offsets cover the raw token.
    """
    part = [*(keys or ["identifier"]), "field"]
    found = with_pieces(fields, TOKEN_PATTERN, *part).select(*part, F.posexplode(tokens_of(F.col("pieces"))).alias("token_no", "_t"))
    return found.select(*part, "token_no", "_t.text", "_t.start_pos", "_t.end_pos")


def repair_token_offsets(fields: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """White-space tokens cleaned of invisible characters, offsets kept raw.

    Columns ``*keys, field, start_pos, end_pos, text, removed`` with
    ``end_pos = start_pos + length(text) + removed``; emptied tokens vanish
    without moving later offsets.
    """
    part = [*(keys or ["identifier"]), "field"]
    words = F.filter("pieces", lambda p: ~is_space(p["raw"]))
    p = with_pieces(fields, SPACE_TOKEN_PATTERN, *part).select(*part, F.inline(words))
    text = strip_invisible(F.col("raw"))
    removed = (F.length("raw") - F.length(text)).cast("int")
    return (p.select(*part, "start_pos", text.alias("text"), removed.alias("removed"))
            .where(F.col("text") != "")
            .withColumn("end_pos", F.col("start_pos") + F.length("text") + F.col("removed"))
            .select(*part, "start_pos", "end_pos", "text", "removed"))


def segment_sentences(fields: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sentences of every field, paragraphs flattened into one sequence.

    A sentence ends after a token of ``.``, ``!`` or ``?`` unless a word, a
    number or another such mark follows directly, or the token before is an
    abbreviation, dotted or not, or a single capital (an initial), and at a
    paragraph break (a white-space run holding two newlines).  Returns
    ``*keys, field, sentence_no, start_pos, end_pos, n_tokens, tokens`` with
    ``tokens`` an array of ``(token_no, text, start_pos, end_pos)``.
    """
    part = [*(keys or ["identifier"]), "field"]
    is_token = lambda raw: F.when((strip_invisible(raw) == "") | is_space(raw), 0).otherwise(1)
    texts = F.filter(F.transform("pieces", lambda p: F.struct(
        p["number"].cast("int").alias("token_no"), strip_invisible(p["raw"]).alias("text"), p["start_pos"].alias("start_pos"),
        (p["start_pos"] + F.length(p["raw"])).alias("end_pos"), is_space(p["raw"]).alias("space"))), lambda p: p["text"] != "")
    cut = with_pieces(fields, TOKEN_PATTERN, *part, counted=is_token).select(*part, texts.alias("_p"))
    text = lambda i: F.get(F.col("_p"), i)["text"]

    def stops(i: Column) -> Column:
        """True if the piece is a mark that ends a sentence."""
        before = text(i - 1)
        word = F.when(F.get(F.col("_p"), i - 1)["space"], text(i - 2)).otherwise(before)
        dotted = before.rlike(r"^\p{L}$") & (text(i - 2) == ".")  # the last letter of e.g. or U.S.
        short = word.isin(ABBREVIATIONS) | word.rlike(r"^\p{Lu}$") | dotted
        follows = F.coalesce(text(i + 1), F.lit(" "))
        return (text(i).isin(".", "!", "?") & ~follows.rlike(r"^[\p{L}\p{M}\p{N}_.!?]")
                & ~((text(i) == ".") & F.coalesce(short, F.lit(False))))

    # Quotes and brackets directly behind the mark still belong to the sentence, which ends before the next other piece.
    places = F.filter(F.transform("_p", lambda p, i: F.when(~p["text"].rlike(CLOSING), i)), lambda i: i.isNotNull())
    marked = cut.select(*part, "_p", places.alias("_places"))
    ends = F.transform("_places", lambda i, k: F.when(F.get(F.col("_p"), i)["space"], F.when(text(i).rlike(r"\n[^\n]*\n"), i))
                       .when(stops(i), F.coalesce(F.get(F.col("_places"), k + 1), F.size("_p")) - 1))
    ended = marked.select(*part, "_p", F.filter(ends, lambda i: i.isNotNull()).alias("_ends"))
    plain = lambda t: F.struct(*(t[c].alias(c) for c in ("token_no", "text", "start_pos", "end_pos")))
    sentences = F.filter(F.transform(cut_behind(F.col("_p"), F.col("_ends")), lambda s: F.transform(F.filter(s, lambda t: ~t["space"]), plain)),
                         lambda s: F.size(s) > 0)
    return (ended.select(*part, F.posexplode(sentences).alias("sentence_no", "tokens"))
            .select(*part, "sentence_no", F.get("tokens", F.lit(0))["start_pos"].alias("start_pos"), F.element_at("tokens", -1)["end_pos"].alias("end_pos"),
                    F.size("tokens").cast("bigint").alias("n_tokens"), "tokens"))
