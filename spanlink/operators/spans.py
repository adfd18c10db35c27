"""Span helpers: cut raw slices of document fields for many spans at once.

Spans are grouped per document and joined once with the document row, so
a long document's text is never copied per span; slices are cut by
``transform`` inside that one row.  The join key is the document id, on
which the corpus reader already partitions the documents, so only the
(small) span side is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlink.functions.text import strip_invisible
from spanlink.operators.tokens import cut_behind

# The text column holding each field code of the crawl layout.
FIELD_COLUMNS = {0: "title", 1: "headings", 2: "body"}


def field_text_expr(field_columns: dict[int, str], field: str = "x.field") -> str:
    cases = " ".join(f"WHEN {code} THEN {col}" for code, col in field_columns.items())
    return f"CASE {field} {cases} END"


def span_slices(field_columns: dict[int, str]) -> Column:
    """For each span ``x`` of the array ``_s`` in a document's row: ``x``, the ``field_length`` and the cleaned slice as ``surface``."""
    text = field_text_expr(field_columns)
    return F.expr(f"""transform(_s, x -> struct(x, length({text}) AS field_length,
                 CASE WHEN x.start_pos >= 0 AND x.start_pos < x.end_pos AND x.end_pos <= length({text})
                      THEN translate(substring({text}, CAST(x.start_pos + 1 AS INT), CAST(x.end_pos - x.start_pos AS INT)),
                                     '\u200c\ufe0f\ufeff', '')
                 END AS surface))""")


def slice_spans(docs: DataFrame, spans: DataFrame, payload: list[str], id_col: str = "docid",
                field_columns: dict[int, str] | None = None, how: str = "inner") -> DataFrame:
    """Attach the raw field length and cleaned slice to every span row.

    ``spans`` has ``identifier, field, start_pos, end_pos`` plus
    ``payload`` columns.  The result keeps every span whose identifier is a
    document (inner join) and adds ``field_length`` (null when the field is
    null or not a known code) and ``surface``: the raw slice with invisible
    characters removed, null unless ``0 <= start_pos < end_pos <= length``.
    """
    field_columns = field_columns or FIELD_COLUMNS
    cols = ["field", "start_pos", "end_pos", *payload]
    grouped = spans.groupBy("identifier").agg(F.collect_list(F.struct(*cols)).alias("_s"))
    return _slice_groups(docs, grouped, cols, id_col, field_columns, how)


def _slice_groups(docs: DataFrame, grouped: DataFrame, cols: list[str], id_col: str, field_columns: dict[int, str], how: str) -> DataFrame:
    """``slice_spans`` for spans that are already gathered, as the array ``_s`` of each ``identifier``."""
    text_cols = list(dict.fromkeys(field_columns.values()))
    known = docs.select(F.col(id_col).alias("identifier"), *text_cols, F.lit(True).alias("known"))
    joined = grouped.join(known, "identifier", how)
    out = joined.select("identifier", F.coalesce("known", F.lit(False)).alias("known"),
                        F.explode(span_slices(field_columns)).alias("_r"))
    return out.select("identifier", *[F.col(f"_r.x.{c}").alias(c) for c in cols], "known",
                      F.col("_r.field_length").alias("field_length"), F.col("_r.surface").alias("surface"))


def attach_spans(docs: DataFrame, mentions: DataFrame, fields: dict[str, int] | None = None) -> DataFrame:
    """Each field's raw text with its mentions as sorted spans.

    One row per ``(identifier, field)`` with at least one mention:
    ``field_text`` and ``spans`` of ``(start_pos, length, tag, score)``
    ascending.  Mentions of unknown documents, unknown fields or null field
    text are left out; fully repeated rows count once.
    """
    from spanlink.sources.corpus import explode_fields
    m = (mentions.select("identifier", "field", "text", "start_pos", "end_pos", "score", "tag").distinct()
         .select("identifier", "field",
                 F.struct("start_pos", (F.col("end_pos") - F.col("start_pos")).alias("length"), "tag", "score")
                 .alias("span")))
    spans = m.groupBy("identifier", "field").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    texts = explode_fields(docs, fields)
    return texts.join(spans, ["identifier", "field"]).select("identifier", "field", "field_text", "spans")


def extract_mentions(docs: DataFrame, tokens: DataFrame, sentence_col: str | None = None,
                     field_columns: dict[int, str] | None = None) -> DataFrame:
    """Spans of consecutive tagged tokens with mean score, as mention rows.

    ``tokens`` carries ``identifier, field, token_no, start_pos, end_pos``
    and per-token ``tag`` and ``token_score`` (null tag: not tagged).  A span
    is a maximal run of tagged tokens with consecutive numbers in one field
    and one tag (and one sentence, when ``sentence_col`` names the
    tokens' sentence number; tokens may then be numbered by sentence).
    ``field_columns`` names the text column of each field code.  Its text is the raw slice without invisible
    characters.  A document's tagged tokens are gathered once, and its spans
    are found and cut in that one row.
    """
    part = ["field", *([sentence_col] if sentence_col else [])]
    token = F.struct(*part, "token_no", "start_pos", "end_pos", "tag", "token_score")
    tagged = (tokens.where(F.col("tag").isNotNull()).groupBy("identifier").agg(F.collect_list(token).alias("_t"))
              .select("identifier", F.sort_array("_t").alias("_t")))

    def ends(t: Column, i: Column) -> Column:
        """The position of a token that the next one doesn't continue."""
        after = F.get("_t", i + 1)
        goes_on = (after["token_no"] == t["token_no"] + 1) & (after["tag"] == t["tag"])
        for name in part:
            goes_on &= after[name].eqNullSafe(t[name])
        return F.when(~F.coalesce(goes_on, F.lit(False)), i)

    def span(run: Column) -> Column:
        scores = F.filter(run["token_score"], lambda x: x.isNotNull())
        return F.struct(run[0]["field"].alias("field"), F.array_min(run["start_pos"]).alias("start_pos"), F.array_max(run["end_pos"]).alias("end_pos"),
                        F.try_divide(F.aggregate(scores, F.lit(0.0), lambda total, x: total + x), F.size(scores)).alias("score"), run[0]["tag"].alias("tag"))

    cut = tagged.select("identifier", "_t", F.filter(F.transform("_t", ends), lambda i: i.isNotNull()).alias("_ends"))
    runs = F.filter(cut_behind(F.col("_t"), F.col("_ends")), lambda run: F.size(run) > 0)
    spans = cut.select("identifier", F.transform(runs, span).alias("_s"))
    sliced = _slice_groups(docs, spans, ["field", "start_pos", "end_pos", "score", "tag"], "docid", field_columns or FIELD_COLUMNS, "inner")
    return sliced.select("identifier", "field", F.col("surface").alias("text"), "start_pos", "end_pos",
                         "score", "tag")


def uppercase_token_tags(tokens: DataFrame) -> DataFrame:
    """Rule tagger: a token starting with an uppercase letter is tagged MISC.

    Its score is ``min(1, length / 10)``; other tokens get a null tag.
    """
    hit = F.col("text").rlike(r"^\p{Lu}")
    return (tokens.withColumn("tag", F.when(hit, F.lit("MISC")))
            .withColumn("token_score", F.when(hit, F.least(F.lit(1.0), F.length("text") / 10.0))))
