"""Checks of mention and link tables against their sources.

Every row is classified, never silently dropped, so later stages can
filter on a status and the reasons stay auditable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanlink.functions.html import display_titles
from spanlink.operators.linking import KEY, best_mention_rows
from spanlink.operators.spans import slice_spans
from spanlink.schemas import LINKS, MENTIONS

MENTION_COLS = [f.name for f in MENTIONS.fields]
LINK_COLS = [f.name for f in LINKS.fields]


def _mention_checks(docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Mention rows with ``known``, ``field_ok``, ``offsets_ok`` and ``aligned`` flags."""
    rows = mentions.select(*MENTION_COLS).withColumn("_rid", F.monotonically_increasing_id())
    s = slice_spans(docs, rows.withColumnRenamed("text", "mtext"), ["mtext", "score", "tag", "_rid"], how="left")
    field_ok = F.col("known") & F.col("field").isin(0, 1, 2) & F.col("field_length").isNotNull()
    return (s.withColumn("field_ok", field_ok)
            .withColumn("offsets_ok", field_ok & F.col("surface").isNotNull())
            .withColumn("aligned", F.col("offsets_ok") & (F.col("surface") == F.col("mtext")))
            .withColumnRenamed("mtext", "text"))


def validate_mentions(docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Every mention row with ``status`` by its first failing check.

    ``unknown_document``, ``bad_field``, ``bad_offsets``, ``misaligned``,
    ``repeat`` (every copy but one of a fully repeated row) or ``valid``.
    """
    c = _mention_checks(docs, mentions)
    copy_no = F.row_number().over(Window.partitionBy(*MENTION_COLS).orderBy("_rid"))
    status = (F.when(~F.col("known"), "unknown_document").when(~F.col("field_ok"), "bad_field")
              .when(~F.col("offsets_ok"), "bad_offsets").when(~F.col("aligned"), "misaligned")
              .when(copy_no > 1, "repeat").otherwise("valid"))
    return c.select(*MENTION_COLS, status.alias("status"))


def quarantine_misaligned(docs: DataFrame, mentions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mentions of fields whose every row is aligned, and the rejected fields.

    Returns ``(accepted, rejected)``; ``rejected`` has one row per
    ``(identifier, field)`` with reason ``unknown_document``, ``bad_field``
    or ``misaligned``.
    """
    c = _mention_checks(docs, mentions)
    reason = (F.when(~F.col("known"), 3).when(~F.col("field_ok"), 2).when(~F.col("aligned"), 1).otherwise(0))
    per_field = c.groupBy("identifier", "field").agg(F.max(reason).alias("_worst"))
    bad = per_field.where("_worst > 0")
    accepted = c.join(bad, ["identifier", "field"], "left_anti").select(*MENTION_COLS)
    names = F.element_at(F.array(F.lit("misaligned"), F.lit("bad_field"), F.lit("unknown_document")), F.col("_worst"))
    rejected = bad.select("identifier", "field", names.alias("reason"))
    return accepted, rejected


def dedupe_mentions(mentions: DataFrame) -> DataFrame:
    """One row per mention key: best row (score, then tag, then text) and the number of copies."""
    return best_mention_rows(mentions).select(*KEY, "text", "score", "tag", "copies")


def mention_overlaps(mentions: DataFrame) -> DataFrame:
    """Pairs of distinct mention keys of one field whose half-open ranges intersect.

    Keys are ordered by (start, end).  A running count of starts at each
    span's end tells how many later keys start inside it; only those pairs
    are generated, so the work follows the number of overlaps, not the
    square of the field's mentions.
    """
    part = ["identifier", "field"]
    keys = mentions.select(*KEY).distinct().where(F.col("start_pos") < F.col("end_pos"))
    o = Window.partitionBy(*part).orderBy("start_pos", "end_pos")
    keys = keys.withColumn("ordinal", F.row_number().over(o) - 1)
    starts = keys.select(*part, F.col("start_pos").alias("pos"), F.lit(1).alias("ord"),
                         F.lit(None).cast("bigint").alias("ordinal"))
    ends = keys.select(*part, F.col("end_pos").alias("pos"), F.lit(0).alias("ord"), "ordinal")
    w = Window.partitionBy(*part).orderBy("pos", "ord").rowsBetween(Window.unboundedPreceding, -1)
    counted = (starts.unionByName(ends)
               .withColumn("_before", F.coalesce(F.sum(F.col("ord")).over(w), F.lit(0)))
               .where(F.col("ord") == 0))
    # Later keys starting before this key's end: ordinals ordinal + 1 .. _before - 1.
    counted = counted.where(F.col("_before") - 1 > F.col("ordinal"))
    pairs = counted.select(*part, F.col("ordinal").alias("a_ord"),
                           F.explode(F.sequence(F.col("ordinal") + 1, F.col("_before") - 1)).alias("b_ord"))
    a = keys.select(*part, F.col("ordinal").alias("a_ord"), F.col("start_pos").alias("a_start"),
                    F.col("end_pos").alias("a_end"))
    b = keys.select(*part, F.col("ordinal").alias("b_ord"), F.col("start_pos").alias("b_start"),
                    F.col("end_pos").alias("b_end"))
    return (pairs.join(a, [*part, "a_ord"]).join(b, [*part, "b_ord"])
            .select(*part, "a_start", "a_end", "b_start", "b_end"))


def validate_links(links: DataFrame, known_ids: DataFrame, entity_ids: DataFrame) -> DataFrame:
    """Every link row with ``status``: unknown_document, bad_offsets, unknown_entity, repeat or valid.

    ``known_ids`` has one column ``doc_id`` of document and passage ids.
    """
    rows = links.select(*LINK_COLS).withColumn("_rid", F.monotonically_increasing_id())
    ids = known_ids.select("doc_id").distinct().withColumn("_known", F.lit(True))
    titles = display_titles(rows, "entity")
    known_titles = entity_ids.select(F.col("title").alias("display")).distinct().withColumn("_title", F.lit(True))
    title_ok = titles.join(known_titles, "display", "left").select("entity", "_title")
    j = rows.join(ids, "doc_id", "left").join(title_ok, "entity", "left")
    copy_no = F.row_number().over(Window.partitionBy(*LINK_COLS).orderBy("_rid"))
    status = (F.when(F.col("_known").isNull(), "unknown_document")
              .when(~((F.col("start_pos") >= 0) & (F.col("start_pos") < F.col("end_pos"))), "bad_offsets")
              .when(F.col("_title").isNull(), "unknown_entity")
              .when(copy_no > 1, "repeat").otherwise("valid"))
    return j.select(*LINK_COLS, status.alias("status"))
