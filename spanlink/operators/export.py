"""Export: entity page ids and nested per-document annotation records.

Links are nested under one array per field of a layout (title, headings,
body; or an older title/body layout; or one passage array).  Arrays ascend
by start_pos, then end_pos, then entity, and are ``[]`` (never null) for
records without links.  The grouping of links by document id lands on the
same hash partitioning as the corpus table, so the left join from the
documents adds no shuffle of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlink.functions.html import display_titles
from spanlink.schemas import EXPORT_ARRAY
from spanlink.session import broadcast_if_small

DOCUMENT_LAYOUT = {"title": 0, "headings": 1, "body": 2}
DOCUMENT_LAYOUT_V1 = {"title": 0, "body": 1}
PASSAGE_LAYOUT = {"passage": 0}


def resolve_entity_ids(entity_ids: DataFrame, overrides: DataFrame) -> DataFrame:
    """Exactly one page id per display title: ``title, page_id, n_ids, resolved_by``.

    An override wins (smallest overriding id); else a single id; else the
    smallest id, flagged ``conflict``.
    """
    ids = (entity_ids.select("title", "page_id").distinct().groupBy("title")
           .agg(F.count(F.lit(1)).alias("n_ids"), F.min("page_id").alias("_min")))
    ov = overrides.groupBy("title").agg(F.min("page_id").alias("_ov"))
    j = ids.join(ov, "title", "left")
    return j.select("title",
                    F.coalesce("_ov", "_min").alias("page_id"), "n_ids",
                    F.when(F.col("_ov").isNotNull(), "override").when(F.col("n_ids") == 1, "single")
                    .otherwise("conflict").alias("resolved_by"))


def attach_entity_ids(links: DataFrame, resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links with display titles and page ids, plus the unknown titles.

    Returns ``(links, unknown)``; ``links`` has the eight link columns with
    ``entity`` in display form and ``entity_id`` after ``entity`` (null when
    the title is unknown); ``unknown`` lists distinct display titles without
    an id.
    """
    titles = display_titles(links, "entity")
    mapped = titles.join(broadcast_if_small(resolved.select(F.col("title").alias("display"), "page_id")),
                         "display", "left")
    out = (links.join(broadcast_if_small(mapped), "entity", "left")
           .select("doc_id", "field", "start_pos", "end_pos", F.col("display").alias("entity"),
                   F.col("page_id").alias("entity_id"), "ed_score", "tag", "md_score"))
    unknown = mapped.where(F.col("page_id").isNull()).select(F.col("display").alias("title")).distinct()
    return out, unknown


def _element() -> F.Column:
    return F.struct("entity_id", "start_pos", "end_pos", "entity",
                    F.struct("tag", "md_score").alias("details"))


def nest_links(links: DataFrame, layout: dict[str, int], key: str = "doc_id") -> DataFrame:
    """Group links into one array per layout field, sorted, keyed by ``key``."""
    sortable = F.struct("start_pos", "end_pos", "entity", "entity_id", "tag", "md_score")
    aggs = [F.sort_array(F.collect_list(F.when(F.col("field") == code, sortable))).alias(name)
            for name, code in layout.items()]
    grouped = links.where(F.col("field").isin(list(layout.values()))).groupBy(key).agg(*aggs)
    reorder = {name: F.transform(name, lambda x: F.struct(
        x["entity_id"].alias("entity_id"), x["start_pos"].alias("start_pos"), x["end_pos"].alias("end_pos"),
        x["entity"].alias("entity"), F.struct(x["tag"].alias("tag"), x["md_score"].alias("md_score"))
        .alias("details"))) for name in layout}
    return grouped.select(key, *[reorder[n].alias(n) for n in layout])


def export_records(records: DataFrame, nested: DataFrame, layout: dict[str, int], record_key: str,
                   link_key: str = "doc_id", order_cols: list[str] | None = None) -> DataFrame:
    """Left join nested links onto every record; empty fields become ``[]``.

    ``records`` holds one row per output record with ``record_key`` and the
    ``order_cols`` used to sort the output (source order).
    """
    empty = F.array().cast(EXPORT_ARRAY)
    out = records.join(nested.withColumnRenamed(link_key, record_key), record_key, "left")
    cols = [F.coalesce(F.col(n), empty).alias(n) for n in layout]
    out = out.select(record_key, *cols, *(order_cols or []))
    if order_cols:
        out = out.orderBy(*order_cols).drop(*order_cols)
    return out


def export_documents(docs: DataFrame, links_with_ids: DataFrame, layout: dict[str, int] | None = None,
                     in_order: bool = True) -> tuple[DataFrame, DataFrame]:
    """Per-document records, in source order if wanted, plus links naming no document.

    ``docs`` has ``docid, shard, byte_offset``; ``links_with_ids`` is the
    output of ``attach_entity_ids``.  Links whose field is outside the
    layout are left out.
    """
    layout = layout or DOCUMENT_LAYOUT
    ids = docs.select("docid", "shard", "byte_offset")
    orphans = links_with_ids.join(ids.select(F.col("docid").alias("doc_id")), "doc_id", "left_anti")
    nested = nest_links(links_with_ids, layout)
    return export_records(ids, nested, layout, "docid", order_cols=["shard", "byte_offset"] if in_order else None), orphans


def export_passages(passages: DataFrame, links_with_ids: DataFrame) -> DataFrame:
    """One record per integer passage id with its ``passage`` array.

    Passage identifiers that are decimal integers become ``pid BIGINT``; a
    link matches when its ``doc_id`` read as a decimal integer equals it.
    Records follow the first line of each pid.
    """
    pids = (passages.where(F.col("identifier").rlike(r"^[0-9]+$"))
            .select(F.col("identifier").try_cast("bigint").alias("pid"), "line_id")
            .where(F.col("pid").isNotNull())
            .groupBy("pid").agg(F.min("line_id").alias("first_line")))
    links = (links_with_ids.where(F.col("doc_id").rlike(r"^[0-9]+$"))
             .withColumn("pid", F.col("doc_id").try_cast("bigint")).where(F.col("pid").isNotNull()))
    nested = nest_links(links, PASSAGE_LAYOUT, key="pid")
    return export_records(pids, nested, PASSAGE_LAYOUT, "pid", link_key="pid", order_cols=["first_line"])


def explode_export(records: DataFrame, layout: dict[str, int] | None = None, key: str = "docid") -> DataFrame:
    """Flat link rows from nested records: one row per array element with its position."""
    layout = layout or DOCUMENT_LAYOUT
    placed = [F.transform(F.coalesce(name, F.array().cast(records.schema[name].dataType)),
                          lambda e, i: F.struct(F.lit(code).cast("bigint").alias("field"), i.alias("position"), e.alias("e")))
              for name, code in layout.items()]
    out = records.select(key, F.inline(F.concat(*placed)))
    return out.select(key, "field", F.col("position").cast("int"), "e.entity_id", "e.start_pos", "e.end_pos",
                      "e.entity", "e.details.tag", "e.details.md_score")


def write_jsonl_gz(df: DataFrame, path: str) -> DataFrame:
    """Write records as gzipped JSON lines, with nulls, and return them as read back from ``path``."""
    df.write.option("compression", "gzip").option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
