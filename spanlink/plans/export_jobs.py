"""Export jobs: page ids, nested records, ordered hand-over and the end-to-end chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlink.operators import export, ordering
from spanlink.operators.gazetteer import link_dictionary_matches, link_rows, match_dictionary, mention_rows
from spanlink.plans import inputs
from spanlink.session import table, write_table
from spanlink.sources.corpus import documents_from_parsed, explode_fields, parse_lines
from spanlink.sources.passages import first_passage_per_id, read_tsv_corpus


def _resolved(spark: SparkSession, d: str) -> DataFrame:
    return export.resolve_entity_ids(table(spark, d, "entity_ids"), table(spark, d, "title_overrides"))


def resolve_entity_ids(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """One page id per display title; writes the list of unresolved conflicts."""
    out = inputs.output_dir(spark, "resolve_entity_ids", out_dir)
    resolved = write_table(_resolved(spark, d), f"{out}/resolved")
    resolved.where(F.col("resolved_by") == "conflict").write.parquet(f"{out}/conflicts")
    return resolved


def attach_entity_ids(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Links with display titles and page ids; writes the unknown titles."""
    out = inputs.output_dir(spark, "attach_entity_ids", out_dir)
    attached, unknown = export.attach_entity_ids(inputs.links(spark, d), _resolved(spark, d))
    unknown.write.parquet(f"{out}/unknown_titles")
    return attached


def _export(spark: SparkSession, d: str, links: DataFrame, docs: DataFrame, layout: dict[str, int],
            out: str) -> DataFrame:
    attached, unknown = export.attach_entity_ids(links, _resolved(spark, d))
    unknown.write.parquet(f"{out}/unknown_titles")
    records, orphans = export.export_documents(docs, attached, layout)
    orphans.select("doc_id").distinct().write.parquet(f"{out}/orphan_links")
    return export.write_jsonl_gz(records, f"{out}/records")


def export_documents(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Nested per-document records (title, headings, body) written as gzipped JSON lines."""
    out = inputs.output_dir(spark, "export_documents", out_dir)
    docs = write_table(inputs.document_ids(spark, d), f"{out}/document_ids")
    return _export(spark, d, inputs.links(spark, d), docs, export.DOCUMENT_LAYOUT, out)


def export_documents_v1(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """The older two-array layout: title (code 0) and body (code 1)."""
    out = inputs.output_dir(spark, "export_documents_v1", out_dir)
    docs = write_table(inputs.document_ids(spark, d), f"{out}/document_ids")
    return _export(spark, d, inputs.links(spark, d), docs, export.DOCUMENT_LAYOUT_V1, out)


def _export_passages(spark: SparkSession, d: str, links: DataFrame, passages: DataFrame, out: str) -> DataFrame:
    attached, unknown = export.attach_entity_ids(links, _resolved(spark, d))
    unknown.write.parquet(f"{out}/unknown_titles")
    records = export.export_passages(passages, attached)
    return export.write_jsonl_gz(records, f"{out}/records")


def export_passages(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """One record per integer passage id with its passage array."""
    out = inputs.output_dir(spark, "export_passages", out_dir)
    return _export_passages(spark, d, inputs.links(spark, d), inputs.passages(spark, d), out)


def explode_export(spark: SparkSession, d: str) -> DataFrame:
    """Flat rows read back from the nested document export."""
    attached, _ = export.attach_entity_ids(inputs.links(spark, d), _resolved(spark, d))
    records, _ = export.export_documents(inputs.document_ids(spark, d), attached, in_order=False)
    return export.explode_export(records)


def annotate_corpus(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Raw crawl lines to nested, page-id annotated records in one run.

    Writes the quarantine, the mention table, the link table and the
    gzipped JSON lines export.
    """
    out = inputs.output_dir(spark, "annotate_corpus", out_dir)
    parsed = parse_lines(inputs.corpus_lines(spark, d).select("shard", "byte_offset", "line"))
    parsed.where(F.col("parse_status") != "ok").select(
        "shard", "byte_offset", F.col("parse_status").alias("reason")).write.parquet(f"{out}/quarantine")
    docs = write_table(documents_from_parsed(parsed), f"{out}/documents")
    matches = write_table(match_dictionary(explode_fields(docs), inputs.dictionary(spark, d)), f"{out}/matches")
    mention_rows(matches).write.parquet(f"{out}/mentions")
    links = write_table(link_rows(matches), f"{out}/links")
    return _export(spark, d, links, docs, export.DOCUMENT_LAYOUT, out)


def annotate_passages(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Raw passage lines to one annotated record per integer passage id."""
    out = inputs.output_dir(spark, "annotate_passages", out_dir)
    good, rejected = read_tsv_corpus(table(spark, d, "passage_lines"))
    rejected.write.parquet(f"{out}/rejected")
    fields = first_passage_per_id(good).select("identifier", F.lit(0).cast("bigint").alias("field"),
                                               F.col("body").alias("field_text"))
    links = write_table(link_dictionary_matches(fields, inputs.dictionary(spark, d)), f"{out}/links")
    return _export_passages(spark, d, links, good, out)


def sort_annotations(spark: SparkSession, d: str) -> DataFrame:
    """Links of known documents in source order, numbered."""
    order = ordering.document_order(inputs.parsed_lines(spark, d)).select(
        F.col("docid").alias("doc_id"), "doc_order")
    links = inputs.links(spark, d).join(order, "doc_id")
    numbered = ordering.number_rows(links, ["doc_order", "field", "start_pos", "end_pos", "entity"])
    return numbered.select("seq", "doc_order", "doc_id", "field", "start_pos", "end_pos", "entity", "ed_score",
                           "tag", "md_score")


def sort_by_id_suffix(spark: SparkSession, d: str) -> DataFrame:
    """Mentions ordered by the numeric suffix of their document id, numbered."""
    suffix = F.substring_index("identifier", "_", -1)
    m = inputs.mentions(spark, d).select(F.when(suffix.rlike(r"^[0-9]+\z"), suffix.try_cast("bigint")).alias("id_num"),
                                         "identifier", "field", "start_pos", "end_pos")
    numbered = ordering.number_rows(m, [F.asc_nulls_last("id_num"), "identifier", "field", "start_pos", "end_pos"])
    return numbered.select("seq", "id_num", "identifier", "field", "start_pos", "end_pos")
