"""Recovery jobs: fetch failed documents, rerun them and merge the results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spanlink.operators import recovery
from spanlink.operators.gazetteer import detect_dictionary_mentions, link_dictionary_matches
from spanlink.operators.tagging import CapitalizedTagger
from spanlink.plans import inputs
from spanlink.plans.tagging_jobs import tag_documents
from spanlink.schemas import MENTIONS
from spanlink.session import table, write_table
from spanlink.sources.corpus import explode_fields, files_of_shards, read_jsonl_files


def _recovered(spark: SparkSession, d: str):
    return recovery.recover_documents(table(spark, d, "failed_ids"), inputs.corpus_lines(spark, d))


def recover_documents(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Source lines of failed ids in request order; writes them as text and reports misses."""
    out = inputs.output_dir(spark, "recover_documents", out_dir)
    recovered, missing = _recovered(spark, d)
    missing.write.parquet(f"{out}/missing")
    result = write_table(recovered.select("seq", "identifier", "line"), f"{out}/recovered")
    result.orderBy("seq").select("line").write.text(f"{out}/lines")
    return result


def failed_id_retry_set(spark: SparkSession, d: str) -> DataFrame:
    """Distinct parsed documents to run again."""
    recovered, _ = _recovered(spark, d)
    return recovery.retry_documents(recovered)


def merge_recovered_mentions(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Mentions with those of retried documents replaced by a fresh dictionary detection."""
    out = inputs.output_dir(spark, "merge_recovered_mentions", out_dir)
    retry = recovery.retry_documents(_recovered(spark, d)[0])
    fresh = detect_dictionary_mentions(explode_fields(retry), inputs.dictionary(spark, d))
    old = inputs.mentions(spark, d).select(*[f.name for f in MENTIONS.fields])
    return write_table(recovery.replace_documents(old, fresh, retry, "identifier"), f"{out}/mentions")


def upsert_recovered_links(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Links with those of retried documents replaced; the old table is kept."""
    out = inputs.output_dir(spark, "upsert_recovered_links", out_dir)
    retry = recovery.retry_documents(_recovered(spark, d)[0])
    fresh = link_dictionary_matches(explode_fields(retry), inputs.dictionary(spark, d))
    old = inputs.links(spark, d)
    merged = recovery.replace_documents(old, fresh, retry, "doc_id")
    return write_table(merged.select(*old.columns), f"{out}/links")


def _recover_from_files(spark: SparkSession, failed_ids: DataFrame, shard_paths: list[str] | str, out: str) -> DataFrame:
    files = files_of_shards(spark, shard_paths, recovery.parse_failed_ids(failed_ids))
    lines = read_jsonl_files(spark, files) if files else spark.createDataFrame([], "shard int, byte_offset bigint, line string")
    recovered = write_table(recovery.recover_documents(failed_ids, lines)[0], f"{out}/recovered")
    recovery.not_recovered(failed_ids, recovered).write.parquet(f"{out}/missing")
    recovered.orderBy("seq").select("line").write.text(f"{out}/lines")
    return recovered


def recover_from_shard_files(spark: SparkSession, failed_ids: DataFrame, shard_paths: list[str] | str,
                             out_dir: str | None = None) -> DataFrame:
    """Source lines of failed ids read straight from JSONL shard files (plain or ``.gz``).

    Only files of shards that the ids name are opened.  Their lines are
    numbered by byte offset per input split (see ``read_jsonl_files``), then
    fetched by the same (shard, byte_offset) equi-join as from a line table.
    Writes the recovered lines as text in request order and the ids not
    found; returns ``seq, identifier, line``.
    """
    out = inputs.output_dir(spark, "recover_from_shard_files", out_dir)
    return _recover_from_files(spark, failed_ids, shard_paths, out).select("seq", "identifier", "line")


def retag_failed_documents(spark: SparkSession, failed_ids: DataFrame, shard_paths: list[str] | str, out_dir: str | None = None,
                           factory: Callable[[], Callable] = CapitalizedTagger) -> DataFrame:
    """The mentions that a tagger finds in the failed documents, fetched as by ``recover_from_shard_files``."""
    out = inputs.output_dir(spark, "retag_failed_documents", out_dir)
    docs = recovery.retry_documents(_recover_from_files(spark, failed_ids, shard_paths, out))
    return tag_documents(docs, f"{out}/tags", factory=factory)
