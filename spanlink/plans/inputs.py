"""Typed access to the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlink.operators.gazetteer import build_dictionary
from spanlink.operators.priors import alias_priors
from spanlink.session import ensure_checkpoint_dir, run_dir, table
from spanlink.sources.corpus import documents_from_parsed, parse_lines, read_jsonl_corpus
from spanlink.sources.passages import read_tsv_corpus


def corpus_lines(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "corpus_lines")


def parsed_lines(spark: SparkSession, d: str) -> DataFrame:
    """Every corpus line parsed, with ``parse_status`` and ``ingested_at``."""
    return parse_lines(corpus_lines(spark, d).select("shard", "byte_offset", "line", "ingested_at"))


def documents(spark: SparkSession, d: str) -> DataFrame:
    """The document table (one row per docid, last line wins)."""
    return read_jsonl_corpus(corpus_lines(spark, d))[0]


def document_ids(spark: SparkSession, d: str) -> DataFrame:
    """``docid, shard, byte_offset`` of the document table; texts are neither taken out of the lines nor shuffled."""
    return documents_from_parsed(parse_lines(corpus_lines(spark, d).select("shard", "byte_offset", "line"), text_keys=()), text_keys=())


def documents_with_time(spark: SparkSession, d: str) -> DataFrame:
    """Documents with the ``ingested_at`` of their winning line."""
    parsed = parsed_lines(spark, d)
    docs = documents_from_parsed(parsed)
    times = parsed.select("shard", "byte_offset", "ingested_at")
    return docs.join(times, ["shard", "byte_offset"])


def passages(spark: SparkSession, d: str) -> DataFrame:
    return read_tsv_corpus(table(spark, d, "passage_lines"))[0]


def mentions(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "mentions")


def links(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "entity_links")


def aliases(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "aliases")


def kb_entities(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "kb_entities")


def priors(spark: SparkSession, d: str) -> DataFrame:
    return alias_priors(aliases(spark, d))


def dictionary(spark: SparkSession, d: str) -> DataFrame:
    """The detection dictionary, checkpointed once: it is read by several size checks and lookups.

    Its size is bounded by the knowledge base, not by the corpus.
    """
    ensure_checkpoint_dir(spark)
    return build_dictionary(aliases(spark, d), kb_entities(spark, d)).checkpoint()


def entity_vectors(spark: SparkSession, d: str) -> DataFrame:
    return kb_entities(spark, d).where(F.col("vector").isNotNull()).select("entity", "vector")


def word_vectors(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "word_vectors")


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else run_dir(spark, job)
