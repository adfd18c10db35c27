"""Jobs over the raw crawl and passage lines: parsing, health, order and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlink.operators import ordering, reports, tokens
from spanlink.operators.approx import near_duplicate_pairs
from spanlink.operators.spans import extract_mentions as extract_spans
from spanlink.operators.spans import uppercase_token_tags
from spanlink.plans import inputs
from spanlink.session import table
from spanlink.sources.corpus import (documents_from_parsed, explode_fields as fields_of, parse_lines,
                                     repeated_docids, validate_corpus_lines as line_status)
from spanlink.sources.passages import read_tsv_corpus as split_passages


def read_jsonl_corpus(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Parse crawl lines into documents; writes the quarantine and the repeated-id report."""
    out = inputs.output_dir(spark, "read_jsonl_corpus", out_dir)
    parsed = parse_lines(inputs.corpus_lines(spark, d).select("shard", "byte_offset", "line"))
    (parsed.where(F.col("parse_status") != "ok")
     .select("shard", "byte_offset", F.col("parse_status").alias("reason"))
     .write.parquet(f"{out}/quarantine"))
    repeated_docids(parsed).write.parquet(f"{out}/repeated_ids")
    return documents_from_parsed(parsed)


def read_tsv_corpus(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Split passage lines into identifier and body; writes the rejected lines."""
    out = inputs.output_dir(spark, "read_tsv_corpus", out_dir)
    good, rejected = split_passages(table(spark, d, "passage_lines"))
    rejected.write.parquet(f"{out}/rejected")
    return good


def explode_fields(spark: SparkSession, d: str) -> DataFrame:
    """One row per document and non-null text field."""
    return fields_of(inputs.documents(spark, d))


def validate_corpus_lines(spark: SparkSession, d: str) -> DataFrame:
    """Status of every raw crawl line."""
    return line_status(inputs.corpus_lines(spark, d))


def corpus_shard_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per-shard line, document, character, byte and arrival-time figures."""
    return reports.corpus_shard_summary(inputs.parsed_lines(spark, d))


def document_order(spark: SparkSession, d: str) -> DataFrame:
    """0-based source position of each docid (its last line)."""
    return ordering.document_order(inputs.parsed_lines(spark, d))


def late_lines_by_shard(spark: SparkSession, d: str) -> DataFrame:
    """Lines ingested more than a day after lines that follow them in their shard."""
    return ordering.late_lines(inputs.corpus_lines(spark, d))


def exact_duplicate_bodies(spark: SparkSession, d: str) -> DataFrame:
    """Groups of documents with byte-identical bodies."""
    return reports.exact_duplicate_bodies(inputs.documents(spark, d))


def near_duplicate_documents(spark: SparkSession, d: str) -> DataFrame:
    """Document pairs whose 5-word shingle sets have Jaccard similarity of at least 0.8."""
    return near_duplicate_pairs(inputs.documents(spark, d))


def tokenize_corpus(spark: SparkSession, d: str) -> DataFrame:
    """Every field's tokens with raw code-point offsets."""
    return tokens.tokenize(fields_of(inputs.documents(spark, d)))


def repair_token_offsets(spark: SparkSession, d: str) -> DataFrame:
    """White-space tokens cleaned of invisible characters, raw offsets kept."""
    return tokens.repair_token_offsets(fields_of(inputs.documents(spark, d)))


def segment_sentences(spark: SparkSession, d: str) -> DataFrame:
    """Sentences of every field with offsets and token counts."""
    return (tokens.segment_sentences(fields_of(inputs.documents(spark, d)))
            .select("identifier", "field", "sentence_no", "start_pos", "end_pos", "n_tokens"))


def extract_mentions(spark: SparkSession, d: str) -> DataFrame:
    """Mentions from runs of capitalised tokens (rule tagger), with mean token score."""
    docs = inputs.documents(spark, d)
    toks = uppercase_token_tags(tokens.tokenize(fields_of(docs)))
    return extract_spans(docs, toks)
