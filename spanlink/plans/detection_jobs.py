"""Detection jobs: dictionary and tagger-based mention detection, resume and checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlink.operators import recovery, tagging, tokens
from spanlink.operators.gazetteer import detect_dictionary_mentions, link_dictionary_matches
from spanlink.operators.spans import extract_mentions as spans_of
from spanlink.plans import inputs
from spanlink.schemas import FIELD_CODES, MENTIONS
from spanlink.session import table, write_table
from spanlink.sources.corpus import documents_from_parsed, explode_fields, parse_lines
from spanlink.sources.passages import first_passage_per_id, read_tsv_corpus

MENTION_COLS = [f.name for f in MENTIONS.fields]


def field_mapping(spark: SparkSession, fields: dict[str, int] | None = None) -> DataFrame:
    """The one-row field mapping table: a column per field name holding its code."""
    fields = fields or FIELD_CODES
    return spark.range(1).select(*[F.lit(code).cast("bigint").alias(name) for name, code in fields.items()])


def read_field_mapping(mapping: DataFrame) -> dict[str, int]:
    """Field name to code from a stored one-row mapping table."""
    row = mapping.first()
    return {name: int(row[name]) for name in mapping.columns}


def _detect_corpus(spark: SparkSession, d: str, out: str) -> DataFrame:
    parsed = parse_lines(inputs.corpus_lines(spark, d).select("shard", "byte_offset", "line"))
    parsed.where(F.col("parse_status") != "ok").select(
        "shard", "byte_offset", F.col("parse_status").alias("reason")).write.parquet(f"{out}/quarantine")
    docs = documents_from_parsed(parsed)
    return detect_dictionary_mentions(explode_fields(docs), inputs.dictionary(spark, d))


def detect_mentions_gazetteer(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Dictionary detection over title, headings and body of every document.

    Writes the field mapping, the mention table and the quarantine of
    malformed lines; returns the mention table as written.
    """
    out = inputs.output_dir(spark, "detect_mentions_gazetteer", out_dir)
    field_mapping(spark).write.parquet(f"{out}/fields")
    return write_table(_detect_corpus(spark, d, out).select(*MENTION_COLS), f"{out}/mentions")


def detect_passage_mentions(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Dictionary detection over passages (field 0, first line per identifier)."""
    out = inputs.output_dir(spark, "detect_passage_mentions", out_dir)
    good, rejected = read_tsv_corpus(table(spark, d, "passage_lines"))
    rejected.write.parquet(f"{out}/rejected")
    fields = first_passage_per_id(good).select("identifier", F.lit(0).cast("bigint").alias("field"),
                                               F.col("body").alias("field_text"))
    return detect_dictionary_mentions(fields, inputs.dictionary(spark, d)).select(*MENTION_COLS)


def document_entities(spark: SparkSession, d: str) -> DataFrame:
    """Which entities each document mentions and where: dictionary detection plus prior linking."""
    docs = inputs.documents(spark, d)
    return link_dictionary_matches(explode_fields(docs), inputs.dictionary(spark, d))


def link_passages_by_prior(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Passage collection linked end to end; writes links and rejected lines."""
    out = inputs.output_dir(spark, "link_passages_by_prior", out_dir)
    good, rejected = read_tsv_corpus(table(spark, d, "passage_lines"))
    rejected.write.parquet(f"{out}/rejected")
    fields = first_passage_per_id(good).select("identifier", F.lit(0).cast("bigint").alias("field"),
                                               F.col("body").alias("field_text"))
    return write_table(link_dictionary_matches(fields, inputs.dictionary(spark, d)), f"{out}/links")


def detection_checkpoint(spark: SparkSession, d: str) -> DataFrame:
    """Per shard, where an interrupted detection run restarts."""
    docs = inputs.documents(spark, d)
    shards = inputs.corpus_lines(spark, d).select("shard").distinct()
    return recovery.detection_cut(docs, inputs.mentions(spark, d), shards)


def resume_rows(docs: DataFrame, old: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Old mentions before each shard's cut plus fresh detection from the cut on."""
    kept, todo = recovery.split_at_cuts(docs, old)
    fresh = detect_dictionary_mentions(explode_fields(todo), dictionary).select(*MENTION_COLS)
    return kept.select(*MENTION_COLS).unionByName(fresh)


def resume_detection(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Continue an interrupted run; the result goes to a new path, the old output is untouched."""
    out = inputs.output_dir(spark, "resume_detection", out_dir)
    docs = inputs.documents(spark, d)
    rows = resume_rows(docs, inputs.mentions(spark, d), inputs.dictionary(spark, d))
    return write_table(rows, f"{out}/mentions")


def _sentences(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    docs = inputs.documents(spark, d)
    return docs, tokens.segment_sentences(explode_fields(docs))


def tag_sentences(spark: SparkSession, d: str, factory=tagging.CapitalizedTagger,
                  batch_size: int = 100) -> DataFrame:
    """Token tags of all sentences, tagged in batches that cross documents."""
    _, sentences = _sentences(spark, d)
    return tagging.tag_sentences(sentences, factory, batch_size)


def isolate_tagger_failures(spark: SparkSession, d: str, out_dir: str | None = None,
                            factory=tagging.CapitalizedTagger, batch_size: int = 100) -> DataFrame:
    """Tagging with retries: the status frame is written once, failures are returned.

    A batch that the tagger fails on is retried once and then sentence by
    sentence; only sentences that fail by themselves are returned.
    """
    out = inputs.output_dir(spark, "isolate_tagger_failures", out_dir)
    _, sentences = _sentences(spark, d)
    tagged = write_table(tagging.tag_sentences(sentences, factory, batch_size), f"{out}/tagged")
    _, failed = tagging.split_tagged(tagged)
    return failed


def detect_mentions(spark: SparkSession, d: str, out_dir: str | None = None, factory=None,
                    batch_size: int = 100) -> DataFrame:
    """Whole tagger-based detection stage.

    Corpus lines to documents, fields, sentences, tagged tokens and spans
    (spans never cross a sentence).  Writes the field mapping, the
    quarantine, the tagged-token status frame, the failure table and the
    mention table; returns the mentions.
    """
    out = inputs.output_dir(spark, "detect_mentions", out_dir)
    field_mapping(spark).write.parquet(f"{out}/fields")
    parsed = parse_lines(inputs.corpus_lines(spark, d).select("shard", "byte_offset", "line"))
    parsed.where(F.col("parse_status") != "ok").select(
        "shard", "byte_offset", F.col("parse_status").alias("reason")).write.parquet(f"{out}/quarantine")
    docs = documents_from_parsed(parsed)
    sentences = tokens.segment_sentences(explode_fields(docs))
    tagged = write_table(tagging.tag_sentences(sentences, factory or tagging.CapitalizedTagger, batch_size),
                         f"{out}/tagged")
    toks, failed = tagging.split_tagged(tagged)
    failed.write.parquet(f"{out}/failures")
    mentions = spans_of(docs, toks, sentence_col="sentence_no").select(*MENTION_COLS)
    return write_table(mentions, f"{out}/mentions")
