"""Turn raw documents into mixed training text, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns what is left of
``docs``, with the same columns; the last one returns the mixed text.  Between
stages the documents are written as Parquet and read again, so that a lost
executor costs no more than its part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlink.llm import decontamination, line_dedup, near_duplicates, quality_rules, source_mix
from spanlink.session import run_dir, table, write_table

SIMHASH_SHINGLE_WORDS = 4
SIMHASH_MAX_BITS = 4
#: A line goes if more than this share of its source's documents have it.  A source holds many sites and authors, so the
#: boilerplate of one of them has a far smaller share than a menu has on its own site.
SOURCE_MAX_SHARE = 0.01
#: And if it is so many times as frequent there as in other sources: what all of them repeat is common language.
TIMES_ELSEWHERE = 5


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date with the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    judged = quality_rules.quality_ledger(docs, name="_ledger")
    return judged.where(quality_rules.passes(F.col("_ledger.failed"), quality_rules.POLICIES["v1"])).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the lines that a source repeats in many of its documents.

    Near-duplicates count as one document, so that their common text stays in the one that is kept.  Lines of code and
    tables, short answers and one-word headings stay however common they are.
    """
    counted = keep_one_of_each(spark, docs, tables_dir)
    return _recounted(line_dedup.drop_frequent_lines(docs, "source", max_share=SOURCE_MAX_SHARE, counted=counted,
                                                     spare=line_dedup.hardly_any_words, times_elsewhere=TIMES_ELSEWHERE))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=SIMHASH_SHINGLE_WORDS, max_bits=SIMHASH_MAX_BITS)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that repeat benchmark items."""
    return _recounted(decontamination.remove_contamination(docs, table(spark, tables_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their target weights, in blocks."""
    return source_mix.mix_sources(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", cut_benchmarks),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = table(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
