"""The operators applied to a folder of tables: ``documents``, ``pages`` and ``benchmark``.

Each job takes ``(spark, tables_dir)``, works on every row and whole text, and
returns one row for each, with the figures that checks and reports need.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlink.llm import (bpe_stream, decontamination, language_id, lexical_search, licenses, line_dedup, near_duplicates, quality_rules,
                          secrets, source_mix, token_alignment, token_counts, warc)
from spanlink.session import run_dir, table, write_table

#: Texts with more tokens than this don't fit into one training sequence.
CONTEXT_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"


def _in_tokenizer_dir(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts and a digest of those in plain sight, and all spans."""
    found = secrets.scan_secrets(table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets.*")
    bare = F.filter("spans", lambda s: s["depth"] == 0)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(bare, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(listed(bare), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        F.col("layers").alias("n_layers"), "cut")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each page's record."""
    path = run_dir(spark, "archives")
    warc.write_archives(table(spark, tables_dir, "pages"), path)
    records = warc.read_archives(spark, path).where(F.col("record_type").isin("response", "revisit"))
    stored = F.col("record_type") == "response"
    return records.select(
        warc.page_number(F.col("record_id")).alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("bigint")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", warc.page_number(F.col("refers_to")).alias("refers_to"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of each document; the tokenizer file is by default the one in the folder TOKENIZER_DIR."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_path or _in_tokenizer_dir(TOKENIZER_FILE))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document; a third of them, chosen by id, is held out from training."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(language_id.sample_labelled(docs.where(~held_out), F.col("doc_id")))
    return (language_id.identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"))


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of each web page without the lines that its host repeats.

    Lines are counted first and cut then, so the texts are taken out of the HTML once and stored.
    """
    pages = table(spark, tables_dir, "pages").select("page_id", line_dedup.host_of(F.col("url")).alias("host"),
                                                     line_dedup.html_lines(F.col("html")).alias("text"))
    pages = write_table(pages, f"{run_dir(spark, 'page-texts')}/pages")
    return line_dedup.drop_frequent_lines(pages, "host", count_col="n_cut_lines")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs).select("doc_id", "licenses.licenses", "licenses.sentences")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of each document."""
    ledger = quality_rules.quality_ledger(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return _verdicts(ledger.select("doc_id", "ledger.measures.*", "ledger.failed"))


def _verdicts(ledger: DataFrame) -> DataFrame:
    passes = lambda policy: quality_rules.passes(F.col("failed"), quality_rules.POLICIES[policy])
    return ledger.withColumn("base_failed", ~passes("base")).withColumn("kept", passes("base") & passes("v1"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return source_mix.mix_shares(table(spark, tables_dir, "documents"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = near_duplicates.group_near_duplicates(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", _hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def _hex(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words do."""
    found = decontamination.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), ["doc_id"])
    c = F.col("contamination")
    return found.select("doc_id", c["n_words"].alias("n_words"), c["n_hit"].alias("n_hit"), F.size(c["items"]).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(c["items"], ","), 256).alias("items_sha256"), (c["n_hit"] > 0).alias("contaminated"), c["spans"].alias("spans"))


def aligned_tokens(spark: SparkSession, tables_dir: str, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """How two tokenizers cut each document, and how common its pairs of overlapping tokens are; groups as a digest."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    aligned = token_alignment.align_tokenizers(table(spark, tables_dir, "documents"), a_path or _in_tokenizer_dir(BYTE_TOKENIZER_FILE),
                                               b_path or _in_tokenizer_dir(PIECE_TOKENIZER_FILE), groups_as=digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item, by their words."""
    return lexical_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Each document as tokens and decoded again, as digests."""
    path = tokenizer_path or _in_tokenizer_dir(BYTE_TOKENIZER_FILE)
    encoded = bpe_stream.encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    return (bpe_stream.decode_tokens(encoded, path)
            .select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), F.sha2(bpe_stream.packed_tokens("tokens"), 256).alias("ids_sha256"),
                    F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")))
