"""Report and table-maintenance jobs over mention and link tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlink.operators import approx, quality, reports
from spanlink.operators.linking import link_by_prior, generate_candidates, mention_surfaces
from spanlink.operators.related import related_documents as related
from spanlink.plans import inputs
from spanlink.schemas import LINKS, MENTIONS
from spanlink.session import table, write_table


def entity_frequency(spark: SparkSession, d: str) -> DataFrame:
    """Links, documents and mean ed_score per entity after removing repeated rows."""
    return reports.entity_frequency(inputs.links(spark, d))


def top_entities_per_tag(spark: SparkSession, d: str) -> DataFrame:
    """The ten most linked entities of each tag."""
    return reports.top_entities_per_tag(inputs.links(spark, d))


def entity_cooccurrence(spark: SparkSession, d: str) -> DataFrame:
    """Entity pairs sharing a document field."""
    return reports.entity_cooccurrence(inputs.links(spark, d))


def document_entity_profile(spark: SparkSession, d: str) -> DataFrame:
    """Bag of linked entities per document."""
    return reports.document_entity_profile(inputs.links(spark, d))


def entity_document_index(spark: SparkSession, d: str) -> DataFrame:
    """Inverted index from entity to postings."""
    return reports.entity_document_index(inputs.links(spark, d))


def related_documents(spark: SparkSession, d: str) -> DataFrame:
    """For each linked document, the ten others that share most of its telling entities."""
    return related(inputs.links(spark, d))


def link_mention_diff(spark: SparkSession, d: str) -> DataFrame:
    """Mention keys without links and link keys without mentions."""
    return reports.link_mention_diff(inputs.mentions(spark, d), inputs.links(spark, d))


def tag_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Mentions and detector score statistics per field and tag."""
    return reports.tag_distribution(inputs.mentions(spark, d))


def linker_agreement(spark: SparkSession, d: str) -> DataFrame:
    """How often the external linker agrees with the highest-prior choice, per tag."""
    docs = inputs.documents(spark, d)
    surfaces, _ = mention_surfaces(docs, inputs.mentions(spark, d))
    ref = link_by_prior(surfaces, generate_candidates(surfaces, inputs.priors(spark, d)))
    return reports.linker_agreement(inputs.links(spark, d), ref)


def tag_type_mismatch(spark: SparkSession, d: str) -> DataFrame:
    """Links per (detector tag, knowledge-base type)."""
    return reports.tag_type_mismatch(inputs.links(spark, d), inputs.kb_entities(spark, d))


def entity_weekly_trend(spark: SparkSession, d: str) -> DataFrame:
    """Weekly links and documents per entity by document arrival time."""
    return reports.entity_weekly_trend(inputs.links(spark, d), inputs.documents_with_time(spark, d))


def kb_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Share of knowledge-base entities with aliases and with links, per type."""
    return reports.kb_coverage(inputs.kb_entities(spark, d), inputs.links(spark, d), inputs.aliases(spark, d))


def validate_mentions(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Mention rows written with the declared schema, read back and classified."""
    out = inputs.output_dir(spark, "validate_mentions", out_dir)
    cols = [f.name for f in MENTIONS.fields]
    m = inputs.mentions(spark, d).select(*[F.col(f.name).cast(f.dataType) for f in MENTIONS.fields])
    m.write.parquet(f"{out}/mentions")
    typed = spark.read.schema(MENTIONS).parquet(f"{out}/mentions").select(*cols)
    return quality.validate_mentions(inputs.documents(spark, d), typed)


def validate_links(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Link rows written with the declared schema, read back and classified."""
    out = inputs.output_dir(spark, "validate_links", out_dir)
    lk = inputs.links(spark, d).select(*[F.col(f.name).cast(f.dataType) for f in LINKS.fields])
    lk.write.parquet(f"{out}/links")
    typed = spark.read.schema(LINKS).parquet(f"{out}/links")
    ids = (inputs.document_ids(spark, d).select(F.col("docid").alias("doc_id"))
           .unionByName(inputs.passages(spark, d).select(F.col("identifier").alias("doc_id"))))
    return quality.validate_links(typed, ids, table(spark, d, "entity_ids"))


def quarantine_misaligned(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Mentions of fully aligned fields; writes rejected fields and the error id list."""
    out = inputs.output_dir(spark, "quarantine_misaligned", out_dir)
    accepted, rejected = quality.quarantine_misaligned(inputs.documents(spark, d), inputs.mentions(spark, d))
    rejected = write_table(rejected, f"{out}/rejected_fields")
    rejected.select("identifier").write.text(f"{out}/errors")
    return accepted


def dedupe_mentions(spark: SparkSession, d: str) -> DataFrame:
    """One mention row per key with its number of copies."""
    return quality.dedupe_mentions(inputs.mentions(spark, d))


def mention_overlaps(spark: SparkSession, d: str) -> DataFrame:
    """Overlapping mention pairs within a field."""
    return quality.mention_overlaps(inputs.mentions(spark, d))


def compact(df: DataFrame, path: str, rows_per_file: int) -> DataFrame:
    """Rewrite ``df`` into about ``rows / rows_per_file`` files, none above ``rows_per_file`` rows."""
    n = df.count()
    files = max(1, math.ceil(n / rows_per_file))
    df.repartition(files).write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compact_table(spark: SparkSession, d: str, rows_per_file: int = 100_000, out_dir: str | None = None) -> DataFrame:
    """The mention table rewritten into larger files at a new path."""
    out = inputs.output_dir(spark, "compact_table", out_dir)
    return compact(inputs.mentions(spark, d), f"{out}/mentions", rows_per_file)


def approx_entity_reach(spark: SparkSession, d: str) -> DataFrame:
    """Approximate distinct documents per entity."""
    return approx.approx_distinct_documents(inputs.links(spark, d))


def approx_score_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate linker-confidence quantiles per tag."""
    return approx.approx_quantiles(inputs.links(spark, d))


def approx_top_surfaces(spark: SparkSession, d: str) -> DataFrame:
    """The most frequent mention surfaces."""
    return approx.frequent_values(inputs.mentions(spark, d), "text")


def similar_entities(spark: SparkSession, d: str) -> DataFrame:
    """Exact ten nearest entities by vector cosine."""
    return approx.similar_entities(inputs.kb_entities(spark, d))


def similar_entities_approx(spark: SparkSession, d: str) -> DataFrame:
    """Approximate ten nearest entities by vector cosine."""
    return approx.similar_entities_approx(inputs.kb_entities(spark, d))


def prior_calibration(spark: SparkSession, d: str) -> DataFrame:
    """Linker choices per alias surface next to the alias priors."""
    return reports.prior_calibration(inputs.documents(spark, d), inputs.links(spark, d), inputs.priors(spark, d))
