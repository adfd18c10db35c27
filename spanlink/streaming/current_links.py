"""Keep one current set of links per document while the crawl streams in.

The table ``documents`` under the output folder has one row for each document
seen so far, with the version of its line and its links.  It is cut into
buckets by document id.  A batch writes the buckets that it changes anew, as
``documents/batch=<id>/bucket=<number>``, and the latest folder of a bucket is
the current one.  A batch that runs again after a stop starts from the state
before it and replaces its own folder.  Folders of earlier batches are never
changed; where a later one holds the same bucket they can be removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlink.operators.gazetteer import link_dictionary_matches
from spanlink.plans import inputs
from spanlink.sources.corpus import TEXT_KEYS, explode_fields, parse_lines
from spanlink.streaming.incremental import _exists, _run, _source, quarantine, stored_dictionary

_LINKS = "array<struct<field:bigint,start_pos:bigint,end_pos:bigint,entity:string,ed_score:double,tag:string,md_score:double>>"
_VERSION = "struct<ingested_at:timestamp,shard:int,byte_offset:bigint>"
_DOCUMENTS = f"docid string, version {_VERSION}, links {_LINKS}"
#: A batch rewrites every bucket that it touches, so many small batches want many buckets.
BUCKETS = 64


def current_documents(spark: SparkSession, out: str, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """``docid, version, links, bucket`` of each document, as of the last batch or the last one ``before`` a batch.

    Only the current folders are opened, and of these only the ones of ``buckets`` if given.
    """
    folder, schema = f"{out}/documents", f"{_DOCUMENTS}, batch bigint, bucket int"
    latest = {}
    if _exists(spark, folder):
        written = spark.read.schema(schema).parquet(folder).where(F.lit(True) if before is None else F.col("batch") < before)
        latest = dict(written.groupBy("bucket").agg(F.max("batch")).collect())
    paths = [f"{folder}/batch={batch}/bucket={bucket}" for bucket, batch in latest.items() if buckets is None or bucket in buckets]
    found = spark.read.schema(schema).option("basePath", folder).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return found.drop("batch")


def _update(batch: DataFrame, batch_id: int, out: str, dictionary: DataFrame, max_pieces: int, buckets: int) -> None:
    """Link the documents of which a batch brings a newer line, and write their buckets anew."""
    spark = batch.sparkSession
    parsed = parse_lines(batch.select("shard", "byte_offset", "ingested_at", "line"))
    quarantine(parsed, out, batch_id)
    version = F.struct("ingested_at", F.col("shard").cast("int").alias("shard"), F.col("byte_offset").cast("bigint").alias("byte_offset"))
    arrived = (parsed.where("parse_status = 'ok'").withColumn("version", version).groupBy("docid")
               .agg(F.max_by(F.struct(*TEXT_KEYS), "version").alias("texts"), F.max("version").alias("version")))
    known = current_documents(spark, out, batch_id).select("docid", F.col("version").alias("known"))
    newer = (arrived.join(known, "docid", "left").where("known IS NULL OR version > known")
             .select("docid", "version", "texts.*", F.pmod(F.xxhash64("docid"), F.lit(buckets)).cast("int").alias("bucket")).persist())
    try:
        touched = [r.bucket for r in newer.select("bucket").distinct().collect()]
        if not touched:
            return
        links = link_dictionary_matches(explode_fields(newer), dictionary, max_pieces=max_pieces)
        own = links.groupBy(F.col("doc_id").alias("docid")).agg(
            F.collect_list(F.struct("field", "start_pos", "end_pos", "entity", "ed_score", "tag", "md_score")).alias("links"))
        fresh = newer.select("docid", "version", "bucket").join(own, "docid", "left")
        kept = current_documents(spark, out, batch_id, touched).join(newer.select("docid"), "docid", "left_anti")
        (kept.unionByName(fresh).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/documents/batch={batch_id}"))
    finally:
        newer.unpersist()


def keep_links_current(spark: SparkSession, d: str, out_dir: str | None = None, source: str | None = None,
                       max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Dictionary links of each document's latest line, with the line's shard, byte offset and time of arrival.

    The latest line has the largest ``ingested_at``, then shard and byte
    offset; the order in which lines arrive and their batches change nothing.
    Running again into the same ``out_dir`` continues with new files.  The
    first run there fixes the dictionary and the number of buckets.
    """
    out = inputs.output_dir(spark, "keep_links_current", out_dir)
    dictionary, max_pieces = stored_dictionary(spark, d, out)
    if not _exists(spark, f"{out}/layout"):
        spark.createDataFrame([(buckets,)], "buckets int").write.parquet(f"{out}/layout")
    fixed = spark.read.parquet(f"{out}/layout").first().buckets
    stream = _source(spark, source or f"{d.rstrip('/')}/corpus_lines.parquet", max_files_per_trigger)
    _run(stream, lambda batch, batch_id: _update(batch, batch_id, out, dictionary, max_pieces, fixed), f"{out}/checkpoint")
    return (current_documents(spark, out).select(F.col("docid").alias("doc_id"), F.inline("links"), "version")
            .select("doc_id", "field", "start_pos", "end_pos", "entity", "ed_score", "tag", "md_score",
                    "version.shard", "version.byte_offset", "version.ingested_at"))
