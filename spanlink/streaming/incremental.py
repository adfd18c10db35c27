"""Incremental detection, linking and ingest volume over a growing corpus.

New corpus-line files are read with ``readStream``; each micro-batch is
processed as a batch DataFrame in ``foreachBatch`` and written to its own
folder named by the batch id with overwrite, so a batch replayed after a
restart replaces its own output instead of adding to it.  The checkpoint
records which files were consumed, so a restart resumes where it stopped.
Each arriving line is its own document, keyed by (shard, byte_offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlink.operators.gazetteer import detect_dictionary_mentions, link_dictionary_matches
from spanlink.operators.reports import utc_date
from spanlink.plans import inputs
from spanlink.schemas import FIELD_CODES, MENTIONS
from spanlink.session import write_table
from spanlink.sources.corpus import parse_lines

LINE_KEYS = ["shard", "byte_offset"]


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _source(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """A file stream over a folder of Parquet files, or over one file in its folder.

    New files dropped into the folder are picked up by later triggers; a
    single file is streamed by filtering its folder on the file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if _is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, output_mode: str = "append") -> None:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()


def quarantine(parsed: DataFrame, out: str, batch_id: int) -> None:
    """Write the keys of a batch's malformed lines, with the reason."""
    (parsed.where(F.col("parse_status") != "ok").select(*LINE_KEYS, F.col("parse_status").alias("reason"))
     .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}"))


def per_line_fields(batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Fields of every line of a batch that parses as a document; malformed lines are quarantined."""
    parsed = parse_lines(batch.select(*LINE_KEYS, "line"))
    quarantine(parsed, out, batch_id)
    docs = parsed.where(F.col("parse_status") == "ok").select(*LINE_KEYS, "docid", "title", "headings", "body")
    return _line_fields(docs)


def _line_fields(docs: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(code).cast("bigint").alias("field"), F.col(name).alias("field_text"))
                      for name, code in FIELD_CODES.items()])
    return (docs.select(*LINE_KEYS, F.col("docid").alias("identifier"), F.inline(pairs))
            .where(F.col("field_text").isNotNull()))


def stored_dictionary(spark: SparkSession, d: str, out: str) -> tuple[DataFrame, int]:
    """The dictionary of the first run into ``out``, which later runs keep, and its longest surface in pieces."""
    path = f"{out}/dictionary"
    dictionary = spark.read.parquet(path) if _exists(spark, path) else write_table(inputs.dictionary(spark, d), path)
    return dictionary, dictionary.agg(F.max("n_pieces")).first()[0] or 1


def incremental(spark: SparkSession, d: str, mode: str, out: str, source: str | None = None,
                max_files_per_trigger: int | None = None) -> str:
    """Run detection (``mode='detect'``) or linking (``mode='link'``) over new lines; returns the output folder."""
    dictionary, max_pieces = stored_dictionary(spark, d, out)
    keys = [*LINE_KEYS, "identifier"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        fields = per_line_fields(batch, out, batch_id)
        if mode == "detect":
            rows = detect_dictionary_mentions(fields, dictionary, keys, max_pieces).select(
                *[f.name for f in MENTIONS.fields], *LINE_KEYS)
        else:
            rows = link_dictionary_matches(fields, dictionary, keys, max_pieces)
        rows.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")

    src = source or f"{d.rstrip('/')}/corpus_lines.parquet"
    _run(_source(spark, src, max_files_per_trigger), handle, f"{out}/checkpoint")
    return f"{out}/rows"


def _result(spark: SparkSession, rows_dir: str, schema: str) -> DataFrame:
    if not _exists(spark, rows_dir):  # no batch has come yet; a damaged folder raises its error
        return spark.createDataFrame([], schema)
    return spark.read.parquet(rows_dir).drop("batch")


def detect_incremental(spark: SparkSession, d: str, out_dir: str | None = None, source: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Dictionary mentions of every arriving line, with its shard and byte offset."""
    out = inputs.output_dir(spark, "detect_incremental", out_dir)
    rows = incremental(spark, d, "detect", out, source, max_files_per_trigger)
    return _result(spark, rows, "identifier string, field bigint, text string, start_pos bigint, end_pos bigint, "
                                "score double, tag string, shard int, byte_offset bigint")


def link_incremental(spark: SparkSession, d: str, out_dir: str | None = None, source: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Links of every arriving line, appended batch by batch."""
    out = inputs.output_dir(spark, "link_incremental", out_dir)
    rows = incremental(spark, d, "link", out, source, max_files_per_trigger)
    return _result(spark, rows, "shard int, byte_offset bigint, doc_id string, field bigint, start_pos bigint, "
                                "end_pos bigint, entity string, ed_score double, tag string, md_score double")


def ingest_volume(spark: SparkSession, d: str, out: str, source: str | None = None,
                  max_files_per_trigger: int | None = None) -> str:
    """Running per-day line, document and malformed counts; returns the result folder.

    A streaming aggregation keyed by the UTC day of ``ingested_at`` keeps its
    counts in the checkpointed state store, so late lines land in their own
    day and a restart does not count a line twice.
    """
    src = source or f"{d.rstrip('/')}/corpus_lines.parquet"
    stream = _source(spark, src, max_files_per_trigger)
    parsed = parse_lines(stream.select("ingested_at", "line"))
    counts = (parsed.groupBy(utc_date(F.col("ingested_at")).alias("day"))
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count(F.when(F.col("parse_status") == "ok", 1)).alias("documents")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("malformed", F.col("lines") - F.col("documents"))
         .write.mode("overwrite").parquet(f"{out}/volume"))

    _run(counts, handle, f"{out}/checkpoint", output_mode="complete")
    return f"{out}/volume"


def ingest_volume_stream(spark: SparkSession, d: str, out_dir: str | None = None, source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-day arrival counts of corpus lines, documents and malformed lines."""
    out = inputs.output_dir(spark, "ingest_volume_stream", out_dir)
    path = ingest_volume(spark, d, out, source, max_files_per_trigger)
    return spark.read.parquet(path).select("day", "lines", "documents", "malformed")
