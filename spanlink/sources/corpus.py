"""JSON-lines crawl corpus: parsing, health checks and the document table.

Raw crawl lines arrive as a table ``(shard, byte_offset, line, ingested_at)``
(one row per line of a numbered shard file) or as the shard files
themselves.  A line is a document when it is one JSON object whose ``docid``
holds a string; ``title``, ``headings`` and ``body`` are kept only when they
are strings.  Text is kept byte for byte, since every offset downstream
points into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlink.schemas import FIELD_CODES
from spanlink.session import broadcast_if_small, ensure_checkpoint_dir, is_small

TEXT_KEYS = ("title", "headings", "body")


def _string_key(v: str, key: str) -> F.Column:
    """Value of ``key`` in variant ``v`` when it is a JSON string, else null."""
    return F.expr(
        f"CASE WHEN schema_of_variant(variant_get({v}, '$.{key}')) = 'STRING' "
        f"THEN variant_get({v}, '$.{key}', 'string') END"
    )


def parse_lines(lines: DataFrame, id_key: str = "docid", text_keys=TEXT_KEYS) -> DataFrame:
    """Parse every raw line; malformed lines are kept with a status.

    Adds ``docid``, one column per text key, and ``parse_status``:
    ``ok``, ``not_json`` (not one JSON object) or ``no_docid`` (the id key
    is absent, null or not a string).  Columns of ``lines`` are kept.  Of a
    key that an object repeats, the last value counts; the session is set to
    parse such objects.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores what follows a value. In a list, the mark behind the line comes second only if the line is one whole value.
    whole = F.expr("""try_parse_json(concat('[', line, ',"end of line"]'))""")
    once = F.explode(F.array(whole))  # behind a generator, so that a filter doesn't parse again
    parsed = lines.withColumn("_w", once).withColumn("_v", F.expr(
        "CASE WHEN variant_get(_w, '$[1]') IS NOT NULL AND variant_get(_w, '$[2]') IS NULL THEN variant_get(_w, '$[0]') END"))
    is_object = F.expr("startswith(schema_of_variant(_v), 'OBJECT')")
    parsed = parsed.withColumn("docid", _string_key("_v", id_key))
    for key in text_keys:
        parsed = parsed.withColumn(key, _string_key("_v", key))
    status = (F.when(F.col("_v").isNull() | ~F.coalesce(is_object, F.lit(False)), "not_json")
              .when(F.col("docid").isNull(), "no_docid")
              .otherwise("ok"))
    return parsed.withColumn("parse_status", status).drop("_v", "_w")


def documents_from_parsed(parsed: DataFrame, text_keys=TEXT_KEYS) -> DataFrame:
    """One row per docid; the line last in (shard, byte_offset) order wins.

    Ids on more than one line are found first, from the ids alone.  If they
    are few enough to broadcast, each line is kept or dropped where it lies,
    and texts are shuffled only for ids whose last place holds several copies.
    """
    ok = parsed.where(F.col("parse_status") == "ok")
    if not text_keys:
        return _last_lines(ok, text_keys)
    ensure_checkpoint_dir(parsed.sparkSession)
    places = ok.groupBy("docid", "shard", "byte_offset").agg(F.count(F.lit(1)).alias("copies"))
    repeated = (places.groupBy("docid").agg(F.max(F.struct("shard", "byte_offset", "copies")).alias("_last"), F.sum("copies").alias("_lines"))
                .where("_lines > 1").select("docid", "_last").checkpoint())
    if not is_small(repeated):
        return _last_lines(ok, text_keys)
    is_last = F.expr("_last.copies = 1 AND shard <=> _last.shard AND byte_offset <=> _last.byte_offset")
    docs = (ok.join(F.broadcast(repeated), "docid", "left").where(F.col("_last").isNull() | is_last)
            .select("docid", *text_keys, "shard", "byte_offset"))
    copied = repeated.where("_last.copies > 1")
    if copied.isEmpty():
        return docs
    return docs.unionByName(_last_lines(ok.join(F.broadcast(copied), "docid", "left_semi"), text_keys))


def _last_lines(ok: DataFrame, text_keys) -> DataFrame:
    """The last line of each docid, found by shuffling all of ``ok`` by docid."""
    order = F.struct("shard", "byte_offset")
    payload = F.struct(*text_keys, "shard", "byte_offset")
    return (ok.groupBy("docid")
            .agg(F.max_by(payload, order).alias("_w"))
            .select("docid", *[F.col(f"_w.{k}").alias(k) for k in text_keys],
                    F.col("_w.shard").alias("shard"), F.col("_w.byte_offset").alias("byte_offset")))


def read_jsonl_corpus(lines: DataFrame, id_key: str = "docid") -> tuple[DataFrame, DataFrame]:
    """Documents and the quarantine of malformed lines.

    Returns ``(documents, quarantine)``: documents have columns
    ``docid, title, headings, body, shard, byte_offset``; the quarantine has
    ``shard, byte_offset, reason`` for lines that are not usable documents.
    """
    parsed = parse_lines(lines.select("shard", "byte_offset", "line"), id_key=id_key)
    docs = documents_from_parsed(parsed)
    quarantine = (parsed.where(F.col("parse_status") != "ok")
                  .select("shard", "byte_offset", F.col("parse_status").alias("reason")))
    return docs, quarantine


def corpus_documents(lines: DataFrame) -> DataFrame:
    """The document table of ``read_jsonl_corpus`` alone."""
    return read_jsonl_corpus(lines)[0]


def repeated_docids(parsed: DataFrame) -> DataFrame:
    """Document ids carried by more than one line, with their line count."""
    return (parsed.where(F.col("parse_status") == "ok").groupBy("docid")
            .agg(F.count(F.lit(1)).alias("lines")).where("lines > 1"))


def validate_corpus_lines(lines: DataFrame) -> DataFrame:
    """Status of every raw line by its first failing check.

    ``not_json``, ``no_docid``, ``repeated_id`` (a later line in
    (shard, byte_offset) order has the same docid), ``no_text`` (all text
    fields null or empty) or ``ok``.  The last line of each docid comes
    from an aggregation (combined on the map side) joined back on docid,
    so an id repeated on a large share of lines is split by adaptive skew
    handling instead of landing in one window partition.
    """
    parsed = parse_lines(lines.select("shard", "byte_offset", "line"))
    ok = parsed.where(F.col("parse_status") == "ok")
    last = ok.groupBy("docid").agg(F.max(F.struct("shard", "byte_offset")).alias("_last"))
    no_text = F.coalesce(*[F.when(F.length(k) > 0, F.lit(False)) for k in TEXT_KEYS], F.lit(True))
    status = (F.when(F.struct("shard", "byte_offset") < F.col("_last"), "repeated_id")
              .when(no_text, "no_text")
              .otherwise("ok"))
    bad = parsed.where(F.col("parse_status") != "ok")
    return (ok.join(last, "docid").withColumn("status", status).select("shard", "byte_offset", "docid", "status")
            .unionByName(bad.select("shard", "byte_offset", F.lit(None).cast("string").alias("docid"),
                                    F.col("parse_status").alias("status"))))


def explode_fields(docs: DataFrame, fields: dict[str, int] | None = None,
                   id_col: str = "docid", kept: tuple[str, ...] = ()) -> DataFrame:
    """One ``(identifier, *kept, field, field_text)`` row per non-null chosen field.

    ``fields`` maps a text column to its field code (default title 0,
    headings 1, body 2).  Empty strings give a row; null fields do not.
    """
    fields = fields or FIELD_CODES
    pairs = F.array(*[F.struct(F.lit(code).cast("bigint").alias("field"), F.col(name).alias("field_text"))
                      for name, code in fields.items()])
    return (docs.select(F.col(id_col).alias("identifier"), *kept, F.inline(pairs))
            .where(F.col("field_text").isNotNull()))


def read_jsonl_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Raw lines of JSONL shard files as ``(shard, byte_offset, line)``.

    The shard number is that of a folder ``shard=<number>``, else the last
    run of digits in the file name.  Lines end in a newline only.  Byte
    offsets are the UTF-8 positions of line starts (lines plus one newline
    each), so they can be matched with ids that encode a byte offset.
    They are computed in two phases so that a large file is never one
    task: a running sum inside each input split (rows of a split keep file
    order), plus the bytes of all earlier splits of the same file from a
    small table of per-split totals.  Gzipped files must end in ``.gz``
    (they are one split each).
    """
    raw = (spark.read.text(paths, lineSep="\n")
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row"))
           .withColumn("_size", F.octet_length("line") + 1))
    totals = raw.groupBy("_path", "_block").agg(F.sum("_size").alias("_bytes"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_path", "_block", F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("_path", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (raw.join(broadcast_if_small(starts), ["_path", "_block"])
            .withColumn("byte_offset", (F.col("_base") + F.coalesce(F.sum("_size").over(inside), F.lit(0)))
                        .cast("bigint"))
            .select(shard_of(F.col("_path")).alias("shard"), "byte_offset", "line"))


def shard_of(path: F.Column) -> F.Column:
    """The shard number in a file's path, null if it has none."""
    return F.coalesce(F.regexp_extract(path, r"/shard=(\d+)/[^/]*$", 1).try_cast("int"),
                      F.regexp_extract(F.regexp_extract(path, r"([^/]*)$", 1), r"(\d+)(?!.*\d)", 1).try_cast("int"))


def files_of_shards(spark: SparkSession, paths: list[str] | str, shards: DataFrame) -> list[str]:
    """The files under ``paths`` that hold one of ``shards.shard``; files are listed, not opened."""
    files = spark.read.option("recursiveFileLookup", True).format("binaryFile").load(paths).select("path")
    return [r.path for r in files.withColumn("shard", shard_of(F.col("path"))).join(shards.select("shard"), "shard", "left_semi").collect()]
