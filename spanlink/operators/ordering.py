"""Source order, global row numbers and ordered hand-over.

A window without partitioning would pull every row into one task, so
global numbering is done in two phases: rows are range-partitioned and
sorted, each partition counts its rows, the (small) table of partition
counts gives every partition its offset, and rows add their position
within the partition.  Per-shard orders use the same idea with blocks of
byte offsets, so a shard holding a third of all lines is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanlink.session import ensure_checkpoint_dir

# Byte-offset block size for per-shard two-phase scans.
BLOCK_BYTES = 64 * 1024 * 1024


def number_rows(df: DataFrame, order_cols: list, name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add a 0-based global position ``name`` in ``order_cols`` order; rows are returned in that order.

    Ties are numbered in any order.  The sorted frame is checkpointed once so
    that the counts and the numbering see the same partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local).cast("bigint"))
            .drop("_pid", "_mid", "_off")
            .orderBy(name))


def line_numbers(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Number corpus lines 0, 1, 2 ... by (shard, byte_offset), malformed lines included.

    Two phases over (shard, block) groups: the per-block counts are small
    and summed in one window; lines add their rank inside the block.
    """
    blocked = lines.withColumn("_block", F.floor(F.col("byte_offset") / block_bytes))
    counts = blocked.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("shard", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy("shard", "_block").orderBy("byte_offset")
    return (blocked.join(F.broadcast(offsets), ["shard", "_block"])
            .withColumn("line_no", (F.col("_off") + F.row_number().over(inner) - 1).cast("bigint"))
            .drop("_block", "_off"))


def document_order(parsed: DataFrame) -> DataFrame:
    """``docid, doc_order, n_lines``: position of each id's last line in source order."""
    numbered = line_numbers(parsed)
    return (numbered.where(F.col("parse_status") == "ok").groupBy("docid")
            .agg(F.max("line_no").alias("doc_order"), F.count(F.lit(1)).alias("n_lines")))


def late_lines(lines: DataFrame, hours: float = 24.0, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per shard: lines, late lines and the largest lag in hours.

    A line is late when a line with a larger byte offset in its shard was
    ingested more than ``hours`` earlier.  The minimum ingestion time of all
    later lines is found in two phases: suffix minima of per-block minima
    (small), then a suffix window inside each block.
    """
    t = F.unix_micros("ingested_at")
    blocked = lines.select("shard", "byte_offset", t.alias("_t"),
                           F.floor(F.col("byte_offset") / block_bytes).alias("_block"))
    mins = blocked.groupBy("shard", "_block").agg(F.min("_t").alias("_bmin"))
    later_blocks = Window.partitionBy("shard").orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    mins = mins.select("shard", "_block", F.min("_bmin").over(later_blocks).alias("_after_block"))
    inside = Window.partitionBy("shard", "_block").orderBy(F.desc("byte_offset")).rowsBetween(
        Window.unboundedPreceding, -1)
    later = F.least(F.min("_t").over(inside), F.col("_after_block"))
    lag_hours = (F.col("_t") - F.col("_later")) / 3.6e9
    per_line = (blocked.join(F.broadcast(mins), ["shard", "_block"])
                .withColumn("_later", later)
                .withColumn("_lag", F.when(lag_hours > hours, lag_hours)))
    return (per_line.groupBy("shard")
            .agg(F.count(F.lit(1)).alias("lines"), F.count("_lag").alias("late"),
                 F.coalesce(F.max("_lag"), F.lit(0.0)).alias("max_lag_hours")))
