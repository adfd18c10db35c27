"""Tab-separated passage collection: ``<pid><TAB><text>`` per line.

Lines are stripped of white space and U+001C to U+001F at both ends and must
then split on TAB into exactly two parts.  The CSV reader is not used: it
unquotes text and silently drops a third column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlink.functions.text import strip_space


def read_tsv_corpus(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Passages and rejected lines from ``(line_id, line)`` rows.

    Returns ``(passages, rejected)``: passages are
    ``(line_id, identifier, body)``; rejected lines carry ``line_id`` and a
    reason: ``empty``, ``no_tab`` or ``extra_columns``.
    """
    parts = lines.select("line_id", F.split(strip_space(F.col("line")), "\t", -1).alias("_p"),
                         strip_space(F.col("line")).alias("_s"))
    reason = (F.when(F.col("_s") == "", "empty")
              .when(F.size("_p") < 2, "no_tab")
              .when(F.size("_p") > 2, "extra_columns"))
    tagged = parts.withColumn("reason", reason)
    passages = (tagged.where(F.col("reason").isNull())
                .select("line_id", F.col("_p")[0].alias("identifier"), F.col("_p")[1].alias("body")))
    rejected = tagged.where(F.col("reason").isNotNull()).select("line_id", "reason")
    return passages, rejected


def first_passage_per_id(passages: DataFrame) -> DataFrame:
    """One passage per identifier: its first line by ``line_id``."""
    return (passages.groupBy("identifier")
            .agg(F.min_by(F.struct("line_id", "body"), F.col("line_id")).alias("_f"))
            .select(F.col("_f.line_id").alias("line_id"), "identifier", F.col("_f.body").alias("body")))


def read_tsv_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Raw passage lines of text files as ``(line_id, line)``.

    ``line_id`` is unique and grows with file and line order.
    """
    return (spark.read.text(paths)
            .select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")))
