"""Recovery of failed documents and merges of re-run results.

A failed id ``<prefix>_<shard>_<offset>`` names the raw line at that shard
and byte offset.  Lines are fetched by an equi-join on (shard, byte_offset)
with the (size-checked, usually tiny) failure log broadcast, so the corpus
is scanned once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlink.functions.text import strip_space
from spanlink.session import broadcast_if_small
from spanlink.sources.corpus import documents_from_parsed, parse_lines


def parse_failed_ids(failed_ids: DataFrame) -> DataFrame:
    """Add ``shard`` and ``byte_offset`` parsed from each id, null when it does not parse."""
    parts = F.split(F.col("identifier"), "_", -1)
    shard = strip_space(F.element_at(parts, -2))
    offset = strip_space(F.element_at(parts, -1))
    ok = (F.size(parts) >= 3) & shard.rlike("^[0-9]+$") & offset.rlike("^[0-9]+$")
    return failed_ids.select("seq", "identifier",
                             F.when(ok, shard.try_cast("int")).alias("shard"),
                             F.when(ok, offset.try_cast("bigint")).alias("byte_offset"))


def recover_documents(failed_ids: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Verbatim source lines of failed ids, and the ids not recovered.

    Returns ``(recovered, missing)``: ``recovered`` has ``seq, identifier,
    line, shard, byte_offset`` (one row per log row that names a line,
    repeats kept); ``missing`` has ``seq, identifier, reason``
    (``unparsable`` or ``no_line``).
    """
    parsed = parse_failed_ids(failed_ids)
    wanted = broadcast_if_small(parsed.where(F.col("shard").isNotNull()))
    found = lines.select("shard", "byte_offset", "line").join(wanted, ["shard", "byte_offset"])
    recovered = found.select("seq", "identifier", "line", "shard", "byte_offset")
    return recovered, not_recovered(failed_ids, recovered)


def not_recovered(failed_ids: DataFrame, recovered: DataFrame) -> DataFrame:
    """The log rows without a line in ``recovered``, and why."""
    reason = F.when(F.col("shard").isNull(), "unparsable").otherwise("no_line")
    return parse_failed_ids(failed_ids).join(recovered.select("seq"), "seq", "left_anti").select("seq", "identifier", reason.alias("reason"))


def retry_documents(recovered: DataFrame) -> DataFrame:
    """Parsed documents of recovered lines, one per docid (last line wins)."""
    lines = recovered.select("shard", "byte_offset", "line").distinct()
    return documents_from_parsed(parse_lines(lines))


def replace_documents(old: DataFrame, new: DataFrame, retry_ids: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``old`` whose ``id_col`` is not retried, plus all of ``new``.

    Idempotent: merging the same re-run again gives the same table.
    """
    ids = broadcast_if_small(retry_ids.select(F.col("docid").alias(id_col)).distinct())
    kept = old.join(ids, id_col, "left_anti")
    return kept.unionByName(new.select(*old.columns))


def detection_cut(docs: DataFrame, mentions: DataFrame, all_shards: DataFrame) -> DataFrame:
    """Per shard, the largest byte offset of a document with output, and the done / to-do counts."""
    with_output = docs.join(mentions.select(F.col("identifier").alias("docid")).distinct(), "docid", "left_semi")
    cuts = with_output.groupBy("shard").agg(F.max("byte_offset").alias("cut"))
    per_doc = docs.select("shard", "byte_offset").join(cuts, "shard", "left")
    done = F.coalesce(F.col("byte_offset") < F.col("cut"), F.lit(False))
    counts = per_doc.groupBy("shard").agg(F.count(F.when(done, 1)).alias("done_docs"),
                                          F.count(F.when(~done, 1)).alias("todo_docs"))
    return (all_shards.join(cuts, "shard", "left").join(counts, "shard", "left")
            .select("shard", "cut", F.coalesce("done_docs", F.lit(0)).alias("done_docs"),
                    F.coalesce("todo_docs", F.lit(0)).alias("todo_docs")))


def split_at_cuts(docs: DataFrame, old: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Old mentions of the documents before each shard's cut, and the documents still to do.

    A shard's cut is its last document with old mentions, which may be
    partial.  Shards without old mentions are to do as a whole.
    """
    with_output = docs.join(old.select(F.col("identifier").alias("docid")).distinct(), "docid", "left_semi")
    cuts = with_output.groupBy("shard").agg(F.max("byte_offset").alias("cut"))
    placed = docs.join(broadcast_if_small(cuts), "shard", "left")
    done = placed.where(F.col("byte_offset") < F.col("cut")).select(F.col("docid").alias("identifier"))
    todo = placed.where(F.col("cut").isNull() | (F.col("byte_offset") >= F.col("cut"))).drop("cut")
    return old.join(done, "identifier", "left_semi"), todo
