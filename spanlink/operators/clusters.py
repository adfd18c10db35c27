"""Group surfaces that no alias covers into proposed new entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlink.functions.text import strip_space
from spanlink.operators.components import connected_components
from spanlink.operators.linking import parts_of_names
from spanlink.session import ensure_checkpoint_dir


def nil_clusters(nil: DataFrame) -> DataFrame:
    """``name, surfaces, mentions, documents`` for each group of spellings and short forms of one name.

    ``nil`` has one row per mention with its ``identifier`` and ``surface``.
    Surfaces are joined if only their case differs, or if one document
    mentions both and the longer holds the shorter as whole words.  Blank
    surfaces join nothing.  The name is the most frequent surface (then the
    longest, then the smallest).
    """
    ensure_checkpoint_dir(nil.sparkSession)
    counts = nil.groupBy("identifier", "surface").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    named = counts.where(strip_space(F.col("surface")) != "").select("identifier", "surface")
    distinct = named.select("surface").distinct()
    least = distinct.groupBy(F.lower("surface").alias("low")).agg(F.min("surface").alias("b"))
    spellings = distinct.select(F.col("surface").alias("a"), F.lower("surface").alias("low")).join(least, "low").select("a", "b")
    short = named.select("identifier", F.col("surface").alias("a"), F.explode(parts_of_names("surface")).alias("surface"))
    short_forms = short.join(named, ["identifier", "surface"]).select("a", F.col("surface").alias("b"))
    roots = connected_components(spellings.union(short_forms)).withColumnRenamed("node", "surface")
    placed = counts.join(roots, "surface", "left").withColumn("root", F.coalesce("root", "surface"))
    surfaces = placed.groupBy("root", "surface").agg(F.sum("n").alias("n"))
    first = F.struct(-F.col("n"), -F.char_length("surface"), "surface")
    groups = surfaces.groupBy("root").agg(F.min_by("surface", first).alias("name"), F.sort_array(F.collect_list("surface")).alias("surfaces"),
                                          F.sum("n").alias("mentions"))
    documents = placed.groupBy("root").agg(F.count_distinct("identifier").alias("documents"))
    return groups.join(documents, "root").select("name", "surfaces", "mentions", "documents")
