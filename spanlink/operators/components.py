"""Connected components of large graphs, as a few joins over the edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlink.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (a, b): the least node that can be reached from it.

    Large and small stars alternate: each node hands its larger neighbours to
    the least neighbour, then its smaller ones, until every node hangs on its
    root.  That takes about as many rounds as the logarithm of the longest
    path.  Least neighbours are aggregated before the shuffle and joined back,
    so no node's neighbours are ever gathered in one place.  Each round is
    written to the checkpoint folder.  Loops and repeated edges do no harm; a
    table without edges has no nodes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while before != (state := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())):
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.union(least).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
