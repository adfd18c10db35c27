"""Alias statistics: raw surface-entity link counts to priors.

``p(entity | surface) = count(surface, entity) / count(surface)`` after
trimming surfaces, summing repeated pairs and dropping zero totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanlink.functions.text import strip_space


def alias_totals(aliases: DataFrame) -> DataFrame:
    """``(surface, entity, link_count)`` with trimmed surfaces and summed, positive totals."""
    return (aliases.select(strip_space(F.col("surface")).alias("surface"), "entity", "link_count")
            .where(F.col("surface") != "")
            .groupBy("surface", "entity").agg(F.sum("link_count").alias("link_count"))
            .where(F.col("link_count") > 0))


def alias_priors(aliases: DataFrame) -> DataFrame:
    """Prior of each entity given a surface, with its 1-based rank per surface.

    Columns ``surface, entity, link_count, prior, rank``; rank orders by prior
    descending, ties by entity ascending.  Priors of a surface sum to 1.
    """
    totals = alias_totals(aliases)
    by_surface = Window.partitionBy("surface")
    ranked = Window.partitionBy("surface").orderBy(F.desc("link_count"), F.asc("entity"))
    return (totals
            .withColumn("prior", F.col("link_count") / F.sum("link_count").over(by_surface))
            .withColumn("rank", F.row_number().over(ranked)))


def surface_ambiguity(aliases: DataFrame) -> DataFrame:
    """Per surface: number of entities, top entity and prior, entropy (nats), total count."""
    priors = alias_priors(aliases)
    return (priors.groupBy("surface").agg(
        F.count(F.lit(1)).alias("n_entities"),
        F.min_by("entity", "rank").alias("top_entity"),
        F.max("prior").alias("top_prior"),
        (-F.sum(F.col("prior") * F.log(F.col("prior")))).alias("entropy"),
        F.sum("link_count").alias("total_count")))


def top_entity_per_surface(aliases: DataFrame, kb_entities: DataFrame) -> DataFrame:
    """The highest-prior entity of every surface with its prior and type.

    Columns ``surface, entity, prior, tag``; ties go to the smallest title and
    ``tag`` is the entity's knowledge-base type, null if it has none.
    """
    top = (alias_priors(aliases).groupBy("surface")
           .agg(F.min_by(F.struct("entity", "prior"), F.struct(F.col("rank"))).alias("t"))
           .select("surface", "t.entity", "t.prior"))
    types = kb_entities.select("entity", F.col("entity_type").alias("tag"))
    return top.join(types, "entity", "left").select("surface", "entity", "prior", "tag")
