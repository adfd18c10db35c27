"""Reports over mention and link tables: frequencies, profiles, agreement.

All are group-bys with map-side partial aggregation; top-k lists use a
ranking window per group, whose groups are tags or entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINK_KEY = ["doc_id", "field", "start_pos", "end_pos", "entity"]

# Stand-in for a null tag inside arrays, so that null equals null.
NULL_TAG = "\u0000"


def dedupe_links(links: DataFrame) -> DataFrame:
    """One row per (doc_id, field, start_pos, end_pos, entity): that with the largest ed_score, then the smallest tag, null last."""
    order = F.struct((-F.col("ed_score")).alias("a"), F.col("tag").isNull().alias("b"), F.col("tag").alias("c"), (-F.col("md_score")).alias("d"))
    return (links.groupBy(*LINK_KEY)
            .agg(F.min_by(F.struct("ed_score", "tag", "md_score"), order).alias("_b"))
            .select(*LINK_KEY, "_b.ed_score", "_b.tag", "_b.md_score"))


def entity_frequency(links: DataFrame) -> DataFrame:
    """Per stored title: deduplicated links, distinct documents and mean ed_score."""
    d = dedupe_links(links)
    return d.groupBy("entity").agg(F.count(F.lit(1)).alias("links"), F.count_distinct("doc_id").alias("documents"),
                                   F.avg("ed_score").alias("mean_ed_score"))


def top_entities_per_tag(links: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` most linked entities of each tag (null tag its own group).

    Two-phase top-k: entities of a tag are spread over ``buckets`` hash
    buckets, each keeps its own ``k`` best, and only those candidates are
    ranked per tag, so a tag holding most entities never sorts them all in
    one task.  The order (count descending, entity ascending) is total, so
    the result is exact.
    """
    d = dedupe_links(links)
    counts = d.groupBy("tag", "entity").agg(F.count(F.lit(1)).alias("links"))
    order = [F.desc("links"), F.asc("entity")]
    bucket = (F.abs(F.xxhash64("entity")) % buckets).alias("_b")
    local = (counts.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("tag", "_b").orderBy(*order)))
             .where(F.col("_r") <= k))
    w = Window.partitionBy("tag").orderBy(*order)
    return (local.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("tag", "rank", "entity", "links"))


def entity_cooccurrence(links: DataFrame) -> DataFrame:
    """Pairs of distinct entities sharing a (doc_id, field): field and document counts.

    A self-join on (doc_id, field) of distinct entity rows; adaptive
    execution splits a field that holds a large share of all links.
    """
    sets = links.select("doc_id", "field", "entity").distinct()
    a = sets.select("doc_id", "field", F.col("entity").alias("entity_a"))
    b = sets.select("doc_id", "field", F.col("entity").alias("entity_b"))
    pairs = a.join(b, ["doc_id", "field"]).where(F.col("entity_a") < F.col("entity_b"))
    return pairs.groupBy("entity_a", "entity_b").agg(F.count(F.lit(1)).alias("fields"),
                                                     F.count_distinct("doc_id").alias("documents"))


def document_entity_profile(links: DataFrame) -> DataFrame:
    """Per document: (entity, count) bag by count descending, links and distinct entities."""
    d = links.select(*LINK_KEY).distinct()
    per = d.groupBy("doc_id", "entity").agg(F.count(F.lit(1)).alias("count"))
    prof = per.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("k"), "entity", "count"))).alias("_e"),
        F.sum("count").alias("n_links"), F.count(F.lit(1)).alias("n_entities"))
    return prof.select("doc_id", F.transform("_e", lambda x: F.struct(x["entity"].alias("entity"),
                                                                      x["count"].alias("count"))).alias("entities"),
                       "n_links", "n_entities")


def entity_document_index(links: DataFrame) -> DataFrame:
    """Inverted index: per entity, sorted postings (doc_id, field, start_pos, end_pos) and document frequency."""
    d = links.select(*LINK_KEY).distinct()
    return d.groupBy("entity").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "field", "start_pos", "end_pos"))).alias("postings"),
        F.count_distinct("doc_id").alias("df"))


def link_mention_diff(mentions: DataFrame, links: DataFrame) -> DataFrame:
    """Keys on either side: 'both', 'mention_only' or 'link_only', and whether tags disagree."""
    key = ["doc_id", "field", "start_pos", "end_pos"]
    m = (mentions.select(F.col("identifier").alias("doc_id"), "field", "start_pos", "end_pos", "tag")
         .groupBy(*key).agg(F.collect_set(F.coalesce("tag", F.lit(NULL_TAG))).alias("m_tags")))
    lk = (links.select(*key, "tag").groupBy(*key)
          .agg(F.collect_set(F.coalesce("tag", F.lit(NULL_TAG))).alias("l_tags")))
    j = m.join(lk, key, "full")
    side = (F.when(F.col("m_tags").isNotNull() & F.col("l_tags").isNotNull(), "both")
            .when(F.col("m_tags").isNotNull(), "mention_only").otherwise("link_only"))
    differs = F.when(side == "both", ~F.arrays_overlap("m_tags", "l_tags")).otherwise(F.lit(False))
    return j.select(*key, side.alias("side"), differs.alias("tag_differs"))


def tag_distribution(mentions: DataFrame) -> DataFrame:
    """Per (field, tag): mentions, distinct documents and score statistics."""
    return mentions.groupBy("field", "tag").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("identifier").alias("documents"),
        F.avg("score").alias("mean_score"), F.min("score").alias("min_score"), F.max("score").alias("max_score"))


def external_choice(links: DataFrame) -> DataFrame:
    """The linker's entity ``ext`` for each mention key and its tag: highest ed_score, then smallest entity and tag."""
    best = F.struct(-F.col("ed_score"), F.col("entity"), F.col("tag").isNull(), F.col("tag"))
    return (links.groupBy(*LINK_KEY[:4]).agg(F.min_by(F.struct("entity", "tag"), best).alias("_e"))
            .select(*LINK_KEY[:4], F.col("_e.entity").alias("ext"), F.col("_e.tag").alias("tag")))


def linker_agreement(links: DataFrame, own_links: DataFrame) -> DataFrame:
    """Per external tag: keys linked by both, and how often the entities agree."""
    own = own_links.select(*LINK_KEY[:4], F.col("entity").alias("own"))
    return (external_choice(links).join(own, LINK_KEY[:4]).groupBy("tag")
            .agg(F.count(F.lit(1)).alias("compared"), F.count_if(F.col("ext") == F.col("own")).alias("agree"))
            .withColumn("rate", F.col("agree") / F.col("compared")))


def tag_type_mismatch(links: DataFrame, kb_entities: DataFrame) -> DataFrame:
    """Links per (detector tag, knowledge-base type); unknown titles count under a null type."""
    types = kb_entities.select("entity", "entity_type")
    j = links.select("entity", "tag").join(types, "entity", "left")
    return (j.groupBy("tag", "entity_type").agg(F.count(F.lit(1)).alias("links"))
            .withColumn("mismatch", F.coalesce(F.col("tag") != F.col("entity_type"), F.lit(True))))


def utc_date(ts: F.Column) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_week(ts: F.Column) -> F.Column:
    """The Monday (UTC) starting the ISO week of an instant."""
    d = utc_date(ts)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def entity_weekly_trend(links: DataFrame, docs: DataFrame) -> DataFrame:
    """Links and documents per (entity, ISO week of the document's arrival)."""
    d = links.select(*LINK_KEY).distinct()
    times = docs.select(F.col("docid").alias("doc_id"), utc_week(F.col("ingested_at")).alias("week"))
    j = d.join(times, "doc_id")
    return j.groupBy("entity", "week").agg(F.count(F.lit(1)).alias("links"),
                                           F.count_distinct("doc_id").alias("documents"))


def kb_coverage(kb_entities: DataFrame, links: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per entity type: entities, those with a positive alias count, those linked, and the linked share."""
    with_alias = (aliases.groupBy("entity").agg(F.sum("link_count").alias("_c")).where("_c > 0")
                  .select("entity", F.lit(True).alias("_a")))
    linked = links.select("entity").distinct().withColumn("_l", F.lit(True))
    j = kb_entities.select("entity", "entity_type").join(with_alias, "entity", "left").join(linked, "entity", "left")
    return (j.groupBy("entity_type").agg(F.count(F.lit(1)).alias("entities"), F.count("_a").alias("with_alias"),
                                         F.count("_l").alias("linked"))
            .withColumn("share_linked", F.col("linked") / F.col("entities")))


def nil_surfaces(surfaces: DataFrame, candidates: DataFrame) -> DataFrame:
    """Surfaces of mentions without any candidate, by frequency."""
    key = ["identifier", "field", "start_pos", "end_pos"]
    nil = surfaces.join(candidates.select(*key).distinct(), key, "left_anti")
    return nil.groupBy("surface").agg(F.count(F.lit(1)).alias("mentions"),
                                      F.count_distinct("identifier").alias("documents"),
                                      F.min("identifier").alias("example_doc"))


def corpus_shard_summary(parsed: DataFrame) -> DataFrame:
    """Per shard: lines, documents, malformed lines, body characters, ingestion range and bytes."""
    ok = F.col("parse_status") == "ok"
    return (parsed.groupBy("shard").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, 1)).alias("documents"),
        F.count(F.when(~ok, 1)).alias("malformed"),
        F.coalesce(F.sum(F.when(ok, F.length("body"))), F.lit(0)).cast("bigint").alias("body_chars"),
        F.min("ingested_at").alias("first_ingested"), F.max("ingested_at").alias("last_ingested"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes")))


def exact_duplicate_bodies(docs: DataFrame) -> DataFrame:
    """Groups of two or more documents with byte-identical non-empty bodies.

    Only 256-bit body hashes are shuffled to find repeated bodies; the few
    documents whose hash repeats are then grouped by the text itself, so
    equality stays exact without moving every body.
    """
    b = docs.where(F.length("body") > 0).select("docid", "body", F.sha2("body", 256).alias("_h"))
    repeated = b.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("_h")
    g = b.join(repeated, "_h", "left_semi").groupBy("_h", "body").agg(F.sort_array(F.collect_list("docid")).alias("docs"))
    return (g.where(F.size("docs") >= 2)
            .select("docs", F.size("docs").cast("bigint").alias("n"), F.length("body").cast("bigint").alias("chars")))


def prior_calibration(docs: DataFrame, links: DataFrame, priors: DataFrame) -> DataFrame:
    """How the linker's choices for each alias surface compare with the alias priors.

    Links are deduplicated on (doc_id, field, start_pos, end_pos, entity);
    their surface is the raw slice of the document field without invisible
    characters (links to unknown documents or with offsets outside the
    field are skipped).  For every alias surface the linker chose at least
    once, one row per entity that has a prior or was chosen: ``prior``
    (null when the aliases do not list the entity), ``links`` and
    ``link_share`` of the surface's links.
    """
    from spanlink.operators.spans import slice_spans

    spans = links.select(F.col("doc_id").alias("identifier"), "field", "start_pos", "end_pos", "entity").distinct()
    sliced = slice_spans(docs, spans, ["entity"]).where(F.col("surface").isNotNull())
    alias_surfaces = priors.select("surface").distinct()
    counts = (sliced.join(alias_surfaces, "surface", "left_semi")
              .groupBy("surface", "entity").agg(F.count(F.lit(1)).alias("links")))
    totals = counts.groupBy("surface").agg(F.sum("links").alias("_total"))
    listed = priors.select("surface", "entity", "prior").join(totals.select("surface"), "surface", "left_semi")
    return (listed.join(counts, ["surface", "entity"], "full").join(totals, "surface")
            .select("surface", "entity", "prior", F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
                    (F.coalesce("links", F.lit(0)) / F.col("_total")).alias("link_share")))
