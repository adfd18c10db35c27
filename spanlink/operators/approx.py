"""Approximate and similarity reports that stay cheap on very large tables.

* distinct counts: HyperLogLog++ with exact counts below a threshold;
* quantiles: Greenwald-Khanna sketches (``percentile_approx``);
* nearest entities: vectors are compared in bounded blocks by numpy inside
  ``applyInPandas``; the exact search blocks all entities, the approximate
  one only probes the few clusters (of sampled centroids) nearest to each
  entity, an inverted-file index;
* near-duplicate bodies: MinHash signatures banded into LSH buckets, with
  every candidate pair verified by its exact Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlink.session import broadcast_if_small, ensure_checkpoint_dir

# Entities per block in vector comparisons; a block pair is one numpy matmul.
BLOCK_SIZE = 2048

# Cosines are rounded to so many digits, so that equal vectors tie wherever they are compared.
COSINE_DIGITS = 12

# Share of all entities an inverted-file search may scan before the exact
# blocked search is the cheaper plan.
EXACT_SCAN_SHARE = 0.5


def approx_distinct_documents(links: DataFrame, exact_below: int = 200, rsd: float = 0.01) -> DataFrame:
    """``entity, documents_est``: HyperLogLog++ estimates, exact for small entities.

    Entities whose estimate is below ``exact_below`` are recounted exactly
    from their distinct (entity, doc_id) pairs, a small share of the table.
    """
    est = links.groupBy("entity").agg(F.approx_count_distinct("doc_id", rsd).alias("documents_est"))
    small = est.where(F.col("documents_est") < exact_below).select("entity")
    exact = (links.select("entity", "doc_id").join(broadcast_if_small(small), "entity", "left_semi")
             .groupBy("entity").agg(F.count_distinct("doc_id").alias("_exact")))
    return (est.join(exact, "entity", "left")
            .select("entity", F.coalesce("_exact", "documents_est").cast("bigint").alias("documents_est")))


def approx_quantiles(links: DataFrame, probabilities=(0.01, 0.25, 0.5, 0.75, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """``tag, p, ed_score``: sketch quantiles of linker confidence per tag."""
    ps = list(probabilities)
    q = (links.where(F.col("ed_score").isNotNull()).groupBy("tag")
         .agg(F.percentile_approx("ed_score", ps, accuracy).alias("_q")))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("_q").alias("v"))
    return q.select("tag", F.explode(pairs).alias("_z")).select("tag", F.col("_z.p").alias("p"),
                                                                  F.col("_z.v").alias("ed_score"))


def frequent_values(df: DataFrame, col: str, k: int = 100, min_share: float = 1 / 200) -> DataFrame:
    """The ``k`` most frequent values of ``col`` with counts, among values holding at least ``min_share``.

    Counting combines partial counts on the map side, so a value holding a
    large share of all rows never reaches one task as raw rows.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count_est"))
    total = df.count()
    heavy = counts.where(F.col("count_est") >= F.lit(total * min_share))
    return heavy.orderBy(F.desc("count_est"), F.asc(col)).limit(k)


def _unit(c: str) -> F.Column:
    norm = F.sqrt(F.aggregate(F.col(c), F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    return F.transform(F.col(c), lambda x: F.when(norm > 0, x.cast("double") / norm).otherwise(0.0))


def _block_search(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["role"] == "q"]
        m = pdf[pdf["role"] == "m"].sort_values("entity")
        if q.empty or m.empty:
            return pd.DataFrame({"entity": [], "neighbour": [], "cosine": []})
        qv = np.stack(q["vector"].to_numpy()).astype(np.float64)
        mv = np.stack(m["vector"].to_numpy()).astype(np.float64)
        sims = np.round(qv @ mv.T, COSINE_DIGITS)
        qn, mn = q["entity"].to_numpy(), m["entity"].to_numpy()
        sims[qn[:, None] == mn[None, :]] = -np.inf
        take = min(k, mv.shape[0])
        idx = np.argpartition(-sims, take - 1, axis=1)[:, :take] if take < mv.shape[0] else \
            np.tile(np.arange(mv.shape[0]), (qv.shape[0], 1))
        if take < mv.shape[0]:  # more members as near as the last one taken: the first by name count
            tied = (sims >= np.take_along_axis(sims, idx, axis=1).min(axis=1)[:, None]).sum(axis=1) > take
            idx[tied] = np.argsort(-sims[tied], axis=1, kind="stable")[:, :take]
        rows_q = np.repeat(np.arange(qv.shape[0]), idx.shape[1])
        cols = idx.ravel()
        vals = sims[rows_q, cols]
        keep = np.isfinite(vals)
        return pd.DataFrame({"entity": qn[rows_q[keep]], "neighbour": mn[cols[keep]], "cosine": vals[keep]})
    return run


def probe_search(queries: DataFrame, members: DataFrame, k: int = 10, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Top ``k`` members by cosine for each query, searching the clusters it probes.

    ``queries``: ``entity, vector, cluster`` (one row per probed cluster);
    ``members``: ``entity, vector, cluster``.  Each cluster's members and
    queries are cut into blocks of about ``block_size`` by hash, and every
    (member block, query block) pair is one bounded numpy product, so a
    cluster holding a large share of entities is still spread over many
    tasks.  Returns ``entity, rank, neighbour, cosine`` with ties by
    neighbour.
    """
    mem = members.select("entity", _unit("vector").alias("vector"), "cluster")
    qry = queries.select("entity", _unit("vector").alias("vector"), "cluster")
    msz = mem.groupBy("cluster").agg(F.count(F.lit(1)).alias("_m"))
    qsz = qry.groupBy("cluster").agg(F.count(F.lit(1)).alias("_q"))
    blocks = (msz.join(qsz, "cluster")
              .select("cluster", F.ceil(F.col("_m") / block_size).cast("int").alias("nm"),
                      F.ceil(F.col("_q") / block_size).cast("int").alias("nq")))
    blocks = broadcast_if_small(blocks)
    h = F.abs(F.xxhash64("entity"))
    m_rows = (mem.join(blocks, "cluster").withColumn("mb", (h % F.col("nm")).cast("int"))
              .withColumn("qb", F.explode(F.sequence(F.lit(0), F.col("nq") - 1)))
              .select("cluster", "mb", "qb", "entity", "vector", F.lit("m").alias("role")))
    q_rows = (qry.join(blocks, "cluster").withColumn("qb", (h % F.col("nq")).cast("int"))
              .withColumn("mb", F.explode(F.sequence(F.lit(0), F.col("nm") - 1)))
              .select("cluster", "mb", "qb", "entity", "vector", F.lit("q").alias("role")))
    found = (m_rows.unionByName(q_rows).groupBy("cluster", "mb", "qb")
             .applyInPandas(_block_search(k), "entity string, neighbour string, cosine double"))
    best = found.groupBy("entity", "neighbour").agg(F.max("cosine").alias("cosine"))
    w = Window.partitionBy("entity").orderBy(F.desc("cosine"), "neighbour")
    return (best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("entity", "rank", "neighbour", "cosine"))


def similar_entities(kb_entities: DataFrame, k: int = 10, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Exact ``k`` nearest entities by cosine: every entity searches every block."""
    v = kb_entities.where(F.col("vector").isNotNull()).select("entity", "vector", F.lit(0).alias("cluster"))
    return probe_search(v, v, k, block_size)


def _centroid_order(centre: np.ndarray, vec: np.ndarray) -> np.ndarray:
    """Centroid indexes of each vector, nearest (largest dot product) first."""
    return np.argsort(-(vec @ centre.T), axis=1, kind="stable")


def _needed_probes(exact: DataFrame, v: DataFrame, centre: np.ndarray, member_k: int) -> DataFrame:
    """For each sampled (query, true neighbour): probes the query needs to reach one of the neighbour's clusters."""
    qv = v.select(F.col("entity").alias("q"), F.col("vector").alias("qv"))
    nv = v.select(F.col("entity").alias("neighbour"), F.col("vector").alias("nv"))
    rows = exact.select(F.col("entity").alias("q"), "neighbour").join(qv, "q").join(nv, "neighbour")

    def needed(frames):
        for pdf in frames:
            if pdf.empty:
                continue
            q_order = _centroid_order(centre, np.stack(pdf["qv"].to_numpy()).astype(np.float64))
            n_home = _centroid_order(centre, np.stack(pdf["nv"].to_numpy()).astype(np.float64))[:, :member_k]
            rank = np.argsort(q_order, axis=1)
            need = np.take_along_axis(rank, n_home, axis=1).min(axis=1) + 1
            yield pd.DataFrame({"needed": need.astype(np.int32)})

    return rows.mapInPandas(needed, "needed int")


def similar_entities_approx(kb_entities: DataFrame, k: int = 10, centroids: int | None = None,
                            target_recall: float = 0.95, member_k: int = 2, sample_size: int = 256,
                            block_size: int = BLOCK_SIZE, seed: int = 17) -> DataFrame:
    """Approximate ``k`` nearest entities with a self-calibrating inverted-file index.

    Centroids are a seeded sample of entity vectors (about the square root
    of the entity count, so their size is bounded by the knowledge base's
    square root); they travel in the task closure.  Every entity is a
    member of its ``member_k`` nearest clusters and searches its nearest
    clusters.  How many clusters to probe is measured, not guessed: the
    exact neighbours of a small hashed sample of entities are found by a
    full search, and the smallest probe count that reaches
    ``target_recall`` on that sample is used for everyone.  Vectors with
    little cluster structure need more probes, so the cost adapts to the
    data instead of the recall.  Returned cosines are exact.
    """
    v = kb_entities.where(F.col("vector").isNotNull()).select("entity", _unit("vector").alias("vector"))
    n = v.count()
    if n == 0:
        return probe_search(v.withColumn("cluster", F.lit(0)), v.withColumn("cluster", F.lit(0)), k, block_size)
    c = centroids or max(1, int(np.sqrt(n)))
    hashed = v.withColumn("_r", F.xxhash64("entity", F.lit(seed)))
    sample = hashed.orderBy("_r").limit(c).select("vector").collect()
    centre = np.array([r[0] for r in sample], dtype=np.float64)
    members_per = min(member_k, len(centre))

    share = min(1.0, sample_size / n)
    queries_sample = hashed.where((F.abs(F.col("_r")) % 1_000_000) < int(share * 1_000_000)).drop("_r")
    exact = probe_search(queries_sample.withColumn("cluster", F.lit(0)), v.withColumn("cluster", F.lit(0)),
                         k, block_size)
    needed = _needed_probes(exact, v, centre, members_per)
    found = needed.agg(F.percentile_approx("needed", float(target_recall), 10000)).first()[0]
    p = int(min(len(centre), max(members_per, found or len(centre))))
    if p * members_per >= EXACT_SCAN_SHARE * len(centre):
        # The index would scan most entities anyway: the blocked exact search is cheaper and exact.
        everyone = v.withColumn("cluster", F.lit(0))
        return probe_search(everyone, everyone, k, block_size)

    def assign(frames):
        for pdf in frames:
            if pdf.empty:
                continue
            vec = np.stack(pdf["vector"].to_numpy()).astype(np.float64)
            order = _centroid_order(centre, vec)[:, :p]
            yield pd.DataFrame({"entity": np.repeat(pdf["entity"].to_numpy(), p),
                                "vector": list(np.repeat(vec, p, axis=0)),
                                "cluster": order.ravel().astype(np.int32),
                                "probe": np.tile(np.arange(p, dtype=np.int32), len(pdf))})

    probed = v.mapInPandas(assign, "entity string, vector array<double>, cluster int, probe int")
    members = probed.where(F.col("probe") < members_per).select("entity", "vector", "cluster")
    queries = probed.select("entity", "vector", "cluster")
    return probe_search(queries, members, k, block_size)


def body_shingles(docs: DataFrame, size: int = 5) -> DataFrame:
    """``docid, shingles``: distinct 64-bit hashes of ``size``-word shingles of the lower-cased body.

    Bodies with fewer than ``size`` words give no row.
    """
    words = F.transform(F.regexp_extract_all("body", F.lit(r"(?U)[\p{L}\p{N}]+"), F.lit(0)), F.lower)
    d = docs.where(F.col("body").isNotNull()).select("docid", words.alias("w")).where(F.size("w") >= size)
    sh = F.transform(F.sequence(F.lit(1), F.size("w") - size + 1),
                     lambda i: F.xxhash64(F.array_join(F.slice("w", i, size), " ")))
    return d.select("docid", F.array_distinct(sh).alias("shingles"))


# Seeds of the MinHash permutations: fixed, so signatures are reproducible.
_SEEDS = np.random.default_rng(20260105).integers(1, 2**63 - 1, size=256, dtype=np.int64).astype(np.uint64)


def _mix64(z: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a fast, well-mixing bijection on 64-bit integers."""
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _minhash_udf(n: int):
    seeds = _SEEDS[:n, None]

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def minhash(shingles: pd.Series) -> pd.Series:
        out = []
        with np.errstate(over="ignore"):
            for arr in shingles:
                h = np.asarray(arr, dtype=np.int64).view(np.uint64)[None, :]
                out.append(_mix64(h ^ seeds).min(axis=1).view(np.int64))
        return pd.Series(out)

    return minhash


def near_duplicate_pairs(docs: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs ``docid_a < docid_b`` with exact shingle Jaccard at least ``threshold``.

    Documents with identical shingle sets are collapsed first, so groups of
    copies cost one signature.  MinHash signatures of ``bands x rows``
    permutations are computed by numpy in Arrow batches and checkpointed,
    then banded into buckets; bucket-mates are verified by their exact
    Jaccard similarity and finally expanded back to the documents of each
    collapsed group.  With 20 bands of 5 rows a pair at similarity 0.8 is
    a candidate with probability above 0.999.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sh = body_shingles(docs)
    sets = sh.withColumn("_set", F.sha2(F.concat_ws(",", F.array_sort("shingles").cast("array<string>")), 256))
    groups = sets.groupBy("_set").agg(F.first("shingles").alias("shingles"),
                                      F.collect_list("docid").alias("members"))
    n = bands * rows
    groups = groups.withColumn("_sig", _minhash_udf(n)("shingles")).checkpoint()
    banded = groups.select(
        "_set", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                         lambda b: F.xxhash64(F.slice("_sig", b * rows + 1, rows)))).alias("band", "bucket"))
    a = banded.select("band", "bucket", F.col("_set").alias("set_a"))
    b = banded.select("band", "bucket", F.col("_set").alias("set_b"))
    # All of these grow with the collection, though the planner takes them for small: none may be sent to every executor.
    cand = a.join(b.hint("merge"), ["band", "bucket"]).where(F.col("set_a") < F.col("set_b")).select("set_a", "set_b").distinct()
    ga = groups.select(F.col("_set").alias("set_a"), F.col("shingles").alias("sa"), F.col("members").alias("ma"))
    gb = groups.select(F.col("_set").alias("set_b"), F.col("shingles").alias("sb"), F.col("members").alias("mb"))
    jac = (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb")))
    verified = cand.join(ga.hint("merge"), "set_a").join(gb.hint("merge"), "set_b").withColumn("jaccard", jac).where(F.col("jaccard") >= threshold)
    across = (verified.select(F.explode("ma").alias("x"), "mb", "jaccard")
              .select("x", F.explode("mb").alias("y"), "jaccard"))
    within = (groups.where(F.size("members") > 1)
              .select(F.explode("members").alias("x"), F.col("members").alias("mb"))
              .select("x", F.explode("mb").alias("y"), F.lit(1.0).alias("jaccard"))
              .where(F.col("x") < F.col("y")))
    allp = across.unionByName(within)
    return allp.select(F.least("x", "y").alias("docid_a"), F.greatest("x", "y").alias("docid_b"), "jaccard") \
               .where(F.col("docid_a") != F.col("docid_b"))
