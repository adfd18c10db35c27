"""Approximate reports stay inside their stated error bounds."""

from __future__ import annotations

import bisect
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

import bruteforce
import oracle
from conftest import data_root
from spanlink.plans import corpus_jobs, report_jobs
from spanlink.plans.sql import reference_sql


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "sf0.01")


def test_entity_reach_estimates(spark, folder):
    links = spark.read.parquet(f"{folder}/entity_links.parquet").select("entity", "doc_id").collect()
    exact = defaultdict(set)
    for entity, doc in links:
        exact[entity].add(doc)
    got = {r.entity: r.documents_est for r in report_jobs.approx_entity_reach(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = []
    for entity, docs in exact.items():
        n = len(docs)
        if n <= 100:
            assert got[entity] == n, entity
        errors.append(abs(got[entity] - n) / n)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_top_surfaces_bounds(spark, folder):
    texts = Counter(r[0] for r in spark.read.parquet(f"{folder}/mentions.parquet").select("text").collect())
    n = sum(texts.values())
    got = {r.text: r.count_est for r in report_jobs.approx_top_surfaces(spark, folder).collect()}
    assert len(got) <= 100
    assert {t for t, c in texts.items() if c > n / 100} <= set(got)
    for t, est in got.items():
        assert texts[t] <= est <= texts[t] + n / 1000
        assert texts[t] >= n / 200


def test_score_quantile_ranks(spark, folder):
    groups = defaultdict(list)
    for tag, score in spark.read.parquet(f"{folder}/entity_links.parquet").select("tag", "ed_score").collect():
        if score is not None:
            groups[tag].append(score)
    for g in groups.values():
        g.sort()
    rows = report_jobs.approx_score_quantiles(spark, folder).collect()
    assert {(r.tag, r.p) for r in rows} == {(t, p) for t in groups for p in (0.01, 0.25, 0.5, 0.75, 0.99)}
    for r in rows:
        values = groups[r.tag]
        n = len(values)
        lo, hi = bisect.bisect_left(values, r.ed_score), bisect.bisect_right(values, r.ed_score)
        assert lo < hi, "not a value of the group"
        target = r.p * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_similar_entities_approx_recall(spark, folder):
    con = oracle.duck(folder)
    exact = defaultdict(set)
    for entity, _, neighbour, _ in con.sql(reference_sql("similar_entities")).fetchall():
        exact[entity].add(neighbour)
    rows = report_jobs.similar_entities_approx(spark, folder).collect()
    got = defaultdict(list)
    for r in rows:
        got[r.entity].append((r.rank, r.neighbour, r.cosine))
    recall = sum(len(exact[e] & {n for _, n, _ in got[e]}) / len(exact[e]) for e in exact) / len(exact)
    assert recall >= 0.9
    for e, items in got.items():
        items.sort()
        assert [c for _, _, c in items] == sorted((c for _, _, c in items), reverse=True)


def _shingles(body: str):
    words = [w.lower() for w in re.findall(r"[^\W_]+", body)]
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else None


def test_near_duplicates_recall_and_precision(spark, folder):
    lines = [tuple(r) for r in spark.read.parquet(f"{folder}/corpus_lines.parquet")
             .select("shard", "byte_offset", "line").collect()]
    docs = bruteforce.documents(lines)
    sets = {d: s for d, v in docs.items() if v["body"] and (s := _shingles(v["body"]))}
    truth = {}
    index = defaultdict(set)
    for d, s in sets.items():
        for sh in s:
            index[sh].add(d)
    cands = set()
    for members in index.values():
        if len(members) < 200:
            cands.update(combinations(sorted(members), 2))
    for a, b in cands:
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            truth[(a, b)] = j
    got = {(r.docid_a, r.docid_b): r.jaccard for r in corpus_jobs.near_duplicate_documents(spark, folder).collect()}
    for (a, b), j in got.items():
        true_j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert true_j >= 0.7
        assert abs(j - true_j) < 1e-9
    assert len(set(got) & set(truth)) >= 0.95 * len(truth)


def test_index_path_recall_on_clustered_vectors(spark):
    """Made-up vectors in tight groups, where the inverted-file index is cheaper than a full scan."""
    import numpy as np

    from spanlink.operators import approx

    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 32))
    rows = []
    for i in range(3000):
        v = centres[i % 60] + 0.05 * rng.normal(size=32)
        rows.append((f"e{i:05d}", "MISC", False, [float(x) for x in v / np.linalg.norm(v)]))
    kb = spark.createDataFrame(rows, "entity string, entity_type string, is_person boolean, vector array<float>")
    vecs = np.array([r[3] for r in rows], dtype=np.float64)
    vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)
    sims = vecs @ vecs.T
    np.fill_diagonal(sims, -np.inf)
    exact = np.argsort(-sims, axis=1)[:, :10]
    got = defaultdict(set)
    for r in approx.similar_entities_approx(kb).collect():
        got[r.entity].add(r.neighbour)
    recall = np.mean([len(got[rows[i][0]] & {rows[j][0] for j in exact[i]}) / 10 for i in range(len(rows))])
    assert recall >= 0.9
