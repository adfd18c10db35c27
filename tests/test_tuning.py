"""New entities, short names, link weights and recovery from files, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import json
import math
from itertools import product

from pyspark.sql import functions as F

from spanlink.operators import linking
from spanlink.operators.clusters import nil_clusters
from spanlink.operators.linking import resolve_person_mentions
from spanlink.operators.weights import fit_weights
from spanlink.plans.recovery_jobs import retag_failed_documents


def test_spellings_and_short_forms_make_one_entity(spark):
    rows = [("d1", "Ann Lee"), ("d1", "Lee"), ("d1", "Leeds"), ("d2", "lee"), ("d2", "Kim"), ("d3", "Ann Lee"), ("d3", "Kim Ann Lee Jr"),
            ("d4", "Kim"), ("d4", " "), ("d4", "a b"), ("d5", "")]
    got = {r.name: (r.surfaces, r.mentions, r.documents) for r in nil_clusters(spark.createDataFrame(rows, "identifier string, surface string")).collect()}
    assert got == {"Ann Lee": (["Ann Lee", "Kim Ann Lee Jr", "Lee", "lee"], 5, 3), "Kim": (["Kim"], 2, 2), "Leeds": (["Leeds"], 1, 1),
                   " ": ([" "], 1, 1), "": ([""], 1, 1), "a b": (["a b"], 1, 1)}


def test_short_names_take_the_mean_of_all_longer_mentions(spark):
    names = ["Lee", "Ann Lee", "Ann Lee", "Bo Lee", "Lee", "Lee City"]
    surfaces = spark.createDataFrame([("d", 2, i * 10, i * 10 + 5, s) for i, s in enumerate(names)],
                                     "identifier string, field bigint, start_pos bigint, end_pos bigint, surface string")
    known = {"Lee": [("City", 1.0)], "Ann Lee": [("Ann", 0.75), ("Bo", 0.25)], "Bo Lee": [("Bo", 1.0)], "Lee City": [("City", 1.0)]}
    cands = spark.createDataFrame([(s, e, p, i + 1) for s, es in known.items() for i, (e, p) in enumerate(es)], "surface string, entity string, prior double, rank int")
    cands = surfaces.join(cands, "surface").drop("surface").withColumn("matched_lower", F.lit(False))
    people = spark.createDataFrame([("Ann", True), ("Bo", True), ("City", False)], "entity string, is_person boolean")
    got = {}
    for r in resolve_person_mentions(surfaces, cands, people).collect():
        got.setdefault(r.start_pos, []).append((r["rank"], r.entity, r.prior, r.resolved))
    short = [(1, "Ann", 0.5, True), (2, "Bo", 0.5, True)]
    assert sorted(got[0]) == short and sorted(got[40]) == short and got[50] == [(1, "City", 1.0, False)]


def test_fitted_weights_are_at_the_minimum(spark):
    rows = [("d", 0, i, i + 1, (i * c) % 7 / 7 - c / 9, (i + c) % 5 / 5, c == i % 3 and i != 5) for i in range(40) for c in range(1 + i % 4)]
    df = spark.createDataFrame(rows, "identifier string, field bigint, start_pos bigint, end_pos bigint, x double, y double, chosen boolean")

    def loss(w):
        total = []
        for i in range(40):
            own = [(w[0] * r[4] + w[1] * r[5], r[6]) for r in rows if r[2] == i]
            if any(c for _, c in own):
                total.append(math.log(sum(math.exp(s) for s, _ in own)) - next(s for s, c in own if c))
        return sum(total) / len(total) + 0.001 * (w[0] ** 2 + w[1] ** 2), len(total)

    x, y = fit_weights(df, ["x", "y"], "chosen").collect()
    least, examples = loss((x.weight, y.weight))
    assert abs(x.loss - least) < 1e-9 and x.examples == y.examples == examples
    assert all(loss((x.weight + a, y.weight + b))[0] > least for a, b in product((-0.05, 0, 0.05), repeat=2) if a or b)
    assert fit_weights(df.where("not chosen"), ["x", "y"], "chosen").isEmpty()


def test_only_named_shards_are_opened(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    line = lambda i: json.dumps({"docid": i, "body": "see Paris \r now"})
    (src / "part_1.jsonl").write_text(line("a") + "\n" + line("b") + "\n")
    (src / "part_2.jsonl.gz").write_bytes(gzip.compress((line("c") + "\n").encode()))
    (src / "part_3.jsonl.gz").write_bytes(b"\x1f\x8bdamaged on purpose")
    ids = [(0, f"x_1_{len(line('a')) + 1}"), (1, "x_2_0"), (2, "x_2_0"), (3, "x_9_0"), (4, "odd")]
    failed = spark.createDataFrame(ids, "seq bigint, identifier string")
    got = retag_failed_documents(spark, failed, str(src), out_dir=str(tmp_path / "out")).collect()
    assert sorted((r.identifier, r.text, r.start_pos) for r in got) == [("b", "Paris", 4), ("c", "Paris", 4)]
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out/missing")).collect())) == [(3, "x_9_0", "no_line"), (4, "odd", "unparsable")]
    assert "".join(p.read_text() for p in sorted((tmp_path / "out/lines").glob("*.txt"))) == "\n".join(map(line, "bcc")) + "\n"
    none = spark.createDataFrame([(0, "x_9_0")], "seq bigint, identifier string")
    assert retag_failed_documents(spark, none, str(src), out_dir=str(tmp_path / "none")).isEmpty()


def test_scores_are_the_same_with_and_without_sent_vectors(spark):
    key = "identifier string, field bigint, start_pos bigint, end_pos bigint"
    context = spark.createDataFrame([("d", 0, 5, 9, ["One", "odd", "two"], ["two", "none"]), ("d", 0, 12, 15, [], []), ("e", 0, 0, 1, None, ["new"])],
                                    f"{key}, left array<string>, right array<string>")
    words = spark.createDataFrame([("one", [1.0, 0.0]), ("two", [0.5, 2.0]), ("none", None)], "word string, vector array<float>")
    entities = spark.createDataFrame([("A", [1.0, 1.0]), ("B", [0.0, -1.0])], "entity string, vector array<float>")
    cands = spark.createDataFrame([("d", 0, 5, 9, e, 0.2, i) for i, e in enumerate("ABC", 1)] + [("d", 0, 12, 15, "A", 1.0, 1), ("e", 0, 0, 1, "A", 1.0, 1)],
                                  f"{key}, entity string, prior double, rank int")
    results = []
    for sent in (None, linking.WordVectors.send(words)):
        items = linking.context_items(context, words, sent)
        pruned = linking.prune_candidates(cands, items, entities, sent=sent)
        results.append([sorted(map(str, df.collect())) for df in (pruned, linking.score_local_context(pruned, items, entities, sent=sent))])
    assert results[0] == results[1]
    sims = {(r.start_pos, r.entity): r.ctx_sim for r in pruned.collect()}
    assert sims == {(5, "A"): 6.0, (5, "B"): -4.0, (5, "C"): 0.0, (12, "A"): 0.0, (0, "A"): 0.0}
    near = {(r.identifier, r.start_pos, r.entity): (r.coherence, r.n_neighbours) for r in linking.score_coherence(pruned, entities).collect()}
    assert near == {("d", 5, "A"): (2.0, 1), ("d", 5, "B"): (-1.0, 1), ("d", 5, "C"): (0.0, 1), ("d", 12, "A"): (2.0, 1), ("e", 0, "A"): (0.0, 0)}
