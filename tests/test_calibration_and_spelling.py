"""Calibrated scores, misspelt names and adapted aliases, on small rows made up for the tests and on the test tables."""

from __future__ import annotations

import random

import pytest
from conftest import data_dirs
from pyspark.sql import functions as F

from spanlink.operators.calibration import apply_curve, fit_curve
from spanlink.operators.misspelt import compared_form, match_misspelt
from spanlink.plans import linking_jobs


def least_error(examples: list[tuple[float, bool]]) -> float:
    """The least mean squared error of any never-falling curve: at each score, the max over starts of the min over ends of the means between."""
    scores = sorted({s for s, _ in examples})
    groups = [[y for s, y in examples if s == x] for x in scores]
    mean = lambda i, j: sum(map(sum, groups[i:j + 1])) / sum(map(len, groups[i:j + 1]))
    total = 0.0
    for k, ys in enumerate(groups):
        value = max(min(mean(i, j) for j in range(k, len(groups))) for i in range(k + 1))
        total += sum((value - y) ** 2 for y in ys)
    return total / len(examples)


def test_curve_never_falls_and_has_the_least_error(spark):
    pick = random.Random(4)
    examples = [(s := pick.choice([pick.random(), 0.5, 1.0, 0.25]), pick.random() < s) for _ in range(150)]
    df = spark.createDataFrame(examples, "score double, right boolean").repartition(5)
    curve = fit_curve(df, "score", "right")
    rows = apply_curve(df, curve, "score").orderBy("score").collect()
    assert all(a.calibrated <= b.calibrated and (a.score < b.score or a.calibrated == b.calibrated) for a, b in zip(rows, rows[1:]))
    assert abs(sum((r.calibrated - r.right) ** 2 for r in rows) / len(rows) - least_error(examples)) < 1e-12
    shares = [r.share for r in curve.orderBy("from_score").collect()]
    assert shares == sorted(set(shares))
    odd = apply_curve(spark.createDataFrame([(-1.0,), (2.0,), (None,)], "score double"), curve, "score").collect()
    assert [r.calibrated for r in odd] == [shares[0], shares[-1], None]
    assert apply_curve(df, fit_curve(df.limit(0), "score", "right"), "score").where("calibrated is not null").isEmpty()


def edits(a: str, b: str) -> int | None:
    """0 or 1 edits between two texts, None if there are more."""
    if a == b:
        return 0
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) == 1:
        return 1 if any(long[:i] + long[i + 1:] == short for i in range(len(long))) else None
    off = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
    swap = len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]
    return 1 if len(a) == len(b) and (len(off) == 1 or swap) else None


def best_match(form: str, aliases: list[tuple], least: int = 5):
    """aliases: (form, surface, entity, prior, link_count)."""
    found = [(n, -c, s, e, p) for f, s, e, p, c in aliases if len(form) >= least and abs(len(f) - len(form)) < 2 and (n := edits(form, f)) is not None]
    return (lambda m: (m[2], m[3], m[4], m[0]))(min(found)) if found else None


def test_matches_are_those_one_edit_away(spark):
    pick = random.Random(5)
    word = lambda n: "".join(pick.choice("abé𝒳 ") for _ in range(n))
    surfaces = [word(pick.randint(0, 8)) for _ in range(300)] + ["", "     ", "Abcde", "long " * 300]
    known = {(word(pick.randint(1, 8)).strip() or "x", pick.choice("EF"), 0.5, pick.randint(1, 3)) for _ in range(300)} | {(("long " * 300)[:-3], "L", 1.0, 1)}
    priors = spark.createDataFrame(sorted(known), "surface string, entity string, prior double, link_count bigint")
    asked = spark.createDataFrame([(s,) for s in surfaces], "surface string")
    got = {r.form: (r.alias_surface, r.entity, r.prior, r.edits) for r in match_misspelt(asked, priors).collect()}
    aliases = [(s.strip().lower(), s, *rest) for s, *rest in known]
    want = {f: m for s in surfaces if (m := best_match(f := s.strip().lower(), aliases))}
    assert got == want and {m[3] for m in got.values()} == {0, 1}
    assert match_misspelt(asked.limit(0), priors).isEmpty() and match_misspelt(asked, priors.limit(0)).isEmpty()


@pytest.mark.parametrize("folder", data_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_misspelt_mentions_are_none_that_have_an_alias(spark, folder):
    got = linking_jobs.link_misspelt_mentions(spark, folder).cache()
    key = ["doc_id", "field", "start_pos", "end_pos"]
    assert got.count() == got.select(*key).distinct().count()
    assert got.join(linking_jobs.link_by_prior(spark, folder), key).isEmpty()
    nil = [r[0] for r in linking_jobs.nil_surfaces(spark, folder).select(compared_form(F.col("surface"))).distinct().collect()]
    priors = linking_jobs.alias_priors(spark, folder).withColumn("form", compared_form(F.col("surface")))
    aliases = [tuple(r) for r in priors.select("form", "surface", "entity", "prior", "link_count").collect()]
    want = {m for f in nil if (m := best_match(f, aliases))}
    assert {tuple(r) for r in got.select("alias_surface", "entity", "ed_score", "edits").collect()} == want


def test_calibrated_links_keep_every_link(spark, tmp_path):
    folder = data_dirs()[0]
    got = linking_jobs.calibrate_link_scores(spark, folder, out_dir=str(tmp_path / "out")).cache()
    assert got.count() == spark.read.parquet(str(tmp_path / "out/links")).count() > 0
    assert got.where("calibrated is null or calibrated < 0 or calibrated > 1").isEmpty()
    again = apply_curve(got.drop("calibrated"), spark.read.parquet(str(tmp_path / "out/curve")), "ed_score")
    assert again.exceptAll(got).isEmpty()
