"""Properties of the stages whose output is ours to define: tagger detection, user models, iteration."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from conftest import data_dirs
from spanlink.plans import detection_jobs, inputs, linking_jobs

FOLDER = data_dirs()[0]


def prior_only(pdf):
    """A user model that scores candidates by prior alone."""
    return np.log(pdf["prior"])


def test_user_model_by_prior_agrees_with_prior_linking(spark, tmp_path):
    by_model = {(r.doc_id, r.field, r.start_pos, r.end_pos): (r.entity, r.tag, r.md_score)
                for r in linking_jobs.link_with_user_model(spark, FOLDER, model=prior_only,
                                                           out_dir=str(tmp_path / "m")).collect()}
    by_prior = {(r.doc_id, r.field, r.start_pos, r.end_pos): (r.entity, r.tag, r.md_score)
                for r in linking_jobs.link_by_prior(spark, FOLDER, out_dir=str(tmp_path / "p")).collect()}
    assert by_model == by_prior


def test_link_entities_links_every_mention_with_candidates(spark, tmp_path):
    links = linking_jobs.link_entities(spark, FOLDER, out_dir=str(tmp_path / "l")).collect()
    cands = linking_jobs.generate_candidates(spark, FOLDER).collect()
    keys = {(r.identifier, r.field, r.start_pos, r.end_pos) for r in cands}
    allowed = defaultdict(set)
    for r in cands:
        allowed[(r.identifier, r.field, r.start_pos, r.end_pos)].add(r.entity)
    got = [((r.doc_id, r.field, r.start_pos, r.end_pos), r.entity, r.ed_score) for r in links]
    assert {k for k, _, _ in got} == keys
    assert len(got) == len(keys)
    assert all(e in allowed[k] and 0.0 < s <= 1.0 for k, e, s in got)


def test_iterative_beliefs_are_distributions(spark):
    rows = linking_jobs.score_coherence_iterative(spark, FOLDER).collect()
    total = defaultdict(float)
    for r in rows:
        total[(r.identifier, r.field, r.start_pos, r.end_pos)] += r.belief
        assert 1 <= r.rounds <= 10
    assert rows and all(abs(t - 1.0) < 1e-9 for t in total.values())


def test_tagger_detection_spans_stay_in_sentences(spark, tmp_path):
    out = str(tmp_path / "d")
    mentions = detection_jobs.detect_mentions(spark, FOLDER, out_dir=out).collect()
    docs = {r.docid: r for r in inputs.documents(spark, FOLDER).collect()}
    names = {0: "title", 1: "headings", 2: "body"}
    for m in mentions:
        raw = getattr(docs[m.identifier], names[m.field])[m.start_pos:m.end_pos]
        assert "".join(ch for ch in raw if ch not in "\u200c\ufe0f\ufeff") == m.text
        assert m.tag == "MISC" and 0.0 < m.score <= 1.0
    sentences = spark.read.parquet(f"{out}/tagged").where("status = 'ok'").groupBy(
        "identifier", "field", "sentence_no").agg({"start_pos": "min", "end_pos": "max"}).collect()
    spans = defaultdict(list)
    for s in sentences:
        spans[(s.identifier, s.field)].append((s["min(start_pos)"], s["max(end_pos)"]))
    for m in mentions:
        assert any(a <= m.start_pos and m.end_pos <= b for a, b in spans[(m.identifier, m.field)])
    for part in ("fields", "quarantine", "failures", "mentions"):
        assert (tmp_path / "d" / part).exists()
