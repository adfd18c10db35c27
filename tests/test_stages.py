"""Sorting, validation, compaction, tagging, sentences, linking choices and plan shapes."""

from __future__ import annotations

import functools
import html
from collections import Counter
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

import oracle
from conftest import data_dirs
from spanlink.operators import tokens as token_ops
from spanlink.plans import detection_jobs, export_jobs, linking_jobs, report_jobs
from spanlink.plans.sql import reference_sql
from spanlink.sources.corpus import explode_fields
from spanlink.plans import inputs

FOLDER = data_dirs()[0]
ids = pytest.mark.parametrize("folder", data_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])


@ids
def test_sort_annotations(spark, folder):
    con = oracle.duck(folder)
    order = {d: o for d, o, _ in con.sql(reference_sql("document_order")).fetchall()}
    links = [tuple(r) for r in spark.read.parquet(f"{folder}/entity_links.parquet")
             .select("doc_id", "field", "start_pos", "end_pos", "entity", "ed_score", "tag", "md_score").collect()]
    want = Counter((order[r[0]], *r) for r in links if r[0] in order)
    rows = export_jobs.sort_annotations(spark, folder).collect()
    assert [r.seq for r in rows] == list(range(len(rows)))
    keys = [(r.doc_order, r.field, r.start_pos, r.end_pos, r.entity) for r in rows]
    assert keys == sorted(keys)
    assert Counter(tuple(r)[1:] for r in rows) == want


def test_compact_table_keeps_rows_and_bounds_files(spark, tmp_path):
    out = tmp_path / "c"
    got = report_jobs.compact_table(spark, FOLDER, rows_per_file=100, out_dir=str(out))
    want = Counter(tuple(r) for r in spark.read.parquet(f"{FOLDER}/mentions.parquet").collect())
    assert Counter(tuple(r) for r in got.collect()) == want
    files = list((out / "mentions").glob("*.parquet"))
    assert files and all(pq.ParquetFile(f).metadata.num_rows <= 100 for f in files)


def test_sentences_cover_tokens_once(spark):
    docs = inputs.documents(spark, FOLDER)
    fields = explode_fields(docs)
    text = {(r.identifier, r.field): r.field_text for r in fields.collect()}
    sentences = token_ops.segment_sentences(fields).collect()
    toks = Counter((r.identifier, r.field, r.token_no) for r in token_ops.tokenize(fields).collect())
    seen = Counter()
    last = {}
    for s in sorted(sentences, key=lambda s: (s.identifier, s.field, s.sentence_no)):
        key = (s.identifier, s.field)
        assert s.start_pos >= last.get(key, 0)
        last[key] = s.end_pos
        for t in s.tokens:
            raw = text[key][t.start_pos:t.end_pos]
            assert "".join(ch for ch in raw if ch not in "\u200c\ufe0f\ufeff") == t.text
            seen[(s.identifier, s.field, t.token_no)] += 1
    assert seen == toks


def _write(spark, folder, name, rows, schema):
    cols = [c.split()[0] for c in schema.split(", ")]
    spark.createDataFrame(pd.DataFrame(rows, columns=cols), schema).write.parquet(f"{folder}/{name}.parquet")


def test_context_and_coherence_overturn_the_prior(spark, tmp_path):
    """Made-up knowledge base: 'Abc' is usually the river, but river words point to the company."""
    folder = str(tmp_path)
    ts = pd.Timestamp("2026-01-05", tz="UTC")
    body = "Abc shares rose as Abc Def Co reported profit"
    _write(spark, folder, "corpus_lines", [(0, 0, '{"docid": "d0", "title": "Abc", "body": "%s"}' % body, ts)],
           "shard int, byte_offset bigint, line string, ingested_at timestamp")
    _write(spark, folder, "mentions", [("d0", 2, "Abc", 0, 3, 0.9, "ORG"), ("d0", 2, "Abc Def Co", 19, 29, 0.8, "ORG"),
                                       ("d0", 0, "Abc", 0, 3, 0.7, "LOC")],
           "identifier string, field bigint, text string, start_pos bigint, end_pos bigint, score double, tag string")
    _write(spark, folder, "aliases", [("Abc", "Abc_(river)", 6), ("Abc", "Abc_Def_Co", 4), ("Abc Def Co", "Abc_Def_Co", 5)],
           "surface string, entity string, link_count bigint")
    river, company = [1.0] + [0.0] * 31, [0.0, 1.0] + [0.0] * 30
    _write(spark, folder, "kb_entities", [("Abc_(river)", "LOC", False, river), ("Abc_Def_Co", "ORG", False, company)],
           "entity string, entity_type string, is_person boolean, vector array<float>")
    _write(spark, folder, "word_vectors", [("shares", [0.0, 2.0] + [0.0] * 30), ("profit", [0.0, 2.0] + [0.0] * 30),
                                           ("rose", None)],
           "word string, vector array<float>")
    links = {(r.field, r.start_pos): r.entity for r in linking_jobs.link_entities(spark, folder, out_dir=str(tmp_path / "o")).collect()}
    assert links[(2, 0)] == "Abc_Def_Co"
    assert links[(0, 0)] == "Abc_(river)"
    prior_only = {(r.field, r.start_pos): r.entity for r in linking_jobs.link_by_prior(spark, folder, out_dir=str(tmp_path / "p")).collect()}
    assert prior_only[(2, 0)] == "Abc_(river)"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark):
    df = spark.read.parquet(f"{FOLDER}/entity_links.parquet").where("field = 2").select("entity")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(field), EqualTo(field,2)]" in plan
    assert "ReadSchema: struct<field:bigint,entity:string>" in plan


def test_field_mapping_list_or_table(spark, tmp_path):
    """The stored mapping and the list give the same links; both at once is refused."""
    path = str(tmp_path / "fields")
    detection_jobs.field_mapping(spark).write.parquet(path)
    assert linking_jobs.field_codes(spark, fields_path=path) == {"title": 0, "headings": 1, "body": 2}
    assert linking_jobs.field_codes(spark, fields=["title", "headings", "body"]) == {"title": 0, "headings": 1,
                                                                                    "body": 2}
    with pytest.raises(ValueError):
        linking_jobs.field_codes(spark, fields=["title"], fields_path=path)
    by_list = linking_jobs.link_by_prior(spark, FOLDER, out_dir=str(tmp_path / "a"), fields=["title", "headings", "body"])
    by_table = linking_jobs.link_by_prior(spark, FOLDER, out_dir=str(tmp_path / "b"), fields_path=path)
    assert Counter(map(tuple, by_list.collect())) == Counter(map(tuple, by_table.collect()))
    title_only = linking_jobs.link_by_prior(spark, FOLDER, out_dir=str(tmp_path / "c"), fields=["title"])
    assert {r.field for r in title_only.collect()} <= {0}
