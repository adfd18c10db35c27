"""Page ids, nested export records and their round trip, against plain Python."""

from __future__ import annotations

import gzip
import html
import json
from collections import Counter
from pathlib import Path

import pytest

import bruteforce
import oracle
from conftest import data_dirs
from spanlink.plans import export_jobs, inputs
from spanlink.plans.sql import reference_sql
from spanlink.sources.passages import read_tsv_corpus

FOLDERS = data_dirs()
ids = pytest.mark.parametrize("folder", FOLDERS, ids=lambda p: p.rsplit("/", 1)[-1])


def _resolved(folder):
    con = oracle.duck(folder)
    return {t: pid for t, pid, _, _ in con.sql(reference_sql("resolve_entity_ids")).fetchall()}


def _display(title: str) -> str:
    return html.unescape(title.replace("_", " "))


def _attached(links, resolved):
    out = []
    for doc_id, field, start, end, entity, ed, tag, md in links:
        d = _display(entity)
        out.append((doc_id, field, start, end, d, resolved.get(d), ed, tag, md))
    return out


def _records(keys, attached, layout):
    """key -> {array name -> sorted elements}, with [] for empty arrays."""
    recs = {k: {name: [] for name in layout} for k in keys}
    for doc_id, field, start, end, entity, eid, _, tag, md in attached:
        for name, code in layout.items():
            if field == code and doc_id in recs:
                recs[doc_id][name].append((eid, start, end, entity, (tag, md)))
    for r in recs.values():
        for name in r:
            r[name].sort(key=lambda e: (e[1], e[2], e[3]))
    return recs


def _spark_records(df, key, layout):
    out = {}
    for row in df.collect():
        out[row[key]] = {name: [(e.entity_id, e.start_pos, e.end_pos, e.entity, (e.details.tag, e.details.md_score))
                                for e in row[name]] for name in layout}
    return out


def _same_records(got, want):
    assert set(got) == set(want)
    for k in want:
        for name in want[k]:
            g, w = got[k][name], want[k][name]
            assert [e[1:4] for e in g] == [e[1:4] for e in w], (k, name)
            assert Counter(g) == Counter(w), (k, name)


def _inputs(spark, folder):
    lines = [tuple(r) for r in spark.read.parquet(f"{folder}/corpus_lines.parquet")
             .select("shard", "byte_offset", "line").collect()]
    docs = bruteforce.documents(lines)
    links = [tuple(r) for r in spark.read.parquet(f"{folder}/entity_links.parquet")
             .select("doc_id", "field", "start_pos", "end_pos", "entity", "ed_score", "tag", "md_score").collect()]
    return docs, links


@ids
def test_attach_entity_ids(spark, folder):
    _, links = _inputs(spark, folder)
    got = Counter(tuple(r) for r in export_jobs.attach_entity_ids(spark, folder).collect())
    assert got == Counter(_attached(links, _resolved(folder)))


def test_display_title_rules():
    assert _display("A_&amp;_B") == "A & B"
    assert _display("A&#95;B") == "A_B"


@ids
@pytest.mark.parametrize("layout_name", ["export_documents", "export_documents_v1"])
def test_document_export_and_files(spark, folder, layout_name, tmp_path):
    layout = ({"title": 0, "headings": 1, "body": 2} if layout_name == "export_documents"
              else {"title": 0, "body": 1})
    docs, links = _inputs(spark, folder)
    out = str(tmp_path / "out")
    df = getattr(export_jobs, layout_name)(spark, folder, out_dir=out)
    want = _records(docs, _attached(links, _resolved(folder)), layout)
    rows = df.collect()
    assert [r.docid for r in rows] == sorted(docs, key=lambda d: (docs[d]["shard"], docs[d]["byte_offset"]))
    _same_records(_spark_records(df, "docid", layout), want)
    files = sorted(Path(out, "records").glob("*.json.gz"))
    assert files
    written = [json.loads(line) for f in files for line in gzip.open(f, "rt", encoding="utf-8")]
    assert len(written) == len(docs)
    assert all(isinstance(rec[name], list) for rec in written for name in layout)


@ids
def test_explode_export_inverts_export(spark, folder):
    docs, links = _inputs(spark, folder)
    attached = _attached(links, _resolved(folder))
    want = Counter((d, f, eid, s, e, ent, tag, md) for d, f, s, e, ent, eid, _, tag, md in attached
                   if d in docs and f in (0, 1, 2))
    got_rows = export_jobs.explode_export(spark, folder).collect()
    got = Counter((r.docid, r.field, r.entity_id, r.start_pos, r.end_pos, r.entity, r.tag, r.md_score)
                  for r in got_rows)
    assert got == want
    positions = {}
    for r in got_rows:
        positions.setdefault((r.docid, r.field), []).append(r.position)
    assert all(sorted(p) == list(range(len(p))) for p in positions.values())


@ids
def test_passage_export(spark, folder, tmp_path):
    passages, _ = read_tsv_corpus(spark.read.parquet(f"{folder}/passage_lines.parquet"))
    first = {}
    for line_id, identifier, _ in sorted(map(tuple, passages.collect())):
        if identifier.isascii() and identifier.isdigit():
            first.setdefault(int(identifier), line_id)
    _, links = _inputs(spark, folder)
    attached = [(int(d), *rest) for d, *rest in _attached(links, _resolved(folder))
                if d.isascii() and d.isdigit()]
    want = _records(first, attached, {"passage": 0})
    df = export_jobs.export_passages(spark, folder, out_dir=str(tmp_path / "p"))
    assert [r.pid for r in df.collect()] == sorted(first, key=first.get)
    _same_records(_spark_records(df, "pid", {"passage": 0}), want)


@ids
def test_annotate_corpus_chains_detection_and_export(spark, folder, tmp_path):
    docs, _ = _inputs(spark, folder)
    aliases = [tuple(r) for r in spark.read.parquet(f"{folder}/aliases.parquet")
               .select("surface", "entity", "link_count").collect()]
    types = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/kb_entities.parquet")
             .select("entity", "entity_type").collect()}
    links = bruteforce.link(bruteforce.document_fields(docs), bruteforce.dictionary(aliases, types))
    layout = {"title": 0, "headings": 1, "body": 2}
    want = _records(docs, _attached(links, _resolved(folder)), layout)
    out = tmp_path / "a"
    df = export_jobs.annotate_corpus(spark, folder, out_dir=str(out))
    _same_records(_spark_records(df, "docid", layout), want)
    for part in ("mentions", "links", "records", "quarantine"):
        assert (out / part).exists(), part


def test_exports_shuffle_ids_but_no_texts(spark):
    plan = inputs.document_ids(spark, FOLDERS[0])._jdf.queryExecution().optimizedPlan().toString()
    assert "$.docid" in plan and "$.body" not in plan and "$.title" not in plan
    with_texts = {tuple(r) for r in inputs.documents(spark, FOLDERS[0]).select("docid", "shard", "byte_offset").collect()}
    assert {tuple(r) for r in inputs.document_ids(spark, FOLDERS[0]).collect()} == with_texts
