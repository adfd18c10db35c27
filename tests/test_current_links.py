"""A document that arrives again replaces its old links, in any order and after any stop; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from conftest import data_dirs
from pyspark.sql import functions as F

from spanlink.plans import inputs
from spanlink.plans.detection_jobs import document_entities
from spanlink.streaming import current_links
from spanlink.streaming.current_links import current_documents, keep_links_current

LINES = [("a", 1, 0, 1, "Paris"), ("a", 1, 90, 3, "Rome and Paris"), ("a", 2, 0, 2, "Oslo"), ("b", 1, 200, 5, "Oslo"), ("b", 1, 300, 5, "nothing here"),
         ("c", 3, 0, 1, "Rome"), ("c", 2, 50, 1, "Paris"), ("d", 4, 0, 9, None)]
WANT = [("a", 0, 4, "Rome", 1, 90), ("a", 9, 14, "Paris", 1, 90), ("c", 0, 4, "Rome", 3, 0)]


def write_lines(spark, rows, path):
    day = lambda n: dt.datetime(2026, 1, n)
    lines = [(s, o, json.dumps({"docid": i, "body": t}) if t else "{broken", day(n)) for i, s, o, n, t in rows]
    spark.createDataFrame(lines, "shard int, byte_offset bigint, line string, ingested_at timestamp").coalesce(1).write.mode("append").parquet(path)


def found(df):
    return sorted((r.doc_id, r.start_pos, r.end_pos, r.entity, r.shard, r.byte_offset) for r in df.collect())


@pytest.fixture()
def base(spark, tmp_path):
    names = ["Paris", "Rome", "Oslo"]
    spark.createDataFrame([(n, n, 2) for n in names], "surface string, entity string, link_count bigint").write.parquet(f"{tmp_path}/aliases.parquet")
    spark.createDataFrame([(n, "LOC") for n in names], "entity string, entity_type string").write.parquet(f"{tmp_path}/kb_entities.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("seed", [1, 2])
def test_latest_line_wins_in_any_order(spark, base, seed):
    lines = random.Random(seed).sample(LINES, len(LINES))
    run = lambda: keep_links_current(spark, base, out_dir=f"{base}/out", source=f"{base}/lines", max_files_per_trigger=1, buckets=3)
    for part in (lines[:3], lines[3:4], lines[4:]):
        write_lines(spark, part, f"{base}/lines")
        got = run()
        documents = current_documents(spark, f"{base}/out")
        assert documents.count() == documents.select("docid").distinct().count()
    assert found(got) == found(run()) == WANT
    assert [tuple(r) for r in spark.read.parquet(f"{base}/out/quarantine").select("shard", "reason").collect()] == [(4, "not_json")]


def test_a_stopped_batch_is_made_up_for(spark, base, monkeypatch):
    run = lambda: keep_links_current(spark, base, out_dir=f"{base}/out", source=f"{base}/lines")
    write_lines(spark, LINES[:2], f"{base}/lines")
    run()
    write_lines(spark, LINES[2:], f"{base}/lines")
    update = current_links._update

    def stopped(*args):
        update(*args)
        raise RuntimeError("stopped after writing, before the batch was noted")

    monkeypatch.setattr(current_links, "_update", stopped)
    with pytest.raises(Exception, match="stopped after writing"):
        run()
    monkeypatch.undo()
    assert found(run()) == WANT


def test_one_pass_equals_the_batch_job(spark):
    folder = data_dirs()[0]
    got = keep_links_current(spark, folder)
    lines = inputs.parsed_lines(spark, folder).where("parse_status = 'ok'")
    latest = lines.groupBy("docid").agg(F.max(F.struct("ingested_at", "shard", "byte_offset")).alias("t"), F.max(F.struct("shard", "byte_offset")).alias("p"))
    same = latest.where("t.shard = p.shard AND t.byte_offset = p.byte_offset").select(F.col("docid").alias("doc_id"))
    want = document_entities(spark, folder)
    assert got.select(*want.columns).join(same, "doc_id").exceptAll(want.join(same, "doc_id")).isEmpty()
    assert want.join(same, "doc_id").count() == got.join(same, "doc_id").count() > 0
