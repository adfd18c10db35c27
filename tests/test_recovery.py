"""Resume, recovery and merges, checked against plain-Python compositions."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pytest

import bruteforce
import oracle
from conftest import data_dirs
from spanlink.plans import detection_jobs, recovery_jobs
from spanlink.plans.sql import reference_sql

ids = pytest.mark.parametrize("folder", data_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])


def _copy_tables(src: str, dst: Path, skip=()):
    dst.mkdir(parents=True, exist_ok=True)
    for p in Path(src).glob("*.parquet"):
        if p.stem not in skip:
            shutil.copy(p, dst / p.name)
    return str(dst)


def _surfaces(spark, folder):
    aliases = [tuple(r) for r in spark.read.parquet(f"{folder}/aliases.parquet")
               .select("surface", "entity", "link_count").collect()]
    types = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/kb_entities.parquet")
             .select("entity", "entity_type").collect()}
    return bruteforce.dictionary(aliases, types)


def _retry_docs(folder):
    con = oracle.duck(folder)
    rows = con.sql(reference_sql("failed_id_retry_set")).fetchall()
    return {r[0]: {"title": r[1], "headings": r[2], "body": r[3]} for r in rows}


@ids
def test_merge_recovered_mentions(spark, folder, tmp_path):
    retry = _retry_docs(folder)
    fresh = bruteforce.detect(bruteforce.document_fields(retry), _surfaces(spark, folder))
    old = [tuple(r) for r in spark.read.parquet(f"{folder}/mentions.parquet").collect()]
    want = Counter([r for r in old if r[0] not in retry] + fresh)
    merged = recovery_jobs.merge_recovered_mentions(spark, folder, out_dir=str(tmp_path / "m1"))
    assert Counter(map(tuple, merged.collect())) == want
    again_dir = _copy_tables(folder, tmp_path / "again", skip={"mentions"})
    merged.write.parquet(f"{again_dir}/mentions.parquet")
    again = recovery_jobs.merge_recovered_mentions(spark, again_dir, out_dir=str(tmp_path / "m2"))
    assert Counter(map(tuple, again.collect())) == want


@ids
def test_upsert_recovered_links(spark, folder, tmp_path):
    retry = _retry_docs(folder)
    fresh = bruteforce.link(bruteforce.document_fields(retry), _surfaces(spark, folder))
    old = [tuple(r) for r in spark.read.parquet(f"{folder}/entity_links.parquet")
           .select("doc_id", "field", "start_pos", "end_pos", "entity", "ed_score", "tag", "md_score").collect()]
    want = Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in [r for r in old if r[0] not in retry] + fresh)
    merged = recovery_jobs.upsert_recovered_links(spark, folder, out_dir=str(tmp_path / "l1"))
    got = Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in merged.collect())
    assert got == want


@ids
def test_resume_of_a_complete_run_changes_nothing(spark, folder, tmp_path):
    work = _copy_tables(folder, tmp_path / "t", skip={"mentions"})
    complete = detection_jobs.detect_mentions_gazetteer(spark, folder, out_dir=str(tmp_path / "full"))
    complete.write.parquet(f"{work}/mentions.parquet")
    resumed = detection_jobs.resume_detection(spark, work, out_dir=str(tmp_path / "r"))
    assert Counter(map(tuple, resumed.collect())) == Counter(map(tuple, complete.collect()))


@ids
def test_resume_of_an_interrupted_run_completes_it(spark, folder, tmp_path):
    """Cut each shard's output part-way through a document; resuming restores the full run."""
    work = _copy_tables(folder, tmp_path / "t", skip={"mentions"})
    complete = detection_jobs.detect_mentions_gazetteer(spark, folder, out_dir=str(tmp_path / "full"))
    rows = [tuple(r) for r in complete.collect()]
    docs = bruteforce.documents([tuple(r) for r in spark.read.parquet(f"{folder}/corpus_lines.parquet")
                                 .select("shard", "byte_offset", "line").collect()])
    place = {d: (v["shard"], v["byte_offset"]) for d, v in docs.items()}
    rows.sort(key=lambda r: (place[r[0]], r[1], r[3]))
    kept = rows[: len(rows) // 2]
    spark.createDataFrame(kept, complete.schema).write.parquet(f"{work}/mentions.parquet")
    resumed = detection_jobs.resume_detection(spark, work, out_dir=str(tmp_path / "r"))
    assert Counter(map(tuple, resumed.collect())) == Counter(rows)
