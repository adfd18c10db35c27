"""Incremental jobs over a growing folder: restarts neither lose nor repeat rows."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

import bruteforce
from conftest import data_dirs
from spanlink.streaming import incremental

FOLDER = data_dirs()[0]
SCHEMA = pa.schema([("shard", pa.int32()), ("byte_offset", pa.int64()), ("line", pa.string()),
                    ("ingested_at", pa.timestamp("us", tz="UTC"))])


def _parts(spark, folder, n=4):
    pdf = spark.read.parquet(f"{folder}/corpus_lines.parquet").toPandas()
    pdf["ingested_at"] = pd.to_datetime(pdf["ingested_at"]).dt.tz_localize("UTC")
    pdf = pdf.sample(frac=1.0, random_state=7).reset_index(drop=True)
    return [pdf.iloc[i::n] for i in range(n)]


def _surfaces(spark, folder):
    aliases = [tuple(r) for r in spark.read.parquet(f"{folder}/aliases.parquet")
               .select("surface", "entity", "link_count").collect()]
    types = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/kb_entities.parquet")
             .select("entity", "entity_type").collect()}
    return bruteforce.dictionary(aliases, types)


def _line_fields(pdf):
    out = []
    for shard, offset, line in zip(pdf.shard, pdf.byte_offset, pdf.line):
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("docid"), str):
            for name, code in bruteforce.FIELDS.items():
                if isinstance(obj.get(name), str):
                    out.append(((int(shard), int(offset)), obj["docid"], code, obj[name]))
    return out


def _grow_and_run(spark, job, parts, src: Path, out: str):
    src.mkdir()
    results = []
    for step, chunk in enumerate([parts[:2], parts[2:], []]):
        for i, p in enumerate(chunk):
            table = pa.Table.from_pandas(p, preserve_index=False).cast(SCHEMA)
            pq.write_table(table, src / f"part-{step}-{i}.parquet")
        results.append(job(spark, FOLDER, out_dir=out, source=str(src), max_files_per_trigger=1))
    return results


def test_detect_incremental_restarts(spark, tmp_path):
    parts = _parts(spark, FOLDER)
    surfaces = _surfaces(spark, FOLDER)
    runs = _grow_and_run(spark, incremental.detect_incremental, parts, tmp_path / "src", str(tmp_path / "out"))
    want = Counter()
    for place, docid, code, text in _line_fields(pd.concat(parts)):
        for surface, start, end in bruteforce.matches(text, surfaces):
            want[(docid, code, surface, start, end, 1.0, surfaces[surface][2], *place)] += 1
    assert Counter(map(tuple, runs[-1].collect())) == want
    assert runs[1].count() == runs[2].count()
    assert (tmp_path / "out" / "checkpoint").exists()


def test_link_incremental_restarts(spark, tmp_path):
    parts = _parts(spark, FOLDER)
    surfaces = _surfaces(spark, FOLDER)
    runs = _grow_and_run(spark, incremental.link_incremental, parts, tmp_path / "src", str(tmp_path / "out"))
    want = Counter()
    for place, docid, code, text in _line_fields(pd.concat(parts)):
        for surface, start, end in bruteforce.matches(text, surfaces):
            entity, prior, tag = surfaces[surface]
            want[(*place, docid, code, start, end, entity, round(prior, 9), tag, 1.0)] += 1
    got = Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in runs[-1].collect())
    assert got == want


def test_ingest_volume_restarts(spark, tmp_path):
    parts = _parts(spark, FOLDER)
    runs = _grow_and_run(spark, incremental.ingest_volume_stream, parts, tmp_path / "src", str(tmp_path / "out"))
    pdf = pd.concat(parts)
    docs = {(int(s), int(o)) for (s, o), *_ in _line_fields(pdf)}
    pdf = pdf.assign(day=pdf.ingested_at.dt.date,
                     doc=[(int(s), int(o)) in docs for s, o in zip(pdf.shard, pdf.byte_offset)])
    want = {day: (len(g), int(g.doc.sum()), int((~g.doc).sum())) for day, g in pdf.groupby("day")}
    got = {r.day: (r.lines, r.documents, r.malformed) for r in runs[-1].collect()}
    assert got == want
