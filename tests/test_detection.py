"""Dictionary detection and prior linking against a plain-Python scan."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce
from conftest import data_dirs
from spanlink.operators import gazetteer
from spanlink.plans import detection_jobs
from spanlink.sources.passages import read_tsv_corpus


def _kb(spark, folder):
    aliases = [tuple(r) for r in spark.read.parquet(f"{folder}/aliases.parquet")
               .select("surface", "entity", "link_count").collect()]
    types = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/kb_entities.parquet")
             .select("entity", "entity_type").collect()}
    return bruteforce.dictionary(aliases, types)


def _rounded(rows):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("folder", data_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_corpus_detection_and_linking_match_scan(spark, folder):
    lines = [tuple(r) for r in spark.read.parquet(f"{folder}/corpus_lines.parquet")
             .select("shard", "byte_offset", "line").collect()]
    fields = bruteforce.document_fields(bruteforce.documents(lines))
    surfaces = _kb(spark, folder)
    got = detection_jobs.detect_mentions_gazetteer(spark, folder)
    assert _rounded(map(tuple, got.collect())) == _rounded(bruteforce.detect(fields, surfaces))
    links = detection_jobs.document_entities(spark, folder)
    assert _rounded(map(tuple, links.collect())) == _rounded(bruteforce.link(fields, surfaces))


@pytest.mark.parametrize("folder", data_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_passage_detection_matches_scan(spark, folder):
    passages, _ = read_tsv_corpus(spark.read.parquet(f"{folder}/passage_lines.parquet"))
    first = {}
    for line_id, identifier, body in sorted(map(tuple, passages.collect())):
        first.setdefault(identifier, body)
    fields = [(i, 0, body) for i, body in first.items()]
    surfaces = _kb(spark, folder)
    got = detection_jobs.detect_passage_mentions(spark, folder)
    assert _rounded(map(tuple, got.collect())) == _rounded(bruteforce.detect(fields, surfaces))
    links = detection_jobs.link_passages_by_prior(spark, folder)
    assert _rounded(map(tuple, links.collect())) == _rounded(bruteforce.link(fields, surfaces))


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]),
                          schema).write.parquet(f"{folder}/{name}.parquet")


def test_odd_text_cases(spark, tables_dir):
    """Made-up lines: invisible characters inside names, emoji, overlaps, letters next to a surface."""
    folder = str(tables_dir)
    texts = [
        "Port Xyz met Port Xyz Harbour in Port\u200cXyz.",
        "\U0001F600 Abc and Abc Def Co, not xAbc or Abcx; A & B Co! (A & B Co)",
        "\ufeffAbc\ufe0f Def Co",
        "",
        "Ab\u200c\u200c\u200cc",
    ]
    lines = [(0, 100 * i, f'{{"docid": "d{i}", "title": null, "body": {pd.io.json.ujson_dumps(t)}}}',
              pd.Timestamp("2026-01-05", tz="UTC")) for i, t in enumerate(texts)]
    lines.append((0, 999, '{"docid": "broken", "body": "Abc', pd.Timestamp("2026-01-05", tz="UTC")))
    _write(spark, folder, "corpus_lines", lines, "shard int, byte_offset bigint, line string, ingested_at timestamp")
    aliases = [("Port Xyz", "Port_Xyz", 5), ("Port Xyz Harbour", "Port_Xyz_Harbour", 2), (" Abc ", "Abc", 3),
               ("Abc", "Abc_(river)", 3), ("Abc Def Co", "Abc_Def_Co", 1), ("A & B Co", "A_&amp;_B_Co", 4),
               ("Zero", "Zero", 0)]
    _write(spark, folder, "aliases", aliases, "surface string, entity string, link_count bigint")
    kb = [("Port_Xyz", "LOC", False, None), ("Abc", "LOC", False, None), ("A_&amp;_B_Co", "ORG", False, None)]
    _write(spark, folder, "kb_entities", kb, "entity string, entity_type string, is_person boolean, vector array<float>")
    raw = {f"d{i}": t for i, t in enumerate(texts)}
    surfaces = bruteforce.dictionary(aliases, {"Port_Xyz": "LOC", "Abc": "LOC", "A_&amp;_B_Co": "ORG"})
    expected = bruteforce.detect([(d, 2, t) for d, t in raw.items()], surfaces)
    got = [tuple(r) for r in detection_jobs.detect_mentions_gazetteer(spark, folder).collect()]
    assert Counter(got) == Counter(expected)
    by_text = {(r[0], r[3]): r for r in got}
    assert by_text[("d0", 13)][2] == "Port Xyz Harbour"
    assert ("d0", 33) not in by_text
    assert by_text[("d2", 1)][3:5] == (1, 12)
    assert by_text[("d4", 0)][2:5] == ("Abc", 0, 6)
    assert not any(r[0] == "d1" and r[2] == "Abc" and r[3] in (33, 42) for r in got)


def test_automaton_and_join_find_the_same(spark):
    names = ["a", "a b", "b c d", "(a)", "c.", "a b c e", "d", "A-B", "é f"]  # made up; names that begin, end and hold each other
    dictionary = (spark.createDataFrame([(n, f"E{i}", 0.5, "ORG") for i, n in enumerate(names)], "surface string, entity string, prior double, tag string")
                  .withColumn("first_piece", F.regexp_extract("surface", gazetteer._FIRST_PIECE, 0))
                  .withColumn("n_pieces", F.size(F.regexp_extract_all("surface", F.lit(gazetteer.PIECE_PATTERN), F.lit(0)))))
    pick = random.Random(7)
    texts = ["".join(pick.choice(["a", "b", "c", "d", "e", " ", " ", "(", ")", ".", "-", "A", "B", "é f", "‌", "﻿", "\n", "😀"]) for _ in range(40)) for _ in range(300)]
    fields = spark.createDataFrame([(str(i), 2, t) for i, t in enumerate([*texts, "", None])], "identifier string, field bigint, field_text string")
    rows = lambda df: sorted(map(tuple, df.select("identifier", "start_pos", "end_pos", "text", "entity").collect()))
    found = rows(gazetteer.match_dictionary(fields, dictionary))
    assert len(found) > 500 and found == rows(gazetteer.join_dictionary(fields, dictionary))
