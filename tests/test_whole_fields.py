"""Fields are worked on in their own row: no token, word or vector is sorted or shuffled by itself."""

from __future__ import annotations

import json
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spanlink.operators import iterative, linking, spans, tokens
from spanlink.operators.approx import near_duplicate_pairs
from spanlink.plans import inputs, linking_jobs
from spanlink.plans.linking_jobs import link_with_model

FIELDS = "identifier string, field bigint, field_text string"
MENTIONS = "identifier string, field bigint, start_pos bigint, end_pos bigint"


def steps(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("cut", [
    lambda f: tokens.tokenize(f),
])
def test_cutting_fields_neither_sorts_nor_shuffles(spark, cut):
    df = cut(spark.createDataFrame([("a", 0, "Mr. Fox ran. (He won!) Then\n\nrest")], FIELDS))
    assert not any(step in steps(df) for step in ("Sort", "Exchange", "Window"))
    assert df.count() > 0


def test_long_field_keeps_exact_offsets(spark):
    text = "Ab \U0001F600\ufeff c. " * 3000  # made up for the test
    found = tokens.tokenize(spark.createDataFrame([("a", 0, text), ("b", 0, ""), ("c", 0, None)], FIELDS)).collect()
    assert [r.token_no for r in found] == list(range(12000))
    assert all(text[r.start_pos:r.end_pos].replace("\ufeff", "") == r.text for r in found)


def test_context_of_nested_mentions(spark):
    fields = spark.createDataFrame([("a", 0, "one New York City two")], FIELDS)
    surfaces = spark.createDataFrame([("a", 0, 4, 17, "New York City"), ("a", 0, 8, 12, "York"), ("a", 0, 5, 7, "ew")], MENTIONS + ", surface string")
    df = linking.mention_context(fields, surfaces)
    assert "Window" not in steps(df)
    assert {r.surface: (r.left, r.right) for r in df.collect()} == {
        "New York City": (["one"], ["two"]), "York": (["one", "New"], ["City", "two"]), "ew": (["one"], ["York", "City", "two"])}


def test_texts_meet_their_mentions_once(spark, tables_dir):
    lines = [(0, 0, json.dumps({"docid": "a", "title": "one New York City two", "body": "Rome"})), (0, 90, json.dumps({"docid": "b", "title": "no mention"}))]
    spark.createDataFrame(lines, "shard int, byte_offset bigint, line string").write.parquet(f"{tables_dir}/corpus_lines.parquet")
    mentions = [("a", 0, "", 4, 12, 0.5, "ORG"), ("a", 0, "", 4, 12, 0.9, None), ("a", 0, "", 4, 12, 0.9, "LOC"), ("a", 2, "", 0, 4, 1.0, "LOC"),
                ("a", 2, "", 2, 5, 1.0, "LOC"), ("a", 1, "", 0, 1, 1.0, "LOC"), ("c", 0, "", 0, 1, 1.0, "LOC")]
    columns = "identifier string, field bigint, text string, start_pos bigint, end_pos bigint, score double, tag string"
    spark.createDataFrame(mentions, columns).write.parquet(f"{tables_dir}/mentions.parquet")
    spark.createDataFrame([("Rome", "Rome", 1)], "surface string, entity string, link_count bigint").write.parquet(f"{tables_dir}/aliases.parquet")

    context = linking_jobs.mention_context(spark, str(tables_dir))
    assert not any(step in steps(context) for step in ("Exchange", "Join"))
    assert {r.surface: (r.field, r.left, r.right) for r in context.collect()} == {"New York": (0, ["one"], ["City", "two"]), "Rome": (2, [], [])}
    surfaces, rejected = linking.mention_surfaces(inputs.documents(spark, str(tables_dir)), inputs.mentions(spark, str(tables_dir)))
    assert {(r.surface, r.tag, r.score) for r in surfaces.collect()} == {("New York", "LOC", 0.9), ("Rome", "LOC", 1.0)}
    assert sorted(map(tuple, rejected.collect())) == [("a", 1, 0, 1, "bad_offsets"), ("a", 2, 2, 5, "bad_offsets"), ("c", 0, 0, 1, "unknown_document")]


def test_model_sees_one_field_at_a_time_and_the_choice_is_made_for_many(spark):
    rows = [(i, 0, s, s + 1, e, p) for i in "ab" for s in (0, 5) for e, p in (("x", 0.5), ("y", 0.5), ("z", 0.1))]
    scored = spark.createDataFrame(rows, MENTIONS + ", entity string, prior double")
    surfaces = scored.select(*linking.KEY, F.lit("PER").alias("tag"), F.lit(1.0).alias("score")).distinct()

    def model(pdf):
        assert len(pdf) == 6 and pdf["identifier"].nunique() == 1
        return pdf["prior"] * 0

    df = link_with_model(scored, surfaces, model)
    assert "FlatMapGroupsInPandas" not in steps(df)
    assert [(r.entity, round(r.ed_score, 6)) for r in df.collect()] == [("x", 0.333333)] * 4


def test_rounds_of_messages_shuffle_nothing(spark):
    scored = spark.createDataFrame([("a", 0, 0, 1, "x", 0.0), ("a", 0, 0, 1, "y", 0.0), ("a", 0, 5, 6, "z", 0.0), ("b", 0, 0, 1, "y", 0.0)],
                                   MENTIONS + ", entity string, unary double")
    vectors = spark.createDataFrame([("x", [1.0, 0.0]), ("y", [0.0, 1.0]), ("z", [1.0, 0.0])], "entity string, vector array<double>")
    df = iterative.iterate_coherence(scored, vectors)
    assert "Exchange" not in steps(df)
    beliefs = {(r.identifier, r.start_pos, r.entity): r.belief for r in df.collect()}
    assert beliefs["a", 0, "x"] == pytest.approx(2.718281828 / 3.718281828) and beliefs["b", 0, "y"] == 1


def test_near_duplicates_send_no_table_to_every_executor(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    df = near_duplicate_pairs(spark.createDataFrame([("a", text), ("b", text), ("c", text + " more")], "docid string, body string"))
    assert "Broadcast" not in steps(df)
    assert sorted((r.docid_a, r.docid_b) for r in df.collect()) == [("a", "b"), ("a", "c"), ("b", "c")]


def test_mentions_are_found_in_one_row_of_their_document(spark):
    docs = spark.createDataFrame([("a", "Old New York, Paris", None, "Rome")], "docid string, title string, headings string, body string")
    tokens_of_a = [("a", 0, 1, 4, 7, "LOC", 0.5), ("a", 0, 0, 0, 3, "PER", 1.0), ("a", 0, 2, 8, 12, "LOC", 1.0), ("a", 0, 3, 12, 13, None, None),
                   ("a", 0, 4, 14, 19, "LOC", 1.0), ("a", 2, 5, 0, 4, "LOC", 0.25)]
    toks = spark.createDataFrame(tokens_of_a, "identifier string, field bigint, token_no int, start_pos bigint, end_pos bigint, tag string, token_score double")
    df = spans.extract_mentions(docs, toks)
    assert "Window" not in steps(df)
    assert sorted((r.field, r.text, r.start_pos, r.end_pos, r.score, r.tag) for r in df.collect()) == [
        (0, "New York", 4, 12, 0.75, "LOC"), (0, "Old", 0, 3, 1.0, "PER"), (0, "Paris", 14, 19, 1.0, "LOC"), (2, "Rome", 0, 4, 0.25, "LOC")]


def test_candidates_are_dealt_out_before_they_get_vectors(spark):
    cands = spark.createDataFrame([("a", 0, 0, 1, e, p, r) for r, (e, p) in enumerate([("x", 0.5), ("y", 0.3), ("z", 0.2)], 1)], MENTIONS + ", entity string, prior double, rank int")
    vectors = spark.createDataFrame([("y", [1.0, 0.0]), ("z", [0.0, 2.0])], "entity string, vector array<double>")
    words = spark.createDataFrame([("near", [0.0, 1.0])], "word string, vector array<double>")
    context = spark.createDataFrame([("a", 0, 0, 1, ["Near"], [])], MENTIONS + ", left array<string>, right array<string>")
    items = linking.context_items(context, words)
    pruned = linking.prune_candidates(cands, items, vectors, keep_prior=1, keep_context=1)
    assert "Window" not in steps(pruned)
    assert sorted((r.entity, r.ctx_sim, r.kept_by) for r in pruned.collect()) == [("x", 0.0, "prior"), ("z", 2.0, "context")]
    for df in (linking.score_coherence(cands, vectors), linking.score_local_context(cands, items, vectors)):
        gathered = steps(df)[steps(df).index("collect_list(struct(" if "collect_list(struct(" in steps(df) else "collect_list("):]
        assert "Exchange" not in gathered[:gathered.index("BroadcastHashJoin")]


def test_offsets_of_a_large_batch_take_little_memory():
    pieces, fields = 1_000_000, 4
    lengths = pa.ListArray.from_arrays(pa.array(range(0, pieces + 1, pieces // fields), pa.int32()), pa.array(np.full(pieces, 5000, np.int32)))
    tracemalloc.start()
    try:
        sums = tokens.sums_before.func(lengths)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2 * lengths.flatten().nbytes
    expected = np.arange(pieces // fields) * 5000
    assert all((own.values.to_numpy() == expected).all() for own in sums)
