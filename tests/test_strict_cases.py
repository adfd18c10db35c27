"""Cases that looser readings of text would get wrong; all rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from spanlink.operators.approx import similar_entities
from spanlink.operators.gazetteer import match_dictionary
from spanlink.operators.reports import dedupe_links
from spanlink.operators.spans import attach_spans
from spanlink.operators.tokens import segment_sentences
from spanlink.sources.corpus import parse_lines


def test_lines_have_to_be_one_object(spark):
    lines = ['{"docid":"a","body":"x"}', ' {"docid":"b"} ', '{"docid":"c"} garbage', '{"docid":"d"}{"docid":"e"}', '{"docid":"f"', '[1]', "", '{"docid":1}',
             '{"docid":"a"},"x":1', '{"docid":"a"},{"docid":"b"}', '{"docid":"a"},null', '{"docid":"g","body":"x","body":"y"}']
    df = spark.createDataFrame([(0, i, line) for i, line in enumerate(lines)], "shard int, byte_offset bigint, line string")
    got = [r.parse_status for r in parse_lines(df).orderBy("byte_offset").collect()]
    assert got == ["ok", "ok", "not_json", "not_json", "not_json", "not_json", "not_json", "no_docid", "not_json", "not_json", "not_json", "ok"]
    assert parse_lines(df).where("docid = 'g'").first().body == "y"


def test_any_number_of_invisible_characters_inside_a_name(spark):
    gap = "‌"
    text = f"{gap}see (A){gap} {gap}(B){gap} {gap}{gap} (C){gap}{gap} (D) there"
    fields = spark.createDataFrame([("d", 2, text)], "identifier string, field bigint, field_text string")
    surface = "(A) (B)  (C) (D)"
    dictionary = spark.createDataFrame([(surface, "(", 16, "E", 1.0, "ORG")],
                                       "surface string, first_piece string, n_pieces int, entity string, prior double, tag string")
    n_pieces = len([c for c in surface if c in "()ABCD"]) + 3
    found = match_dictionary(fields, dictionary.withColumn("n_pieces", F.lit(n_pieces))).collect()
    assert [(r.text, text[r.start_pos:r.end_pos].replace(gap, "")) for r in found] == [(surface, surface)]


def test_stops_inside_numbers_names_and_abbreviations_end_nothing(spark):
    text = "Server 10.0.0.1 is up. See abc.com, e.g. today, for 3.5 days... Then J. Doe left the U.S. for good! Really?\n\nNew part"
    fields = spark.createDataFrame([("d", 2, text)], "identifier string, field bigint, field_text string")
    rows = segment_sentences(fields).orderBy("sentence_no").collect()
    assert [text[r.start_pos:r.end_pos] for r in rows] == [
        "Server 10.0.0.1 is up.", "See abc.com, e.g. today, for 3.5 days...", "Then J. Doe left the U.S. for good!", "Really?", "New part"]


def test_closing_quotes_and_brackets_belong_to_the_sentence(spark):
    text = 'He said "Go." Then he left. (All of it!) "What?" she asked.'
    fields = spark.createDataFrame([("d", 2, text)], "identifier string, field bigint, field_text string")
    rows = segment_sentences(fields).orderBy("sentence_no").collect()
    assert [text[r.start_pos:r.end_pos] for r in rows] == ['He said "Go."', "Then he left.", "(All of it!)", '"What?"', "she asked."]


def test_tag_of_equally_sure_links(spark):
    rows = [("d", 0, 0, 1, "e", 0.5, tag, 0.9) for tag in (None, "PER", "LOC")]
    links = spark.createDataFrame(rows, "doc_id string, field bigint, start_pos bigint, end_pos bigint, entity string, ed_score double, tag string, md_score double")
    assert [dedupe_links(links.repartition(n, "tag")).first().tag for n in (1, 3)] == ["LOC", "LOC"]


def test_spans_of_rows_that_differ_in_text_only(spark):
    docs = spark.createDataFrame([("d", None, None, "some text")], "docid string, title string, headings string, body string")
    rows = [("d", 2, "some", 0, 4, 0.9, "ORG"), ("d", 2, "Some", 0, 4, 0.9, "ORG"), ("d", 2, "some", 0, 4, 0.9, "ORG")]
    mentions = spark.createDataFrame(rows, "identifier string, field bigint, text string, start_pos bigint, end_pos bigint, score double, tag string")
    assert len(attach_spans(docs, mentions).first().spans) == 2


def test_equally_near_entities_rank_by_name(spark):
    rows = [(f"e{i:02}", [3.0, 4.0, 0.1]) for i in range(60)] + [("far", [-3.0, 1.0, 0.0])]
    df = spark.createDataFrame(rows, "entity string, vector array<float>")
    for block_size in (7, 2048):
        got = {}
        for r in similar_entities(df, k=10, block_size=block_size).orderBy("rank").collect():
            got.setdefault(r.entity, []).append(r.neighbour)
        names = [name for name, _ in rows[:60]]
        assert all(got[e] == [n for n in names if n != e][:10] for e in [*names, "far"])
