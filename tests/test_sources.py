"""Raw shard files: plain, gzipped, empty and several files at once."""

from __future__ import annotations

import gzip

from spanlink.sources.corpus import read_jsonl_corpus, read_jsonl_files
from spanlink.sources.passages import read_tsv_corpus, read_tsv_files


def test_jsonl_files_give_byte_offsets_and_shards(spark, tmp_path):
    """Made-up shards; shard 2 is gzipped and shard 3 is empty."""
    shard1 = ['{"docid": "a_001_0", "title": "Été", "body": "x"}', '{"docid": "b", "body": "😀 y"}', "not json"]
    shard2 = ['{"docid": "c", "headings": "h"}', '{"doc_id": "d"}']
    (tmp_path / "part_001.jsonl").write_text("\n".join(shard1) + "\n", encoding="utf-8")
    with gzip.open(tmp_path / "part_002.jsonl.gz", "wt", encoding="utf-8") as f:
        f.write("\n".join(shard2) + "\n")
    (tmp_path / "part_003.jsonl").write_text("", encoding="utf-8")
    lines = read_jsonl_files(spark, str(tmp_path))
    got = sorted(tuple(r) for r in lines.collect())
    want = []
    for shard, rows in ((1, shard1), (2, shard2)):
        offset = 0
        for line in rows:
            want.append((shard, offset, line))
            offset += len(line.encode("utf-8")) + 1
    assert got == sorted(want)
    docs, quarantine = read_jsonl_corpus(lines)
    assert sorted(r.docid for r in docs.collect()) == ["a_001_0", "b", "c"]
    assert sorted((r.shard, r.reason) for r in quarantine.collect()) == [(1, "not_json"), (2, "no_docid")]


def test_tsv_files_split_into_two_parts(spark, tmp_path):
    """Made-up passage lines with stray columns, missing tabs and padding."""
    (tmp_path / "a.tsv").write_text("1\tfirst\n2\tsecond\textra\n  3\tpadded \x1c\nnotab\n\n", encoding="utf-8")
    (tmp_path / "b.tsv").write_text("4\tfourth\n", encoding="utf-8")
    passages, rejected = read_tsv_corpus(read_tsv_files(spark, str(tmp_path)))
    assert sorted((r.identifier, r.body) for r in passages.collect()) == [
        ("1", "first"), ("3", "padded"), ("4", "fourth")]
    assert sorted(r.reason for r in rejected.collect()) == ["empty", "extra_columns", "no_tab"]


def test_byte_offsets_across_many_splits_of_one_file(spark, tmp_path):
    """A made-up shard cut into dozens of input splits still numbers bytes exactly."""
    lines = ['{"docid": "d%d", "body": "%s"}' % (i, "é" * (i % 50)) for i in range(3000)]
    (tmp_path / "shard_007.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        got = sorted((r.byte_offset, r.line) for r in read_jsonl_files(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want, offset = [], 0
    for line in lines:
        want.append((offset, line))
        offset += len(line.encode("utf-8")) + 1
    assert got == want


def test_recover_from_shard_files(spark, tmp_path):
    """Made-up shards and failure log; ids name byte offsets, one of them no line start."""
    from spanlink.plans.recovery_jobs import recover_from_shard_files

    shard0 = ['{"docid": "crawl_doc_000_0", "body": "a"}', '{"docid": "crawl_doc_000_44", "body": "é"}']
    shard1 = ['{"docid": "crawl_doc_001_0", "body": "b"}']
    src = tmp_path / "src"
    src.mkdir()
    (src / "part_000.jsonl").write_text("\n".join(shard0) + "\n", encoding="utf-8")
    with gzip.open(src / "part_001.jsonl.gz", "wt", encoding="utf-8") as f:
        f.write("\n".join(shard1) + "\n")
    second = len(shard0[0].encode("utf-8")) + 1
    failed = spark.createDataFrame(
        [(1, f"crawl_doc_000_{second}"), (2, "crawl_doc_001_0 "), (3, "crawl_doc_000_5"), (4, "crawl_doc_bad"),
         (5, f"crawl_doc_000_{second}")], "seq bigint, identifier string")
    out = tmp_path / "out"
    got = recover_from_shard_files(spark, failed, str(src), out_dir=str(out))
    assert sorted((r.seq, r.line) for r in got.collect()) == [(1, shard0[1]), (2, shard1[0]), (5, shard0[1])]
    missing = sorted((r.seq, r.reason) for r in spark.read.parquet(str(out / "missing")).collect())
    assert missing == [(3, "no_line"), (4, "unparsable")]
    assert [line for f in sorted((out / "lines").glob("part-*")) for line in f.read_text().splitlines()] == [
        shard0[1], shard1[0], shard0[1]]


def test_only_texts_of_copied_lines_are_shuffled(spark):
    line = lambda doc, body: f'{{"docid": "{doc}", "body": "{body}"}}'
    rows = [(0, 0, line("a", "old")), (0, 9, line("b", "only")), (1, 5, line("a", "new")), (1, 3, line("a", "middle")), (2, 0, line("c", "last")), (1, 8, line("c", "first"))]
    made = lambda rows: read_jsonl_corpus(spark.createDataFrame(rows, "shard int, byte_offset bigint, line string"))[0]
    expected = [("a", "new", 1, 5), ("b", "only", 0, 9), ("c", "last", 2, 0)]
    found = made(rows)
    assert sorted(map(tuple, found.select("docid", "body", "shard", "byte_offset").collect())) == expected
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    twice = made(rows + rows)
    assert sorted(map(tuple, twice.select("docid", "body", "shard", "byte_offset").collect())) == expected
