"""Training-data operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import gzip
import json
import os
import random
import re
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spanlink.llm import (decontamination, language_id, licenses, line_dedup, near_duplicates, quality_rules,
                          secrets, source_mix, token_counts, warc)
from spanlink.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(spark, rows):
    """Rows (doc_id, text) with further columns whose names clash with those that operators use inside."""
    return spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' as id", "1 as size", "2 as key", "3 as block")


ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (5, "é" * 3 + " 😀 \x1cx"), (6, "word " * 30_000)]


def test_secrets_under_layers_of_encoding():
    plain = 'token = "abcdef123"'  # made up, as are all secrets here
    for hidden in (quote(quote(plain)), base64.b64encode(plain.encode()).decode(), base64.b64encode(gzip.compress(plain.encode())).decode(),
                   base64.b64encode(base64.b64encode(plain.encode())).decode(), "".join(f"\\u{ord(c):04x}" for c in plain)):
        text = f"é before {hidden} after"
        spans, layers, cut = secrets.find_secrets(text)
        assert layers and not cut
        assert any(kind == "assign" and depth and 9 <= start < end <= len(text) - 6 for kind, start, end, depth in spans)
    assert secrets.find_secrets("password: token = abcdefgh")[0] == []  # the short value uses up the second name
    assert secrets.find_secrets(None) == ([], 0, False)


def test_secrets_in_common_forms_of_base64():
    plain = 'x' * 50 + ' token = "abcdef1234567890abcdef"'  # made up, as are all secrets here
    noise = "".join(random.Random(1).choices("abcdefghijklmnop \n", k=3000))
    one = lambda data: base64.b64encode(data).decode()
    forms = {"wrapped": base64.encodebytes(plain.encode()).decode(), "wrapped gzip": base64.encodebytes(gzip.compress((noise + plain).encode())).decode(),
             "in a path": "https://x.org/download/" + one(plain.encode()), "behind a name": "auth_" + one(plain.encode()),
             "gzip in a path": "https://x.org/download/" + one(gzip.compress(plain.encode())), "gzip behind a dash": "file-" + one(gzip.compress(plain.encode())), "two bytes": one(plain.encode("utf-16")),
             "odd bytes": one(b"\x00\x1b\xff" + plain.encode() + b"\xfe"), "mark": one(("\ufeff" + plain).encode())}
    for form, hidden in forms.items():
        text = f"before\n{hidden}\nafter it"
        spans, _, cut = secrets.find_secrets(text)
        assigned = [(start, end) for kind, start, end, depth in spans if kind == "assign" and depth]
        assert len(assigned) == 1 and not cut, (form, spans, cut)
        if "gzip" not in form:
            assert assigned[0][1] - assigned[0][0] >= 4 * len('token = "abcdef1234567890abcdef') // 3, form
    half = gzip.compress((noise + plain).encode())[:900]
    assert secrets.find_secrets(one(half))[2]


def test_secrets_in_json_inside_json_and_in_binary_data():
    inner = json.dumps({"note": 'say "hi"\n', "password": "hunter2hunter2"})  # made up, as all credentials here
    text = json.dumps({"log": json.dumps({"body": inner})})
    (kind, start, end, _), = secrets.find_secrets(text)[0]
    assert kind == "assign" and text[start:end].startswith("password") and text[start:end].endswith("hunter2hunter2")
    pick, key = random.Random(6), "AKIA" + "Q" * 16
    for planted in (key.encode(), key.encode("utf-16-le")):
        before = pick.randbytes(30_000) + b"\xff"
        text = base64.b64encode(before + planted + b"\xff" + pick.randbytes(30_000)).decode()
        (kind, start, end, _), = secrets.find_secrets(text)[0]
        assert kind == "access" and start == len(before) * 8 // 6 and abs(end - (len(before) + len(planted)) * 8 / 6) <= 2


def test_secrets_behind_large_compressed_layers():
    data = gzip.compress(b"\n" * (70 * 1024 * 1024) + b"token = abcdef123", 1)  # made up
    assert [s[0] for s in secrets.find_secrets(base64.b64encode(data).decode())[0]] == ["assign"]


def test_secrets_of_odd_rows(spark):
    assert all(r.secrets.spans == [] for r in secrets.scan_secrets(texts(spark, ODD)).collect())


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é WARC/1.1\r\n\r\n" + "x" * 1000
    rows = [(1, "http://a/", long), (7, None, long), (3, "http://b/\n", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (8, "u", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    got = {warc_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).withColumn("n", warc.page_number(F.col("record_id"))).collect() for warc_id in [r.n]}
    assert {n: (r.payload or b"").decode() for n, r in got.items()} == {n: "" if n in (1, 3) else (html or "") for n, _, html in rows}
    assert {n: r.refers_to for n, r in got.items() if r.record_type == "revisit"} == {1: "<urn:page:7>", 3: "<urn:page:7>"}
    assert got[1].payload_length == len(long.encode())
    warc.write_archives(pages, str(tmp_path / "crawls/first"))
    warc.write_archives(pages, str(tmp_path / "crawls/2026/second"))
    warc.write_archives(pages, str(tmp_path / "crawls/_unfinished"))
    assert warc.read_archives(spark, str(tmp_path / "crawls")).count() == 2 * warc.read_archives(spark, str(tmp_path / "w")).count()
    few = warc.read_archives(spark, str(tmp_path / "w"), "record_type string, target_uri string").where("record_type = 'revisit'")
    assert sorted(r.target_uri for r in few.collect()) == ["http://a/", "http://b/"]


def test_token_counts_equal_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, counter = Tokenizer.from_file(path), token_counts.TokenCounter(token_counts.Vocabulary(path))
    pick = random.Random(5)
    cases = ["", " ", "I'LL don't 's", "ΑΣ ΣΑΣ", "x<|endoftext|>y", "é ½ ² 😀👩‍👧", "a" * 500, "a\x1cb\x85c"]
    cases += ["".join(pick.choice("abcdeéß 12.,'!<|>\n") for _ in range(80)) for _ in range(300)]
    for text in cases:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_languages_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null and length(text) > 100")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(language_id.sample_labelled(docs.where(~held_out), F.col("doc_id")))
    right = language_id.identify_language(docs.where(held_out), model).agg(F.avg((F.col("language.lang") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
    odd = language_id.identify_language(texts(spark, [(1, None), (2, ""), (3, "12 — !")]), model).select("language.*").distinct().collect()
    assert [tuple(r) for r in odd] == [("und", 0.0)]


def test_frequent_lines_of_each_host(spark):
    rows = [("a" if i < 20 else None, f"menu\nown {i}\n\n menu " if i % 2 else f"own {i}") for i in range(40)] + [("b", "menu\nx"), ("a", None), ("a", "")]
    docs = spark.createDataFrame(rows, "host string, text string")
    got = line_dedup.drop_frequent_lines(docs, "host", count_col="cut").collect()
    assert len(got) == len(rows)
    assert sum(r.cut for r in got) == 40 and [r.text for r in got if r.host == "b"] == ["menu\nx"]


def test_frequent_lines_of_small_hosts(spark):
    rows = [("few", f"menu\nown {i}") for i in range(3)] + [("two", f"menu\nown {i}") for i in range(2)]
    rows += [("more", f"menu\nown {i}" if i < 9 else f"own {i}") for i in range(20)] + [("many", f"menu\nown {i}" if i < 4 else f"own {i}") for i in range(40)]
    got = line_dedup.drop_frequent_lines(spark.createDataFrame(rows, "host string, text string"), "host", count_col="cut")
    assert {r.host: r.n for r in got.groupBy("host").agg(F.sum("cut").alias("n")).collect()} == {"few": 3, "two": 0, "more": 9, "many": 0}


def test_copies_do_not_make_their_own_lines_frequent(spark):
    rows = [("s", "a long\ntext")] * 20 + [("s", f"menu\nown {i}") for i in range(20)]
    got = line_dedup.drop_frequent_lines(spark.createDataFrame(rows, "source string, text string"), "source").collect()
    assert sorted(r.text for r in got) == sorted(["a long\ntext"] * 20 + [f"own {i}" for i in range(20)])


def test_boilerplate_of_large_sources(spark):
    pick = random.Random(3)
    prose = lambda n: " ".join(pick.choice("abcdefghijklmnop") * 3 + str(pick.randrange(1000)) for _ in range(n))
    story = prose(400)
    rows = [(i, f"{prose(30)}\nsubscribe now" if i < 20 else prose(30), "s") for i in range(500)]
    rows += [(i, f"{story}\nseen {i}", "s") for i in range(500, 540)]  # near-duplicates
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: r.text for r in corpus_pipeline.drop_boilerplate(spark, docs, "").collect()}
    assert got == {i: text.removesuffix("\nsubscribe now") for i, text, _ in rows}


def test_common_lines_of_code_tables_and_dialogue_stay(spark):
    pick = random.Random(6)
    word = lambda: "".join(pick.choice("abcdefghijklmnop") for _ in range(7))
    prose = lambda n: " ".join(word() for _ in range(n))
    usual = {"code": "#include <stdio.h>\nint main(void) {{\n  {}({});\n  return 0;\n}}", "table": "| name | size |\n|------|------|\n| {} | {} |",
             "talk": "Are you {}?\nYes.\nI see.\nWhy {}?\nThank you."}
    rows = [(100 * k + i, f"{form.format(word(), word())}\n{prose(40)}\nHome About Contact Imprint", name) for k, (name, form) in enumerate(usual.items()) for i in range(60)]
    rows += [(900 + i, f"See also other pages\n{prose(40)}", name) for i, name in enumerate([*usual, "more"] * 40)]  # common in all sources
    menu = lambda name: f"\nHome About {name} Imprint"
    rows = [(doc, text.replace("\nHome About Contact Imprint", menu(source)), source) for doc, text, source in rows]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: r.text for r in corpus_pipeline.drop_boilerplate(spark, docs, "").collect()}
    assert got == {doc: text.removesuffix(menu(source)) for doc, text, source in rows}


def test_text_of_web_pages(spark):
    html = "<p class='a'>1 < 2 and 3 > 2</p><!-- no --><div>a &amp; b&nbsp;c<br/>&lt;d&gt;</div>"
    text = spark.range(1).select(line_dedup.html_lines(F.lit(html))).first()[0]
    assert text.split("\n") == ["", "1 < 2 and 3 > 2", "a & b c", "<d>", ""]


def test_licences_by_ordered_sentences(spark):
    mit = "\n".join(licenses.SENTENCES[i][0] for i in ("mit-grant", "mit-condition", "as-is"))
    wrapped = re.sub(r"(.{40,60}) ", r"\1\n", mit)
    rows = [(1, "Text.\nReleased under the MIT License.\nMore."), (2, mit), (3, wrapped), (4, "The MIT License is short."), (5, None), (6, "Licensed under CC BY-NC 4.0.")]
    got = {r.doc_id: r.licenses.licenses for r in licenses.find_licenses(texts(spark, rows)).collect()}
    assert got == {1: ["MIT"], 2: ["MIT"], 3: ["MIT"], 4: [], 5: [], 6: ["CC-BY-NC-4.0"]}


def test_every_known_licence_sentence_is_found(spark):
    forms = [(name, form.replace("*", "Some Company, Inc.")) for name, known in licenses.SENTENCES.items() for form in known]
    rows = [(i, f"/* Some code\n * {form}\n */\nint x;") for i, (_, form) in enumerate(forms)]
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(texts(spark, rows)).collect()}
    assert [(i, got[i].sentences) for i in got if got[i].sentences != [forms[i][0]]] == []
    assert {got[i].licenses[0] for i, (name, _) in enumerate(forms) if name == "mpl-2.0-title"} == {"MPL-2.0"}


def test_licences_on_own_lines_beside_wrapped_ones(spark):
    bsd = re.sub(r"(.{40,60}) ", r"\1\n", "\n".join(licenses.SENTENCES[i][0] for i in ("bsd-grant", "bsd-endorsement")).replace("*", "X"))
    rows = [(1, f"Licensed under CC BY 4.0\nby its authors\n\n{bsd}")]
    found = licenses.find_licenses(texts(spark, rows)).first().licenses
    assert found.sentences == ["cc-by-4.0-notice", "bsd-grant", "bsd-endorsement"] and found.licenses == ["BSD-3-Clause", "CC-BY-4.0"]


def test_licences_named_by_notices(spark):
    cases = [
        ("MIT License", ["MIT"]), ("The MIT License (MIT)", ["MIT"]), ("Licensed under the Apache License 2.0.", ["Apache-2.0"]),
        ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details", ["MIT"]),
        ("   Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/", ["Apache-2.0"]),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]), ("# SPDX-License-Identifier: GPL-3.0+", ["GPL-3.0"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Linux-syscall-note) OR BSD-3-Clause */", ["BSD-3-Clause", "GPL-2.0"]),
        ("SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception AND MIT", ["Apache-2.0", "MIT"]),
        ("SPDX-License-Identifier: MIT-0", ["MIT-0"]), ("SPDX-License-Identifier: MIT-Modern-Variant", []),
        ("Content is available under Creative Commons Attribution-ShareAlike 3.0 unless otherwise noted.", ["CC-BY-SA-3.0"]),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License (CC BY-NC-SA 4.0).", ["CC-BY-NC-SA-4.0"]),
        ("CC BY-SA 3.0", ["CC-BY-SA-3.0"]), ("Distributed under the Boost Software License, Version 1.0.\n(See accompanying file)", ["BSL-1.0"]),
        ("Released under the zlib license.", ["Zlib"]), ("licensed under the Eclipse Public License v2.0", ["EPL-2.0"]), ("Licence: CC0", ["CC0-1.0"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ('{\n  "license": "MIT",\n  "main": "x.js"}', ["MIT"]), ("## License\n\nMIT", ["MIT"]), ("This library is released under GPLv3.", ["GPL-3.0"]),
        ("Dual licensed under the MIT and GPL v2 licenses.", ["GPL-2.0", "MIT"]),
        ("This file is distributed under the terms of the GNU General Public License, version 2 or later.", ["GPL-2.0"]),
        ("This code is licensed under version 3 of the GNU Affero General Public License.", ["AGPL-3.0"]),
        ("We compared the MIT License with the GPL.", []), ("He studied at MIT and Apache 2.0 was new.", []), ("MIT", []), ("Apache 2.0", []),
        ("Many programs are licensed under the GPL, version 2, which is old.", []), ("A driving license is needed.", []), ("", []), (None, []),
        ("all the " + "words that are " * 20_000 + "licensed", []), ("License: " * 20_000, [])]
    got = {r.doc_id: sorted(r.licenses.licenses) for r in licenses.find_licenses(texts(spark, [(i, text) for i, (text, _) in enumerate(cases)])).collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(cases)}
    assert licenses.find_licenses(texts(spark, [])).count() == 0


def test_each_licence_is_known_by_its_identifier(spark):
    rows = list(enumerate(licenses.NAMES))
    got = {r.doc_id: r.licenses.licenses for r in licenses.find_licenses(texts(spark, [(i, f"SPDX-License-Identifier: {name}") for i, name in rows])).collect()}
    assert got == {i: [name] for i, name in rows}


def test_licences_of_common_headers(spark):
    header = ("# Some program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n"
              "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\n#\n# It comes without warranty.")
    grant = licenses.SENTENCES["bsd-grant"][0]
    clause = ("3. Neither the name of Some Company nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
              "   this software without specific prior written permission.")
    cases = [(header.format("General Public License", 3), ["GPL-3.0"]), (header.format("General Public License", 2), ["GPL-2.0"]),
             (header.format("Lesser General Public License", "2.1"), ["LGPL-2.1"]), (header.format("Affero General Public License", 3), ["AGPL-3.0"]),
             ("        GNU GENERAL PUBLIC LICENSE\n          Version 3, 29 June 2007\n\n Copyright (C) 2007", ["GPL-3.0"]), (f"Copyright (c) X\n\n{grant}", ["BSD-2-Clause"]),
             (f"{grant}\n{clause}", ["BSD-3-Clause"]), (f"{grant}\n{clause}\n{grant}", ["BSD-3-Clause", "BSD-2-Clause"]),
             ("This is free and unencumbered software released into the public domain.", ["Unlicense"])]
    got = {r.doc_id: r.licenses.licenses for r in licenses.find_licenses(texts(spark, [(i, text) for i, (text, _) in enumerate(cases)])).collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(cases)}


def measured(text):
    words, windows, seen, repeated = WORD.findall(text or ""), {}, set(), 0
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i:i + 3]), []).append(i)
    covered = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 3)}
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_quality_measurements(spark):
    pick = random.Random(2)
    rows = ODD + [(i, "".join(pick.choice(["a", "b", "ç", " ", " ", "\n", "#", "\x0b"]) for _ in range(i))) for i in range(10, 120)]
    ledger = quality_rules.quality_ledger(texts(spark, rows)).cache()
    for r in ledger.collect():
        m = r.ledger.measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == measured(r.text)
    bits = [r.ledger.failed for r in ledger.collect()]
    for r in quality_rules.ablations(ledger).collect():
        used, own = quality_rules.policy_bits(quality_rules.POLICIES[r.policy]), quality_rules.policy_bits([r.rule])
        assert (r.kept, r.failed, r.only_this) == (sum(not b & used for b in bits), sum(bool(b & own) for b in bits), sum(b & used == own for b in bits))


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (i % 700), None if i % 9 == 0 else f"s{i % 4}" if i % 50 else "tiny") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = source_mix.mix_shares(docs).join(docs, "doc_id").cache()
    assert got.count() == len(rows) and got.where("taken > 3 * size").isEmpty()
    for r in got.groupBy("source").agg(F.max("target").alias("target"), F.sum("taken").alias("taken"), F.max("source_size").alias("size")).collect():
        assert abs(r.taken - r.target) <= max(200, 0.03 * r.target) and r.target <= 3 * r.size + 1e-6
    assert sorted(map(tuple, source_mix.mix_shares(docs).collect())) == sorted(map(tuple, source_mix.mix_shares(docs.repartition(7)).collect()))
    mixed = source_mix.mix_sources(docs)
    assert mixed.where("size(doc_ids) = 0").isEmpty()
    assert mixed.agg(F.sum(F.size(source_mix.split_words(F.col("text"))))).first()[0] == got.agg(F.sum("taken")).first()[0]
    assert source_mix.mix_shares(docs.limit(0)).count() == 0


def test_shards_of_the_mix_vary_as_random_draws_do(spark):
    sizes = spark.createDataFrame([("a", 4_000_000), ("b", 3_000_000), ("c", 5_000_000), ("empty", 0)], "source string, size bigint")
    targets = source_mix.source_targets(sizes).cache()
    slots = source_mix.draw_slots(targets, shard_slots=1000).cache()
    total = slots.count()
    assert slots.select("shard", "slot").distinct().count() == total == -(-12_000_000 // 128)
    counts = slots.where(f"shard < {total // 1000}").groupBy("source_no").pivot("shard").count().collect()
    for row in counts:
        own = list(row)[1:]
        mean = sum(own) / len(own)
        spread = sum((n - mean) ** 2 for n in own) / len(own)
        assert 0.5 < spread / (mean * (1 - mean / 1000)) < 1.7  # the variance of a multinomial count, over about 90 shards
    for r in slots.groupBy("source_no").count().join(targets, "source_no").collect():
        assert abs(r["count"] - r.target / 128) <= 1


@pytest.mark.parametrize("block", [8192, 5])
def test_linked_fingerprints(spark, block):
    pick, prints = random.Random(3), set()
    for _ in range(40):
        x = pick.getrandbits(64)
        for _ in range(pick.choice([1, 1, 25])):
            prints.add(x)
            for _ in range(pick.randint(1, 5)):
                x ^= 1 << pick.randrange(64)
    root = {p: p for p in prints}

    def top(p):
        return p if root[p] == p else top(root[p])

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4:
                root[top(a)] = top(b)
    want = {}
    for p in prints:
        want.setdefault(top(p), set()).add(p)
    df = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print bigint")
    got = {}
    for r in connected_components(near_duplicates.fingerprint_links(df, 4, block)).collect():
        got.setdefault(r.root, set()).add(r.node % (1 << 64))
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_near_duplicates_of_odd_rows(spark):
    groups = near_duplicates.group_near_duplicates(texts(spark, ODD)).collect()
    assert len(groups) == len(ODD)
    assert {r.component_id for r in groups if r.doc_id in (1, 2, 3)} == {1} and {r.component_id for r in groups if r.doc_id in (4, None)} == {4}
    assert near_duplicates.group_near_duplicates(texts(spark, ODD).limit(0)).count() == 0


def test_benchmark_passages(spark):
    pick = random.Random(4)
    vocabulary = ["the", "of", "ça", "x1", "Data", "set"]
    make = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    items = [(i, make(14)) for i in range(6)] + [(6, "x1 set, x1"), (7, ""), (None, "Data data"), (9, None)]
    rows = ODD + [(100 + i, f"{make(30)}. {items[i % 7][1]}! {make(9)}") for i in range(30)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    word, windows = re.compile("[0-9a-z\x80-\U0010ffff]+"), {}
    for item, text in items:
        words = word.findall((text or "").lower())
        for a in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[a:a + 10]), set()).update([] if item is None else [str(item)])
    for block_bytes in (10**6, 100):
        for r in decontamination.find_contamination(texts(spark, rows), benchmark, ["text"], block_bytes=block_bytes).collect():
            words, hit, found = word.findall((r.text or "").lower()), set(), set()
            for window, owners in windows.items():
                for a in range(len(words) - len(window) + 1):
                    if tuple(words[a:a + len(window)]) == window:
                        hit.update(range(a, a + len(window)))
                        found |= owners
            assert (r.contamination.n_words, r.contamination.n_hit, r.contamination["items"]) == (len(words), len(hit), sorted(found))
    cleaned = decontamination.remove_contamination(texts(spark, rows), benchmark)
    assert cleaned.columns == texts(spark, rows).columns and cleaned.count() == len(rows)
