"""Token alignment, ranked search and the byte-pair codec against plain Python and the tokenizer libraries."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from spanlink.llm import bpe_stream, jobs, lexical_search, token_alignment
from spanlink.llm.token_counts import byte_symbols

#: Made up for the tests, like all texts here: nulls, repeated rows, odd white space, special strings and long words.
ODD = [(1, None), (2, ""), (3, " "), (4, "  a  "), (5, "a▁b"), (6, "\r\n x\r\n"), (None, "é 😀<|endoftext|> <s> </s>"), (7, "same"), (7, "same"),
       (8, "\x00 a\x1cb\x85c"), (9, "x" * 5000), (10, "ａ ﬁ ²"), (11, "\n\nfoo\t bar  baz \n"), (12, "a b " * 3000), (13, "'s I'LL don't")]


def docs_of(spark, rows):
    """Rows (doc_id, text) with columns whose names clash with those that operators use inside."""
    return spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' as id", "1 as block", "2 as rank", "3 as tokens", "4 as doc")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: [(x is None, str(type(x)), x or 0) if not isinstance(x, str) else (False, "", x) for x in r])


def odd_documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))


def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))


def test_streamed_tokens_equal_the_library():
    path, known, pick = tokenizer("byte_bpe_50k.json"), library(), random.Random(1)
    codec = bpe_stream.BytePairCodec(path, window=1)  # the smallest window that the merges allow
    assert codec.window < 1000
    words = [b.decode() for b in codec.bytes_of if b.isalpha()]
    texts = [text or "" for _, text in ODD] + ["".join(pick.choice(words) for _ in range(500)) for _ in range(60)]
    texts += ["".join(pick.choice(letters) for _ in range(n)) for letters in ("ab", "-=_", "  \n\ta", "éè😀ab", "aA0 .'　") for n in (10, 1000, 4000)]
    for text in texts:
        tokens = np.frombuffer(codec.encode(text), dtype="<i4")
        assert tokens.tolist() == known.encode(text, add_special_tokens=False).ids
        assert codec.decode(tokens) == text
    for _ in range(300):
        broken = [codec.first[pick.choice(b"\xf0\x9f\x98\x80\xe2\x82a\xed\xa0\xc0\xff")] for _ in range(8)]
        assert codec.decode(np.array(broken)) == known.decode(broken, skip_special_tokens=False)


def test_merges_out_of_order_are_refused(tmp_path):
    (tmp_path / "t.json").write_text('{"model": {"type": "BPE", "merges": ["ab c", "a b"], "vocab": {}}, "normalizer": null, "added_tokens": [],'
                                     ' "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": false}}')
    with pytest.raises(ValueError, match="out of order"):
        bpe_stream.BytePairCodec(tmp_path / "t.json")


def test_encoded_documents_as_digests(spark):
    known, folder = library(), os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ids = {r.doc_id: known.encode(r.text or "", add_special_tokens=False).ids for r in odd_documents(spark).select("doc_id", "text").collect()}
    for r in jobs.encoded_documents(spark, folder).collect():
        own = ids[r.doc_id]
        assert r.n_tokens == len(own) and r.ids_sha256 == hashlib.sha256(np.array(own, dtype="<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(known.decode(own, skip_special_tokens=False).encode()).hexdigest()


def test_codec_of_odd_rows(spark):
    path = tokenizer("byte_bpe_50k.json")
    back = bpe_stream.decode_tokens(bpe_stream.encode_texts(docs_of(spark, ODD), path), path)
    assert all(r.decoded == (r.text or "") for r in back.collect())
    assert bpe_stream.encode_texts(docs_of(spark, ODD).limit(0), path).count() == 0


def aligned(rows):
    """What ``align_tokenizers`` returns, from whole texts and all pairs of tokens that overlap."""
    import sentencepiece

    a, b = library(), sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    byte_of = {c: i for i, c in enumerate(byte_symbols())}
    found, held = [], Counter()
    for doc, text in rows:
        x, y = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        parts = [[bytes(byte_of[c] for c in a.id_to_token(t)) for t in x],
                 [bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode() for t in y]]
        if not text or any(b"".join(p) != b" " + text.encode() for p in parts):
            found.append((doc, 0, 0, [], ""))
            continue
        ends = [np.cumsum([len(t) for t in p]) for p in parts]
        first = np.searchsorted(ends[1], np.r_[0, ends[0][:-1]], side="right")
        last = np.searchsorted(ends[1], ends[0], side="left")
        links = [(x[i], y[j]) for i in range(len(x)) for j in range(first[i], last[i] + 1)]
        groups, done = [], [0, 0]
        for end in sorted(set(ends[0].tolist()) & set(ends[1].tolist())):
            upto = [int(np.searchsorted(e, end)) + 1 for e in ends]
            groups.append("|".join(",".join(map(str, t[d:u])) for t, d, u in zip((x, y), done, upto, strict=True)))
            done = upto
        held.update(set(links))
        found.append((doc, len(x), len(y), links, ";".join(groups)))
    best = {}
    for (t, _), n in held.items():
        best[t] = max(best.get(t, 0), n)
    return [(doc, n_a, n_b, groups.count(";") + 1 if groups else 0, len(links), sum(held[link] == best[link[0]] for link in links),
             sum(held[link] for link in links), groups) for doc, n_a, n_b, links, groups in found]


def test_aligned_tokens(spark, monkeypatch):
    pick = random.Random(3)
    rows = ODD + [(100 + i, "".join(pick.choice("ab ,.\n\ré日 0") for _ in range(60))) for i in range(60)]
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 300)
    monkeypatch.setattr(token_alignment, "FAN_IN", 3)
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    assert in_order(token_alignment.align_tokenizers(docs_of(spark, rows).repartition(3), *paths).collect()) == in_order(aligned(rows))
    assert token_alignment.align_tokenizers(docs_of(spark, ODD[:2]), *paths).select("n_links", "count_sum").distinct().collect() == [(0, 0)]
    assert token_alignment.align_tokenizers(docs_of(spark, ODD).limit(0), *paths).count() == 0


def test_many_new_words_are_encoded_in_small_lots():
    aligner, lots = token_alignment.Aligner(tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")), []
    assert sum(1 for _ in aligner.align(["one"])) == 1

    class Watched:
        def __init__(self, inner):
            self.inner = inner

        def encode_batch_fast(self, texts, **options):
            lots.append(len(texts))
            return self.inner.encode_batch_fast(texts, **options)

    aligner.a = Watched(aligner.a)
    text = " ".join(f"word{i}" for i in range(5000))  # made up for the test
    (_, links, n_a, n_b, _), = aligner.align([text])
    assert n_a >= 5000 and n_b >= 5000 and len(links) >= 8 * max(n_a, n_b)
    assert len(lots) > 1 and max(lots) <= token_alignment.AT_ONCE


def test_only_repeated_stretches_are_remembered():
    aligner = token_alignment.Aligner(tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    first = list(aligner.align(["one two"]))
    assert not aligner.remembered
    assert list(aligner.align(["two three"])) != first and set(aligner.remembered) == {"two"}
    assert list(aligner.align(["one two"])) == first


def ranked(docs, queries, best=50):
    """The same ranking from every document's score for every query."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    words = lambda text: [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in word.findall(text or "")]
    counted = [(doc, Counter(words(text))) for doc, text in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    held, out = Counter(w for _, c in counted for w in c), []
    for query, text in queries:
        scores = []
        for doc, c in counted:
            length = 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * length))
                        for w in set(words(text)) if w in c)
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(query, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores, key=lambda s: s[:3])[:best], 1)]
    return out


@pytest.mark.parametrize("segment", [10_000, 23])
def test_best_documents(spark, segment):
    pick = random.Random(4)
    make = lambda n: " ".join(pick.choice(["the", "of", "Ça", "x1", "set", f"w{pick.randrange(40)}"]) for _ in range(n))
    docs = ODD + [(100 + i, make(pick.choice([1, 5, 60]))) for i in range(300)] + [(500 + i, "the of copies") for i in range(80)]
    queries = [(i, make(12)) for i in range(9)] + [(9, None), (10, ""), (None, "of the"), (11, "unknown"), (12, "the the copies")]
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", segment)
    try:
        for block_bytes in (10**6, 100):
            found = lexical_search.rank_documents(docs_of(spark, docs).repartition(2), asked, block_bytes=block_bytes)
            assert in_order(found.collect()) == in_order(ranked(docs, queries))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_search_without_documents(spark):
    asked = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert lexical_search.rank_documents(docs_of(spark, ODD).limit(0), asked).count() == 0
    assert lexical_search.rank_documents(docs_of(spark, ODD), asked.limit(0)).count() == 0
