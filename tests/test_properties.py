"""Generated texts: offsets slice back exactly and results do not depend on partitioning."""

from __future__ import annotations

from collections import Counter

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import bruteforce
from spanlink.operators import gazetteer, tokens
from spanlink.operators.priors import alias_priors

# Letters with and without accents, digits, CJK, Hangul, an emoji above U+FFFF, the three invisible
# characters, separators and punctuation: the character classes the tokenizer and matcher care about.
ALPHABET = list("AbcXyzé0123 \t\n") + ["é", "中", "한", "\U0001F600", "\u200c", "\ufe0f",
                                        "\ufeff", "\x1c", " ", ".", ",", "&", "(", ")", "-", "_"]
SURFACES = ["Abc", "Abc Xyz", "Xyz", "中", "A&B", "b0"]
RAW_TOKEN = regex.compile(r"[\p{L}\p{M}\p{Nd}_\u200c\ufe0f\ufeff]+|[\s\x1c-\x1f]+|.", regex.DOTALL)

texts = st.lists(st.lists(st.sampled_from(ALPHABET + SURFACES), max_size=40).map("".join),
                 min_size=1, max_size=25)


def _tokens(text: str):
    out, pos, n = [], 0, 0
    for m in RAW_TOKEN.finditer(text):
        raw = m.group()
        if not raw.isspace():
            clean = "".join(ch for ch in raw if ch not in bruteforce.INVISIBLE)
            if clean:
                out.append((n, clean, pos, pos + len(raw)))
                n += 1
        pos += len(raw)
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts)
def test_tokens_and_matches_follow_the_text(spark, generated):
    rows = [(f"d{i}", 2, t) for i, t in enumerate(generated)]
    fields = spark.createDataFrame(rows, "identifier string, field bigint, field_text string")
    want = Counter((d, f, *t) for d, f, text in rows for t in _tokens(text))
    for parts in (1, 5):
        got = Counter(tuple(r) for r in tokens.tokenize(fields.repartition(parts)).collect())
        assert got == want
    aliases = spark.createDataFrame([(s, s.replace(" ", "_"), 1) for s in SURFACES],
                                    "surface string, entity string, link_count bigint")
    kb = spark.createDataFrame([(s.replace(" ", "_"), "MISC", False, None) for s in SURFACES],
                               "entity string, entity_type string, is_person boolean, vector array<float>")
    dictionary = gazetteer.build_dictionary(aliases, kb)
    surfaces = {s: (s.replace(" ", "_"), 1.0, "MISC") for s in SURFACES}
    expected = Counter(bruteforce.detect(rows, surfaces))
    for parts in (1, 5):
        found = gazetteer.detect_dictionary_mentions(fields.repartition(parts), dictionary).collect()
        assert Counter(tuple(r) for r in found) == expected
    assert alias_priors(aliases).count() == len(SURFACES)
