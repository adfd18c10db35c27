"""Predict the language of texts: the family first, then the language within it.

Features are the byte trigrams of a text's words, hashed into a fixed number
of buckets.  One linear support vector machine per family tells it from the
other families.  Within a family, one machine for each pair of languages votes
on the closely related languages.  The machines are fitted on a bounded sample
of labelled rows; prediction runs over all rows where they lie.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlink.session import share

#: Language codes by family; a code that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "semitic": ["am", "ar", "he", "mt"],
}
#: Labelled rows per language that the machines are fitted on, at most.
SAMPLE_ROWS = 400
BUCKETS = 4096
#: The answer for texts without letters.
UNDETERMINED = "und"

_LETTERS = bytes(b if chr(b).isalpha() or b >= 128 else 32 for b in range(256))
RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64())])


def family_of(lang: str) -> str:
    return next((family for family, langs in FAMILIES.items() if lang in langs), lang)


def trigram_features(text: str) -> np.ndarray | None:
    """Root frequencies of the hashed byte trigrams of the whole text, of length 1; None if it has no letter."""
    raw = text.lower().encode()
    words = raw.translate(_LETTERS).split()
    if not words or text.isascii() is False and not any(c.isalpha() for c in text):
        return None
    a = np.frombuffer(b"  " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint32)
    hashed = ((a[:-2] * np.uint32(0x9E3779B1) ^ a[1:-1] * np.uint32(0x85EBCA6B)) + a[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
    counts = np.bincount(hashed >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / (len(a) - 2)).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights, the last one the bias, of a linear machine with squared hinge loss; ``y`` is 1 or -1.

    Both classes weigh the same.  Accelerated gradient descent from zero, so equal input gives equal weights.
    """
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)]).astype(np.float64)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    rate = 1 / (2 * 2 + penalty)  # rows have length 1 and a bias of 1
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * ((share * slack * y) @ x))
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


@dataclass
class LanguageModel:
    """Families with their machines, and for each family its languages and one machine per pair."""

    families: list[str]
    family_weights: np.ndarray
    languages: dict[str, list[str]]
    pair_weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, langs: list[str]) -> LanguageModel:
        labels = np.array(langs)
        own = np.array([family_of(lang) for lang in langs])
        families = sorted(set(own.tolist()))
        against = [fit_svm(x, np.where(own == f, 1, -1)) for f in families] if len(families) > 1 else [np.zeros(x.shape[1] + 1)]
        languages = {f: sorted(set(labels[own == f].tolist())) for f in families}
        pairs = {f: np.array([fit_svm(x[either := (labels == a) | (labels == b)], np.where(labels[either] == a, 1, -1))
                              for a, b in combinations(languages[f], 2)]) for f in families}
        return cls(families, np.array(against), languages, pairs)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1 that falls with the narrowest of the margins behind it."""
        features = trigram_features(text) if text else None
        if features is None or not self.families:
            return UNDETERMINED, 0.0
        x = np.append(features, np.float32(1))
        margins = self.family_weights @ x
        best = int(np.argmax(margins))
        others = np.delete(margins, best)
        least = margins[best] - others.max() if len(others) else np.inf
        langs = self.languages[self.families[best]]
        if len(langs) > 1:
            duels = self.pair_weights[self.families[best]] @ x
            votes = np.zeros((len(langs), 2))
            for (a, b), margin in zip(combinations(range(len(langs)), 2), duels, strict=True):
                votes[a if margin >= 0 else b, 0] += 1
                votes[[a, b], 1] += margin, -margin
            winner = max(range(len(langs)), key=lambda i: tuple(votes[i]))
            least = min([least, *(abs(m) for (a, b), m in zip(combinations(range(len(langs)), 2), duels, strict=True) if winner in (a, b))])
        else:
            winner = 0
        return langs[winner], float(1 / (1 + np.exp(-2 * least)))


def sample_labelled(docs: DataFrame, key: Column, lang_col: str = "lang", text_col: str = "text",
                    rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``rows`` texts of each language, chosen by the hash of ``key`` and so the same in every run.

    Languages with fewer texts keep them all.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}  # one row per language
    part = F.pmod(F.xxhash64(key), F.lit(1_000_000))
    share = F.lit(0)
    for lang, count in counts.items():
        share = F.when(F.col(lang_col) == lang, int(1_000_000 * min(1.0, rows / count)) + 1).otherwise(share)
    return labelled.where(part < share).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).limit(2 * rows * max(1, len(counts)))


def train(sample: DataFrame) -> LanguageModel:
    """Fit the machines on all rows of ``sample`` (lang, text), which has to be small.

    Features are made by Spark; only they, 16 KB for each row, come to the driver.
    """
    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        made = (trigram_features(t.as_py() or "") for t in texts)
        return pa.array([None if x is None else x.tobytes() for x in made], pa.binary())

    rows = sample.select("lang", features("text").alias("x")).where("x is not null").toArrow().sort_by([("lang", "ascending"), ("x", "ascending")])
    if not rows.num_rows:
        return LanguageModel([], np.zeros((0, BUCKETS + 1)), {}, {})
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), dtype=np.float32).reshape(-1, BUCKETS)
    return LanguageModel.fit(x, rows["lang"].to_pylist())


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "language") -> DataFrame:
    """Add a column ``name``: a struct of the predicted ``lang`` and its ``score`` from 0 to 1.

    Only the text counts.  Null texts, texts without letters and models fitted
    on no rows give ``und`` with score 0.  An input column called ``name`` is
    replaced.  The model is broadcast; its size depends on the number of
    languages alone.
    """
    shared = share(docs.sparkSession, model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared().predict(t.as_py()) for t in texts]
        return pa.array([{"lang": lang, "score": score} for lang, score in found], RESULT)

    return docs.withColumn(name, predict(F.col(text_col)))
