"""Judge documents by quality rules, keep what each rule said, and apply policies later.

Every rule is evaluated once for each document.  The ledger holds the
measurements and one bit for each rule that failed.  A policy is a set of
rules under a version name, so that a changed policy needs no new look at the
texts, and the effect of leaving out a rule can be read from the bits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlink.llm.words import BLANK, BLANKS, let, split_words

#: Rules in the order of their bits, each with the condition on the measurements under which a document fails.
RULES = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > 3 * m["n_words"],
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > 5 * m["n_lines"],
    "odd_word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    "shouting": lambda m: 2 * m["n_capitals"] > m["word_chars"],
}
#: Versions of the policy with the rules that a document must pass.
POLICIES = {
    "base": ["few_words", "repeated_windows"],
    "v1": ["few_words", "repeated_windows", "many_symbols", "repeated_lines", "odd_word_length", "shouting"],
}


def _words_in_repeats(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Window hashes are sorted together with their positions, so that equal
    windows stand side by side; each repeated window then adds the words that
    the one before it doesn't cover.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(sorted_windows: Column) -> Column:
            same = F.filter(sorted_windows, lambda w, i: (F.get(sorted_windows, i - 1)["h"] == w["h"])
                            | (F.get(sorted_windows, i + 1)["h"] == w["h"]))
            return F.sort_array(same["i"])

        def union(starts: Column) -> Column:
            steps = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
            return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

        return let(let(placed, repeated), union)

    any_repeat = lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(F.lit(0).cast("bigint"))
    return F.when(F.size(words) < 4, F.lit(0).cast("bigint")).otherwise(let(windows, any_repeat))


def measure(docs: DataFrame, text_col: str = "text", name: str = "measures") -> DataFrame:
    """Add a struct ``name`` of what the rules look at; null and blank texts have no words and only zeros."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def measures(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
        count = lambda others: F.octet_length(F.regexp_replace(text, others, "")).cast("bigint")
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.char_length(F.regexp_replace(text, f"{BLANK}+", "")).cast("bigint").alias("word_chars"),
            count(r"[^#*$%&|<>]+").alias("n_symbols"),
            count(r"[^A-Z]+").alias("n_capitals"),
            F.size(lines).cast("bigint").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            _words_in_repeats(words).alias("n_repeat_words"))

    return docs.withColumn(name, let(split_words(text), measures))


def quality_ledger(docs: DataFrame, text_col: str = "text", rules: dict[str, Callable] | None = None, name: str = "ledger") -> DataFrame:
    """Add a struct ``name`` with the ``measures`` and ``failed``, which has the bit of each rule that failed.

    Nothing is shuffled: each row is judged alone, and repeated rows alike.
    An input column called ``name`` is replaced.
    """
    rules = RULES if rules is None else rules
    if len(rules) > 63:
        raise ValueError("a ledger holds up to 63 rules")
    measured = measure(docs, text_col, name)
    failed = F.lit(0).cast("bigint")
    for bit, fails in enumerate(rules.values()):
        failed = failed + F.when(fails(F.col(name)), F.lit(1 << bit).cast("bigint")).otherwise(0)
    return measured.withColumn(name, F.struct(F.col(name).alias("measures"), failed.alias("failed")))


def passes(failed: Column, policy: list[str], rules: dict[str, Callable] | None = None) -> Column:
    """True if no rule of ``policy`` is among the failed ones."""
    return failed.bitwiseAND(F.lit(policy_bits(policy, rules)).cast("bigint")) == 0


def policy_bits(policy: list[str], rules: dict[str, Callable] | None = None) -> int:
    names = list(RULES if rules is None else rules)
    return sum(1 << names.index(rule) for rule in set(policy))


def ablations(ledger: DataFrame, policies: dict[str, list[str]] | None = None, rules: dict[str, Callable] | None = None,
              name: str = "ledger") -> DataFrame:
    """For every policy and rule of it: documents the policy keeps, those that fail the rule, and those it alone rejects.

    Returns ``policy, rule, kept, failed, only_this``.  Documents are first
    counted by their failure bits, of which there are few.
    """
    names = list(RULES if rules is None else rules)
    counts = ledger.groupBy(F.col(f"{name}.failed").alias("failed")).agg(F.count("*").alias("n"))
    cases = [(policy, rule, policy_bits(used, rules), 1 << names.index(rule))
             for policy, used in (policies or POLICIES).items() for rule in used]
    each = F.explode(F.array(*(F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.lit(all_bits).cast("bigint").alias("all_bits"),
                                        F.lit(bit).cast("bigint").alias("bit")) for p, r, all_bits, bit in cases)))
    tried = counts.select("failed", "n", each.alias("c")).select("failed", "n", "c.*")
    within = F.col("failed").bitwiseAND(F.col("all_bits"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return tried.groupBy("policy", "rule").agg(total(within == 0).alias("kept"), total(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("failed"),
                                               total(within == F.col("bit")).alias("only_this"))
