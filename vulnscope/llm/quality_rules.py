"""Text quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was
measured and one bit per failed rule, so a policy is only a set of bits: a new
policy, or the effect of leaving one rule out, needs no second look at the
texts.  All of it is built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"\x20\x09-\x0D"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``fails`` is an SQL condition over the measured columns."""

    name: str
    fails: str


#: Bit i of ``failed_bits`` belongs to rule i: append new rules, never reorder.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("shouting", "10 * n_capitals > 4 * word_chars"),
    Rule("stutter", "10 * n_stutters > 2 * n_words"),
    Rule("repeated_lines", "n_lines >= 4 and 10 * n_dup_lines > 5 * n_lines"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
)
BASE_RULES = ("few_words", "repeated_windows")
#: Named rule sets; a published policy never changes.
POLICIES = {
    "base": BASE_RULES,
    "v1": (*BASE_RULES, "symbols", "shouting", "stutter"),
    "v2-strict": tuple(rule.name for rule in RULES),
}
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_stutters",
)


def policy_bits(rules: tuple[str, ...]) -> int:
    """The bits of ``rules``; an unknown name is an error."""
    names = [rule.name for rule in RULES]
    return sum(1 << names.index(name) for name in set(rules))


def _window_hashes(words: Column) -> Column:
    """One hash for each run of ``WINDOW`` words, in text order."""
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda word, at: F.xxhash64(word, *(F.get(words, at + k) for k in range(1, WINDOW))),
    )


def _words_in_repeats(hashes: Column) -> Column:
    """How many words lie in a window whose hash occurs more than once."""
    ordered = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
    repeated = F.transform(
        F.array(ordered),
        lambda all_: F.filter(
            all_,
            lambda x, k: (x["h"] == F.get(all_, k + 1)["h"]) | ((k > 0) & (x["h"] == F.get(all_, F.greatest(k - 1, F.lit(0)))["h"])),
        ),
    )[0]
    starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    counted = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("free")),
        lambda acc, at: F.struct(
            (acc["n"] + at + WINDOW - F.greatest(at, acc["free"])).alias("n"), (at + WINDOW).alias("free")
        ),
    )["n"]
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(counted)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the measures and ``failed_bits``.

    Words are runs of characters other than space and ``\\t`` to ``\\r``.  A null
    text counts as empty and fails ``few_words``.  Repeated rows are judged one
    by one; other columns of ``docs`` are ignored.  The work per document grows
    with its length only, and no row leaves its partition.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).select(
        "id",
        F.array_remove(F.split(text, f"[{SPACES}]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    words = F.col("words")
    hashed = split.select(
        "id",
        "n_symbols",
        "n_capitals",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(words, lambda w, at: (at > 0) & (w == F.get(words, F.greatest(at - 1, F.lit(0))))))
        .cast("long")
        .alias("n_stutters"),
        _window_hashes(words).alias("hashes"),
    )
    measured = hashed.withColumn("n_repeat_words", _words_in_repeats(F.col("hashes")).cast("long"))
    # A filter on the verdict must not be pushed below this step: there it would
    # repeat the measures for each of their uses.
    measured = measured.select("id", F.inline(F.array(F.struct(*MEASURES))))
    bits = F.lit(0).cast("long")
    for at, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << at).cast("long")).otherwise(F.lit(0).cast("long")))
    return measured.select(F.col("id").alias(id_col), *MEASURES, bits.alias("failed_bits"))


def passes(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails none of ``rules``."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy_bits(rules)).cast("long")) == 0


def judge_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger of ``docs`` with ``base_failed`` and the verdict ``kept``."""
    base = ~passes(BASE_RULES)
    return rule_ledger(docs).select("*", base.alias("base_failed"), (~base & passes(POLICIES[policy])).alias("kept"))


def keep_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with all their columns."""
    whole = docs.select(F.struct("*").alias("row"), F.col("text"))
    return rule_ledger(whole, "row").where(passes(BASE_RULES) & passes(POLICIES[policy])).select("row.*")


def policy_ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of ``policy`` decides alone, in one aggregation.

    Returns ``rule``, ``n_failed`` (documents failing it) and ``n_only``
    (documents that the policy would keep without it).
    """
    mask = policy_bits(POLICIES[policy])
    failed = F.col("failed_bits").bitwiseAND(F.lit(mask).cast("long"))
    names = [rule.name for rule in RULES if rule.name in POLICIES[policy]]
    counts = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(failed.bitwiseAND(F.lit(policy_bits((name,))).cast("long")) != 0).alias("n_failed"),
            F.count_if(failed == policy_bits((name,))).alias("n_only"),
        )
        for name in names
    ]
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
