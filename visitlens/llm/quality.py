"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit for each rule that failed, so policies (sets of enforced rules) can
be applied, changed and compared later without reading a text again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.shared import SPACE, using

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A named condition over the measurements; true where a document fails."""

    name: str
    fails: Callable[[Column], Column]


#: The order fixes each rule's bit, so new rules go to the end.
RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule(
        "repeated_lines",
        lambda m: (m["n_dup_lines"] > 2) & (10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    ),
    Rule(
        "word_length",
        lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
    ),
)
BASE_RULES = ("too_few_words", "repeated_phrases")

#: Enforced rules by policy version.
POLICIES = {1: BASE_RULES, 2: tuple(rule.name for rule in RULES)}


def policy_mask(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules."""
    place = {rule.name: bit for bit, rule in enumerate(rules)}
    return sum(1 << place[name] for name in set(names))


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the document.

    Windows are sorted by their hashes, which brings equal ones together
    without comparing every pair.
    """
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(
            F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.cast("long").alias("at")
        ),
    )

    def places(sorted_windows: Column) -> Column:
        same = lambda x, i: F.coalesce(x["hash"] == F.get(sorted_windows, i)["hash"], F.lit(False))
        repeated = F.filter(sorted_windows, lambda x, i: same(x, i + 1) | same(x, i - 1))
        return F.sort_array(F.transform(repeated, lambda x: x["at"]))

    def covered(found: Column) -> Column:
        three = F.lit(3).cast("long")
        steps = F.transform(
            found, lambda x, i: F.least(F.coalesce(F.get(found, i + 1) - x, three), three)
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    return using(using(F.sort_array(windows), places), covered)


def measures(text: Column) -> Column:
    """The measurements of a whole text, as one structure that is computed in one go.

    Words are runs of characters other than space, tab and line breaks. A null
    text has no words.
    """
    content = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(content, f"{SPACE}+"), "")

    def measured(d: Column) -> Column:
        # A line counts by its hash; lines without a word are left out.
        lines = F.transform(
            F.filter(F.split(d["text"], "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
            lambda x: F.xxhash64(x),
        )
        return F.struct(
            F.size(d["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(d["words"], "")).cast("long").alias("word_chars"),
            F.regexp_count(d["text"], F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            using(
                lines,
                lambda x: F.struct(
                    F.size(x).cast("long").alias("n_lines"),
                    (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                ),
            ).alias("lines"),
            _repeat_words(d["words"]).alias("n_repeat_words"),
        )

    measured_text = using(F.struct(content.alias("text"), words.alias("words")), measured)
    return using(
        measured_text,
        lambda m: F.struct(
            *[m[x].alias(x) for x in MEASURES[:3]],
            *[m["lines"][x].alias(x) for x in MEASURES[3:5]],
            m["n_repeat_words"].alias("n_repeat_words"),
        ),
    )


def ledger(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with its measurements and ``failures``, one bit for each failed rule.

    Columns of ``docs`` that have these names are replaced. Repeated rows are
    judged alike, an empty table gives an empty ledger.
    """

    def entry(m: Column) -> Column:
        failures = F.lit(0).cast("long")
        for bit, rule in enumerate(rules):
            failures = failures + F.when(rule.fails(m), F.lit(1 << bit).cast("long")).otherwise(0)
        return F.struct(*[m[x].alias(x) for x in MEASURES], failures.alias("failures"))

    names = (*MEASURES, "failures")
    kept = [c for c in docs.columns if c not in names]
    entries = docs.select(*kept, using(measures(F.col(text)), entry).alias("__entry"))
    return entries.select(*kept, *[F.col("__entry")[name].alias(name) for name in names])


def passes(names: Sequence[str], rules: Sequence[Rule] = RULES) -> Column:
    """True where a row of the ledger fails none of the named rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(names, rules)).cast("long")) == 0


def ablation(
    entries: DataFrame, names: Sequence[str], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """What each rule of a policy does: documents failing it, and those that only it rejects.

    Rows are counted by their failure bits first, so the report reads a handful
    of combinations whatever the size of the ledger.
    """
    mask = policy_mask(names, rules)
    counts = entries.groupBy(
        F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("failures")
    ).agg(F.count(F.lit(1)).alias("n"))
    listed = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.lit(policy_mask([name], rules)).cast("long").alias("bit"))
            for name in names
        ]
    )
    failed = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    return (
        counts.select("failures", "n", F.explode(listed).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("n")).otherwise(0)).alias(
                "rejected_only_by_it"
            ),
        )
    )
