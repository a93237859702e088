"""Rule-based quality filtering with a bitmask ledger.

Every rule is evaluated once per document.  The ledger stores the measurements
and one failure bit per rule, so that a policy (a versioned set of rules) is one
bitwise test, and the effect of dropping a rule from a policy is counted from
the bits alone, without reading a text again.

A null, empty or blank text has no words and fails ``few_words``.  Repeated rows
are judged one by one.  Columns of the input named like a ledger column are
replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.tables import BLANK_RUN, WORD_CHARACTER, documents, let, words

WINDOW = 8

#: Rule name and the condition on the measurements under which a document fails it.
#: A rule's position is its bit: append new rules, never reorder.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines",
    "symbols": "2 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
}
MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a document passes if it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_words"))
STANDARD = Policy("standard", 1, tuple(RULES))


def repeated_words(ws: Column) -> Column:
    """Words lying in a window of ``WINDOW`` words that the text holds twice or more.

    Windows are compared by a 64-bit hash.  Equal windows are found by sorting
    (hash, position) pairs, and only in texts that have any."""
    def covered(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(pairs, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: (x.h == F.get(p, k - 1).h).eqNullSafe(True)
                     | (x.h == F.get(p, k + 1).h).eqNullSafe(True)), lambda x: x.i)))
        widths = let(starts, lambda s: F.transform(s, lambda x, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(widths, F.lit(0), lambda a, x: a + x)

    hashes = F.transform(ws, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))
    found = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w))
                .otherwise(0))
    return F.when(F.size(ws) > WINDOW, found).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements of each whole text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_CHARACTER))
    counted = let(words(text), lambda ws: F.struct(
        F.size(ws).alias("n_words"), repeated_words(ws).alias("n_repeat_words")))
    by_line = let(lines, lambda ls: F.struct(
        F.size(ls).alias("n_lines"), (F.size(ls) - F.size(F.array_distinct(ls))).alias("n_dup_lines")))
    blanks = F.length(text) - F.length(F.regexp_replace(text, BLANK_RUN, F.lit("")))
    measured = docs.withColumns({"__words": counted, "__lines": by_line}).withColumns({
        "n_words": F.col("__words.n_words"), "word_chars": F.length(text) - blanks,
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_lines": F.col("__lines.n_lines"), "n_dup_lines": F.col("__lines.n_dup_lines"),
        "n_repeat_words": F.col("__words.n_repeat_words")})
    return measured.drop("__words", "__lines").withColumns(
        {name: F.col(name).cast("long") for name in MEASUREMENTS})


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements and ``failed``, the failure bits of all rules."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed.cast("long"))


def passes(policy: Policy) -> Column:
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(recorded: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: documents that fail it, that fail it alone
    (and would come back without it), and that the policy keeps.

    The ledger is first counted by bit pattern, so only a few rows meet the rules."""
    patterns = recorded.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(
        F.count(F.lit(1)).alias("docs"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                                for i, name in enumerate(RULES) if name in policy.rules])).alias("r")
    of = lambda condition: F.sum(F.when(condition, F.col("docs")).otherwise(0))
    return (patterns.select("*", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(of(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("failing"),
                 of(F.col("bits") == F.col("r.bit")).alias("failing_alone"),
                 of(F.col("bits") == 0).alias("kept"))
            .select(F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"),
                    "rule", "failing", "failing_alone", "kept"))


def quality_ledger(spark, data_dir: str) -> DataFrame:
    """One row per document: measurements, failure bits, and the verdicts of the base
    and the standard policy."""
    return ledger(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", *MEASUREMENTS, "failed", (~passes(BASE)).alias("base_failed"),
        passes(STANDARD).alias("kept"))
