"""Quality rules as a ledger: measure once, keep one failure bit per rule, judge later.

``rule_ledger`` evaluates every rule on every whole text and stores the
measurements with a bitmask of failed rules. A policy is a set of rules under a
version name; applying one, or asking what a rule alone costs, only reads bits.

A null text counts as empty: no words, and the rule on few words fails. Repeated
rows get equal entries. All columns of the input but doc_id and text are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"
WINDOW = 8

#: Rules in bit order: name and the condition under which a text fails.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

#: Rules applied by each policy version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "full": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def policy_mask(policy: str) -> int:
    """The failure bits that a policy version looks at."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _measured(docs: DataFrame) -> DataFrame:
    blanks = r"[\x20\x09-\x0D]"
    words = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "text",
        F.btrim("text", F.lit(BLANKS)).alias("trimmed"),
        F.expr(rf"filter(split(text, '\n', -1), line -> line rlike '[^\\x20\\x09-\\x0D]')").alias("lines"),
    )
    words = words.select(
        "doc_id",
        "text",
        "lines",
        F.when(F.col("trimmed") == "", F.expr("CAST(array() AS array<string>)"))
        .otherwise(F.split("trimmed", blanks + "+"))
        .alias("words"),
    )
    measured = words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("codes"),
    )
    # One hash per window of eight words.
    window = ", ".join(f"codes[i + {k}]" for k in range(WINDOW))
    measured = measured.withColumn(
        "windows",
        F.expr(f"IF(size(codes) < {WINDOW}, array(), transform(sequence(0, size(codes) - {WINDOW}), i -> xxhash64({window})))"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    # Equal windows stand side by side once sorted; only texts with repeats are sorted.
    measured = measured.withColumn(
        "ordered",
        F.when(repeats, F.expr("sort_array(transform(windows, (code, at) -> struct(code, at)))")),
    )
    measured = measured.withColumn(
        "repeated_at",
        F.expr(
            "sort_array(transform(filter(ordered, (w, k) -> w.code = get(ordered, k - 1).code"
            " OR w.code = get(ordered, k + 1).code), w -> w.at))"
        ),
    )
    covered = (
        f"aggregate(transform(repeated_at, (at, k) -> least({WINDOW}, coalesce(get(repeated_at, k + 1) - at, {WINDOW}))),"
        " 0L, (total, n) -> total + n)"
    )
    return measured.withColumn("n_repeat_words", F.expr(f"coalesce({covered}, 0L)")).select("doc_id", *MEASURES)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements, and ``failures``: bit ``i`` is set when rule ``i`` fails."""
    bits = " + ".join(f"IF({condition}, {1 << i}L, 0L)" for i, condition in enumerate(RULES.values()))
    return _measured(docs).withColumn("failures", F.expr(bits))


def apply_policy(ledger: DataFrame, policy: str = "full") -> DataFrame:
    """The ledger with ``kept``: no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0)


def ablation(ledger: DataFrame, policy: str = "full") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule rejects."""
    mask = policy_mask(policy)
    masks = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("failed")).count()
    rules = ", ".join(f"struct('{rule}' AS rule, {1 << list(RULES).index(rule)}L AS bit)" for rule in POLICIES[policy])
    return (
        masks.select("failed", "count", F.expr(f"inline(array({rules}))"))
        .groupBy("rule")
        .agg(
            F.expr("coalesce(sum(count) FILTER (WHERE failed & bit != 0), 0L)").alias("n_failed"),
            F.expr("coalesce(sum(count) FILTER (WHERE failed = bit), 0L)").alias("n_failed_alone"),
        )
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of all documents under the full policy, with the verdict of the base rules."""
    ledger = apply_policy(rule_ledger(read_table(spark, tables_dir, "documents")), "full")
    base = F.lit(policy_mask("base")).cast("long")
    return ledger.withColumn("base_failed", F.col("failures").bitwiseAND(base) != 0)
