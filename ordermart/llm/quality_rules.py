"""Text quality rules as a ledger: measure once, decide later.

Every rule is evaluated once per document. Its measurements and one failure bit
per rule are stored; a policy is a versioned bit mask over those bits, so
changing what is kept, or asking what one rule alone removes, never reads a
text again. All of it is column expressions and aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50


@dataclass(frozen=True)
class Rule:
    """A document fails when ``fails`` holds for its measurements."""

    name: str
    fails: Column


def rules() -> list[Rule]:
    """The rules in bit order. New rules go to the end, so stored ledgers stay valid."""
    words, lines = F.col("n_words"), F.col("n_lines")
    return [
        Rule("few_words", words < MIN_WORDS),
        Rule("repeated_words", 100 * F.col("n_repeat_words") > 50 * words),
        Rule("many_symbols", 10 * F.col("n_symbols") > words),
        Rule("repeated_lines", 2 * F.col("n_dup_lines") > lines),
        Rule("odd_word_length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words)),
    ]


# Rules that make a policy reject, by version. The newest is the default.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "many_symbols", "repeated_lines", "odd_word_length"),
}


def policy_mask(version: int) -> int:
    names = [r.name for r in rules()]
    return sum(1 << names.index(name) for name in POLICIES[version])


def _row(**columns: Column) -> Column:
    """The columns as one generated row.

    What follows reads finished values; as plain columns they could be folded
    into later expressions and be computed again for each array element.
    """
    return F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()])))


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of each whole text; a null text has no words and no lines.

    A word is a run of characters other than ASCII white space. Repeated words
    are those in a window of three words that occurs twice or more in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    first = docs.select("doc_id", _row(
        words=F.array_remove(F.split(text, "[ \\t-\\r]+"), ""), lines=lines,
        n_symbols=F.regexp_count(text, F.lit(SYMBOLS)).cast("long")))
    counted = ["doc_id", "word_chars", "n_symbols", "n_words", "n_lines", "n_dup_lines"]
    n = F.size("words")
    windows = F.transform(
        F.arrays_zip(F.slice("words", 1, F.greatest(n - 2, F.lit(0))).alias("a"),
                     F.slice("words", 2, F.greatest(n - 2, F.lit(0))).alias("b"),
                     F.slice("words", 3, F.greatest(n - 2, F.lit(0))).alias("c")),
        lambda w: F.xxhash64(w["a"], w["b"], w["c"]))
    hashed = first.select(
        "doc_id", F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols", n.cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), _row(windows=windows))
    ordered = hashed.select(*counted, _row(windows=F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))))
    # Equal windows now stand side by side; each covers three words.
    size = F.size("windows")
    twice = F.filter(
        F.arrays_zip(F.slice("windows", 1, size - 1).alias("x"), F.slice("windows", 2, size - 1).alias("y")),
        lambda p: p["x"]["h"] == p["y"]["h"])
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda p: F.array(*[p[s]["i"] + k for s in "xy" for k in range(3)]))))
    return ordered.select(*counted, F.when(F.col("windows").isNull(), 0).otherwise(F.size(covered)).cast("long").alias("n_repeat_words"))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Per document its measurements and ``failed``, one bit per failed rule."""
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules()):
        bits = bits.bitwiseOR(F.when(rule.fails, F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return measure(docs).withColumn("failed", bits)


def apply_policy(ledger: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """Add ``kept``: no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy_mask(version))) == 0)


def keep_good(docs: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """The rows of ``docs`` that the policy keeps, with all their columns."""
    whole = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")  # carried along in place of the id
    return apply_policy(quality_ledger(whole), version).where("kept").select("doc_id.*")


def ablation(ledger: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects."""
    mask = policy_mask(version)
    rejected = F.col("failed").bitwiseAND(F.lit(mask))
    names = [r.name for r in rules()]
    counts = ledger.groupBy(rejected.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << names.index(n)).cast("long").alias("bit")) for n in POLICIES[version]])
    return counts.select("bits", "n", F.inline(rows)).groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("only_this_rule"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ledger of the documents table under the current policy."""
    judged = apply_policy(quality_ledger(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failed").bitwiseAND(F.lit(policy_mask(1))) != 0).alias("base_failed"), "kept", "failed")
