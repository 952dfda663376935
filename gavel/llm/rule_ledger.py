"""Quality rules kept as a ledger: every rule is evaluated once and stored as a bit.

The ledger holds per document the measurements and ``failed_rules``, a number
whose bit i is set if rule i failed. A policy is a named, versioned set of
rules; applying one, or asking what a rule costs, only combines bits and never
reads the texts again. Everything runs on DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.common import WORD, staged
from gavel.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]+"
CAPITALS = r"\p{Lu}+"

# Each rule: its name and the SQL condition on the measurements under which a text fails. A rule's bit is its
# position, so new rules go to the end and old ledgers stay readable.
RULES = (
    ("too_short", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    ("capitals", "2 * n_capitals > word_chars"),
)
BASE = ("too_short", "repeated_words")
POLICIES = {
    "base-1": BASE,
    "production-1": tuple(name for name, _ in RULES),
}
MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
]


def _chars_in(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _measured(documents: DataFrame) -> DataFrame:
    """Adds the measurements; helper columns start with an underscore.

    A word counts as repeated if any three-word window that holds it occurs
    twice or more in the text. Windows are compared by a 64-bit hash. Sorting
    (hash, position) pairs brings equal windows together; only texts with a
    repeated window are sorted.
    """
    rows = documents.withColumn("_text", F.coalesce("text", F.lit("")))
    rows = rows.withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)))
    rows = rows.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD)))
    window = lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
    starts = F.when(F.size("_words") >= 3, F.sequence(F.lit(0), F.size("_words") - 3))
    rows = rows.withColumn("_windows", F.transform(starts, window))
    has_repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    rows = rows.withColumn("_sorted", F.when(has_repeats, F.sort_array(placed)))
    hash_at = lambda i: F.get("_sorted", i)["h"]
    same = lambda x, i: x["h"].eqNullSafe(hash_at(i - 1)) | x["h"].eqNullSafe(hash_at(i + 1))
    rows = rows.withColumn("_found", F.sort_array(F.transform(F.filter("_sorted", same), lambda x: x["i"])))
    covered = F.aggregate(
        "_found",
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": _chars_in(F.col("_text"), SYMBOLS),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("_lines"),
        "n_capitals": _chars_in(F.col("_text"), CAPITALS),
    }
    rows = rows.withColumns({name: value.cast("long") for name, value in measures.items()})
    return rows.drop("_text", "_words", "_lines", "_windows", "_sorted", "_found")


def ledger(documents: DataFrame) -> DataFrame:
    """One row per document: its columns but text, the measurements and ``failed_rules``.

    The ledger is written out, so policies and ablations never evaluate a rule again.

    A null text counts as empty and so fails ``too_short``. Columns that bear
    the name of a measurement are replaced.
    """
    rows = _measured(documents.drop(*MEASURES, "failed_rules"))
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, fails) in enumerate(RULES)]
    return staged(rows.withColumn("failed_rules", sum(bits[1:], bits[0]).cast("long")).drop("text"), "rule_ledger")


def mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    bit = {name: 1 << i for i, (name, _) in enumerate(RULES)}
    return sum(bit[name] for name in set(rules))


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents it rejects, and documents that only it rejects.

    Documents are first counted per pattern of failed bits, of which there are
    few, so the work after the first count does not grow with the corpus.
    """
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy])))
    patterns = entries.groupBy(failed.alias("failed")).count()
    sums = []
    for name in POLICIES[policy]:
        bit = F.lit(mask([name]))
        hit = F.when(F.col("failed").bitwiseAND(bit) != 0, F.col("count")).otherwise(0)
        alone = F.when(F.col("failed") == bit, F.col("count")).otherwise(0)
        sums.append(F.struct(F.lit(name).alias("rule"), F.sum(hit).alias("rejected"), F.sum(alone).alias("only_this")))
    return patterns.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def judge_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's measurements and the production policy's verdict."""
    entries = ledger(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base-1")).alias("base_failed"), passes("production-1").alias("kept"),
        "failed_rules", "n_lines", "n_capitals",
    )


def rule_ablation_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each rule of the production policy rejects, alone and together with others."""
    return ablation(ledger(read_table(spark, sf_dir, "documents").select("doc_id", "text")), "production-1")
