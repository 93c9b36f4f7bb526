"""Quality rules kept as a ledger: every rule is evaluated once, policies are applied afterwards.

``rule_ledger`` measures each text and stores, beside the measurements, one bit per failed rule.
A policy is a named, versioned choice of rules; applying one, or asking what each of its rules
costs, only needs the bits. Everything is built-in column functions.

A null or empty text has no words and fails the rules on length. Repeated rows get equal rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "[#*$%&|<>]+"
SPACES = "[ \\t-\\r]+"
NO_SPACE = "[^ \\t-\\r]"

#: Each rule is true where a document fails it. The order gives the bits; append, never reorder.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > word_chars",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_upper > word_chars",
    "exclamations": "5 * n_exclamations > n_words",
}


@dataclass(frozen=True)
class Policy:
    """Documents that fail any of ``rules`` are dropped."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(x) for x in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
STANDARD = Policy("standard", 1, tuple(RULES))


def _count_of(text: Column, pattern: str) -> Column:
    """Code points of the text that lie in matches of the pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _measure(docs: DataFrame) -> DataFrame:
    """(the columns of ``docs``) + one column per measurement, each a long."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        *docs.columns,
        F.filter(F.split(text, SPACES), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(NO_SPACE)).alias("_lines"),
    )
    # Windows are compared in steps. Texts whose windows all hash differently have no repeats. In the
    # others, sorting one number per window (32 bits of hash, then its position) finds those that may
    # repeat; only their words are joined and compared as text. The last two windows are shorter than
    # three words and so equal no other.
    following = split.select("*", *(F.slice("_words", k, F.size("_words")).alias(f"_from_{k}") for k in (2, 3)))
    hashes = following.select(
        *split.columns, F.transform(F.arrays_zip("_words", "_from_2", "_from_3"), lambda w: F.xxhash64(w)).alias("_hashes")
    )
    key = lambda h, i: F.shiftleft(h, 31).bitwiseAND(F.lit(2**63 - 2**31)).bitwiseOR(i.cast("long"))
    hashed = hashes.select(
        *split.columns,
        F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(F.transform("_hashes", key)))
        .otherwise(F.array().cast("array<long>"))
        .alias("_keys"),
    )
    hashed = hashed.select("*", F.slice("_keys", 2, F.size("_keys")).alias("_next"))
    neighbours = F.filter(F.arrays_zip("_keys", "_next"), lambda x: F.shiftright(x["_keys"].bitwiseXOR(x["_next"]), 31) == 0)
    likely = hashed.select(
        *split.columns, F.array_distinct(F.flatten(F.transform(neighbours, lambda x: F.array(x["_keys"], x["_next"])))).alias("_likely")
    )
    word = lambda i: F.get("_words", i)
    position = lambda k: k.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")
    windows = F.transform(
        "_likely",
        lambda k: F.struct(F.concat_ws(" ", word(position(k)), word(position(k) + 1), word(position(k) + 2)).alias("w"), position(k).alias("i")),
    )
    compared = likely.select("*", F.sort_array(windows).alias("_windows"))
    window = lambda i: F.get("_windows", i)["w"]
    repeated = compared.select(
        "*",
        F.sort_array(
            F.transform(F.filter("_windows", lambda x, i: (x["w"] == window(i + 1)) | (x["w"] == window(i - 1))), lambda x: x["i"])
        ).alias("_starts"),
    )
    # Each repeated window covers three words, less those that the one before it covers too.
    covered = F.aggregate(
        F.transform("_starts", lambda s, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), s - F.get("_starts", i - 1)))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.concat_ws("", "_words")),
        "n_symbols": _count_of(text, SYMBOLS),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": covered,
        "n_upper": _count_of(text, "\\p{Lu}+"),
        "n_exclamations": _count_of(text, "!+"),
    }
    return repeated.select(*docs.columns, *(v.cast("long").alias(k) for k, v in measures.items()))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the measurements, and ``failures`` with bit i set if rule i failed."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    return _measure(docs.select("doc_id", "text")).drop("text").withColumn("failures", reduce(Column.__add__, bits).cast("long"))


def passes(policy: Policy) -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: how many documents fail it, and how many fail nothing else.

    The second figure is what dropping the rule would bring back. Documents are first counted per
    combination of failed rules, so one small row per combination is all that is compared.
    """
    counts = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("failed")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(x).alias("rule"), F.lit(1 << list(RULES).index(x)).alias("bit")) for x in policy.rules)))
    rows = counts.select("failed", "count", rules.alias("r")).select("failed", "count", "r.*")
    return rows.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only_this"),
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of every document with the verdicts of the base and the standard policy."""
    ledger = rule_ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return ledger.withColumns({"base_failed": ~passes(BASE), "kept": passes(STANDARD), "policy": F.lit(f"{STANDARD.name}-{STANDARD.version}")})
