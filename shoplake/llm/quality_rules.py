"""Rules for text quality, judged for each document and for its host.

Every document is measured and held against simple rules. The share of a host's
documents that break a rule is shrunk towards the mean of all hosts with a beta prior,
whose two parameters are estimated from the hosts themselves by the method of moments:
a host with few documents says little, one with many speaks for itself. A document is
kept if it breaks no rule and its host's shrunk failure rate stays within the limit.

A null text counts as empty and fails for having too few words. Documents without a host
are judged together. Repeated rows all count and get the same verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import HAS_WORD, free_name, stored, words

SYMBOLS = r"[#*$%&|<>]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")


def _repeated_window_words(all_words: Column) -> Column:
    """Number of words that lie in a window of three words that the text has twice or more.

    Windows are sorted by their hash, so that equal ones are neighbours. Of the sorted
    positions of the repeated windows, each covers as many new words as lie before the next.
    """
    n = F.size(all_words)
    at = F.transform(
        F.slice(all_words, 1, F.greatest(n - 2, F.lit(0))),
        lambda word, i: F.struct(
            F.xxhash64(word, F.get(all_words, i + 1), F.get(all_words, i + 2)).alias("h"), i.alias("i")
        ),
    )
    # One-element arrays bind a value once for the expressions inside the lambda.
    ordered = F.array(F.array_sort(at))

    def repeated(windows: Column) -> Column:
        same = F.filter(
            windows,
            lambda w, k: w["h"].eqNullSafe(F.get(windows, k - 1)["h"]) | w["h"].eqNullSafe(F.get(windows, k + 1)["h"]),
        )
        return F.sort_array(F.transform(same, lambda w: w["i"]))

    def covered(positions: Column) -> Column:
        steps = F.transform(positions, lambda p, k: F.least(F.coalesce(F.get(positions, k + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    found = F.transform(F.transform(ordered, repeated), covered)
    return F.when(n < 4, F.lit(0)).otherwise(F.get(found, F.lit(0))).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``MEASURES`` in place of any columns of these names."""
    split = free_name("all_words", docs)
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text and c.lower() not in MEASURES]
    whole = F.coalesce(F.col(text), F.lit(""))
    word_lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(HAS_WORD))
    found = docs.select("*", words(text).alias(split))
    return found.select(
        *rest,
        F.size(split).cast("long").alias("n_words"),
        F.char_length(F.array_join(split, "")).cast("long").alias("word_chars"),
        (F.char_length(whole) - F.char_length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(word_lines) - F.size(F.array_distinct(word_lines))).cast("long").alias("n_dup_lines"),
        _repeated_window_words(F.col(split)).alias("n_repeat_words"),
        (F.char_length(whole) - F.char_length(F.regexp_replace(whole, "[A-Z]+", ""))).cast("long").alias("n_capitals"),
        F.size(word_lines).cast("long").alias("n_lines"),
    )


def base_failure() -> Column:
    """Too short, or more than half of the words in repeated passages."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def style_failure() -> Column:
    """Symbols on every tenth word, shouting, mostly repeated lines, or words of an unlikely length."""
    return (
        (10 * F.col("n_symbols") > F.col("n_words"))
        | (10 * F.col("n_capitals") > 3 * F.col("word_chars"))
        | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
        | (F.col("word_chars") < 2 * F.col("n_words"))
        | (F.col("word_chars") > 20 * F.col("n_words"))
    )


def host_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """``(host, documents, failures, failure_rate)`` with the rate shrunk by an empirical beta prior.

    The prior's mean is the failure rate of all documents; its strength follows from how
    much more the hosts' rates differ than chance alone explains.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.col(failed)).alias("failures")
    )
    hosts = stored(hosts, "host-failures")
    n, k = F.col("documents"), F.col("failures")
    totals = hosts.agg(F.sum(k).alias("k"), F.sum(n).alias("n"), F.count(F.lit(1)).alias("hosts"),
                       F.sum(n * n).alias("nn"), F.sum(k * k / n).alias("kk")).first()
    mean = (totals["k"] or 0) / max(totals["n"] or 0, 1)
    strength = prior_strength(mean, totals["n"] or 0, totals["hosts"], totals["nn"] or 0, totals["kk"] or 0.0)
    rate = (k + F.lit(mean * strength)) / (n + F.lit(strength))
    return hosts.select("host", "documents", "failures", rate.alias("failure_rate"))


def prior_strength(mean: float, documents: int, hosts: int, squares: int, scatter: float) -> float:
    """alpha + beta of the prior by the method of moments, between 1 and a million.

    ``squares`` is the sum of n², ``scatter`` the sum of k²/n over hosts with k failures in n documents.
    """
    chance = mean * (1 - mean)
    spread = documents - squares / max(documents, 1)
    if hosts < 2 or chance <= 0 or spread <= 0:
        return 1.0
    between = (scatter - documents * mean * mean - (hosts - 1) * chance) / spread
    if between <= 0:
        return 1e6
    return min(max(chance / between - 1, 1.0), 1e6)


def judge(docs: DataFrame, host: str = "source", text: str = "text", max_host_rate: float = 0.5) -> DataFrame:
    """The columns of ``docs`` but its text, the measures, ``base_failed``, ``host_failure_rate`` and ``kept``.

    A ``host_failure_rate`` that ``docs`` already has is replaced.
    """
    measured = measure(docs.drop("host_failure_rate"), text)
    measured = measured.withColumn("base_failed", base_failure()).withColumn("style_failed", style_failure())
    measured = stored(measured.withColumn("failed", F.col("base_failed") | F.col("style_failed")), "quality-measures")
    key = free_name("rated_host", measured)
    rates = host_rates(measured, host, "failed").select(
        F.col("host").alias(key), F.col("failure_rate").alias("host_failure_rate")
    )
    joined = measured.join(rates, F.col(host).eqNullSafe(F.col(key)), "left").drop(key)
    return joined.withColumn("kept", ~F.col("failed") & (F.col("host_failure_rate") <= max_host_rate)).drop("failed")
