"""Measures of the quality rules against plain Python, and the hosts' shrunk failure rates."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from shoplake.llm.quality_rules import host_rates, judge, measure


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = {w: windows.count(w) for w in set(windows)} if len(words) < 5000 else {}
    covered = {i + k for i, w in enumerate(windows) if seen.get(w, 1) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_python(spark, documents):
    made_up = ["a b c a b c", "x x x x", "x x x", "a b", "", None, "a b c d a b c e b c d", "one\n\none\n \none two", "é# <b>\x0b*|"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(made_up)], "doc_id long, text string")
    docs = docs.union(documents.where("n_chars < 9000").select("doc_id", "text"))
    rows = measure(docs.withColumn("copy", F.col("text"))).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(r.copy), r.copy


def test_an_older_failure_rate_is_replaced(spark):
    docs = spark.createDataFrame([("a", "one two", 7.5)], "source string, text string, host_failure_rate double")
    assert judge(docs).first().host_failure_rate <= 1


def test_small_hosts_shrink_towards_the_mean(spark):
    rows = [("good", i % 20 == 0) for i in range(400)] + [("bad", i % 10 != 0) for i in range(400)] + [("tiny", True)]
    rates = {r.host: r.failure_rate for r in host_rates(spark.createDataFrame(rows, "host string, failed boolean"), "host", "failed").collect()}
    assert abs(rates["good"] - 0.05) < 0.02 and abs(rates["bad"] - 0.9) < 0.02
    assert 0.45 < rates["tiny"] < 0.9


def test_verdicts(spark):
    good = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
    rows = [(i, "fine", good + f" {i}") for i in range(50)] + [(100, "fine", good.replace(" ", "*** "))]
    rows += [(200 + i, "junk", "too short" if i else good) for i in range(50)]
    kept = {r.doc_id: r.kept for r in judge(spark.createDataFrame(rows, "doc_id int, source string, text string")).collect()}
    assert all(kept[i] for i in range(50)) and not kept[100]
    assert not any(kept[200 + i] for i in range(50))


def test_odd_rows(odd_docs, no_docs):
    rows = judge(odd_docs.withColumn("kept", F.lit("clash")).withColumn("n_words", F.lit("clash"))).collect()
    assert len(rows) == odd_docs.count() and all(r.kept in (True, False) for r in rows)
    assert judge(no_docs).collect() == []
