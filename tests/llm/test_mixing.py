"""Targets against an iterative resharing, and what the mix takes."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from shoplake.llm.mixing import mix, plan_mix


def plain_targets(sizes, weights, most):
    """Share all words by weight; sources above their limit stop there and the excess is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, target = float(sum(sizes.values())), list(order), {}
    while free:
        total = sum(weight[s] for s in free)
        over = [s for s in free if left * weight[s] / total >= most * sizes[s]]
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        free = [s for s in free if s not in over]
    return target


def test_targets_and_taken_words(spark):
    share = {"hot": 600, "b": 300, "c": 20, "é": 50, "Z": 3, None: 27}
    rows = [(len(s or "") * 10_000 + i, s, " ".join(["w"] * (1 + i * 7 % 60))) for s, n in share.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    planned = plan_mix(docs).withColumn("size", F.size(F.split("text", " "))).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in planned:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies + r.part_words
        assert r["size"] * r.copies + r.part_words <= 3 * r["size"]
    wanted = plain_targets(sizes, (1, 2, 3), 3)
    for r in planned:
        assert abs(r.target - wanted[r.source]) < 1e-6 * max(1, wanted[r.source]) and r.source_size == sizes[r.source]
    for source in sizes:
        assert abs(taken[source] - wanted[source]) <= 1
    mixed = mix(docs).groupBy("source").agg(F.sum(F.size(F.split("text", " ")))).collect()
    assert dict(map(tuple, mixed)) == taken
    again = plan_mix(docs.repartition(2)).collect()
    assert {(r.doc_id, r.source): r.copies for r in again} == {(r.doc_id, r.source): r.copies for r in planned}


def test_a_long_document_is_cut_at_the_budget(spark):
    text = "\n".join(f" w{i}  x" for i in range(5000))
    docs = spark.createDataFrame([(1, "a", text), (2, "b", "y " * 4000)], "doc_id long, source string, text string")
    found = {r.source: r.text for r in mix(docs).collect() if r.source == "a"}
    assert len(found["a"].split()) == 4667 and text.startswith(found["a"])


def test_columns_named_like_the_plan_keep_their_values(spark):
    names = "doc_id long, source string, text string, copies int, part_words int, source_size int, target string, last_key int"
    docs = spark.createDataFrame([(1, "a", "one two", 70, 80, 90, "aim", 5)], names)
    assert [tuple(r) for r in mix(docs).collect()] == [(1, "a", "one two", 70, 80, 90, "aim", 5)]


def test_odd_rows(odd_docs, no_docs):
    rows = plan_mix(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.copies <= 3 for r in rows)
    assert mix(odd_docs).columns == odd_docs.columns
    assert plan_mix(no_docs).collect() == [] and mix(no_docs).collect() == []
