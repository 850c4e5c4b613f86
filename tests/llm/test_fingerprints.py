"""Collision rates of fingerprints against the exact generalised Jaccard similarity."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shoplake.llm.fingerprints import compare_with_edits, fingerprint_documents, weighted_terms


def jaccard(a, b):
    x, y = (Counter(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in (a, b))
    return sum((x & y).values()) / sum((x | y).values()) if x or y else 1.0


def agree(a, b):
    return sum(x == y for x, y in zip(a, b, strict=True)) / len(a)


def test_terms_are_counted(spark):
    row = spark.createDataFrame([("b a b c b a",)], "text string").select(weighted_terms(F.col("text")).alias("t")).first()
    assert sorted(round(2.718281828459045 ** t.weight) for t in row.t) == [1, 2, 3]


def test_agreement_follows_the_jaccard_similarity(spark):
    draw, pairs = random.Random(5), []
    for k in range(120):
        base = [f"w{draw.randrange(60)}" for _ in range(100)]
        other = [w if draw.random() < k / 120 else f"v{draw.randrange(60)}" for w in base]
        pairs.append((" ".join(base), " ".join(other)))
    rows = [(2 * i + side, text) for i, pair in enumerate(pairs) for side, text in enumerate(pair)]
    found = dict(fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    errors = [agree(found[2 * i], found[2 * i + 1]) - jaccard(*pair) for i, pair in enumerate(pairs)]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert max(map(abs, errors)) < 0.25  # four standard deviations of 64 draws


def test_edited_texts(spark, odd_docs):
    rows = [(r.doc_id, r.text or "") for r in odd_docs.where("doc_id is not null").select("doc_id", "text").distinct().collect()]
    rows += [(100 + 3 * i, f"text number {i} é\U0001f600 " * (i % 5)) for i in range(60)]
    rows.sort()
    found = {r.doc_id: r for r in compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()}
    assert len(found) == len(rows)
    for (doc_id, text), (after, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        r = found[doc_id]
        assert (r.n_chars, r.edited) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.next_samples == found[after].samples
        assert edited != text or r.samples == r.edited_samples


def test_odd_rows(spark, odd_docs, no_docs):
    assert len(compare_with_edits(odd_docs).collect()) == odd_docs.count()
    assert compare_with_edits(no_docs).collect() == []
    one = compare_with_edits(spark.createDataFrame([(5, "only one text")], "doc_id long, text string")).collect()
    assert len(one) == 1 and one[0].samples == one[0].next_samples
