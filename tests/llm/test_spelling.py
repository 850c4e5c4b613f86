"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random

import pytest

from shoplake.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {word: [other for other in counts if _one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= ratio * counts[word]:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


@pytest.mark.parametrize("tile", [3, 512])
def test_matches_comparison_of_all_pairs(spark, monkeypatch, tile):
    """Made-up words over few letters, so that many are near and their prefixes and suffixes overlap."""
    monkeypatch.setattr(spelling, "_TILE", tile)
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 9))) for _ in range(500)}
    words |= {"a" * n for n in range(1, 12)} | {"x" * 4000, "x" * 4001, "colour", "color", "\U0001f600abcdef", "abcdef"}
    counts = {word: 10 ** rng.randint(0, 6) + rng.randint(0, 1) for word in words}
    counted = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    found = spelling.group_variants(counted)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(counts)
    assert set(got) == _expected(counts, 10)


def test_counts_whole_runs_of_letters(spark, odd_docs, no_docs):
    texts = [("Straßen-STRASSEN straßen123Straßen",), ("Überall überall short",), (None,), ("",)]
    counted = spelling.count_words(spark.createDataFrame(texts, "text string"), min_count=1)
    assert {tuple(row) for row in counted.collect()} == {("straßen", 3), ("strassen", 1), ("Überall", 1), ("überall", 1)}
    assert spelling.group_variants(spelling.count_words(odd_docs)).count() == spelling.count_words(odd_docs).count()
    assert spelling.group_variants(spelling.count_words(no_docs)).count() == 0
