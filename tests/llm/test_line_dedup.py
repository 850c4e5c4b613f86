"""Boilerplate lines against a plain count over the same pages."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from shoplake.llm.line_dedup import drop_boilerplate


def expected(rows, ratio, min_pages):
    pages = defaultdict(set)
    for site, text in rows:
        if site is not None and text is not None:
            pages[site].add(text)
    counts = {site: Counter(line for t in texts for line in {x.strip(" ") for x in t.split("\n")}) for site, texts in pages.items()}

    def clean(site, text):
        if site is None or text is None:
            return text
        drop = lambda x: x.strip() and counts[site][x.strip(" ")] >= min_pages and counts[site][x.strip(" ")] > ratio * len(pages[site])
        return "\n".join(x for x in text.split("\n") if not drop(x))

    return [clean(site, text) for site, text in rows]


def test_matches_plain_count(spark):
    rows = []
    for i in range(60):
        lines = [f"page {i} has its own line", "", f"shared by some {i % 7}"]
        lines += [" Copyright of the site "] * (1 + i % 2) + (["rare line"] if i < 4 else [])
        rows.append(("big" if i % 3 else "small", "\n".join(lines)))
    rows += [("big", rows[1][1])] * 40 + [(None, "Copyright of the site"), ("big", None), ("big", "")]
    docs = spark.createDataFrame([(i, *r, "kept") for i, r in enumerate(rows)], "id long, site string, body string, line string")
    found = drop_boilerplate(docs, "site", "body", ratio=0.3, min_pages=5, dropped="gone").orderBy("id").collect()
    assert [r.body for r in found] == expected(rows, 0.3, 5)
    assert found[0].gone >= 1 and found[0].line == "kept"
    assert "Copyright" not in found[1].body and "page 1 has" in found[1].body


def test_copies_of_a_page_keep_their_lines(spark):
    docs = spark.createDataFrame([(i, "a", "one\ntwo" if i < 90 else f"other {i}") for i in range(100)], "id int, source string, text string")
    assert drop_boilerplate(docs).where("text = 'one\ntwo'").count() == 90


def test_near_copies_of_a_page_keep_their_lines(spark):
    """Made-up pages: reports that differ in a date and a word, among pages of their own, all under one footer."""
    footer = "all rights reserved by the owners of this site"
    report = [" ".join(f"w{line}x{i}" for i in range(12)) for line in range(6)]

    def near_copy(i):
        text = [line.split() for line in report]
        text[i % 6][i // 6 % 12] = f"edit{i}"
        return "\n".join([f"report of day {i}", *map(" ".join, text), footer])

    rows = [(i, near_copy(i)) for i in range(600)]
    rows += [(i, "\n".join([" ".join(f"p{i}x{k}" for k in range(30)), footer])) for i in range(600, 700)]
    docs = spark.createDataFrame([(i, "a", text) for i, text in rows], "id int, source string, text string")
    found = {r.id: r.text for r in drop_boilerplate(docs).collect()}
    assert found == {i: text.removesuffix("\n" + footer) for i, text in rows}


@pytest.mark.parametrize("own_words", [5, 10, 20])
def test_pages_of_mostly_menu_lose_it(spark, own_words):
    """Made-up pages: forty menu lines and one short line of their own; half of the site is near copies of one report."""
    menu = "\n".join(f"menu entry number {k} leads to section {k}" for k in range(40))
    own = [" ".join(f"p{i}x{k}" for k in range(own_words)) for i in range(300)]
    report = "\n".join(" ".join(f"w{line}x{k}" for k in range(9)) for line in range(5))
    own += [report.replace(f"w{i % 5}x{i // 5 % 9}", f"edit{i}") for i in range(300)]
    docs = spark.createDataFrame([(i, "a", f"{menu}\n{text}") for i, text in enumerate(own)], "id int, source string, text string")
    assert {r.id: r.text for r in drop_boilerplate(docs).collect()} == dict(enumerate(own))


def test_count_replaces_a_column_of_its_name(spark):
    docs = spark.createDataFrame([("a", "one", 7)], "source string, text string, gone int")
    assert [tuple(r) for r in drop_boilerplate(docs, dropped="gone").select("source", "text", "gone").collect()] == [("a", "one", 0)]


def test_small_sites_lose_what_most_pages_repeat(spark):
    rows = [(site, f"{site} page {i}\nfooter" + ("\nhalf" if i % 2 else "")) for site, n in {"one": 1, "two": 2, "four": 4}.items() for i in range(n)]
    found = drop_boilerplate(spark.createDataFrame(rows, "source string, text string")).collect()
    kept = [(site, text if site == "one" else text.replace("\nfooter", "")) for site, text in rows]
    assert sorted(map(tuple, found)) == sorted(kept)


def test_odd_rows(odd_docs, no_docs):
    key = lambda r: tuple(map(str, r))
    assert sorted(drop_boilerplate(odd_docs).collect(), key=key) == sorted(odd_docs.collect(), key=key)
    assert drop_boilerplate(no_docs).collect() == []
