"""The filter audit against filters that are really applied in every order."""

from __future__ import annotations

import re
from itertools import permutations

from shoplake.llm.filter_audit import FILTERS, audit_filters, judge_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _fails(rows, doc_id, text):
    """The filters a text fails, by the plain rules."""
    text = text or ""
    words = WORD.findall(text)
    failed = set()
    if len(words) < 200:
        failed.add("A")
    if 100 * len(set(words)) < 50 * len(words):
        failed.add("B")
    if 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text):
        failed.add("C")
    if re.search(r"[#$%&*|]", text):
        failed.add("D")
    if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows):
        failed.add("E")
    return failed


def _apply_all(rows):
    """Every order applied step by step; ``rows`` are (doc_id, text, part, good)."""
    failed = [(part or "", good, _fails(rows, doc_id, text)) for doc_id, text, part, good in rows]
    found, share = {}, {}
    for part in {part for part, *_ in failed}:
        docs = [(good, fails) for p, good, fails in failed if p == part]
        for order in permutations(FILTERS):
            left = docs
            for step, name in enumerate(order, start=1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                all_fails = [d for d in docs if name in d[1]]
                share[part, name] = share.get((part, name), 0) + len(gone)
                found[part, "".join(order), step] = (
                    len(left), len(gone), len(all_fails) - len(gone), sum(d[1] == {name} for d in docs), sum(d[0] for d in gone),
                )
    return {(*key, *value, share[key[0], key[1][key[2] - 1]]) for key, value in found.items()}


def test_matches_filters_applied_in_every_order(spark):
    long_text = " ".join(f"w{i}" for i in range(250))
    rows = [
        (1, long_text, "en", True),
        (2, long_text, "en", False),
        (9, long_text, None, True),
        (3, "word " * 300, "en", True),
        (4, "SHOUT " * 300, "de", False),
        (5, f"{long_text} 100% sure", "de", True),
        (6, None, "de", False),
        (7, "", "en", False),
        (8, "PRICE $5", "", True),
        (None, long_text, "en", False),
        (2, long_text, "en", False),
        (10, long_text + " A" * 60, "en", True),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean")
    found = audit_filters(judge_filters(docs), "lang", lost=["good"])
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(set(got)) == 3 * 120 * 5
    assert set(got) == _apply_all(rows)


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    judged = judge_filters(odd_docs)
    assert judged.count() == odd_docs.count()
    assert set(judged.columns) == set(odd_docs.columns) - {"text"} | {"failed"}
    last = audit_filters(judged, "lang").where("step = 5 and filter_order = 'ABCDE'")
    assert {r["part"] for r in last.collect()} == {"", "en", "de"}
    assert audit_filters(judge_filters(no_docs), "lang").count() == 0
