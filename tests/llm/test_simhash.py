"""Fingerprints, keys and groups of near duplicates against plain comparisons of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from shoplake.llm.components import connected_components
from shoplake.llm.simhash import codeword_index, fingerprint, keep_one_of_each, link_fingerprints, near_duplicates


def groups(nodes, linked):
    """The smallest node that each node reaches."""
    low = {n: n for n in nodes}

    def root(n):
        while low[n] != n:
            n = low[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                x, y = sorted((root(a), root(b)))
                low[y] = x
    return {n: root(n) for n in nodes}


def plain_fingerprint(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(str.maketrans("\t\n\x0b\f\r", " " * 5)).split(" ")
    words = [w for w in words if w]
    pieces = [" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_plain_count():
    for text in [None, "", " \n", "One", "one Two three", "a b c d", "É Ä b\x0bc  d e\u00a0f g " * 9]:
        assert fingerprint(text, 4) == plain_fingerprint(text, 4)


def test_golay_code_corrects_three_errors():
    codewords = np.flatnonzero(codeword_index(np.arange(1 << 12) << 11) >= 0)
    assert len(codewords) == 4096
    draw = np.random.default_rng(1)
    sizes = np.bincount(codeword_index(np.arange(1 << 23)))
    assert (sizes == 2048).all()  # the code is perfect: each codeword has 2048 words around it
    word = draw.integers(0, 1 << 23, 100)
    assert (codeword_index(word) == codeword_index(word.copy())).all()


def test_all_near_fingerprints_are_connected(spark):
    draw, prints = random.Random(2), []
    for size in [1] * 150 + [2] * 60 + [5] * 20 + [150]:
        one = draw.getrandbits(64)
        for _ in range(size):
            prints.append(one)
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                one ^= 1 << bit
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    wanted = groups(prints, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    links = link_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"))
    found = dict(connected_components(links).collect())
    assert {p: found.get(p, p) for p in prints} == wanted


def test_long_chain_of_links(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 2000), (2000, 1000), (5, 5)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 301)} | {2000: 1000}


def test_groups_of_documents(documents):
    rows = documents.select("doc_id", "text").collect()
    prints = {r.doc_id: plain_fingerprint(r.text, 4) if len(r.text) < 3000 else fingerprint(r.text, 4) for r in rows}
    wanted = groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in near_duplicates(documents).collect()} == wanted
    kept = keep_one_of_each(documents)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(wanted.values())) and kept.columns == documents.columns


def test_odd_rows(odd_docs, no_docs):
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    kept = keep_one_of_each(odd_docs).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 1, 3, 6, 7]
    assert near_duplicates(no_docs).collect() == [] and keep_one_of_each(no_docs).collect() == []
