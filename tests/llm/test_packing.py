"""Packed pieces put together again give every document's token ids."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm.packing import WordEncoder, first_fit_decreasing, pack


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(pieces, docs, path, length):
    """Every document's ids lie in its pieces in order, and every sequence is filled from 0 without gaps."""
    encoder = Tokenizer.from_file(path)
    texts = defaultdict(list)
    for doc_id, text in docs:
        texts[doc_id].append(encoder.encode(text or "", add_special_tokens=False).ids + [1])
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length <= length
        found[p.doc_id].append((p.start, ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, wanted in texts.items():
        whole = sorted(i for ids in wanted for i in ids)
        assert sorted(i for _, ids in found[doc_id] for i in ids) == whole
        if len(wanted) == 1:
            assert [i for _, ids in sorted(found[doc_id]) for i in ids] == wanted[0]
    for parts in sequences.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= length
    return len(sequences)


def test_documents_come_back(documents, tokenizer):
    rows = documents.select("doc_id", "text").where("n_chars < 20000")
    pieces = pack(rows, tokenizer, group_bytes=500_000).collect()
    sequences = check(pieces, rows.collect(), tokenizer, 2048)
    assert sum(p.length for p in pieces) > 0.97 * 2048 * sequences


def test_first_fit_decreasing_matches_a_plain_search():
    sizes = np.random.default_rng(3).integers(1, 100, 300)
    sequence, offset = first_fit_decreasing(sizes, 100)
    room = [100] * 300
    for i in np.argsort(-sizes, kind="stable"):
        first = next(s for s, free in enumerate(room) if free >= sizes[i])
        assert (sequence[i], offset[i]) == (first, 100 - room[first])
        room[first] -= sizes[i]


def test_odd_rows(odd_docs, no_docs, tokenizer):
    rows = odd_docs.select("doc_id", "text").collect()
    check(pack(odd_docs, tokenizer, length=64).collect(), rows, tokenizer, 64)
    assert pack(no_docs, tokenizer).collect() == []


def test_words_get_the_ids_of_the_whole_text(tokenizer):
    texts = [
        "", " \t\n", "Don't I'LL 's x's 's!'s", "e\u0301cole \u00c9COLE\u0301 \u00e9'll\u00e9", "\u0130STANBUL \u03a3\u0391\u03a3",
        "a\u00a0b\u2028c", "\u00ff\u0178\u00df\u00d7\u00f7\u00aa\u00ba\u00b5", "a_b-c... $$$x x$$$ <|", "a<|endoftext|>b c", "x" * 5000, "\u65e5\u672c 12,5",
        "a\x1cb \x1c c\x85d\x0be\x0cf", "\u00c9t\u00e9, \u00e9t\u00e9... A, _a_",
    ]
    whole = Tokenizer.from_file(tokenizer)
    for text, ids in zip(texts, WordEncoder(tokenizer).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
