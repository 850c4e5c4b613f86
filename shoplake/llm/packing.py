"""Packing of tokenised documents into training sequences of a fixed length.

Every document is tokenised, closed with an end token and cut into pieces: as many full
sequences as it holds, and a rest. The pieces go to random groups by a hash, and each group
is packed on its own by first-fit decreasing: pieces from long to short, each into the first
sequence with enough room. A tournament tree over the sequences' free room, where each node
knows the most room below it, finds that sequence in logarithmic time. A group gets about
``group_bytes`` of text whatever the input's size, so that a group always fits a task.

A null text counts as empty and still gives its end token. Rows that repeat an id are packed
as separate documents. An empty table gives no pieces.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LATIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
_MARKS = string.punctuation.replace("'", "").encode()  # 's and 't are tokens
_REMEMBERED, _LONGEST_REMEMBERED = 250_000, 100


class WordEncoder(dict):
    """Token ids of UTF-8 words as little-endian 32-bit numbers, for tokenizers that never join words across white space.

    A word is tokenised when it is first looked up, and then remembered unless it is long. The
    tokenizer must also part letters from punctuation and ignore case, as ``word_bpe`` files do:
    Latin letters go straight to the vocabulary's merges, and punctuation after them is looked up on its own.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model  # each access to the property copies the vocabulary
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {ord(letter): spell(letter)[0][0] for letter in map(chr, range(0xDF, 0x100))}

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(_MARKS)
        plain = letters.isalpha()  # in bytes, only A to Z are letters
        if not plain and not _LATIN.fullmatch(letters.decode()):
            found = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        elif letters != word:
            found = self[letters] + self[word[len(letters) :]]
        else:
            tokens = self.merges.tokenize(word.lower().decode() if plain else word.decode().lower().translate(self.spelling))
            found = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = found
        return found

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if len(self) > _REMEMBERED:
                self.clear()
            yield b"".join(map(self.__getitem__, text.encode().split()))  # bytes part at ASCII white space alone


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def cut_pieces(tokenizer: str, length: int, end_id: int):
    """A function from ``(doc_id, text)`` rows to pieces of at most ``length`` tokens."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end, width = _encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 4 * length
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500]
                rows = []
                for doc_id, ids in zip(part["doc_id"], encoder.encode([t or "" for t in part["text"]])):
                    ids += end
                    for start in range(0, len(ids), width):
                        piece = ids[start : start + width]
                        rows.append((doc_id, start // 4, len(piece) // 4, piece, len(ids) // 4))
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])

    return compute


class RoomTree:
    """A tournament tree over sequences; a node holds the most free room of the sequences below it."""

    def __init__(self, sequences: int, room: int):
        self.leaves = 1 << max(sequences - 1, 0).bit_length()
        self.room = [room] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put a piece into the first sequence with room for it; returns the sequence and the room it had."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.room[node] < size:
                node += 1
        sequence, had = node - self.leaves, self.room[node]
        self.room[node] -= size
        while node > 1:
            node //= 2
            self.room[node] = max(self.room[2 * node], self.room[2 * node + 1])
        return sequence, had


def first_fit_decreasing(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there."""
    tree = RoomTree(len(sizes), length)
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable"):
        sequence[i], had = tree.place(int(sizes[i]))
        offset[i] = length - had
    return sequence, offset


def pack(
    docs: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = 2048,
    end_id: int = 1,
    group_bytes: int = 4_000_000,
    seed: int = 23,
) -> DataFrame:
    """The packed pieces: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can open. ``start``
    counts the document's tokens before the piece, ``offset`` the sequence's. ``ids`` are
    little-endian unsigned 32-bit numbers.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = total // group_bytes + 1
    kind = docs.schema[doc_id].dataType.simpleString()
    fields = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long"
    pieces = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        cut_pieces(tokenizer, length, end_id), fields
    )
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start", "ids"), F.lit(groups)))

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start"], kind="stable")
        sequence, offset = first_fit_decreasing(rows["length"].to_numpy(), length)
        return rows.drop(columns="group").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    return grouped.groupBy("group").applyInPandas(pack_group, f"{fields}, sequence_id long, offset long")
