"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits; a bit is set if more than half of the text's shingle hashes have
it set. Two fingerprints are linked if they differ in at most ``MAX_BITS`` = 4 bits.

Finding links. A fingerprint is cut into four segments of 16 bits. Four errors leave
either two segments without any, or at least three segments with one error at most. So
linked fingerprints always share one of these keys:

* two segments taken exactly, for each of the six pairs;
* codeword indices of two segments, for the pairs (1, 2) and (3, 4). The binary Golay code
  maps a 23-bit word to the one codeword within three bits. A fingerprint is entered under
  the codewords of its segments and of all words one bit away from them, a few keys
  each, so that segments with one error meet.

Fingerprints that share a key are compared bit by bit. Equal fingerprints are merged first,
and of the links inside a key only as many are kept as connect the same fingerprints, so a
group of copies gives rows in proportion to its size, not to its square.

A text of fewer words than a shingle is one shingle; a null text or one without words has
the fingerprint 0, which is linked like any other. Rows without an id take part, but never
name a component unless nobody else can.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import free_name, join_spread, stored
from shoplake.llm.components import connected_components

MAX_BITS = 4
_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the [23, 12] Golay code
_FEW = 64


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """The SimHash of one text as an unsigned number."""
    words = text.encode().lower().split() if text else []  # lower() of bytes changes A-Z only
    if not words:
        return 0
    count = max(len(words) - shingle + 1, 1)
    pieces = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if count > 1 else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(piece, seed) for piece in pieces), np.uint64, count)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > count
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprint_column(shingle: int):
    """A column function from a text to its fingerprint, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return compute


def _remainder(word: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words, read as polynomials over the bits, by the generator."""
    for bit in range(22, 10, -1):
        word = np.where(word >> bit & 1, word ^ (_GENERATOR << (bit - 11)), word)
    return word


def codeword_index(word: np.ndarray) -> np.ndarray:
    """The number (0 to 4095) of the Golay codeword within three bits of each 23-bit word."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    error_of = np.zeros(2048, np.int64)
    error_of[_remainder(errors)] = errors
    return (word ^ error_of[_remainder(word)]) >> 11


def segment_keys() -> tuple[np.ndarray, np.ndarray]:
    """For every 16-bit segment, the distinct codeword indices of the words within one bit, and which are new."""
    segment = np.arange(1 << 16)
    near = np.stack([codeword_index(segment)] + [codeword_index(segment ^ (1 << b)) for b in range(16)], axis=1)
    near.sort(axis=1)
    new = np.ones(near.shape, bool)
    new[:, 1:] = near[:, 1:] != near[:, :-1]
    return near, new


def enter_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(key, print)`` rows for every key under which a fingerprint can meet its near ones."""
    near, new = segment_keys()
    for batch in batches:
        for start in range(0, len(batch), 2000):
            prints = batch["print"].to_numpy()[start : start + 2000]
            parts = [(prints >> (16 * i)) & 0xFFFF for i in range(4)]
            keys, owners = [], []
            for band, (i, j) in enumerate(combinations(range(4), 2)):
                keys.append((band << 32) | (parts[i] << 16) | parts[j])
                owners.append(prints)
            for band, (i, j) in enumerate([(0, 1), (2, 3)], start=6):
                both = new[parts[i]][:, :, None] & new[parts[j]][:, None, :]
                pair = (near[parts[i]][:, :, None] << 12) | near[parts[j]][:, None, :]
                keys.append((band << 32) | pair[both])
                owners.append(np.repeat(prints, both.sum(axis=(1, 2))))
            yield pd.DataFrame({"key": np.concatenate(keys), "print": np.concatenate(owners)})


def _near(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether fingerprints differ in ``max_bits`` at most; the count of bits needs unsigned numbers."""
    return np.bitwise_count((one ^ other).view(np.uint64)) <= max_bits


def _spread_within(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all near fingerprints of one key: each visited one takes all new ones around it."""
    found, waiting, rest = [], [], prints
    while len(rest):
        if not waiting:
            waiting, rest = [rest[0]], rest[1:]
        centre = waiting.pop()
        close = _near(rest, centre, max_bits)
        if close.any():
            reached = rest[close]
            found.append((np.full(len(reached), centre), reached))
            waiting.extend(reached)
            rest = rest[~close]
    return found


def _near_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same key, for sorted keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    lengths = np.diff(np.r_[starts, len(keys)])
    found = []
    for start, length in zip(starts[lengths > _FEW], lengths[lengths > _FEW]):
        found += _spread_within(prints[start : start + length], max_bits)
    size = np.repeat(lengths, lengths)
    few = (size > 1) & (size <= _FEW)
    keys, prints, longest = keys[few], prints[few], int(size[few].max(initial=1))
    for step in range(1, longest):  # compares each row with the one ``step`` rows on, for all keys at once
        near = (keys[step:] == keys[:-step]) & _near(prints[step:], prints[:-step], max_bits)
        found.append((prints[:-step][near], prints[step:][near]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _as_stars(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Replace links by one link from each fingerprint to the smallest that it is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j, low = ends[: len(a)], ends[len(a) :], np.arange(len(nodes))
    while True:
        before = low.copy()
        smaller = np.minimum(low[i], low[j])
        np.minimum.at(low, low[i], smaller)
        np.minimum.at(low, low[j], smaller)
        low = low[low]
        if (low == before).all() and (low[i] == low[j]).all():
            break
    moved = low != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[moved], "b": nodes[low[moved]]})


def link_keys(max_bits: int):
    """A function for partitions sorted by key that yields links ``(a, b)`` between near fingerprints."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["print"].to_numpy()])
            if len(keys) >= 200_000:
                whole = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
                yield _as_stars(*_near_pairs(keys[:whole], prints[:whole], max_bits))
                keys, prints = keys[whole:], prints[whole:]
        yield _as_stars(*_near_pairs(keys, prints, max_bits))

    return compute


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` links that connect all fingerprints (distinct ``print`` values) within ``max_bits``."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find links of up to {MAX_BITS} bits")
    keyed = prints.select("print").mapInPandas(enter_keys, "key long, print long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(link_keys(max_bits), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, text_key, print, component, component_id)`` for every row of ``docs``.

    ``component`` names the group by its smallest fingerprint, ``component_id`` by its
    smallest id; ``text_key`` is a hash of the text that tells apart rows without an id.
    """
    found = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(text).alias("text_key"),
        fingerprint_column(shingle)(F.col(text)).alias("print"),
    )
    found = stored(found, "simhash")
    prints = stored(found.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-prints")
    roots = connected_components(link_fingerprints(prints, max_bits))
    grouped = prints.join(roots, F.col("print") == F.col("node"), "left")
    grouped = grouped.select("print", "first_id", F.coalesce("component", "print").alias("component"))
    grouped = stored(grouped, "simhash-groups")
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("held"))
    named = join_spread(grouped.drop("first_id"), stored(first, "simhash-components"), "component", "held")
    return found.join(named, "print").select(
        "doc_id", "text_key", "print", "component", "component_id"
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the smallest id stays."""
    found = near_duplicates(docs, doc_id, text, **options)
    kept = found.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("kept")
    )
    kept_id, kept_key = free_name("kept_id", docs), free_name("kept_key", docs)
    kept = kept.select(F.col("kept.doc_id").alias(kept_id), F.col("kept.text_key").alias(kept_key))
    key = free_name("text_key", docs)
    rows = docs.withColumn(key, F.xxhash64(text))
    rows = rows.join(kept, F.col(doc_id).eqNullSafe(F.col(kept_id)) & (F.col(key) == F.col(kept_key)), "left_semi")
    return rows.dropDuplicates([doc_id, key]).drop(key)
