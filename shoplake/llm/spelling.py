"""Spelling variants: frequent words and the rare words one edit away from them.

Two words are near if one inserted, deleted or replaced character turns one into the other.
Then their common prefix and common suffix together are at least as long as the longer word
less one, and the edit lies right behind the prefix.

That also says where to look. For a longer word of ``n`` characters the places 0 to n - 1 are
cut into ``_CUTS`` stretches. Near words agree in everything before and after the stretch with the
edit, so they meet under a key made of that. A word is entered once for each stretch, both as
the longer and as the shorter word of a pair. Words with the same key form tiles of bounded
size. In a tile they lie below each other as rows of character codes, padded to one width, and
blocks of rows are compared as a whole. Each pair is accepted under one key only.

Words are compared as they are; letter case and accents count. Null and empty texts have no
words, repeated rows count each time, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import join_spread, stored

#: Letters of western European languages.
LETTERS = r"A-Za-zÀ-ÿ"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CUTS = 3
_TILE = 512  # words of one block; a tile holds two at most
_CELLS = 1 << 22  # character codes compared at once


def count_words(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)`` for runs of letters of at least ``min_length``, with A to Z in lower case."""
    runs = F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    found = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return found.where(F.col("n") >= min_count)


def _tiles(counted: DataFrame) -> DataFrame:
    """Every word under its keys, with keys of many words cut into tiles that each hold two blocks of them."""
    length = F.char_length("word")
    places = F.array(*[F.struct((length + more).alias("longer"), F.lit(cut).alias("cut")) for more in (0, 1) for cut in range(_CUTS)])
    start = F.floor(F.col("at.longer") * F.col("at.cut") / _CUTS).cast("int")
    end = F.floor(F.col("at.longer") * (F.col("at.cut") + 1) / _CUTS).cast("int")
    behind = F.col("at.longer") - end
    keyed = counted.select("word", "n", F.explode(places).alias("at")).select(
        "word",
        "n",
        "at.longer",
        start.alias("start"),
        end.alias("end"),
        F.xxhash64(
            "at.longer", "at.cut", F.substring("word", F.lit(1), start), F.substring("word", length - behind + 1, behind)
        ).alias("key"),
    )
    keyed = stored(keyed, "spelling-keys")
    sizes = stored(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("held")).where("held > 1"), "spelling-key-sizes")
    blocks = F.ceil(F.col("held") / _TILE).cast("int")
    shared = join_spread(keyed, sizes.withColumn("blocks", blocks), "key", "held")
    blocked = shared.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return blocked.withColumn("other", other).select(
        "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
        "word", "n", "longer", "start", "end",
    )


def _codes(words: np.ndarray, lengths: np.ndarray, at_end: bool) -> np.ndarray:
    """One row of character codes per word, padded with zeros behind the word or before it."""
    width = max(int(lengths.max()), 1)
    codes = words.astype(f"U{width}").view(np.uint32).reshape(len(words), width)
    if not at_end:
        return codes
    places = np.arange(width) - (width - lengths)[:, None]
    return np.where(places >= 0, np.take_along_axis(codes, np.maximum(places, 0), axis=1), 0)


def _common(one: np.ndarray, two: np.ndarray, backwards: bool) -> np.ndarray:
    """How many codes two blocks of rows have in common, row by row, from the start or from the end."""
    differ = one != two
    if backwards:
        differ = differ[:, ::-1]
    return np.where(differ.any(axis=1), differ.argmax(axis=1), one.shape[1])


def near_pairs(tile: np.ndarray, block: np.ndarray, across: np.ndarray, words: np.ndarray, longer, start, end):
    """Positions of near words, given rows of whole tiles that lie together.

    A block of rows is compared with the rows ``shift`` places below, for every shift within a
    tile. A pair counts if ``longer`` is the length of its longer word and the edit lies between
    ``start`` and ``end``; in a tile ``across`` two blocks only if its words come from both.
    """
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    codes, from_end = _codes(words, lengths, False), _codes(words, lengths, True)
    step = max(_CELLS // codes.shape[1], 1)
    left, right = [], []
    for shift in range(1, len(words)):
        rows = np.flatnonzero(tile[shift:] == tile[:-shift])
        if not len(rows):
            break
        below = rows + shift
        longest = np.maximum(lengths[rows], lengths[below])
        wanted = (longest == longer[rows]) & (~across[rows] | (block[rows] != block[below]))
        rows, below, longest = rows[wanted], below[wanted], longest[wanted]
        for first in range(0, len(rows), step):
            a, b, most = rows[first:first + step], below[first:first + step], longest[first:first + step]
            prefix = _common(codes[a], codes[b], False)
            suffix = _common(from_end[a], from_end[b], True)
            near = (prefix + suffix >= most - 1) & (start[a] <= prefix) & (prefix < end[a])
            left.append(a[near])
            right.append(b[near])
    none = [np.empty(0, dtype=np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words of sorted tiles, each pair in both directions; a tile cut by the end of a batch waits for the rest."""

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        tile = rows.groupby(["key", "low", "high"], sort=False).ngroup().to_numpy()
        word, n = rows["word"].to_numpy(dtype=object), rows["n"].to_numpy()
        one, two = near_pairs(
            tile, rows["block"].to_numpy(), (rows["low"] != rows["high"]).to_numpy(), word,
            rows["longer"].to_numpy(), rows["start"].to_numpy(), rows["end"].to_numpy(),
        )
        one, two = np.concatenate([one, two]), np.concatenate([two, one])
        return pd.DataFrame({"word": word[one], "near": word[two], "near_n": n[two]})

    waiting = None
    for batch in batches:
        rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        if not len(rows):
            continue
        last = rows.iloc[-1]
        of_last = (rows["key"] == last["key"]) & (rows["low"] == last["low"]) & (rows["high"] == last["high"])
        waiting = rows[of_last]
        if not of_last.all():
            yield found(rows[~of_last])
    if waiting is not None:
        yield found(waiting)


def near_words(counted: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: every word of ``counted`` (``word``, ``n``) with each word one edit away."""
    tile = ["key", "low", "high"]
    # Long words come together, so that short ones are not padded to their width.
    dealt = _tiles(counted).repartition(*tile).sortWithinPartitions("longer", *tile)
    return dealt.mapInPandas(_compare, "word string, near string, near_n long")


def _follow(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms lead in the end. Each turn doubles the steps taken."""
    chains = stored(forms, "spelling-roots")
    while True:
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(chains.join(ahead, "root", "left"), "spelling-roots")
        if moved.where(F.col("further").isNotNull()).isEmpty():
            return chains
        chains = moved.select("word", F.coalesce("further", "root").alias("root"))


def group_variants(counted: DataFrame, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for the distinct words of ``counted`` (``word``, ``n``).

    A word's form is its most frequent near word, if that is at least ``ratio`` (over 1) times as
    frequent; of equally frequent ones the first in code-point order. ``root`` is the end of
    the chain of forms, the word itself if it has none.
    """
    counted = stored(counted.select("word", "n"), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(counted).groupBy(F.col("word").alias("of")).agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = counted.join(near, F.col("word") == F.col("of"), "left")
    has_form = -F.col("best.n") >= ratio * F.col("n")
    found = stored(
        joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, F.col("best.word")).alias("form"), F.when(has_form, -F.col("best.n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _follow(found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    with_root = found.join(roots, "word", "left")
    return with_root.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
