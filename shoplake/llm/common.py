"""Pieces that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import stored

__all__ = ["HAS_WORD", "WORD_BREAK", "free_name", "join_spread", "stored", "words"]

#: Words are runs of characters other than the space and tab, line feed, vertical tab, form feed and return.
WORD_BREAK = r"[\x20\x09-\x0D]+"
HAS_WORD = r"[^\x20\x09-\x0D]"
_BUSY_SHARE = 1000


def words(text: str | Column) -> Column:
    """The words of a text in order; a null text has none."""
    column = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(column, F.lit("")), WORD_BREAK), "")


def free_name(name: str, *frames: DataFrame) -> str:
    """``name``, with underscores put before it until no frame has a column of that name."""
    taken = {column.lower() for frame in frames for column in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def join_spread(rows: DataFrame, groups: DataFrame, key: str, held: str) -> DataFrame:
    """Inner join of ``rows`` with one row per ``key``, without bringing a busy key's rows to one task.

    ``held`` is the column of ``groups`` that counts the rows with the key. Keys that hold more
    than a thousandth of all these rows are broadcast; there can be fewer than a thousand of
    them at any size. Both tables are read twice, so they should be stored ones. ``held`` is dropped.
    """
    total = groups.agg(F.sum(held)).first()[0] or 0
    busy = F.col(held) * _BUSY_SHARE > total
    few, others = F.broadcast(groups.where(busy).drop(held)), groups.where(~busy).drop(held)
    spread = rows.join(few, key)
    return spread.unionByName(rows.join(few.select(key), key, "left_anti").join(others, key))
