"""Which ways through the shop lead to an order.

A path is a list of event types that a buyer went through in this order on the way to a purchase,
with anything in between. The events before orders are put in order once, by buyer and month of the
order, and every length of path reads them there. Only paths that enough buyers follow grow on: a longer
path never has more followers than those it holds.

A task reads a buyer's events one by one and only remembers how late each path can have begun, so a
busy account takes no more memory than others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import in_small_parts, stored
from shoplake.sources.store import EVENT_TYPES

DAY = 86_400_000_000  # microseconds


def lead_ups(orders: DataFrame, events: DataFrame, days: int) -> DataFrame:
    """``(user_id, month, at, step)``: each month's orders and the events that may lead to them, in order of time.

    ``step`` is the place of the event's type in ``EVENT_TYPES``, from 1; orders have 0 and follow the events
    of their moment. The rows of a user and month are together in one part.
    """
    orders = orders.select("user_id", F.trunc("order_dt", "month").alias("month"), F.col("order_dt").alias("at"))
    spans = orders.groupBy("user_id", "month").agg(
        (F.min("at") - F.make_dt_interval(F.lit(days))).alias("opened"), F.max("at").alias("closed")
    )
    step = F.array_position(F.array(*map(F.lit, EVENT_TYPES)), F.col("event_type")).cast("int").alias("step")
    steps = events.where(F.col("event_type").isin(*EVENT_TYPES)).select("user_id", F.col("ts").alias("at"), "event_id", step)
    steps = steps.join(spans, "user_id").where("at BETWEEN opened AND closed").drop("opened", "closed")
    rows = stored(steps.unionByName(orders.withColumn("step", F.lit(0)), allowMissingColumns=True), "lead-ups")
    rows = in_small_parts(rows, rows.count(), "user_id", "month")
    rows = rows.sortWithinPartitions("user_id", "month", "at", F.col("step") == 0, "event_id")
    return rows.select("user_id", "month", "at", "step")


def followers(paths: list[tuple[int, ...]], days: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from parts of :func:`lead_ups` to ``(path, user_id)``, with the path's place in ``paths``.

    A user comes once for each month in which they follow the path.
    """
    # Every path grows from the one without its last step; the empty path comes first and ``paths`` last.
    shorter = {p[:n] for p in paths for n in range(1, len(p))}
    places = {p: i for i, p in enumerate([(), *sorted(shorter), *paths])}
    ends = [np.array([i for p, i in places.items() if p and p[-1] == step], int) for step in range(len(EVENT_TYPES) + 1)]
    before = [np.array([places[p[:-1]] for p in places if p and p[-1] == step], int) for step in range(len(EVENT_TYPES) + 1)]
    never = np.iinfo(np.int64).min

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, begun, followed = None, np.full(len(places), never), np.zeros(len(paths), bool)
        for batch in batches:
            found, users = [], []
            columns = [batch["user_id"], batch["month"].cast(pa.int32()), batch["at"].cast(pa.int64()), batch["step"]]
            for new, rows in groupby(zip(*[c.to_pylist() for c in columns]), lambda row: row[:2]):
                if new != key:
                    if followed.any():
                        found.append(np.flatnonzero(followed))
                        users.append(np.full(len(found[-1]), key[0]))
                    key = new
                    begun.fill(never)
                    followed.fill(False)
                for _, _, at, step in rows:
                    if step:
                        begun[0] = at
                        begun[ends[step]] = begun[before[step]]
                    else:
                        followed |= begun[-len(paths) :] >= at - days * DAY
            if found:
                yield _pairs(np.concatenate(found), np.concatenate(users))
        if followed.any():
            found = np.flatnonzero(followed)
            yield _pairs(found, np.full(len(found), key[0]))

    return follow


def _pairs(paths: np.ndarray, users: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(paths, pa.int32()), pa.array(users, pa.int64())], ["path", "user_id"])


def longer(paths: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The paths of one more step all of whose parts of one step less are in ``paths``."""
    known = set(paths)
    grown = [(*p, step) for p in paths for step in range(1, len(EVENT_TYPES) + 1)]
    return [p for p in grown if all(p[:i] + p[i + 1 :] in known for i in range(len(p)))]


def click_paths(orders: DataFrame, events: DataFrame, days: int = 30, min_share: float = 0.01) -> DataFrame:
    """``(path, buyers, share)`` of each path of two or more event types that ``min_share`` of all buyers follow.

    A buyer follows a path if the events of the ``days`` before one of their orders hold it. Without orders
    there are no paths.
    """
    orders = stored(orders.select("user_id", "order_dt"), "path-orders")
    total = orders.select("user_id").distinct().count()
    least = max(math.ceil(Fraction(str(min_share)) * total), 1)
    rows = lead_ups(orders, events, days).persist(StorageLevel.DISK_ONLY)
    found, paths = [], longer([()])
    while paths:
        pairs = rows.mapInArrow(followers(paths, days), "path int, user_id long")
        counts = pairs.groupBy("path").agg(F.countDistinct("user_id").alias("buyers")).where(F.col("buyers") >= least)
        followed = {paths[r.path]: r.buyers for r in counts.collect()}
        found += [([EVENT_TYPES[step - 1] for step in p], n, n / total) for p, n in followed.items() if len(p) > 1]
        paths = longer(list(followed))
    rows.unpersist()
    return orders.sparkSession.createDataFrame(found, "path array<string>, buyers long, share double")
