"""Paths to an order against a search through every possible path, over made-up clicks."""

from __future__ import annotations

import datetime
import random
from itertools import product

import pyarrow as pa
import pytest

from shoplake.operators.paths import DAY, click_paths, followers, lead_ups

NOON = datetime.datetime(2025, 5, 1, 12)
EVENTS = "event_id long, user_id long, ts timestamp_ntz, event_type string"
ORDERS = "order_id long, user_id long, order_dt timestamp_ntz"


def _holds(types: list[str], path: tuple) -> bool:
    rest = iter(types)
    return all(step in rest for step in path)


def test_matches_a_search_through_every_path(spark):
    rng = random.Random(5)
    kinds = ["session_start", "page_view", "purchase"]
    hours = [0, 0, 1, 5, 30, 47, 48, 49, 70]  # both ends of the two days, and several events in one second
    events = [
        (i, user, NOON + datetime.timedelta(hours=rng.choice(hours)), rng.choice([*kinds, "Page_View"]))
        for i, user in enumerate(rng.choice([0, 0, *range(30)]) for _ in range(260))
    ]
    orders = [(i, i % 25, NOON + datetime.timedelta(hours=rng.choice([0, 48, 49, 71]))) for i in range(40)]
    leads = {}
    for _, user, at in orders:
        inside = sorted((ts, i, t) for i, u, ts, t in events if u == user and at - datetime.timedelta(days=2) <= ts <= at)
        leads.setdefault(user, []).append([t for _, _, t in inside if t in kinds])
    expected = {}
    for length in range(1, 9):
        for path in product(kinds, repeat=length):
            buyers = sum(any(_holds(lead, path) for lead in own) for own in leads.values())
            if length > 1 and buyers >= 5:
                expected[path] = (buyers, pytest.approx(buyers / 25))
    rows = click_paths(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(events, EVENTS), days=2, min_share=0.2).collect()
    assert len(rows) == len(expected) > 3 and max(map(len, expected)) < 8
    assert {tuple(r.path): (r.buyers, r.share) for r in rows} == expected


def test_no_orders(spark):
    events = spark.createDataFrame([(1, 1, NOON, "page_view")], EVENTS)
    assert click_paths(spark.createDataFrame([], ORDERS), events).collect() == []


def test_only_events_before_orders_are_put_in_order(spark):
    days = [-40, -29, -2, 0, 1, 50]
    events = [(i, 1, NOON + datetime.timedelta(days=d), "page_view") for i, d in enumerate(days)] + [(9, 2, NOON, "page_view")]
    rows = lead_ups(spark.createDataFrame([(1, 1, NOON)], ORDERS), spark.createDataFrame(events, EVENTS), 30).collect()
    assert [((r["at"] - NOON).days, r.step) for r in rows] == [(-29, 2), (-2, 2), (0, 2), (0, 0)]


@pytest.mark.parametrize("size", [1, 3, 100])
def test_a_buyer_may_come_in_many_batches(size):
    may = datetime.date(2025, 5, 1)
    steps = [(1, may, 0, 1), (1, may, 1, 2), (1, may, 2, 0), (2, may, 0, 1), (2, may, DAY, 2), (2, may, DAY + 1, 0), (3, may, 0, 2), (3, may, 5, 0)]
    rows = [dict(zip(["user_id", "month", "at", "step"], row)) for row in steps]
    batches = [pa.RecordBatch.from_pylist(rows[i : i + size]) for i in range(0, len(rows), size)]
    found = [(r["path"], r["user_id"]) for batch in followers([(1, 2), (2, 2)], 1)(iter(batches)) for r in batch.to_pylist()]
    assert found == [(0, 1)]
