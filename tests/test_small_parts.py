"""However large the tables, no task holds many rows at once."""

from __future__ import annotations

import re

import pytest
from fixture_data import TABLES, frames
from pyspark.sql import functions as F

from shoplake.operators import behavior, propensity
from shoplake.operators.normalized import basket_pairs_top20_3nf
from shoplake.operators.quarantine import CleanTables
from shoplake.operators.star import Star

SMALL = r"hashpartitioning\(order_id#\d+L?, 5\d\), REPARTITION_BY_NUM"


@pytest.fixture()
def clean(spark, monkeypatch):
    """The clean tables, with 5,000 events and order lines, in parts of about 100 rows."""
    monkeypatch.setattr("shoplake.session.ROWS_PER_PART", 100)
    raw = frames(spark, TABLES)
    for table, key in (("store_events", "event_id"), ("store_order_items", "order_item_id")):
        raw[table] = raw[table].crossJoin(spark.range(5000 // raw[table].count() + 1)).withColumn(
            key, (F.col("id") * 1000 + F.col(key)).cast(raw[table].schema[key].dataType)
        ).drop("id")
    return CleanTables(raw)


def plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_basket_lines_come_in_small_parts(clean, capsys):
    assert re.search(SMALL, plan(Star.from_clean(clean).fact_order_items, capsys))


def test_normalized_baskets_come_in_small_parts(clean, capsys):
    assert re.search(SMALL, plan(basket_pairs_top20_3nf(clean), capsys))


def test_baskets_stay_in_small_parts_when_orders_are_in_fewer(clean, capsys):
    clean.users = F.broadcast(clean.users)  # so that the orders stay in the parts in which they lost their copies
    assert re.search(SMALL, plan(basket_pairs_top20_3nf(clean), capsys))


def test_events_lose_their_copies_in_small_parts(clean):
    assert Star.from_clean(clean).fact_events.rdd.getNumPartitions() >= 50


def test_sessions_are_cut_in_small_parts(clean, capsys):
    events = clean.typed_events
    text = plan(behavior.user_sessions(events), capsys)
    parts = -(-events.count() // 100)
    assert text.count(f", {max(parts, events.sparkSession.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM") >= 2


def test_visits_are_counted_in_small_parts(clean, capsys):
    assert "hashpartitioning(user_id" in (text := plan(propensity.user_months(clean.orders, clean.visits), capsys))
    assert any("day#" in line and ", 5" in line and "REPARTITION_BY_NUM" in line for line in text.splitlines())
