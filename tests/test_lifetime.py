"""Expected orders and revenue against what customers went on to do."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from shoplake.operators.lifetime import customer_lifetime_value, log_gamma
from shoplake.operators.quarantine import CleanTables
from shoplake.sources.store import read_store_tables

CUT, END = datetime.date(2025, 7, 1), datetime.date(2025, 12, 31)
USERS = "user_id long, signup_dt date, channel string"
ORDERS = "order_id long, user_id long, order_dt timestamp_ntz, revenue double"


def test_log_gamma(spark):
    numbers = [0.03, 0.5, 1.0, 7.5, 120.0, 50_000.0]
    got = spark.createDataFrame([(x,) for x in numbers], "x double").select(log_gamma(F.col("x"))).collect()
    assert [r[0] for r in got] == pytest.approx([math.lgamma(x) for x in numbers], rel=1e-9, abs=1e-9)


def test_foresees_the_second_half_of_the_year(spark, sf001):
    clean = CleanTables(read_store_tables(spark, sf001))
    orders = clean.orders.select("order_id", "user_id", "order_dt", "revenue").toPandas()
    early = orders[orders["order_dt"] < "2025-07-01"]
    found = customer_lifetime_value(clean.users, spark.createDataFrame(early), CUT, END).toPandas().set_index("user_id")
    later = orders[(orders["order_dt"] >= "2025-07-01") & (orders["order_dt"] < "2026-01-01") & orders["user_id"].isin(found.index)]
    assert found["expected_orders"].sum() == pytest.approx(len(later), rel=0.25)
    assert found["expected_revenue"].sum() == pytest.approx(float(later["revenue"].astype(float).sum()), rel=0.25)
    best = found.nlargest(len(found) // 5, "expected_orders").index
    assert later["user_id"].isin(best).mean() >= 0.35
    assert found.notna().all(axis=None) and (found >= 0).all(axis=None)


def test_later_orders_do_not_matter_and_own_orders_do(spark):
    users = spark.createDataFrame([(i, datetime.date(2025, 1 + i % 5, 1), "ads" if i % 2 else None) for i in range(40)], USERS)
    past = [(i, i % 7, datetime.datetime(2025, 6, 1 + i % 28), 10.0 + i % 7) for i in range(60)]
    later = [(100 + i, 39, datetime.datetime(2025, 7, 1), 1e6) for i in range(50)]
    one, two = (
        {r.user_id: r for r in customer_lifetime_value(users, spark.createDataFrame(rows, ORDERS), CUT, END).collect()}
        for rows in (past, past + later)
    )
    assert len(one) == 40 and all(tuple(one[u]) == pytest.approx(tuple(two[u])) for u in one)
    assert one[0].expected_orders > one[10].expected_orders > 0  # both signed up on one day; only the first has ordered
    assert one[0].expected_revenue / one[0].expected_orders < one[6].expected_revenue / one[6].expected_orders


def test_nobody_has_ordered(spark):
    users = spark.createDataFrame([(1, datetime.date(2025, 2, 1), "ads"), (2, datetime.date(2025, 8, 1), "ads")], USERS)
    assert [tuple(r) for r in customer_lifetime_value(users, spark.createDataFrame([], ORDERS), CUT, END).collect()] == [(1, 0, 0.0, 0.0)]
    assert customer_lifetime_value(users.limit(0), spark.createDataFrame([], ORDERS), CUT, END).count() == 0
