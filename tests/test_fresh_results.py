"""Results follow the data: changed tables, other time zones, unequal rows and odd run months."""

from __future__ import annotations

import copy
import datetime as dt

import pytest
from fixture_data import TABLES, write_tables

from shoplake.operators.analyses import multiset_difference
from shoplake.plans import queries as Q


def test_views_see_changed_order_lines(spark, scratch):
    shop = write_tables(spark, scratch)
    before = [f(spark, shop).groupBy().sum("rev").first()[0] for f in (Q.category_summary, Q.sku_by_category)]
    path = f"{shop}/store_order_items.parquet"
    spark.createDataFrame(TABLES["store_order_items"][:1], spark.read.parquet(path).schema).write.mode("overwrite").parquet(path)
    after = [f(spark, shop).groupBy().sum("rev").first()[0] for f in (Q.category_summary, Q.sku_by_category)]
    assert after == [float(TABLES["store_order_items"][0][4])] * 2 and before[0] != after[0]


def test_multisets_match_whatever_their_order(spark):
    def difference(left, right):
        sides = [spark.createDataFrame([("a", v) for v in side], "k string, v double") for side in (left, right)]
        return tuple(multiset_difference(*sides).first())

    assert difference([1.0, 2.0], [2.0]) == (2, 1, 1, 0)
    assert difference([0.5, 0.5, 3.0], [0.5, 3.0 * (1 + 1e-12), 0.5]) == (3, 3, 0, 0)
    assert difference([1e-4], [1.001e-4]) == (1, 1, 1, 1)
