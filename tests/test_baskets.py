"""Frequent sets against a count of all subsets, over made-up orders."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from shoplake.operators import baskets
from shoplake.operators.baskets import frequent_baskets


@pytest.mark.parametrize("min_share, least", [(0.0001, 5), (0.1, 20)])
def test_matches_a_count_of_all_subsets(spark, min_share, least):
    rng = random.Random(3)
    orders = [{*rng.sample(range(12), rng.randrange(1, 5)), *((1, 2, 3) if i % 4 == 0 else ())} for i in range(200)]
    lines = [(i, sku) for i, order in enumerate(orders) for sku in order for _ in range(1 + sku % 2)]
    counts = Counter(s for order in orders for n in range(1, len(order) + 1) for s in combinations(sorted(order), n))
    expected = {}
    for found, n in counts.items():
        for sku in found if len(found) > 2 and n >= least else ():
            others = tuple(x for x in found if x != sku)
            expected[others, sku] = (n, n / counts[others], n / counts[others] / (counts[(sku,)] / 200))
    rows = frequent_baskets(spark.createDataFrame(lines, "order_id long, sku_id long"), min_share).collect()
    got = {(tuple(r.others), r.sku_id): (r.baskets, r.confidence, r.lift) for r in rows}
    assert len(rows) == len(expected) > 0 and got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in expected)


def test_no_orders(spark):
    assert frequent_baskets(spark.createDataFrame([], "order_id long, sku_id long")).collect() == []


def test_lines_without_an_order_or_a_sku(spark):
    """Lines without an order are one basket, and an order without SKUs is a basket as well."""
    lines = [(order, sku) for order in (*range(5), None) for sku in (1, 2, 3, 3, None)] + [(7, None), (8, 3)]
    rows = frequent_baskets(spark.createDataFrame(lines, "order_id long, sku_id long")).collect()
    got = {(tuple(r.others), r.sku_id): (r.baskets, r.confidence, r.lift) for r in rows}
    assert got.keys() == {((2, 3), 1), ((1, 3), 2), ((1, 2), 3)}
    assert got[(2, 3), 1] == pytest.approx((6, 1, 8 / 6)) and got[(1, 2), 3] == pytest.approx((6, 1, 8 / 7))


def test_trees_hold_only_what_frequent_pairs_link(spark, monkeypatch):
    """Most baskets hold no frequent set, and trees of them all would cost more than everything else."""
    seen = []

    class Recorded(baskets.FPGrowth):
        def fit(self, dataset):
            seen.extend(sorted(r["items"]) for r in dataset.collect())
            return super().fit(dataset)

    monkeypatch.setattr(baskets, "FPGrowth", Recorded)
    orders = [(1, 2, 3, 100 + i) for i in range(6)] + [(1, 2)] * 9 + [(3,)] * 9 + [(1, 200 + i, 300 + i) for i in range(20)]
    lines = [(i, sku) for i, order in enumerate(orders) for sku in order]
    rows = frequent_baskets(spark.createDataFrame(lines, "order_id long, sku_id long")).collect()
    assert {(tuple(r.others), r.sku_id): r.confidence for r in rows} == {((1, 2), 3): 0.4, ((1, 3), 2): 1, ((2, 3), 1): 1}
    assert seen == [[1, 2, 3]] * 6
