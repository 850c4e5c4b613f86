"""Distributed numbering and running totals against a brute-force enumeration."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shoplake.operators.numbering import number_rows, running_total


def test_number_rows_matches_sorted_enumeration(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 50), rnd.randint(0, 5), rnd.choice(["A", "B"])) for _ in range(3000)]
    rows += [(7, 1, "A")] * 900  # a heavy group of identical rows
    df = spark.createDataFrame(rows, "u long, t long, g string").repartition(13)
    got = number_rows(df, ["u", "t", "g"], "k").collect()
    keys = sorted(r["k"] for r in got)
    assert keys == list(range(1, len(rows) + 1))
    by_key = sorted(((r["k"], (r["u"], r["t"], r["g"])) for r in got))
    assert [v for _, v in by_key] == sorted(rows)


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "u long")
    assert number_rows(df, ["u"], "k").count() == 0


def test_running_total_matches_prefix_sums(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(1, 4)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "id long, n long").repartition(9)
    got = {r["id"]: r["s"] for r in running_total(df, ["id"], "n", "s").collect()}
    acc = 0
    for i, n in rows:
        acc += n
        assert got[i] == acc


def test_fact_exposure_keys_follow_user_time_arm(spark, sf001):
    from shoplake.plans import queries as Q

    fx = Q.fact_exposures(spark, sf001)
    rows = fx.orderBy("exposure_key").collect()
    assert [r["exposure_key"] for r in rows] == list(range(1, len(rows) + 1))
    order = [(r["user_key"], r["exp_ts"], r["grp"]) for r in rows]
    assert order == sorted(order)
    assert fx.agg(F.countDistinct("exposure_key")).first()[0] == len(rows)


def test_sku_curve_matches_plain_running_sums(spark):
    from shoplake.operators.views import sku_curve

    rnd = random.Random(11)
    rows = []
    for i in range(600):
        cat = rnd.choice(["Home", "Apparel", "cat_9", "Sports"])
        rev = rnd.choice([5, 10, 10, 20, 33, 40, 0])  # many ties and a zero
        rows.append((cat, f"name {i}", rev))
    rows.append(("Zero", "nothing", 0))  # a category whose total is 0
    df = spark.createDataFrame(rows, "category string, sku_name string, rev int").selectExpr(
        "category", "sku_name", "CAST(rev AS DECIMAL(28,2)) AS rev_dec"
    )
    found = sku_curve(df).collect()
    assert len(found) == len(rows) and [r["category"] for r in found] == sorted(r["category"] for r in found)
    for r in found:
        inside = [rev for cat, _, rev in rows if cat == r["category"]]
        if not sum(inside):
            assert r["cum_share_in_cat"] is None
        else:
            assert abs(r["cum_share_in_cat"] - sum(v for v in inside if v >= r["rev"]) / sum(inside)) <= 0.5e-4 + 1e-12


def test_pareto_matches_plain_running_sums(spark):
    from shoplake.operators.views import pareto

    rnd = random.Random(5)
    rows = [(f"code {i:03d}", rnd.choice([0, 5, 10, 10, 25, 40])) for i in range(300)]  # ties broken by label
    df = spark.createDataFrame(rows, "category string, rev int").selectExpr(
        "category", "CAST(rev AS DECIMAL(28,2)) AS rev_dec"
    )
    found = [tuple(r) for r in pareto(df, ["rev_dec DESC", "category ASC"]).collect()]
    rows.sort(key=lambda r: (-r[1], r[0]))
    total, so_far = sum(r[1] for r in rows), 0
    for (category, rev), r in zip(rows, found, strict=True):
        so_far += rev
        assert r[:2] == (category, rev) and abs(r[3] - so_far / total) <= 0.5e-4 + 1e-12
    assert [r[4] for r in found[:4]] == ["Top 3", "Top 3", "Top 3", "Other"]
    assert found[-1][3] == 1.0
