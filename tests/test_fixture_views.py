"""Every view on the hand-built fixture, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fixture_data import write_tables
from shoplake.plans import queries as Q


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("fixture")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def approx_rows(got, expected):
    assert len(got) == len(expected), (got, expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-12, abs=1e-12), (g, e)
            else:
                assert a == b, (g, e)


def test_kpi_core(spark, shop):
    got = {r[0]: r[1] for r in rows(Q.kpi_core(spark, shop))}
    assert got == {"Users": 2.0, "GMV": 150.0, "Conversion": 1.5, "ARPU": 75.0}
    got3 = {r[0]: r[1] for r in rows(Q.kpi_core_3nf(spark, shop))}
    assert got3 == got


def test_monthly_gmv_stats(spark, shop):
    expected = [
        (dt.date(2025, 1, 1), 1, "2025-01", 40.0, 55.0, 50.0, 40.0, 0),
        (dt.date(2025, 2, 1), 2, "2025-02", 55.0, 55.0, 50.0, 40.0, 1),
        (dt.date(2025, 12, 1), 12, "2025-12", 55.0, 55.0, 50.0, 40.0, 1),
    ]
    approx_rows(rows(Q.monthly_gmv_stats(spark, shop)), expected)
    approx_rows(rows(Q.monthly_gmv_stats_3nf(spark, shop)), expected)


def test_channel_summary(spark, shop):
    expected = [
        ("ads", 145.0, 3, 2, 1.5, 72.5),
        ("social", 15.0, 1, 1, 1.0, 15.0),
        ("seo", 5.0, 1, 1, 1.0, 5.0),
        ("direct", 0.0, 0, 1, 0.0, 0.0),
    ]
    approx_rows(rows(Q.channel_summary(spark, shop)), expected)
    approx_rows(rows(Q.channel_summary_3nf(spark, shop)), expected)


def test_ab_channel_summary(spark, shop):
    expected = [("A", "ads", 2, 2, 1.0, 95.0), ("B", "ads", 1, 1, 1.0, 50.0), ("B", "direct", 1, 0, 0.0, 0.0)]
    approx_rows(sorted(rows(Q.ab_channel_summary(spark, shop))), expected)
    approx_rows(sorted(rows(Q.ab_channel_summary_3nf(spark, shop))), expected)


def test_category_summary(spark, shop):
    expected = [
        ("Home", 105.0, 63.64, 0.6364, "Top 3"),
        ("Apparel", 40.0, 24.24, 0.8788, "Top 3"),
        ("Sports", 15.0, 9.09, 0.9697, "Top 3"),
        ("cat_9", 5.0, 3.03, 1.0, "Other"),
    ]
    approx_rows(rows(Q.category_summary(spark, shop)), expected)


def test_category_summary_3nf_groups_raw_codes(spark, shop):
    expected = [
        ("Home", 60.0, 36.36, 0.3636, "Top 3"),
        ("Home", 45.0, 27.27, 0.6364, "Top 3"),
        ("Apparel", 40.0, 24.24, 0.8788, "Top 3"),
        ("Sports", 15.0, 9.09, 0.9697, "Other"),
        ("cat_9", 5.0, 3.03, 1.0, "Other"),
    ]
    approx_rows(rows(Q.category_summary_3nf(spark, shop)), expected)


def test_quarterly_category_share(spark, shop):
    expected = [
        ("2025-Q1", "Home", 50.0, 52.63),
        ("2025-Q1", "Apparel", 40.0, 42.11),
        ("2025-Q1", "cat_9", 5.0, 5.26),
        ("2025-Q4", "Home", 55.0, 100.0),
        ("2026-Q1", "Sports", 15.0, 100.0),
    ]
    approx_rows(rows(Q.quarterly_category_share(spark, shop)), expected)
    approx_rows(rows(Q.quarterly_category_share_3nf(spark, shop)), expected)


def test_sku_by_category(spark, shop):
    expected = [
        ("Apparel", "cap", 20.0, 1.0),
        ("Apparel", "tee", 20.0, 1.0),
        ("Home", "lamp", 60.0, 0.5714),
        ("Home", "mug", 45.0, 1.0),
        ("Sports", "ball", 15.0, 1.0),
        ("cat_9", "kite", 5.0, 1.0),
    ]
    got = rows(Q.sku_by_category(spark, shop))
    approx_rows(sorted(got[:2]) + got[2:], expected)


def test_sku_by_category_3nf_keeps_names_apart(spark, shop):
    expected = [
        ("Apparel", "cap", 20.0, 1.0),
        ("Apparel", "tee", 20.0, 1.0),
        ("Home", "lamp", 60.0, 0.5714),
        ("Home", "mug", 25.0, 0.8095),
        ("Home", "mug", 20.0, 1.0),
        ("Sports", "ball", 15.0, 1.0),
        ("cat_9", "kite", 5.0, 1.0),
    ]
    got = rows(Q.sku_by_category_3nf(spark, shop))
    approx_rows(sorted(got[:2]) + got[2:], expected)


def test_cohort_heatmap(spark, shop):
    expected = [("2024-12", 13, 1), ("2025-01", 0, 1), ("2025-01", 1, 1), ("2025-01", 11, 1)]
    assert sorted(rows(Q.cohort_heatmap(spark, shop))) == expected
    assert sorted(rows(Q.cohort_heatmap_3nf(spark, shop))) == expected


def test_basket_pairs(spark, shop):
    expected = [("mug", "cap", 2), ("mug", "lamp", 1), ("lamp", "tee", 1)]
    assert rows(Q.basket_pairs_top20(spark, shop)) == expected
    assert rows(Q.basket_pairs_top20_3nf(spark, shop)) == expected


def test_dim_date_spans_all_days(spark, shop):
    dates = Q.dim_date(spark, shop)
    assert dates.count() == 378
    first = dates.orderBy("date").first()
    assert first["date"] == dt.date(2024, 12, 20) and first["date_key"] == 20241220
    wed = dates.where("date = DATE'2025-01-01'").first()
    assert (wed["weekday"], wed["quarter"], wed["month"], wed["year"]) == ("Wednesday", 1, 1, 2025)
    assert dates.orderBy("date", ascending=False).first()["date"] == dt.date(2026, 1, 1)


def test_parity_differs_only_where_expected(spark, shop):
    got = {r["view_name"]: r for r in Q.star_normalized_parity(spark, shop).collect()}
    for name, r in got.items():
        if name in ("category_summary", "sku_by_category"):
            assert r["only_in_star"] > 0 and r["only_in_normalized"] > 0
        else:
            assert (r["only_in_star"], r["only_in_normalized"]) == (0, 0), name
