"""Views over a stored month (reading the daily sales rollup) equal the same views built from raw tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from shoplake.operators import analyses as A
from shoplake.operators import views as V
from shoplake.plans import queries as Q
from shoplake.plans import snapshot as P


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("wh"))
    P.refresh_monthly_snapshot_to(spark, sf001, out, "2025-12")
    return P.stored_star(spark, out, "2025-12")


@pytest.mark.parametrize(
    "name", ["kpi_core", "monthly_gmv_stats", "category_summary", "quarterly_category_share", "sku_by_category"]
)
def test_stored_views_read_the_rollup_and_match(spark, sf001, stored, name):
    df = V.STAR_VIEWS[name](stored)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "rollup/sales_daily" in plan and "fact_order_items" not in plan
    assert_same(df, sf001, V.VIEW_SQL[name])


def test_trends_from_the_rollup(spark, sf001, stored):
    assert_same(A.kpi_trends(stored), sf001, A.KPI_TRENDS_SQL)
    got = {r["metric"]: r["value"] for r in A.approx_kpi_core(stored).collect()}
    exact = {r["metric"]: r["value"] for r in Q.kpi_core(spark, sf001).collect()}
    assert got["GMV"] == exact["GMV"]
    for metric in ("Users", "Conversion", "ARPU"):
        assert abs(got[metric] - exact[metric]) <= 0.05 * abs(exact[metric])
