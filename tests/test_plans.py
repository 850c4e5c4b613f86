"""Plan shape: built-in expressions only, no cartesian products, filters and columns reach the scan."""

from __future__ import annotations

import pytest
from fixture_data import write_tables

from shoplake.operators import normalized as N
from shoplake.operators import views as V
from shoplake.plans import queries as Q
from shoplake.plans import snapshot as P

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    shop = write_tables(spark, str(tmp_path_factory.mktemp("shop")))
    out = str(tmp_path_factory.mktemp("wh"))
    P.refresh_monthly_snapshot_to(spark, shop, out, "2025-12")
    return shop, P.stored_star(spark, out, "2025-12"), P.stored_clean(spark, out, "2025-12")


@pytest.mark.parametrize("name", V.VIEW_NAMES)
def test_views_have_no_python_or_cartesian_nodes(spark, stored, name):
    shop, star, clean = stored
    for df in (V.STAR_VIEWS[name](star), N.NORMALIZED_VIEWS[name](clean), getattr(Q, name)(spark, shop)):
        text = plan_of(df)
        for bad in FORBIDDEN:
            assert bad not in text, (name, bad)


def test_window_filter_reaches_the_scan(spark, stored):
    _, star, clean = stored
    text = plan_of(N.kpi_core_3nf(clean))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,2025-01-01T00:00)" in text
    text = plan_of(V.kpi_core(star))
    assert "GreaterThanOrEqual(date_key,20250101)" in text and "LessThanOrEqual(date_key,20251231)" in text


def test_only_needed_columns_are_read(spark, stored):
    _, star, _ = stored
    text = plan_of(V.category_summary(star))
    assert "ReadSchema: struct<sku_key:bigint,line_amount:decimal(28,2)>" in text
    assert "ReadSchema: struct<sku_key:bigint,category:string>" in text
    text = plan_of(V.basket_pairs_top20(star))
    assert "ReadSchema: struct<order_key:bigint,sku_key:bigint>" in text


def test_top_pairs_join_names_only_for_winners(spark, stored):
    _, star, _ = stored
    text = plan_of(V.basket_pairs_top20(star))
    assert "TakeOrderedAndProject" in text or "limit" in text.lower()
    assert "BroadcastExchange" in text


def test_raw_tables_are_read_sparingly(spark, stored):
    shop, _, _ = stored
    for query in (Q.dim_users, Q.dim_products):
        assert "Exchange" not in plan_of(query(spark, shop))
    for query in (Q.kpi_core, Q.approx_kpi_core, Q.date_bounds):
        assert "detail" not in plan_of(query(spark, shop))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        assert "GreaterThanOrEqual(ts,2025-01-01T00:00)" in plan_of(Q.kpi_core(spark, shop))
        assert "GreaterThanOrEqual(ts,2025-01-01T00:00)" in plan_of(Q.approx_kpi_core(spark, shop))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
