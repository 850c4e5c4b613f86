"""Each query against reference SQL of its own, on the sf0.01 tables and the odd (dirty) copy."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, duck_rows
from shoplake.operators import alerts, customers
from shoplake.operators import analyses as A
from shoplake.operators import behavior as B
from shoplake.operators import normalized as N
from shoplake.operators import quality as QL
from shoplake.operators import star as S
from shoplake.operators import views as V
from shoplake.operators.quarantine import QUARANTINE_SUMMARY_SQL
from shoplake.plans import queries as Q

CASES = {
    **{name: (getattr(Q, name), V.VIEW_SQL[name]) for name in V.VIEW_NAMES},
    **{f"{name}_3nf": (getattr(Q, f"{name}_3nf"), N.NORMALIZED_VIEW_SQL[name]) for name in V.VIEW_NAMES},
    **{name: (getattr(Q, name), S.STAR_SQL[name]) for name in S.STAR_TABLES},
    "date_bounds": (Q.date_bounds, S.DATE_BOUNDS_SQL),
    "date_spine": (Q.date_spine, S.DATE_SPINE_SQL),
    "check_primary_keys": (Q.check_primary_keys, QL.CHECK_PRIMARY_KEYS_SQL),
    "check_not_null": (Q.check_not_null, QL.CHECK_NOT_NULL_SQL),
    "check_domains": (Q.check_domains, QL.CHECK_DOMAINS_SQL),
    "check_foreign_keys": (Q.check_foreign_keys, QL.CHECK_FOREIGN_KEYS_SQL),
    "order_trends": (Q.order_trends, A.ORDER_TRENDS_SQL),
    "kpi_trends": (Q.kpi_trends, A.KPI_TRENDS_SQL),
    "ab_uplift": (Q.ab_uplift, A.AB_UPLIFT_SQL),
    "cohort_retention": (Q.cohort_retention, A.COHORT_RETENTION_SQL),
    "gmv_drilldown": (Q.gmv_drilldown, A.GMV_DRILLDOWN_SQL),
    "order_line_reconciliation": (Q.order_line_reconciliation, A.ORDER_LINE_RECONCILIATION_SQL),
    "category_summary_window": (Q.category_summary_window, V.CATEGORY_SUMMARY_WINDOW_SQL),
    "user_sessions": (Q.user_sessions, B.USER_SESSIONS_SQL),
    "funnel_by_month": (Q.funnel_by_month, B.FUNNEL_BY_MONTH_SQL),
    "event_type_variants": (Q.event_type_variants, B.EVENT_TYPE_VARIANTS_SQL),
    "email_campaign_revenue": (Q.email_campaign_revenue, B.EMAIL_CAMPAIGN_REVENUE_SQL),
    "ab_significance": (Q.ab_significance, B.AB_SIGNIFICANCE_SQL),
    "repeat_purchase_curve": (Q.repeat_purchase_curve, customers.REPEAT_PURCHASE_CURVE_SQL),
    "user_profiles": (Q.user_profiles, customers.USER_PROFILES_SQL),
    "gmv_alerts": (Q.gmv_alerts, alerts.GMV_ALERTS_SQL),
    "funnel_order_revenue": (Q.funnel_order_revenue, B.FUNNEL_ORDER_REVENUE_SQL),
    "quarantine_counts": (Q.quarantine_counts, QUARANTINE_SUMMARY_SQL),
}

# Contract sort orders, as key functions over result rows (ties may come in any order).
SORTED = {
    "monthly_gmv_stats": lambda r: r[0],
    "channel_summary": lambda r: -r[1],
    "category_summary": lambda r: (-r[1], r[0]),
    "quarterly_category_share": lambda r: (r[0], -(r[3] if r[3] is not None else 0)),
    "sku_by_category": lambda r: (r[0].encode(), -r[2]),
    "kpi_trends": lambda r: r[0],
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    fn, sql = CASES[name]
    df = fn(spark, root)
    assert_same(df, root, sql)
    base = name.removesuffix("_3nf")
    if base in SORTED:
        got = [tuple(r) for r in df.collect()]
        keys = [SORTED[base](r) for r in got]
        assert keys == sorted(keys), name


def test_odd_data_is_dirty(data_dir):
    """The odd copy really holds repeats, nulls and orphans, so the tests above exercise them."""
    root = os.path.join(data_dir, "odd")
    _, pk = duck_rows(root, QL.CHECK_PRIMARY_KEYS_SQL)
    _, nn = duck_rows(root, QL.CHECK_NOT_NULL_SQL)
    _, fk = duck_rows(root, QL.CHECK_FOREIGN_KEYS_SQL)
    assert len(pk) > 0
    assert sum(r[2] for r in nn) > 0
    assert sum(r[3] for r in fk) > 0


@pytest.mark.parametrize("name", ["kpi_core_3nf", "monthly_gmv_stats_3nf", "fact_events", "dim_date"])
def test_session_time_zone_does_not_shift_results(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    fn, sql = CASES[name]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(fn(spark, root), root, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
