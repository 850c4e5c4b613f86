"""Queries over a folder of raw store tables: ``fn(spark, root) -> DataFrame``.

Each function opens the six store tables below ``root``, cleans them lazily
(see :mod:`shoplake.operators.quarantine`), models them as needed and returns
the result plan without running it. Catalyst prunes every table and column a
query does not use, so a view reads only the tables it needs.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import analyses as A
from shoplake.operators import behavior as B
from shoplake.operators import normalized as N
from shoplake.operators import alerts, baskets, customers, lifetime, paths, propensity, quality, summaries
from shoplake.operators import star as S
from shoplake.operators import views as V
from shoplake.operators.quarantine import CleanTables, quarantine_summary
from shoplake.operators.star import Star
from shoplake.session import scratch_root, stored
from shoplake.sources.store import read_store_tables


def clean_from(spark: SparkSession, root: str) -> CleanTables:
    return CleanTables(read_store_tables(spark, root))


def star_from(spark: SparkSession, root: str) -> Star:
    return Star.from_clean(clean_from(spark, root))


# ------------------------------------------------------------ star views


def kpi_core(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs of 2025: active users, line GMV, conversion and ARPU."""
    return V.kpi_core(star_from(spark, root))


def monthly_gmv_stats(spark: SparkSession, root: str) -> DataFrame:
    """Line GMV per month of 2025 with max, mean, min and peak flag."""
    return V.monthly_gmv_stats(star_from(spark, root))


def channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Header revenue, orders and users by acquisition channel, all time."""
    return V.channel_summary(star_from(spark, root))


def ab_channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """A/B read-out by arm and channel."""
    return V.ab_channel_summary(star_from(spark, root))


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Category Pareto table by label."""
    return V.category_summary(star_from(spark, root))


def quarterly_category_share(spark: SparkSession, root: str) -> DataFrame:
    """Category mix per calendar quarter."""
    return V.quarterly_category_share(star_from(spark, root))


def sku_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per-category Pareto curve over product names."""
    return V.sku_by_category(star_from(spark, root))


def cohort_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers by signup month and months since signup."""
    return V.cohort_heatmap(star_from(spark, root))


def basket_pairs_top20(spark: SparkSession, root: str) -> DataFrame:
    """The 20 SKU pairs most often bought together."""
    return V.basket_pairs_top20(star_from(spark, root))


# ------------------------------------------------------------ normalized twins


def kpi_core_3nf(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs on the normalized tables, windowed on raw timestamps."""
    return N.kpi_core_3nf(clean_from(spark, root))


def monthly_gmv_stats_3nf(spark: SparkSession, root: str) -> DataFrame:
    """Monthly line GMV on the normalized tables, each line dated by its order."""
    return N.monthly_gmv_stats_3nf(clean_from(spark, root))


def channel_summary_3nf(spark: SparkSession, root: str) -> DataFrame:
    """Channel summary on the normalized users and orders."""
    return N.channel_summary_3nf(clean_from(spark, root))


def ab_channel_summary_3nf(spark: SparkSession, root: str) -> DataFrame:
    """A/B read-out on the normalized users, orders and exposures."""
    return N.ab_channel_summary_3nf(clean_from(spark, root))


def category_summary_3nf(spark: SparkSession, root: str) -> DataFrame:
    """Category Pareto table grouped by raw category code, labelled afterwards."""
    return N.category_summary_3nf(clean_from(spark, root))


def quarterly_category_share_3nf(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly category mix, quarters taken from order timestamps."""
    return N.quarterly_category_share_3nf(clean_from(spark, root))


def sku_by_category_3nf(spark: SparkSession, root: str) -> DataFrame:
    """SKU Pareto curve with one row per sold SKU id."""
    return N.sku_by_category_3nf(clean_from(spark, root))


def cohort_heatmap_3nf(spark: SparkSession, root: str) -> DataFrame:
    """Cohort buyers on the normalized users and orders."""
    return N.cohort_heatmap_3nf(clean_from(spark, root))


def basket_pairs_top20_3nf(spark: SparkSession, root: str) -> DataFrame:
    """Top SKU pairs over lines whose order exists."""
    return N.basket_pairs_top20_3nf(clean_from(spark, root))


# ------------------------------------------------------------ data quality


def quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw, clean, bad and repeated rows per store table, without writing anything."""
    return quarantine_summary(read_store_tables(spark, root))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row in the keyed store tables."""
    return quality.check_primary_keys(read_store_tables(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every required store column (23 rows)."""
    return quality.check_not_null(read_store_tables(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Channel and arm values outside their closed lists."""
    return quality.check_domains(read_store_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphan references for the five relations of the normalized model."""
    return quality.check_foreign_keys(read_store_tables(spark, root))


def check_star_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Keys, unique dates and the ten fact references of the star layer (18 rows)."""
    return quality.check_star_integrity(Star.from_clean(clean_from(spark, root).store()))


# ------------------------------------------------------------ star tables


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    """User dimension from the clean users."""
    return star_from(spark, root).dim_users


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension from the clean catalog."""
    return star_from(spark, root).dim_products


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension over every day the data touches."""
    return star_from(spark, root).dim_date


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last day touched by signups, orders, exposures and events."""
    c = clean_from(spark, root)
    return S.date_bounds(c.users, c.orders, c.exposures, c.events)


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every day from the first to the last day of the data."""
    return S.date_spine(date_bounds(spark, root))


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order fact with day key."""
    return star_from(spark, root).fact_orders


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order-line fact with its order's day and buyer."""
    return star_from(spark, root).fact_order_items


def fact_exposures(spark: SparkSession, root: str) -> DataFrame:
    """Exposure fact with a dense key in (user, time, arm) order."""
    return star_from(spark, root).fact_exposures


def fact_events(spark: SparkSession, root: str) -> DataFrame:
    """Event fact with day key."""
    return star_from(spark, root).fact_events


# ------------------------------------------------------------ analyses


def order_trends(spark: SparkSession, root: str) -> DataFrame:
    """Orders, header revenue and AOV per calendar month."""
    return A.order_trends(clean_from(spark, root).orders, "month")


def kpi_trends(spark: SparkSession, root: str) -> DataFrame:
    """kpi_core's metrics for each month of 2025."""
    return A.kpi_trends(star_from(spark, root))


def ab_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Arm B against arm A per channel."""
    star = star_from(spark, root)
    return A.ab_uplift(V.arm_channel_stats(star.exposure_rows(), star.dim_users, star.fact_orders))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Cohort buyers as a share of the cohort."""
    star = star_from(spark, root)
    return A.cohort_retention(V.cohort_heatmap(star), star.dim_users)


def gmv_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Line GMV and units by channel, category and SKU with subtotals."""
    return A.gmv_drilldown(star_from(spark, root))


def order_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Header revenue against line totals per order."""
    c = clean_from(spark, root)
    return A.order_line_reconciliation(c.orders, c.order_items)


def approx_kpi_core(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs with sketch-based distinct counts."""
    return A.approx_kpi_core(star_from(spark, root))


def approx_cohort_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Cohort heatmap with sketch-based distinct buyers."""
    return A.approx_cohort_heatmap(star_from(spark, root))


def star_normalized_parity(spark: SparkSession, root: str) -> DataFrame:
    """Each star view against its normalized twin."""
    clean = clean_from(spark, root).store()
    return A.star_normalized_parity(Star.from_clean(clean), clean)


def view_invariants(spark: SparkSession, root: str) -> DataFrame:
    """Money totals reconciled across views."""
    clean = clean_from(spark, root).store()
    return A.view_invariants(Star.from_clean(clean), clean.order_items)


def category_summary_window(spark: SparkSession, root: str) -> DataFrame:
    """Category Pareto table of the orders of 2025."""
    return V.category_summary(star_from(spark, root), start=V.DEFAULT_START, end=V.DEFAULT_END)


# ------------------------------------------------------------ user behaviour


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every user's events cut into sessions at pauses of over half an hour."""
    return B.user_sessions(stored(clean_from(spark, root).typed_events, "session-events"))


def funnel_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How many of each month's visitors go on to each step towards a purchase."""
    clean = clean_from(spark, root)
    return B.funnel_by_month(clean.typed_visits, clean.users)


def event_type_variants(spark: SparkSession, root: str) -> DataFrame:
    """Event types that differ from a valid one only by case or spaces, per month."""
    return B.event_type_variants(clean_from(spark, root).events)


def email_campaign_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue by the last e-mail campaign clicked in the week before."""
    clean = clean_from(spark, root)
    return B.email_campaign_revenue(clean.orders, clean.events)


def ab_significance(spark: SparkSession, root: str) -> DataFrame:
    """Whether arm B converts and earns more than arm A, with confidence intervals."""
    clean = clean_from(spark, root)
    return B.ab_significance(clean.exposures, clean.orders)


def next_month_buyers(spark: SparkSession, root: str) -> DataFrame:
    """How likely each user was to order in December 2025, and whether they did."""
    clean = clean_from(spark, root)
    return propensity.next_month_buyers(clean.users, clean.orders, clean.visits, datetime.date(2025, 12, 1))


# ------------------------------------------------------------ customers and daily summaries


def channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """How much of the credit for orders each kind of event on the way to them deserves."""
    clean = clean_from(spark, root)
    return customers.channel_attribution(clean.orders, clean.typed_events)


def repeat_purchase_curve(spark: SparkSession, root: str) -> DataFrame:
    """How soon the buyers of each channel order again."""
    clean = clean_from(spark, root)
    return customers.repeat_purchase_curve(clean.users, clean.orders)


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per user, for mailing tools and models."""
    clean = clean_from(spark, root)
    return customers.user_profiles(clean.users, clean.products, clean.orders, clean.order_lines, clean.typed_events, clean.exposures)


def gmv_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a category sold unusually much or little for that weekday."""
    clean = clean_from(spark, root)
    return alerts.gmv_alerts(clean.order_lines, clean.products, clean.orders)


def frequent_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Sets of three or more SKUs bought together, and which SKU the others call for."""
    return baskets.frequent_baskets(clean_from(spark, root).order_items)


def click_paths(spark: SparkSession, root: str) -> DataFrame:
    """Event sequences that at least one in a hundred buyers goes through in the month before an order."""
    clean = clean_from(spark, root)
    return paths.click_paths(clean.orders, clean.typed_events)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Expected orders and revenue in the second half of 2025 of everyone who signed up before it."""
    clean = clean_from(spark, root)
    return lifetime.customer_lifetime_value(clean.users, clean.orders, datetime.date(2025, 7, 1), datetime.date(2025, 12, 31))


def funnel_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Visits, carts, orders and revenue by landing page."""
    steps = spark.read.parquet(f"{root.rstrip('/')}/store_visit_steps.parquet")
    return B.funnel_order_revenue(steps, clean_from(spark, root).orders)


def visitors_any_window(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors in the 28 days up to each day of 2025, from one stored summary per day."""
    clean, path = clean_from(spark, root), scratch_root(spark, "daily-visitors")
    summaries.add_summaries(summaries.daily_visitors(clean.visits, clean.users), path)
    return summaries.visitors_in(spark, path, summaries.trailing_ranges())


def order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and top-tenth order value per channel from January to each month of 2025, from daily summaries."""
    clean, path = clean_from(spark, root), scratch_root(spark, "daily-order-values")
    summaries.add_summaries(summaries.daily_order_values(clean.orders, clean.users), path)
    return summaries.order_values_in(spark, path, summaries.months_so_far())
