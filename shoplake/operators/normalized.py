"""The nine views computed on the normalized model (no star layer).

They read the clean normalized tables directly: windows are applied to raw
timestamps, lines take their date from a join to the order table, and two
views group differently from their star twins by design: the category table
groups by raw code before labelling, and the SKU curve keeps SKUs that share a
name apart. Metric cores are shared with :mod:`shoplake.operators.views`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import ts_window
from shoplake.functions.labels import category_label
from shoplake.operators import views as V


def kpi_core_3nf(clean, start: str = V.DEFAULT_START, end: str = V.DEFAULT_END) -> DataFrame:
    visitors = clean.visits.where(ts_window("ts", start, end)).select("user_id").distinct()
    users = visitors.join(clean.users, "user_id", "left_semi").agg(F.count("user_id").alias("users"))
    orders = clean.orders.where(ts_window("order_dt", start, end))
    lines = clean.order_lines.where(ts_window("order_dt", start, end))
    gmv = lines.agg(F.sum("line_amount").alias("gmv"))
    buyers = orders.agg(F.countDistinct("user_id").alias("buyers"))
    return V.kpi_rows(users, gmv, buyers)


def monthly_gmv_stats_3nf(clean, start: str = V.DEFAULT_START, end: str = V.DEFAULT_END) -> DataFrame:
    lines = clean.order_lines.where(ts_window("order_dt", start, end))
    ym = F.expr("year(order_dt) * 100 + month(order_dt)").alias("ym")
    per_month = lines.groupBy(ym).agg(F.sum("line_amount").alias("gmv_dec"))
    return V.monthly_stats(per_month)


def _users(clean) -> DataFrame:
    return clean.users.select(F.col("user_id").alias("user_key"), "signup_dt", "channel")


def _orders(clean) -> DataFrame:
    return clean.orders.select(F.col("user_id").alias("user_key"), "order_dt", "revenue")


def channel_summary_3nf(clean) -> DataFrame:
    return V.channel_rows(_users(clean), _orders(clean))


def ab_channel_summary_3nf(clean) -> DataFrame:
    exposures = clean.exposures.select(F.col("user_id").alias("user_key"), "grp")
    return V.ab_rows(V.arm_channel_stats(exposures, _users(clean), _orders(clean)))


def category_summary_3nf(clean, labels: dict | None = None, top_n: int = V.DEFAULT_TOP_TIER) -> DataFrame:
    """Pareto table grouped by raw category code, labelled afterwards."""
    per_sku = clean.order_items.groupBy("sku_id").agg(F.sum("line_amount").alias("rev"))
    joined = per_sku.join(clean.products.select("sku_id", "category"), "sku_id", "inner")
    per_code = joined.groupBy(F.col("category").alias("_raw")).agg(F.sum("rev").alias("rev_dec"))
    per_code = per_code.withColumn("category", category_label("_raw", labels))
    return V.pareto(per_code, ["rev_dec DESC", "category ASC", "_raw ASC"], top_n)


def quarterly_category_share_3nf(clean, labels: dict | None = None) -> DataFrame:
    lines = clean.order_lines
    qtr = F.expr("format_string('%d-Q%d', year(order_dt), quarter(order_dt))")
    per = lines.groupBy(qtr.alias("qtr"), "sku_id").agg(F.sum("line_amount").alias("rev"))
    joined = per.join(clean.products.select("sku_id", "category"), "sku_id", "inner")
    per_quarter = joined.groupBy("qtr", category_label("category", labels).alias("category")).agg(
        F.sum("rev").alias("gmv_dec")
    )
    return V.quarter_share(per_quarter)


def sku_by_category_3nf(clean, labels: dict | None = None) -> DataFrame:
    """Pareto curve with one row per sold SKU id; equal names stay apart."""
    per_sku = clean.order_items.groupBy("sku_id").agg(F.sum("line_amount").alias("rev_dec"))
    joined = per_sku.join(clean.products.select("sku_id", "sku_name", "category"), "sku_id", "inner")
    per_row = joined.select(category_label("category", labels).alias("category"), "sku_name", "rev_dec")
    return V.sku_curve(per_row)


def cohort_heatmap_3nf(clean) -> DataFrame:
    return V.cohort_counts(V.cohort_cells(_orders(clean), _users(clean), "year(order_dt) * 12 + month(order_dt)"))


def basket_pairs_top20_3nf(clean, k: int = V.DEFAULT_TOP_PAIRS) -> DataFrame:
    lines = clean.order_lines.select(F.col("order_id").alias("order_key"), F.col("sku_id").alias("sku_key"))
    products = clean.products.select(F.col("sku_id").alias("sku_key"), "sku_name")
    return V.top_pairs(lines, products, k)


NORMALIZED_VIEWS = {
    "kpi_core": kpi_core_3nf,
    "monthly_gmv_stats": monthly_gmv_stats_3nf,
    "channel_summary": channel_summary_3nf,
    "ab_channel_summary": ab_channel_summary_3nf,
    "category_summary": category_summary_3nf,
    "quarterly_category_share": quarterly_category_share_3nf,
    "sku_by_category": sku_by_category_3nf,
    "cohort_heatmap": cohort_heatmap_3nf,
    "basket_pairs_top20": basket_pairs_top20_3nf,
}

# ---------------------------------------------------------------- reference SQL (DuckDB)

CATEGORY_SUMMARY_3NF_SQL = V._with(
    f"""
c AS (SELECT p.category AS raw, sum(i.line_amount) AS r
      FROM clean_order_items i JOIN clean_products p USING (sku_id) GROUP BY 1),
l AS (SELECT raw, {V._LABEL.replace('p.category', 'raw')} AS category, r FROM c),
w AS (SELECT category, raw, r, sum(r) OVER () AS t,
             sum(r) OVER (ORDER BY r DESC, category ASC, raw ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             row_number() OVER (ORDER BY r DESC, category ASC, raw ASC) AS rn
      FROM l)
SELECT category, CAST(r AS DOUBLE) AS rev,
       {V._round_sql(V._cents('r') + ' * 100', V._cents('t'), 2)} AS pct_of_total,
       {V._round_sql(V._cents('cum'), V._cents('t'), 4)} AS cum_share,
       CASE WHEN rn <= 3 THEN 'Top 3' ELSE 'Other' END AS tier
FROM w ORDER BY r DESC, category ASC, raw ASC
"""
)

SKU_BY_CATEGORY_3NF_SQL = V._with(
    f"""
s AS (SELECT {V._LABEL} AS category, p.sku_name, p.sku_id, sum(i.line_amount) AS r
      FROM clean_order_items i JOIN clean_products p USING (sku_id) GROUP BY 1, 2, 3)
SELECT category, sku_name, CAST(r AS DOUBLE) AS rev,
       {V._round_sql(V._cents('sum(r) OVER (PARTITION BY category ORDER BY r DESC)'),
                     V._cents('sum(r) OVER (PARTITION BY category)'), 4)} AS cum_share_in_cat
FROM s ORDER BY category, rev DESC
"""
)

NORMALIZED_VIEW_SQL = {
    "kpi_core": V.KPI_CORE_SQL,
    "monthly_gmv_stats": V.MONTHLY_GMV_STATS_SQL,
    "channel_summary": V.CHANNEL_SUMMARY_SQL,
    "ab_channel_summary": V.AB_CHANNEL_SUMMARY_SQL,
    "category_summary": CATEGORY_SUMMARY_3NF_SQL,
    "quarterly_category_share": V.QUARTERLY_CATEGORY_SHARE_SQL,
    "sku_by_category": SKU_BY_CATEGORY_3NF_SQL,
    "cohort_heatmap": V.COHORT_HEATMAP_SQL,
    "basket_pairs_top20": V.BASKET_PAIRS_TOP20_SQL,
}
