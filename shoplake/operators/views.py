"""The nine analytical views over the star schema.

Each view is written to touch the facts once and aggregate before it joins a
dimension: line revenue is summed per SKU (or per SKU and quarter) before the
product dimension is joined, order revenue per user before the user dimension
is joined. The partial aggregate Spark places before every exchange folds a
hot key (the crawler account, a best-selling SKU) into one row per map task.

Windows run only over aggregated rows whose count is bounded by months,
quarters or category labels. Money is summed as decimal and turned into double
at the end; rounded ratios use exact integer rounding.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.labels import CATEGORY_LABELS, category_label
from shoplake.functions.numeric import cents_sql, round_ratio
from shoplake.operators.quarantine import CLEAN_ROWS_SQL

DEFAULT_START = "2025-01-01"
DEFAULT_END = "2025-12-31"
DEFAULT_TOP_PAIRS = 20
DEFAULT_TOP_TIER = 3

VIEW_NAMES = (
    "kpi_core",
    "monthly_gmv_stats",
    "channel_summary",
    "ab_channel_summary",
    "category_summary",
    "quarterly_category_share",
    "sku_by_category",
    "cohort_heatmap",
    "basket_pairs_top20",
)

VIEW_COLUMNS = {
    "kpi_core": ["metric", "value"],
    "monthly_gmv_stats": [
        "month_start",
        "month_num",
        "month_label",
        "gmv",
        "gmv_max",
        "gmv_avg",
        "gmv_min",
        "is_max_month",
    ],
    "channel_summary": ["channel", "gmv", "order_count", "total_users", "conversion_rate", "arpu"],
    "ab_channel_summary": ["grp", "channel", "exposed", "buyers", "cr", "arpu"],
    "category_summary": ["category", "rev", "pct_of_total", "cum_share", "tier"],
    "quarterly_category_share": ["qtr", "category", "gmv", "share_pct"],
    "sku_by_category": ["category", "sku_name", "rev", "cum_share_in_cat"],
    "cohort_heatmap": ["cohort_month", "month_age", "active_users"],
    "basket_pairs_top20": ["a_name", "b_name", "cnt"],
}


def day_key_of(day: str | _dt.date) -> int:
    d = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    return d.year * 10000 + d.month * 100 + d.day


def in_window(key: Column, start: str, end: str) -> Column:
    """Day key between start and end, whole days inclusive."""
    return key.between(day_key_of(start), day_key_of(end))


# ---------------------------------------------------------------- shared cores


def kpi_rows(users: DataFrame, gmv: DataFrame, buyers: DataFrame) -> DataFrame:
    """Four (metric, value) rows from one-row frames holding users, gmv and buyers.

    The frames are stacked and folded into one row by a global aggregate, which
    keeps the plan free of cartesian products.
    """
    one = (
        users.unionByName(gmv, allowMissingColumns=True)
        .unionByName(buyers, allowMissingColumns=True)
        .agg(F.max("users").alias("users"), F.max("gmv").alias("gmv"), F.max("buyers").alias("buyers"))
    )
    return one.selectExpr(
        "CAST(coalesce(users, 0) AS DOUBLE) AS u",
        "CAST(coalesce(gmv, 0) AS DOUBLE) AS g",
        "CAST(coalesce(buyers, 0) AS DOUBLE) AS b",
    ).selectExpr(
        "inline(array("
        "named_struct('metric', 'Users', 'value', u), "
        "named_struct('metric', 'GMV', 'value', g), "
        "named_struct('metric', 'Conversion', 'value', CASE WHEN u = 0 THEN 0.0D ELSE b / u END), "
        "named_struct('metric', 'ARPU', 'value', CASE WHEN u = 0 THEN 0.0D ELSE g / u END)))"
    )


def monthly_stats(per_month: DataFrame) -> DataFrame:
    """From (ym, gmv_dec) rows, one per month with sales, build the month table.

    The whole-table window runs over at most one row per month of the window.
    """
    stats = per_month.selectExpr(
        "ym",
        "gmv_dec",
        "max(gmv_dec) OVER () AS _max",
        "min(gmv_dec) OVER () AS _min",
        "sum(gmv_dec) OVER () AS _sum",
        "count(1) OVER () AS _n",
    )
    out = stats.selectExpr(
        "make_date(CAST(floor(ym / 100) AS INT), CAST(ym % 100 AS INT), 1) AS month_start",
        "CAST(ym % 100 AS INT) AS month_num",
        "format_string('%04d-%02d', CAST(floor(ym / 100) AS INT), CAST(ym % 100 AS INT)) AS month_label",
        "CAST(gmv_dec AS DOUBLE) AS gmv",
        "CAST(_max AS DOUBLE) AS gmv_max",
        "CAST(_sum AS DOUBLE) / _n AS gmv_avg",
        "CAST(_min AS DOUBLE) AS gmv_min",
        "CAST(gmv_dec = _max AS INT) AS is_max_month",
    )
    return out.orderBy("month_start")


def channel_rows(users: DataFrame, orders: DataFrame) -> DataFrame:
    """users(user_key, channel), orders(user_key, revenue) -> channel summary.

    Orders are summed per user before they meet the user dimension.
    """
    per_user = orders.groupBy("user_key").agg(F.sum("revenue").alias("rev"), F.count(F.lit(1)).alias("n"))
    joined = users.select("user_key", "channel").join(per_user, "user_key", "left")
    g = joined.groupBy("channel").agg(
        F.sum("rev").alias("gmv_dec"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("total_users")
    )
    return g.selectExpr(
        "channel",
        "CAST(coalesce(gmv_dec, 0) AS DOUBLE) AS gmv",
        "CAST(coalesce(n, 0) AS BIGINT) AS order_count",
        "CAST(total_users AS BIGINT) AS total_users",
        "CAST(coalesce(n, 0) AS DOUBLE) / total_users AS conversion_rate",
        "CAST(coalesce(gmv_dec, 0) AS DOUBLE) / total_users AS arpu",
    ).orderBy(F.desc("gmv"))


def arm_channel_stats(exposures: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (grp, channel): exposure rows, buyer rows, summed user revenue and order count.

    exposures(user_key, grp), users(user_key, channel), orders(user_key, revenue).
    Each exposure row carries its user's all-time order totals; orders are
    summed per user first, so every join is keyed by user on pre-aggregated rows.
    """
    per_user = orders.groupBy("user_key").agg(F.sum("revenue").alias("rev"), F.count(F.lit(1)).alias("n"))
    exp = exposures.select("user_key", "grp").join(users.select("user_key", "channel"), "user_key", "inner")
    joined = exp.join(per_user, "user_key", "left")
    return joined.groupBy("grp", "channel").agg(
        F.count(F.lit(1)).cast("long").alias("exposed"),
        F.count("n").cast("long").alias("buyers"),
        F.expr("coalesce(sum(rev), 0)").alias("rev_dec"),
        F.expr("CAST(coalesce(sum(n), 0) AS BIGINT)").alias("orders"),
    )


def ab_rows(stats: DataFrame) -> DataFrame:
    return stats.select(
        "grp",
        "channel",
        "exposed",
        "buyers",
        round_ratio("buyers", "exposed", 4).alias("cr"),
        round_ratio(cents_sql("rev_dec"), "exposed * 100", 2).alias("arpu"),
    )


def pareto(per_label: DataFrame, order: list[str], top_n: int = DEFAULT_TOP_TIER) -> DataFrame:
    """Category Pareto table from (category, rev_dec, ...) rows, ordered by ``order``.

    ``order`` is a list of SQL sort items (``rev_dec DESC``, ``category``, ...)
    that orders rows uniquely and decides the running sum and the top tier.
    The input holds one row per category, so whole-table windows stay small.
    """
    order_sql = ", ".join(order)
    framed = per_label.selectExpr(
        "*",
        "sum(rev_dec) OVER () AS _total",
        f"sum(rev_dec) OVER (ORDER BY {order_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _cum",
        f"row_number() OVER (ORDER BY {order_sql}) AS _rank",
    )
    out = framed.select(
        "*",
        round_ratio(cents_sql("rev_dec") + " * 100", cents_sql("_total"), 2).alias("pct_of_total"),
        round_ratio(cents_sql("_cum"), cents_sql("_total"), 4).alias("cum_share"),
        F.expr(f"CASE WHEN _rank <= {int(top_n)} THEN 'Top {int(top_n)}' ELSE 'Other' END").alias("tier"),
    )
    return out.orderBy(*[_sort_item(o) for o in order]).selectExpr(
        "category", "CAST(rev_dec AS DOUBLE) AS rev", "pct_of_total", "cum_share", "tier"
    )


def _sort_item(item: str) -> Column:
    """``"name DESC"`` / ``"name ASC"`` / ``"name"`` as a sort column."""
    parts = item.split()
    column = F.col(parts[0])
    if len(parts) > 1 and parts[1].upper() == "DESC":
        return column.desc()
    return column.asc()


def quarter_share(per_quarter: DataFrame) -> DataFrame:
    """From (qtr, category, gmv_dec) rows build the quarterly share table."""
    framed = per_quarter.selectExpr("*", "sum(gmv_dec) OVER (PARTITION BY qtr) AS _total")
    out = framed.select(
        "qtr",
        "category",
        F.expr("CAST(gmv_dec AS DOUBLE)").alias("gmv"),
        round_ratio(cents_sql("gmv_dec") + " * 100", cents_sql("_total"), 2).alias("share_pct"),
    )
    return out.orderBy("qtr", F.desc("share_pct"))


def sku_curve(per_name: DataFrame) -> DataFrame:
    """From (category, sku_name, rev_dec) rows build the per-category Pareto curve.

    Rows with equal revenue in a category share one cumulative value (the
    RANGE frame). The input holds one row per product name, so its size is set
    by the catalog, not by the facts.
    """
    framed = per_name.selectExpr(
        "*",
        "sum(rev_dec) OVER (PARTITION BY category ORDER BY rev_dec DESC) AS _cum",
        "sum(rev_dec) OVER (PARTITION BY category) AS _total",
    )
    out = framed.select(
        "category",
        "sku_name",
        F.expr("CAST(rev_dec AS DOUBLE)").alias("rev"),
        round_ratio(cents_sql("_cum"), cents_sql("_total"), 4).alias("cum_share_in_cat"),
    )
    return out.orderBy("category", F.desc("rev"))


ORDER_MONTH_OF_KEY = "CAST(floor(date_key / 10000) AS INT) * 12 + CAST(floor(date_key / 100) % 100 AS INT)"


def cohort_cells(orders: DataFrame, users: DataFrame, order_month: Column | str) -> DataFrame:
    """orders(user_key, ...) with ``order_month`` = year*12+month, users(user_key, signup_dt)."""
    om = F.expr(order_month) if isinstance(order_month, str) else order_month
    o = orders.select("user_key", om.alias("_om"))
    joined = o.join(users.select("user_key", "signup_dt"), "user_key", "inner")
    return joined.selectExpr(
        "date_format(signup_dt, 'yyyy-MM') AS cohort_month",
        "CAST(_om - (year(signup_dt) * 12 + month(signup_dt)) AS INT) AS month_age",
        "user_key",
    ).where("month_age >= 0")


def cohort_counts(cells: DataFrame) -> DataFrame:
    """Distinct users per cell: the cell-and-user groups keep the user key's partitioning."""
    return cells.groupBy("cohort_month", "month_age").agg(
        F.countDistinct("user_key").cast("long").alias("active_users")
    )


def top_pairs(lines: DataFrame, products: DataFrame, k: int = DEFAULT_TOP_PAIRS) -> DataFrame:
    """lines(order_key, sku_key) and products(sku_key, sku_name) -> the k most frequent pairs.

    Lines are first folded to (order, SKU, line count m), so an order whose SKU
    repeats on many lines pairs once with weight m x n instead of m x n rows.
    The self-join is an equi-join on the order. Only the k winners are joined
    to product names; that side is bounded by k, so it is broadcast.
    """
    per_sku = lines.groupBy("order_key", "sku_key").agg(F.count(F.lit(1)).alias("m"))
    a = per_sku.alias("a")
    b = per_sku.alias("b")
    pairs = a.join(b, (F.col("a.order_key") == F.col("b.order_key")) & (F.col("a.sku_key") < F.col("b.sku_key")))
    weights = pairs.select(
        F.col("a.sku_key").alias("sku_a"), F.col("b.sku_key").alias("sku_b"), (F.col("a.m") * F.col("b.m")).alias("w")
    )
    counts = weights.groupBy("sku_a", "sku_b").agg(F.sum("w").cast("long").alias("cnt"))
    best = counts.orderBy(F.desc("cnt"), "sku_a", "sku_b").limit(k)
    names_a = products.select(F.col("sku_key").alias("sku_a"), F.col("sku_name").alias("a_name"))
    names_b = products.select(F.col("sku_key").alias("sku_b"), F.col("sku_name").alias("b_name"))
    named = names_a.join(F.broadcast(best), "sku_a", "inner").join(names_b, "sku_b", "inner")
    return named.orderBy(F.desc("cnt"), "sku_a", "sku_b").select("a_name", "b_name", "cnt")


# ---------------------------------------------------------------- star views


def kpi_core(star, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Active users, line GMV, buyer conversion and ARPU for a window of whole days."""
    users = star.active_users(start, end).agg(F.countDistinct("user_key").alias("users"))
    lines = star.line_sales().where(in_window(F.col("date_key"), start, end))
    gmv = lines.agg(F.sum("line_amount").alias("gmv"))
    orders = star.fact_orders.where(in_window(F.col("date_key"), start, end))
    buyers = orders.agg(F.countDistinct("user_key").alias("buyers"))
    return kpi_rows(users, gmv, buyers)


def monthly_gmv_stats(star, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Line GMV per calendar month of the window with max, mean, min and peak flag."""
    lines = star.line_sales().where(in_window(F.col("date_key"), start, end))
    per_month = lines.groupBy(F.expr("CAST(floor(date_key / 100) AS INT)").alias("ym")).agg(
        F.sum("line_amount").alias("gmv_dec")
    )
    return monthly_stats(per_month)


def channel_summary(star) -> DataFrame:
    """Header revenue, orders, users and per-user ratios by acquisition channel."""
    return channel_rows(star.dim_users, star.fact_orders)


def ab_channel_summary(star) -> DataFrame:
    """Exposures, buyers, conversion and revenue per exposure by arm and channel."""
    return ab_rows(arm_channel_stats(star.exposure_rows(), star.dim_users, star.fact_orders))


def category_summary(
    star,
    labels: dict | None = None,
    top_n: int = DEFAULT_TOP_TIER,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Category Pareto table over line revenue, grouped by label; with ``start`` and ``end``, of these days only."""
    sales = star.line_sales()
    if start and end:
        sales = sales.where(in_window(F.col("date_key"), start, end))
    per_sku = sales.groupBy("sku_key").agg(F.sum("line_amount").alias("rev"))
    joined = per_sku.join(star.dim_products.select("sku_key", "category"), "sku_key", "inner")
    per_label = joined.groupBy(category_label("category", labels).alias("category")).agg(
        F.sum("rev").alias("rev_dec")
    )
    return pareto(per_label, ["rev_dec DESC", "category ASC"], top_n)


def quarterly_category_share(star, labels: dict | None = None) -> DataFrame:
    """Line GMV per quarter and category label, with its share of the quarter."""
    qtr = F.expr(
        "format_string('%d-Q%d', CAST(floor(date_key / 10000) AS INT), CAST(floor((floor(date_key / 100) % 100 - 1) / 3) + 1 AS INT))"
    )
    per = star.line_sales().groupBy(qtr.alias("qtr"), "sku_key").agg(F.sum("line_amount").alias("rev"))
    joined = per.join(star.dim_products.select("sku_key", "category"), "sku_key", "inner")
    per_quarter = joined.groupBy("qtr", category_label("category", labels).alias("category")).agg(
        F.sum("rev").alias("gmv_dec")
    )
    return quarter_share(per_quarter)


def sku_by_category(star, labels: dict | None = None) -> DataFrame:
    """Per-category Pareto curve over product names (same name and label merged)."""
    per_sku = star.line_sales().groupBy("sku_key").agg(F.sum("line_amount").alias("rev"))
    joined = per_sku.join(star.dim_products.select("sku_key", "sku_name", "category"), "sku_key", "inner")
    per_name = joined.groupBy(category_label("category", labels).alias("category"), "sku_name").agg(
        F.sum("rev").alias("rev_dec")
    )
    return sku_curve(per_name)


def cohort_heatmap(star) -> DataFrame:
    """Distinct buyers by signup month and calendar months since signup."""
    return cohort_counts(cohort_cells(star.fact_orders, star.dim_users, ORDER_MONTH_OF_KEY))


def basket_pairs_top20(star, k: int = DEFAULT_TOP_PAIRS) -> DataFrame:
    """The k SKU pairs whose lines share an order most often."""
    return top_pairs(star.fact_order_items.select("order_key", "sku_key"), star.dim_products, k)


STAR_VIEWS = {
    "kpi_core": kpi_core,
    "monthly_gmv_stats": monthly_gmv_stats,
    "channel_summary": channel_summary,
    "ab_channel_summary": ab_channel_summary,
    "category_summary": category_summary,
    "quarterly_category_share": quarterly_category_share,
    "sku_by_category": sku_by_category,
    "cohort_heatmap": cohort_heatmap,
    "basket_pairs_top20": basket_pairs_top20,
}


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LABEL = (
    "(CASE "
    + " ".join(f"WHEN p.category = '{raw}' THEN '{label}'" for raw, label in CATEGORY_LABELS.items())
    + " ELSE p.category END)"
)


def _round_sql(num: str, den: str, places: int) -> str:
    """Exact half-away-from-zero rounding of num/den (integers) in DuckDB."""
    scale = 10**places
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    q = f"((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d})))"
    if places == 0:
        mag = f"CAST({q} AS DOUBLE)"
    else:
        mag = f"CAST(CAST({q} // {scale} AS VARCHAR) || '.' || lpad(CAST({q} % {scale} AS VARCHAR), {places}, '0') AS DOUBLE)"
    return f"(CASE WHEN {d} = 0 OR {d} IS NULL THEN NULL WHEN sign({n}) * sign({d}) < 0 THEN -({mag}) ELSE {mag} END)"


def _cents(x: str) -> str:
    return f"CAST({x} * 100 AS HUGEINT)"


def _with(body: str) -> str:
    return "WITH " + CLEAN_ROWS_SQL + ",\n" + body


KPI_CORE_SQL = _with(
    """
act AS (SELECT count(DISTINCT user_id) AS users FROM clean_events
        WHERE ts >= TIMESTAMP '2025-01-01 00:00:00' AND ts < TIMESTAMP '2026-01-01 00:00:00'),
win_orders AS (SELECT * FROM clean_orders
        WHERE order_dt >= TIMESTAMP '2025-01-01 00:00:00' AND order_dt < TIMESTAMP '2026-01-01 00:00:00'),
g AS (SELECT sum(i.line_amount) AS gmv FROM clean_order_items i JOIN win_orders o USING (order_id)),
b AS (SELECT count(DISTINCT user_id) AS buyers FROM win_orders),
v AS (SELECT CAST(users AS DOUBLE) AS u, CAST(coalesce(gmv, 0) AS DOUBLE) AS gm, CAST(buyers AS DOUBLE) AS bu
      FROM act, g, b)
SELECT 'Users' AS metric, u AS value FROM v
UNION ALL SELECT 'GMV', gm FROM v
UNION ALL SELECT 'Conversion', CASE WHEN u = 0 THEN 0.0 ELSE bu / u END FROM v
UNION ALL SELECT 'ARPU', CASE WHEN u = 0 THEN 0.0 ELSE gm / u END FROM v
"""
)

MONTHLY_GMV_STATS_SQL = _with(
    """
m AS (SELECT date_trunc('month', o.order_dt) AS ms, sum(i.line_amount) AS g
      FROM clean_order_items i JOIN clean_orders o USING (order_id)
      WHERE o.order_dt >= TIMESTAMP '2025-01-01 00:00:00' AND o.order_dt < TIMESTAMP '2026-01-01 00:00:00'
      GROUP BY 1)
SELECT CAST(ms AS DATE) AS month_start, CAST(month(ms) AS INTEGER) AS month_num, strftime(ms, '%Y-%m') AS month_label,
       CAST(g AS DOUBLE) AS gmv,
       CAST(max(g) OVER () AS DOUBLE) AS gmv_max,
       CAST(sum(g) OVER () AS DOUBLE) / count(*) OVER () AS gmv_avg,
       CAST(min(g) OVER () AS DOUBLE) AS gmv_min,
       CAST(g = max(g) OVER () AS INTEGER) AS is_max_month
FROM m ORDER BY month_start
"""
)

CHANNEL_SUMMARY_SQL = _with(
    """
pu AS (SELECT user_id, sum(revenue) AS rev, count(*) AS n FROM clean_orders GROUP BY user_id),
c AS (SELECT u.channel, sum(pu.rev) AS g, CAST(coalesce(sum(pu.n), 0) AS BIGINT) AS order_count,
             CAST(count(*) AS BIGINT) AS total_users
      FROM clean_users u LEFT JOIN pu USING (user_id) GROUP BY u.channel)
SELECT channel, CAST(coalesce(g, 0) AS DOUBLE) AS gmv, order_count, total_users,
       CAST(order_count AS DOUBLE) / total_users AS conversion_rate,
       CAST(coalesce(g, 0) AS DOUBLE) / total_users AS arpu
FROM c ORDER BY gmv DESC
"""
)

_ARM_STATS_SQL = """
pu AS (SELECT user_id, sum(revenue) AS rev, count(*) AS n FROM clean_orders GROUP BY user_id),
st AS (SELECT e.grp, u.channel, CAST(count(*) AS BIGINT) AS exposed,
              CAST(count(pu.n) AS BIGINT) AS buyers,
              coalesce(sum(pu.rev), 0) AS rev, CAST(coalesce(sum(pu.n), 0) AS BIGINT) AS orders
       FROM clean_exposures e JOIN clean_users u USING (user_id) LEFT JOIN pu USING (user_id)
       GROUP BY e.grp, u.channel)"""

AB_CHANNEL_SUMMARY_SQL = _with(
    _ARM_STATS_SQL
    + f"""
SELECT grp, channel, exposed, buyers,
       {_round_sql('buyers', 'exposed', 4)} AS cr,
       {_round_sql(_cents('rev'), 'exposed * 100', 2)} AS arpu
FROM st
"""
)

_PARETO_SQL = f"""
w AS (SELECT category, r, sum(r) OVER () AS t,
             sum(r) OVER (ORDER BY r DESC, category ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             row_number() OVER (ORDER BY r DESC, category ASC) AS rn
      FROM c)
SELECT category, CAST(r AS DOUBLE) AS rev,
       {_round_sql(_cents('r') + ' * 100', _cents('t'), 2)} AS pct_of_total,
       {_round_sql(_cents('cum'), _cents('t'), 4)} AS cum_share,
       CASE WHEN rn <= 3 THEN 'Top 3' ELSE 'Other' END AS tier
FROM w ORDER BY r DESC, category ASC
"""

CATEGORY_SUMMARY_SQL = _with(
    f"""
c AS (SELECT {_LABEL} AS category, sum(i.line_amount) AS r
      FROM clean_order_items i JOIN clean_products p USING (sku_id) GROUP BY 1),"""
    + _PARETO_SQL
)

CATEGORY_SUMMARY_WINDOW_SQL = _with(
    f"""
c AS (SELECT {_LABEL} AS category, sum(i.line_amount) AS r
      FROM clean_order_items i JOIN clean_products p USING (sku_id) JOIN clean_orders o USING (order_id)
      WHERE o.order_dt >= TIMESTAMP '2025-01-01 00:00:00' AND o.order_dt < TIMESTAMP '2026-01-01 00:00:00' GROUP BY 1),"""
    + _PARETO_SQL
)

QUARTERLY_CATEGORY_SHARE_SQL = _with(
    f"""
q AS (SELECT CAST(year(o.order_dt) AS VARCHAR) || '-Q' || CAST(quarter(o.order_dt) AS VARCHAR) AS qtr,
             {_LABEL} AS category, sum(i.line_amount) AS g
      FROM clean_order_items i JOIN clean_orders o USING (order_id) JOIN clean_products p USING (sku_id)
      GROUP BY 1, 2)
SELECT qtr, category, CAST(g AS DOUBLE) AS gmv,
       {_round_sql(_cents('g') + ' * 100', _cents('sum(g) OVER (PARTITION BY qtr)'), 2)} AS share_pct
FROM q ORDER BY qtr, share_pct DESC
"""
)

SKU_BY_CATEGORY_SQL = _with(
    f"""
s AS (SELECT {_LABEL} AS category, p.sku_name, sum(i.line_amount) AS r
      FROM clean_order_items i JOIN clean_products p USING (sku_id) GROUP BY 1, 2)
SELECT category, sku_name, CAST(r AS DOUBLE) AS rev,
       {_round_sql(_cents('sum(r) OVER (PARTITION BY category ORDER BY r DESC)'),
                   _cents('sum(r) OVER (PARTITION BY category)'), 4)} AS cum_share_in_cat
FROM s ORDER BY category, rev DESC
"""
)

COHORT_HEATMAP_SQL = _with(
    """
c AS (SELECT strftime(u.signup_dt, '%Y-%m') AS cohort_month,
             CAST((year(o.order_dt) * 12 + month(o.order_dt)) - (year(u.signup_dt) * 12 + month(u.signup_dt)) AS INTEGER)
               AS month_age,
             o.user_id
      FROM clean_orders o JOIN clean_users u USING (user_id))
SELECT cohort_month, month_age, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM c WHERE month_age >= 0 GROUP BY 1, 2
"""
)

BASKET_PAIRS_TOP20_SQL = _with(
    """
ps AS (SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, CAST(count(*) AS BIGINT) AS cnt
       FROM clean_order_items a JOIN clean_order_items b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
       GROUP BY 1, 2),
top AS (SELECT * FROM ps ORDER BY cnt DESC, sku_a, sku_b LIMIT 20)
SELECT pa.sku_name AS a_name, pb.sku_name AS b_name, t.cnt
FROM top t JOIN clean_products pa ON pa.sku_id = t.sku_a JOIN clean_products pb ON pb.sku_id = t.sku_b
ORDER BY t.cnt DESC, t.sku_a, t.sku_b
"""
)

VIEW_SQL = {
    "kpi_core": KPI_CORE_SQL,
    "monthly_gmv_stats": MONTHLY_GMV_STATS_SQL,
    "channel_summary": CHANNEL_SUMMARY_SQL,
    "ab_channel_summary": AB_CHANNEL_SUMMARY_SQL,
    "category_summary": CATEGORY_SUMMARY_SQL,
    "quarterly_category_share": QUARTERLY_CATEGORY_SHARE_SQL,
    "sku_by_category": SKU_BY_CATEGORY_SQL,
    "cohort_heatmap": COHORT_HEATMAP_SQL,
    "basket_pairs_top20": BASKET_PAIRS_TOP20_SQL,
}
