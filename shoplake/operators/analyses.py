"""Analyses built on the star and normalized views.

Trends, experiment uplift, cohort retention, a GMV drilldown with subtotals,
order/line reconciliation, approximate (sketch-based) variants of two views,
and the cross-checks that compare views with each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import month_of_key, quarter_label
from shoplake.functions.labels import category_label
from shoplake.operators import views as V
from shoplake.session import shared_dir

GRAINS = ("year", "quarter", "month", "weekday")


def period_of(ts: Column, grain: str) -> Column:
    """Label of the period a timestamp's day falls in."""
    if grain == "year":
        return F.date_format(ts, "yyyy")
    if grain == "quarter":
        return quarter_label(F.year(ts), F.quarter(ts))
    if grain == "month":
        return F.date_format(ts, "yyyy-MM")
    if grain == "weekday":
        return F.date_format(ts, "EEEE")
    raise ValueError(f"grain must be one of {GRAINS}")


def order_trends(orders: DataFrame, grain: str = "month") -> DataFrame:
    """Orders, header revenue and AOV per period; clean orders (order_dt, revenue) in."""
    g = orders.groupBy(period_of(F.col("order_dt"), grain).alias("period")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"), F.sum("revenue").alias("rev")
    )
    rev = F.col("rev").cast("double")
    return g.select("period", "orders", rev.alias("revenue"), (rev / F.col("orders")).alias("aov"))


def kpi_trends(star, start: str = V.DEFAULT_START, end: str = V.DEFAULT_END) -> DataFrame:
    """kpi_core's four metrics per calendar month of the window with an event or order."""
    win = V.in_window(F.col("date_key"), start, end)
    month = month_of_key(F.col("date_key")).alias("ym")
    users = star.active_users(start, end).groupBy("ym").agg(F.countDistinct("user_key").alias("users"))
    gmv = star.line_sales().where(win).groupBy(month).agg(F.sum("line_amount").alias("gmv"))
    buyers = star.fact_orders.where(win).groupBy(month).agg(F.countDistinct("user_key").alias("buyers"))
    per_month = (
        users.unionByName(gmv, allowMissingColumns=True)
        .unionByName(buyers, allowMissingColumns=True)
        .groupBy("ym")
        .agg(F.max("users").alias("users"), F.max("gmv").alias("gmv"), F.max("buyers").alias("buyers"))
    )
    u = F.coalesce(F.col("users"), F.lit(0)).cast("long")
    g = F.coalesce(F.col("gmv"), F.lit(0)).cast("double")
    b = F.coalesce(F.col("buyers"), F.lit(0)).cast("double")
    return per_month.select(
        F.format_string("%04d-%02d", F.floor(F.col("ym") / 100).cast("int"), (F.col("ym") % 100).cast("int")).alias(
            "month_label"
        ),
        u.alias("users"),
        g.alias("gmv"),
        F.when(u == 0, F.lit(0.0)).otherwise(b / u).alias("conversion"),
        F.when(u == 0, F.lit(0.0)).otherwise(g / u).alias("arpu"),
    ).orderBy("month_label")


def ab_uplift(stats: DataFrame) -> DataFrame:
    """Arm B against arm A per channel from :func:`views.arm_channel_stats` rows.

    The per-arm rows are pivoted by conditional aggregation (two arms, closed
    list), then stacked into one row per (channel, metric).
    """
    rev = F.col("rev_dec").cast("double")
    metrics = stats.select(
        "channel",
        "grp",
        (F.col("buyers") / F.col("exposed")).alias("conversion"),
        (rev / F.col("exposed")).alias("gmv_per_exposure"),
        F.when(F.col("orders") == 0, F.lit(None).cast("double")).otherwise(rev / F.col("orders")).alias("aov"),
    )
    names = ("conversion", "gmv_per_exposure", "aov")
    wide = metrics.groupBy("channel").agg(
        F.count_if(F.col("grp") == "A").alias("_na"),
        F.count_if(F.col("grp") == "B").alias("_nb"),
        *[F.max(F.when(F.col("grp") == arm, F.col(m))).alias(f"{m}_{arm}") for m in names for arm in ("A", "B")],
    ).where((F.col("_na") > 0) & (F.col("_nb") > 0))
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"{m}_A").alias("value_a"),
                F.col(f"{m}_B").alias("value_b"),
            )
            for m in names
        ]
    )
    long = wide.select("channel", F.inline(rows))
    diff = F.col("value_b") - F.col("value_a")
    return long.select(
        "channel",
        "metric",
        "value_a",
        "value_b",
        diff.alias("diff"),
        F.when(F.col("value_a").isNull() | (F.col("value_a") == 0), F.lit(None).cast("double"))
        .otherwise(diff / F.col("value_a"))
        .alias("rel_diff"),
    )


def cohort_retention(heatmap: DataFrame, users: DataFrame) -> DataFrame:
    """Heatmap cells with the cohort's size and active share; users(signup_dt)."""
    sizes = users.groupBy(F.date_format("signup_dt", "yyyy-MM").alias("cohort_month")).agg(
        F.count(F.lit(1)).cast("long").alias("cohort_users")
    )
    joined = heatmap.join(sizes, "cohort_month", "inner")
    return joined.select(
        "cohort_month",
        "month_age",
        "active_users",
        "cohort_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def gmv_drilldown(star, labels: dict | None = None) -> DataFrame:
    """Line GMV and units by channel, category label and SKU, with rollup subtotals.

    Lines meet their buyer's channel in one join on the user key; everything
    after that runs on rows aggregated per (channel, SKU), which the catalog
    bounds, so the rollup's four grouping sets expand a small table.
    """
    lines = star.fact_order_items.select("user_key", "sku_key", "line_amount", "qty")
    with_channel = lines.join(star.dim_users.select("user_key", "channel"), "user_key", "inner")
    per_sku = with_channel.groupBy("channel", "sku_key").agg(
        F.sum("line_amount").alias("gmv"), F.sum("qty").alias("units")
    )
    labelled = per_sku.join(star.dim_products.select("sku_key", "category"), "sku_key", "inner").select(
        "channel", category_label(F.col("category"), labels).alias("category"), F.col("sku_key").alias("sku_id"), "gmv", "units"
    )
    rolled = labelled.rollup("channel", "category", "sku_id").agg(
        F.sum("gmv").alias("gmv_dec"),
        F.sum("units").alias("units"),
        (F.grouping("channel") + F.grouping("category") + F.grouping("sku_id")).alias("level"),
    )
    return rolled.select(
        F.col("level").cast("int").alias("level"),
        "channel",
        "category",
        F.col("sku_id").cast("long").alias("sku_id"),
        F.col("gmv_dec").cast("double").alias("gmv"),
        F.col("units").cast("long").alias("units"),
    )


def order_line_reconciliation(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each order's header revenue against the total of its lines."""
    per_order = order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_amount").alias("lines_total")
    )
    joined = orders.select("order_id", "revenue").join(per_order, "order_id", "left")
    total = F.coalesce(F.col("lines_total"), F.lit(0)).cast("decimal(38,2)")
    return joined.select(
        "order_id",
        "revenue",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        total.alias("lines_total"),
        (F.col("revenue") - total).cast("decimal(38,2)").alias("diff"),
    )


# Relative standard deviation of the HyperLogLog++ sketches; the allowed error is 5%.
APPROX_RSD = 0.01


def approx_kpi_core(star, start: str = V.DEFAULT_START, end: str = V.DEFAULT_END) -> DataFrame:
    """kpi_core with active users and buyers counted by HyperLogLog++ sketches."""
    win = V.in_window(F.col("date_key"), start, end)
    users = star.active_users(start, end).agg(F.approx_count_distinct("user_key", APPROX_RSD).alias("users"))
    gmv = star.line_sales().where(win).agg(F.sum("line_amount").alias("gmv"))
    buyers = star.fact_orders.where(win).agg(F.approx_count_distinct("user_key", APPROX_RSD).alias("buyers"))
    return V.kpi_rows(users, gmv, buyers)


def approx_cohort_heatmap(star) -> DataFrame:
    """cohort_heatmap with buyers per cell counted by HyperLogLog++ sketches."""
    cells = V.cohort_cells(star.fact_orders, star.dim_users, V.ORDER_MONTH_OF_KEY)
    return cells.groupBy("cohort_month", "month_age").agg(
        F.approx_count_distinct("user_key", APPROX_RSD).cast("double").alias("active_users_est")
    )


# ---------------------------------------------------------------- cross-checks


def _typed_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    exact = [c for c in df.columns if c not in doubles]
    return exact, doubles


def multiset_difference(left: DataFrame, right: DataFrame, rel: float = 1e-9) -> DataFrame:
    """One row (left_rows, right_rows, only_in_left, only_in_right).

    Rows match as multisets when exact columns are equal and doubles agree
    within a relative ``rel``. Identical rows are taken out in pairs first. What
    is left is numbered on both sides, in the order of its doubles, and paired
    by that number, so near-equal rows meet. Both inputs are checkpointed, as
    each is read several times.
    """
    shared_dir(left.sparkSession)
    exact, doubles = _typed_columns(left)
    every_left, every_right = left.checkpoint(), right.select(*left.columns).checkpoint()
    left, right = every_left.exceptAll(every_right), every_right.exceptAll(every_left)
    order = [F.col(c).asc_nulls_first() for c in doubles] or [F.lit(1)]
    w = Window.partitionBy(*[F.col(c) for c in exact]) if exact else Window.partitionBy()
    lnum = left.withColumn("_occ", F.row_number().over(w.orderBy(*order)))
    rnum = right.withColumn("_occ", F.row_number().over(w.orderBy(*order)))
    l_ = lnum.select(*[F.col(c).alias(f"l_{c}") for c in lnum.columns], F.lit(True).alias("_l"))
    r_ = rnum.select(*[F.col(c).alias(f"r_{c}") for c in rnum.columns], F.lit(True).alias("_r"))
    cond = reduce(lambda a, b: a & b, [F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")) for c in exact + ["_occ"]])
    joined = l_.join(r_, cond, "full_outer")
    close = F.lit(True)
    for c in doubles:
        a, b = F.col(f"l_{c}"), F.col(f"r_{c}")
        both_null = a.isNull() & b.isNull()
        near = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
        close = close & (both_null | F.coalesce(near, F.lit(False)))
    matched = F.col("_l").isNotNull() & F.col("_r").isNotNull() & close
    return joined.agg(
        F.lit(every_left.count()).cast("long").alias("left_rows"),
        F.lit(every_right.count()).cast("long").alias("right_rows"),
        F.count_if(F.col("_l").isNotNull() & ~matched).cast("long").alias("only_in_left"),
        F.count_if(F.col("_r").isNotNull() & ~matched).cast("long").alias("only_in_right"),
    )


def star_normalized_parity(star, clean) -> DataFrame:
    """Each star view against its normalized twin: row counts and unmatched rows."""
    from shoplake.operators.normalized import NORMALIZED_VIEWS

    parts = []
    for name in V.VIEW_NAMES:
        diff = multiset_difference(V.STAR_VIEWS[name](star), NORMALIZED_VIEWS[name](clean))
        parts.append(
            diff.select(
                F.lit(name).alias("view_name"),
                F.col("left_rows").alias("star_rows"),
                F.col("right_rows").alias("normalized_rows"),
                F.col("only_in_left").alias("only_in_star"),
                F.col("only_in_right").alias("only_in_normalized"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def view_invariants(star, order_items: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Money totals reconciled across views: four (check_name, left, right, equal) rows."""
    kpi_gmv = V.kpi_core(star).where(F.col("metric") == "GMV").agg(F.max("value").alias("v"))
    monthly = V.monthly_gmv_stats(star).agg(F.sum("gmv").alias("v"))
    category = V.category_summary(star).agg(F.sum("rev").alias("v"))
    sku = V.sku_by_category(star).agg(F.sum("rev").alias("v"))
    lines = order_items.agg(F.sum("line_amount").cast("double").alias("v"))
    pairs = [
        ("kpi_vs_monthly", kpi_gmv, monthly),
        ("category_vs_sku", category, sku),
        ("category_vs_lines", category, lines),
        ("kpi_vs_category", kpi_gmv, category),
    ]
    parts = []
    for name, left, right in pairs:
        both = left.select(F.col("v").alias("left_value"), F.lit(None).cast("double").alias("right_value")).unionByName(
            right.select(F.lit(None).cast("double").alias("left_value"), F.col("v").alias("right_value"))
        )
        one = both.agg(
            F.coalesce(F.max("left_value"), F.lit(0.0)).alias("left_value"),
            F.coalesce(F.max("right_value"), F.lit(0.0)).alias("right_value"),
        )
        lv, rv = F.col("left_value"), F.col("right_value")
        parts.append(
            one.select(
                F.lit(name).alias("check_name"),
                lv,
                rv,
                (F.abs(lv - rv) <= F.lit(rel) * F.greatest(F.abs(lv), F.abs(rv))).alias("equal"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---------------------------------------------------------------- reference SQL (DuckDB)


def order_trends_sql(grain: str = "month") -> str:
    period = {
        "year": "strftime(order_dt, '%Y')",
        "quarter": "CAST(year(order_dt) AS VARCHAR) || '-Q' || CAST(quarter(order_dt) AS VARCHAR)",
        "month": "strftime(order_dt, '%Y-%m')",
        "weekday": "dayname(order_dt)",
    }[grain]
    return V._with(
        f"""
g AS (SELECT {period} AS period, CAST(count(*) AS BIGINT) AS orders, sum(revenue) AS r FROM clean_orders GROUP BY 1)
SELECT period, orders, CAST(r AS DOUBLE) AS revenue, CAST(r AS DOUBLE) / orders AS aov FROM g
"""
    )


ORDER_TRENDS_SQL = order_trends_sql("month")

KPI_TRENDS_SQL = V._with(
    """
ev AS (SELECT strftime(ts, '%Y-%m') AS m, count(DISTINCT user_id) AS users FROM clean_events
       WHERE ts >= TIMESTAMP '2025-01-01 00:00:00' AND ts < TIMESTAMP '2026-01-01 00:00:00' GROUP BY 1),
wo AS (SELECT * FROM clean_orders
       WHERE order_dt >= TIMESTAMP '2025-01-01 00:00:00' AND order_dt < TIMESTAMP '2026-01-01 00:00:00'),
gm AS (SELECT strftime(o.order_dt, '%Y-%m') AS m, sum(i.line_amount) AS gmv
       FROM clean_order_items i JOIN wo o USING (order_id) GROUP BY 1),
bu AS (SELECT strftime(order_dt, '%Y-%m') AS m, count(DISTINCT user_id) AS buyers FROM wo GROUP BY 1),
ms AS (SELECT m FROM ev UNION SELECT m FROM bu UNION SELECT m FROM gm)
SELECT ms.m AS month_label, CAST(coalesce(ev.users, 0) AS BIGINT) AS users,
       CAST(coalesce(gm.gmv, 0) AS DOUBLE) AS gmv,
       CASE WHEN coalesce(ev.users, 0) = 0 THEN 0.0 ELSE CAST(coalesce(bu.buyers, 0) AS DOUBLE) / ev.users END AS conversion,
       CASE WHEN coalesce(ev.users, 0) = 0 THEN 0.0 ELSE CAST(coalesce(gm.gmv, 0) AS DOUBLE) / ev.users END AS arpu
FROM ms LEFT JOIN ev USING (m) LEFT JOIN gm USING (m) LEFT JOIN bu USING (m)
ORDER BY month_label
"""
)

AB_UPLIFT_SQL = V._with(
    V._ARM_STATS_SQL
    + """,
m AS (SELECT channel, grp, CAST(buyers AS DOUBLE) / exposed AS conversion,
             CAST(rev AS DOUBLE) / exposed AS gmv_per_exposure,
             CASE WHEN orders = 0 THEN NULL ELSE CAST(rev AS DOUBLE) / orders END AS aov FROM st),
a AS (SELECT * FROM m WHERE grp = 'A'), b AS (SELECT * FROM m WHERE grp = 'B'),
l AS (SELECT a.channel, 'conversion' AS metric, a.conversion AS value_a, b.conversion AS value_b FROM a JOIN b USING (channel)
      UNION ALL SELECT a.channel, 'gmv_per_exposure', a.gmv_per_exposure, b.gmv_per_exposure FROM a JOIN b USING (channel)
      UNION ALL SELECT a.channel, 'aov', a.aov, b.aov FROM a JOIN b USING (channel))
SELECT channel, metric, value_a, value_b, value_b - value_a AS diff,
       CASE WHEN value_a IS NULL OR value_a = 0 THEN NULL ELSE (value_b - value_a) / value_a END AS rel_diff
FROM l
"""
)

COHORT_RETENTION_SQL = V._with(
    """
c AS (SELECT strftime(u.signup_dt, '%Y-%m') AS cohort_month,
             CAST((year(o.order_dt) * 12 + month(o.order_dt)) - (year(u.signup_dt) * 12 + month(u.signup_dt)) AS INTEGER)
               AS month_age, o.user_id
      FROM clean_orders o JOIN clean_users u USING (user_id)),
h AS (SELECT cohort_month, month_age, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
      FROM c WHERE month_age >= 0 GROUP BY 1, 2),
s AS (SELECT strftime(signup_dt, '%Y-%m') AS cohort_month, CAST(count(*) AS BIGINT) AS cohort_users
      FROM clean_users GROUP BY 1)
SELECT cohort_month, month_age, active_users, cohort_users, CAST(active_users AS DOUBLE) / cohort_users AS retention
FROM h JOIN s USING (cohort_month)
"""
)

GMV_DRILLDOWN_SQL = V._with(
    f"""
b AS (SELECT u.channel, {V._LABEL} AS category, i.sku_id, i.line_amount, i.qty
      FROM clean_order_items i JOIN clean_orders o USING (order_id) JOIN clean_users u ON u.user_id = o.user_id
      JOIN clean_products p ON p.sku_id = i.sku_id)
SELECT CAST(grouping(channel) + grouping(category) + grouping(sku_id) AS INTEGER) AS level,
       channel, category, CAST(sku_id AS BIGINT) AS sku_id,
       CAST(sum(line_amount) AS DOUBLE) AS gmv, CAST(sum(qty) AS BIGINT) AS units
FROM b GROUP BY ROLLUP (channel, category, sku_id)
"""
)

ORDER_LINE_RECONCILIATION_SQL = V._with(
    """
l AS (SELECT order_id, count(*) AS n, sum(line_amount) AS t FROM clean_order_items GROUP BY order_id)
SELECT o.order_id, o.revenue, CAST(coalesce(l.n, 0) AS BIGINT) AS line_count,
       CAST(coalesce(l.t, 0) AS DECIMAL(38,2)) AS lines_total,
       CAST(o.revenue - coalesce(l.t, 0) AS DECIMAL(38,2)) AS diff
FROM clean_orders o LEFT JOIN l USING (order_id)
"""
)
