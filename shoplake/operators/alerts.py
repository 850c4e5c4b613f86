"""Days on which a category sells far more or less than it should, to catch outages, price errors and runs on stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.labels import category_label
from shoplake.operators.views import _LABEL, _with

#: Sums are kept in quarters of a cent, in which medians of medians are still whole numbers.
_PER_UNIT = 400


def _median(values: Column) -> Column:
    ordered, n = F.sort_array(values), F.size(values)
    low, high = F.get(ordered, F.floor((n - 1) / 2).cast("int")), F.get(ordered, F.floor(n / 2).cast("int"))
    return F.shiftright(low + high, 1)


def _every_seventh(values: str, first: int) -> Column:
    return F.filter(values, lambda _, i: i % 7 == first)


def daily_sales(lines: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """``(category, day, value)`` for every day from the first to the last order, 0 where nothing was sold."""
    per_sku = lines.groupBy("sku_id", F.to_date("order_dt").alias("day")).agg(F.sum("line_amount").alias("amount"))
    labels = products.select("sku_id", category_label("category").alias("category"))
    sold = per_sku.join(labels, "sku_id").groupBy("category", "day").agg((F.sum("amount") * _PER_UNIT).cast("long").alias("value"))
    span = orders.agg(F.sequence(F.to_date(F.min("order_dt")), F.to_date(F.max("order_dt")))).scalar()
    every = sold.select("category").distinct().select("category", F.explode(span).alias("day"))
    return every.join(sold, ["category", "day"], "left").select("category", "day", F.coalesce("value", F.lit(0)).alias("value"))


def gmv_alerts(lines: DataFrame, products: DataFrame, orders: DataFrame, weeks: int = 8, factor: float = 6) -> DataFrame:
    """Days whose sales are more than ``factor`` spreads from the median of their weekday in the ``weeks`` before.

    The spread is the median distance of these weeks' days from the median of their own weekday,
    so neither weekly rhythm nor a single earlier outlier widens it. The windows run over one row
    for each category and day.
    """
    before = Window.partitionBy("category").orderBy("day").rowsBetween(-7 * weeks, -1)
    past = daily_sales(lines, products, orders).withColumn("past", F.collect_list("value").over(before)).where(F.size("past") == 7 * weeks)
    # The oldest day falls on the weekday in question, and so does every seventh after it.
    weekdays = F.array(*[_median(_every_seventh("past", d)) for d in range(7)])

    def judge(medians: Column) -> Column:
        distances = F.transform("past", lambda value, i: F.abs(value - F.get(medians, (i % 7).cast("int"))))
        return F.struct(F.get(medians, F.lit(0)).alias("expected"), _median(distances).alias("spread"))

    judged = past.select("day", "category", "value", F.inline(F.transform(F.array(weekdays), judge)))
    unusual = judged.where((F.col("spread") > 0) & (F.abs(F.col("value") - F.col("expected")) > factor * F.col("spread")))
    return unusual.select("day", "category", *[(F.col(c) / _PER_UNIT).alias(n) for c, n in (("value", "gmv"), ("expected", "expected"), ("spread", "spread"))])


# ------------------------------------------------------------ reference SQL (DuckDB)

GMV_ALERTS_SQL = _with(
    f"""
s AS (SELECT {_LABEL} AS category, CAST(o.order_dt AS DATE) AS day, sum(line_amount) AS v
      FROM clean_order_items i JOIN clean_orders o USING (order_id) JOIN clean_products p USING (sku_id) GROUP BY ALL),
b AS (SELECT min(CAST(order_dt AS DATE)) AS a, max(CAST(order_dt AS DATE)) AS z FROM clean_orders),
d AS (SELECT CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
g AS (SELECT category, day, CAST(coalesce(v, 0) AS DOUBLE) AS v
      FROM (SELECT DISTINCT category FROM s) CROSS JOIN d LEFT JOIN s USING (category, day)),
h AS (SELECT g.category, g.day AS at_day, g.v AS gmv, p.day, p.v FROM g JOIN g p ON p.category = g.category AND p.day BETWEEN g.day - 56 AND g.day - 1),
m AS (SELECT *, median(v) OVER (PARTITION BY category, at_day, dayofweek(day)) AS usual, count(*) OVER (PARTITION BY category, at_day) AS days FROM h),
r AS (SELECT at_day, category, any_value(gmv) AS gmv, any_value(usual) FILTER (dayofweek(m.day) = dayofweek(at_day)) AS expected,
             median(abs(v - usual)) AS spread
      FROM m WHERE days = 56 GROUP BY at_day, category)
SELECT at_day AS day, category, gmv, expected, spread FROM r WHERE spread > 0 AND abs(gmv - expected) > 6 * spread
"""
)
