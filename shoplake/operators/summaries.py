"""Small stored summaries per day that answer questions about any range of days.

A summary is a sketch that can be merged with others, so a range costs one read of its days'
summaries however many events or orders they stand for. Adding a day writes new files and
leaves those of other days alone. Distinct users may be added twice: a sketch that already
knows them does not change its count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: 2^13 registers: a standard error of 1.2% of the distinct users.
VISITOR_REGISTERS_LOG2 = 13
#: Quantiles lie within 0.3% of their rank.
QUANTILE_K = 1000


def daily_visitors(visits: DataFrame, users: DataFrame) -> DataFrame:
    """``(day, visitors)``: a sketch of the distinct ``users`` with events on each day; ``visits`` may hold copies."""
    days = visits.select("user_id", F.to_date("ts").alias("day")).distinct()
    known = days.join(users.select("user_id"), "user_id", "left_semi")
    return known.groupBy("day").agg(F.hll_sketch_agg("user_id", VISITOR_REGISTERS_LOG2).alias("visitors"))


def add_summaries(summaries: DataFrame, path: str) -> None:
    """Add days to the summaries stored at ``path``."""
    summaries.repartition("day").write.partitionBy("day").mode("append").parquet(path)


def trailing_ranges(year: int = 2025, days: int = 28) -> list[tuple[dt.date, dt.date]]:
    """The ranges of ``days`` days that end on each day of ``year``."""
    first = dt.date(year, 1, 1)
    ends = [first + dt.timedelta(i) for i in range((dt.date(year + 1, 1, 1) - first).days)]
    return [(end - dt.timedelta(days - 1), end) for end in ends]


def visitors_in(spark: SparkSession, path: str, ranges: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """Distinct visitors of each range of days, first and last day included, from the summaries at ``path``."""
    wanted = spark.createDataFrame(list(ranges), "first_day date, last_day date").distinct()
    days = wanted.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    stored = spark.read.schema("visitors binary, day date").parquet(path)
    merged = days.join(stored, "day", "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("visitors").alias("all"))
    estimate = F.coalesce(F.hll_sketch_estimate("all").cast("double"), F.lit(0.0))
    return merged.select("first_day", "last_day", estimate.alias("visitors"))


def daily_order_values(orders: DataFrame, users: DataFrame) -> DataFrame:
    """``(day, channel, orders, revenues)``: the number of orders and a quantile sketch of their revenue."""
    placed = orders.select("user_id", "order_dt", F.col("revenue").cast("double").alias("revenue"))
    return placed.join(users.select("user_id", "channel"), "user_id").groupBy(F.to_date("order_dt").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("orders"), F.kll_sketch_agg_double("revenue", QUANTILE_K).alias("revenues")
    )


def months_so_far(year: int = 2025) -> list[tuple[dt.date, dt.date]]:
    """The ranges from January to each month of ``year``, as first days of months."""
    return [(dt.date(year, 1, 1), dt.date(year, month, 1)) for month in range(1, 13)]


def order_values_in(spark: SparkSession, path: str, ranges: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """Median and top-tenth revenue per channel for each range of months, from the summaries at ``path``.

    A range is given by a day of its first and of its last month. Days are merged to months once,
    and months to ranges then.
    """
    stored = spark.read.schema("channel string, orders bigint, revenues binary, day date").parquet(path)

    def merge(rows: DataFrame, *keys) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("orders").alias("orders"), F.kll_merge_agg_double("revenues", QUANTILE_K).alias("revenues"))

    months = merge(stored, F.trunc("day", "month").alias("month"), "channel")
    wanted = spark.createDataFrame(list(ranges), "first date, last date").distinct()
    first, last = F.trunc("first", "month"), F.trunc("last", "month")
    wanted = wanted.select(
        F.date_format(first, "yyyy-MM").alias("first_month"), F.date_format(last, "yyyy-MM").alias("last_month"),
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    merged = merge(wanted.join(months, "month"), "first_month", "last_month", "channel")
    at = {name: F.kll_sketch_get_quantile_double("revenues", F.lit(q)).alias(name) for name, q in {"median": 0.5, "p90": 0.9}.items()}
    return merged.select("first_month", "last_month", "channel", "orders", at["median"], at["p90"])
