"""How likely each user is to order in the coming month.

A logistic regression learns from the months before: what users had done by the first day of
a month, and whether they ordered in it. Nothing dated on or after the day of the forecast is
looked at. Orders and visits are first reduced to one row for each user and month, so a very
busy account weighs no more than any other.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import in_small_parts, stored
from shoplake.sources.store import CHANNELS


def _month(day: str | Column) -> Column:
    """Months since the year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def user_months(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """``(user_id, months)``: an array of ``(month, orders, days)`` with the days on which the user had events."""
    days = in_small_parts(visits.select("user_id", F.to_date("ts").alias("day")), visits.count(), "user_id", "day").distinct()
    both = orders.select("user_id", _month("order_dt").alias("month"), F.lit(1).alias("orders"), F.lit(0).alias("days")).unionAll(
        days.select("user_id", _month("day"), F.lit(0), F.lit(1))
    )
    sums = both.groupBy("user_id", "month").agg(F.sum("orders").alias("orders"), F.sum("days").alias("days"))
    return sums.groupBy("user_id").agg(F.collect_list(F.struct("month", "orders", "days")).alias("months"))


def _so_far(field: str, back: int | None = None) -> Column:
    """The log of a user's orders or days before the month ``at``, over ``back`` months or all."""
    def known(m: Column) -> Column:
        before = m["month"] < F.col("at")
        return before if back is None else before & (m["month"] >= F.col("at") - back)

    total = F.aggregate(F.filter("months", known), F.lit(0).cast("long"), lambda n, m: n + m[field])
    return F.log1p(F.coalesce(total, F.lit(0)).cast("double"))


def features() -> dict[str, Column]:
    """What is known of a user on the first day of the month ``at``."""
    first_day = F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1))
    tenure = F.log1p(F.greatest(F.datediff(first_day, "signup_dt"), F.lit(0)).cast("double"))
    found = {f"{field}_{back or 'ever'}": _so_far(field, back) for field in ("orders", "days") for back in (1, 3, None)}
    found |= {"tenure": tenure, "order_rate": found["orders_ever"] / (tenure + 1)}
    return found | {f"from_{c}": (F.col("channel") == c).cast("double") for c in CHANNELS}


def next_month_buyers(users: DataFrame, orders: DataFrame, visits: DataFrame, cut: datetime.date, learn_months: int = 3) -> DataFrame:
    """``(user_id, score, bought)`` of every user who signed up before ``cut``, the first day of a month.

    ``score`` is the estimated probability of an order in that month; without earlier months to
    learn from it is 0.5 for everybody. ``visits`` are ``(user_id, ts)`` rows and may hold copies.
    """
    target = cut.year * 12 + cut.month - 1
    history = users.where(F.col("signup_dt") < F.lit(cut)).join(user_months(orders, visits), "user_id", "left")
    months = F.explode(F.array(*[F.lit(target - i) for i in range(learn_months + 1)])).alias("at")
    rows = history.select("*", months).where(_month("signup_dt") < F.col("at"))
    bought = F.coalesce(F.exists("months", lambda m: (m["month"] == F.col("at")) & (m["orders"] > 0)), F.lit(False))
    found = features()
    known = rows.select("user_id", "at", bought.alias("bought"), *[column.alias(name) for name, column in found.items()])
    known = stored(known, "propensity")

    past = known.where(F.col("at") < target).withColumn("label", F.col("bought").cast("double"))
    past = VectorAssembler(inputCols=list(found), outputCol="features").transform(past).select("label", "features")
    now = known.where(F.col("at") == target)
    if past.select("label").distinct().count() < 2:
        return now.select("user_id", F.lit(0.5).alias("score"), "bought")
    model = LogisticRegression(maxIter=50, regParam=0.001).fit(past)
    # The fitted model holds on to the session, so the plan takes its numbers only.
    weights = zip(found, map(float, model.coefficients))
    odds = sum((F.col(name) * weight for name, weight in weights), F.lit(float(model.intercept)))
    return now.select("user_id", (1 / (1 + F.exp(-odds))).alias("score"), "bought")
