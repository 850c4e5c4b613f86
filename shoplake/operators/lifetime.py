"""What each customer is likely to order and spend in the time to come.

Customers order at rates of their own, spread around the mean rate of their channel. How widely they
are spread is learned from all customers (a gamma distribution of rates, so counts are negative
binomial). A customer's own orders then count the more, the longer they have been known. The value of
an order is likewise taken between the customer's mean and everybody's.
"""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import stored

#: Shapes of the distribution of rates that are tried, from very unequal customers to nearly equal ones.
SHAPES = [2 ** (k / 2) for k in range(-10, 15)]


def log_gamma(z: Column) -> Column:
    """The logarithm of the gamma function for positive numbers, by Stirling's series from ``z + 6`` on."""
    far = z + 6
    correction = sum(c / F.pow(far, F.lit(n)) for n, c in ((1, 1 / 12), (3, -1 / 360), (5, 1 / 1260), (7, -1 / 1680)))
    series = (far - 0.5) * F.log(far) - far + 0.5 * math.log(2 * math.pi) + correction
    return series - sum((F.log(z + i) for i in range(1, 6)), F.log(z))


def rate_shape(history: DataFrame) -> float:
    """The likeliest of ``SHAPES`` for customers with ``past_orders`` where ``mean`` are usual."""
    alike = history.where("mean > 0").groupBy("mean", "past_orders").agg(F.count(F.lit(1)).alias("users"))
    shape, mean, orders = F.col("shape"), F.col("mean"), F.col("past_orders")
    chance = log_gamma(shape + orders) - log_gamma(shape) + shape * F.log(shape / (shape + mean)) + orders * F.log(mean / (shape + mean))
    tried = alike.select("*", F.explode(F.array(*map(F.lit, SHAPES))).alias("shape"))
    best = tried.groupBy("shape").agg(F.sum(chance * F.col("users")).alias("fit")).orderBy(F.desc("fit"), "shape").first()
    return best["shape"] if best else 1.0


def _order_value(history: DataFrame) -> Column:
    """Expected revenue of a customer's next order: their mean, drawn towards everybody's by what chance explains."""
    n, spent = F.col("past_orders"), F.col("spent")
    sums = history.where("past_orders > 0").agg(
        F.sum(n).alias("n"), F.count(n).alias("users"), F.sum(n * n).alias("n2"), F.sum(spent).alias("spent"),
        F.sum(spent * spent / n).alias("by_user"), F.sum("squares").alias("squares"),
    ).first()
    if not sums["n"]:
        return F.lit(0.0)
    mean = sums["spent"] / sums["n"]
    within = max(sums["squares"] - sums["by_user"], 0) / max(sums["n"] - sums["users"], 1)
    spread = sums["by_user"] - sums["spent"] * mean - (sums["users"] - 1) * within
    between = max(spread, 0) / max(sums["n"] - sums["n2"] / sums["n"], 1)
    if not between:
        return F.greatest(F.lit(mean), F.lit(0.0))
    own = (spent * between + mean * within) / (n * between + within) if within else F.coalesce(F.try_divide(spent, n), F.lit(mean))
    return F.greatest(own, F.lit(0.0))


def customer_lifetime_value(users: DataFrame, orders: DataFrame, cut: datetime.date, end: datetime.date) -> DataFrame:
    """``(user_id, past_orders, expected_orders, expected_revenue)`` of all who signed up before ``cut``.

    The estimates are for the days from ``cut`` to ``end``, both included, and rest on what happened before.
    If nobody had ordered by then, nobody is expected to.
    """
    value = F.col("revenue").cast("double")
    past = orders.where(F.col("order_dt") < F.lit(cut)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("past_orders"), F.sum(value).alias("spent"), F.sum(value * value).alias("squares")
    )
    known = users.where(F.col("signup_dt") < F.lit(cut)).join(past, "user_id", "left").select(
        "user_id", F.coalesce("channel", F.lit("")).alias("channel"), F.datediff(F.lit(cut), "signup_dt").alias("days"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("past_orders", "spent", "squares")],
    )
    known = stored(known, "order-history")
    rates = known.groupBy("channel").agg((F.sum("past_orders") / F.sum("days")).alias("rate"))
    history = known.join(F.broadcast(rates), "channel").withColumn("mean", F.col("rate") * F.col("days"))  # a row per channel
    shape = rate_shape(history)
    rate = F.col("rate") * (shape + F.col("past_orders")) / (shape + F.col("mean"))
    expected = rate * ((end - cut).days + 1)
    return history.select(
        "user_id", "past_orders", expected.alias("expected_orders"), (expected * _order_value(history)).alias("expected_revenue")
    )
