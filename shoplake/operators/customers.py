"""What leads customers to order, how soon they return, and all that is known of each of them.

A busy account can send a tenth of all events. Its rows are reduced within each hour, or summed,
before they meet as one user.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.labels import category_label
from shoplake.operators.views import _LABEL, _with
from shoplake.sources.store import EVENT_TYPES

START, ORDER, NOTHING = "start", "order", "nothing"


def journey_moves(orders: DataFrame, events: DataFrame) -> DataFrame:
    """``(origin, state, moves)``: how often users go from one state to the next on the way to an order.

    Each order ends a journey, and the next one begins at ``start``. Events that no order follows
    end in ``nothing``. In the same second events come before orders, then lower ids first.
    """
    steps = events.where(F.col("event_type").isin(*EVENT_TYPES)).select(
        "user_id", F.struct("ts", F.lit(0).alias("kind"), F.col("event_id").alias("id"), F.col("event_type").alias("state")).alias("at")
    )
    ends = orders.select(
        "user_id", F.struct(F.col("order_dt").alias("ts"), F.lit(1).alias("kind"), F.col("order_id").alias("id"), F.lit(ORDER).alias("state")).alias("at")
    )
    rows = steps.unionAll(ends).withColumn("hour", F.date_trunc("hour", "at.ts"))
    within = Window.partitionBy("user_id", "hour").orderBy("at")
    # Each row is (from, to); an hour's first row and one row for its end are completed by the hours around it.
    rows = rows.select("user_id", "hour", "at", F.lag("at.state").over(within).alias("origin"))
    inside = rows.where("origin IS NOT NULL").groupBy("origin", F.col("at.state").alias("state")).agg(F.count(F.lit(1)).alias("moves"))
    hours = rows.groupBy("user_id", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    user = Window.partitionBy("user_id").orderBy("hour")
    entered = F.struct(F.coalesce(F.lag("last.state").over(user), F.lit(START)).alias("origin"), F.col("first.state").alias("state"))
    left = F.when(F.lead("hour").over(user).isNull(), F.struct(F.col("last.state").alias("origin"), F.lit(NOTHING).alias("state")))
    between = hours.select(F.array(entered, left).alias("moved")).select(F.inline("moved")).where("state IS NOT NULL")
    between = between.groupBy("origin", "state").agg(F.count(F.lit(1)).alias("moves"))
    # An order ends its journey: what follows it begins a new one, and nothing is lost after it.
    begun = F.when(F.col("origin") == ORDER, START).otherwise(F.col("origin"))
    moves = inside.unionAll(between).where(~((F.col("origin") == ORDER) & (F.col("state") == NOTHING)))
    return moves.groupBy(begun.alias("origin"), "state").agg(F.sum("moves").alias("moves"))


def _conversion(chances: np.ndarray, order: np.ndarray) -> float:
    """The chance that a walk from the first state ends in an order."""
    return float(np.linalg.solve(np.eye(len(order)) - chances, order)[0])


def channel_attribution(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Credit of each event type for the orders, by how much conversion falls without it.

    Journeys are taken as walks whose next step depends on the present one only. Their moves are
    counted by Spark; the walk has eight states, so its few chances are solved for at once.
    """
    states = [START, *EVENT_TYPES]
    counts = {(r.origin, r.state): r.moves for r in journey_moves(orders, events).collect()}
    table = np.array([[counts.get((a, b), 0) for b in [*states, ORDER, NOTHING]] for a in states], float)
    chances = table / np.maximum(table.sum(axis=1, keepdims=True), 1)
    steps, order = chances[:, : len(states)], chances[:, len(states)]
    conversion = _conversion(steps, order)
    effects = [None] * len(EVENT_TYPES)
    if conversion > 0:
        # A removed type leads nowhere, so the moves towards it are lost.
        effects = [1 - _conversion(np.where(np.arange(len(states)) == i, 0, steps), order) / conversion for i in range(1, len(states))]
    total = sum(e or 0 for e in effects)
    rows = [
        (t, int(table[:, i].sum()), e, e / total if total > 0 else None)
        for i, (t, e) in enumerate(zip(EVENT_TYPES, effects), start=1)
    ]
    return orders.sparkSession.createDataFrame(rows, "event_type string, events bigint, removal_effect double, credit double")


def repeat_purchase_curve(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each channel's buyers who have ordered again after so many days.

    Buyers with a single order count as waiting until the last day of the data and leave the
    estimate then, instead of counting as lost (the product-limit estimate).
    """
    early = Window.partitionBy("user_id").orderBy("order_dt", "order_id")
    firsts = orders.select("user_id", "order_id", "order_dt").withColumn("n", F.row_number().over(early)).where("n <= 2")
    buyers = firsts.groupBy("user_id").agg(
        F.to_date(F.min("order_dt")).alias("first"), F.to_date(F.max("order_dt")).alias("second"), (F.count("n") == 2).alias("again")
    )
    last_day = orders.agg(F.to_date(F.max("order_dt"))).scalar()
    wait = F.datediff(F.when(F.col("again"), F.col("second")).otherwise(last_day), "first")
    waits = buyers.join(users.select("user_id", "channel"), "user_id").groupBy("channel", wait.alias("days")).agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if("again").alias("reordered")
    )
    longer = Window.partitionBy("channel").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.partitionBy("channel").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = waits.withColumn("at_risk", F.sum("buyers").over(longer)).where("reordered > 0")
    still_waiting = F.product(1 - F.col("reordered") / F.col("at_risk")).over(shorter)
    return at_risk.select("channel", "days", "at_risk", "reordered", (1 - still_waiting).alias("share_reordered"))


def _exposed_arm() -> Column:
    return F.when(F.min("grp") == F.max("grp"), F.min("grp")).otherwise("both").alias("arm")


def user_profiles(users: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame, events: DataFrame, exposures: DataFrame) -> DataFrame:
    """One row per user with signup, experiment arm, orders, favourite category and clicks.

    ``lines`` are order lines with their buyer, ``order_user_id``. Every table is summed per user
    before it is joined.
    """
    bought = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"),
        F.min("order_dt").alias("first_order"), F.max("order_dt").alias("last_order"),
    )
    spent = lines.groupBy(F.col("order_user_id").alias("user_id"), "sku_id").agg(F.sum("line_amount").alias("amount"))
    labels = products.select("sku_id", category_label("category").alias("label"))
    per_label = spent.join(labels, "sku_id").groupBy("user_id", "label").agg(F.sum("amount").alias("amount"))
    favourite = per_label.groupBy("user_id").agg(F.min(F.struct((-F.col("amount")).alias("less"), "label"))["label"].alias("top_category"))
    seen = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"), F.max("ts").alias("last_event"))
    arms = exposures.groupBy("user_id").agg(_exposed_arm())
    wide = users
    for part in (arms, bought, favourite, seen):
        wide = wide.join(part, "user_id", "left")
    return wide.select(
        "user_id", "signup_dt", "channel", "arm", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"), "first_order", "last_order", "top_category",
        F.coalesce("events", F.lit(0)).alias("events"), "last_event",
    )


# ------------------------------------------------------------ reference SQL (DuckDB)

REPEAT_PURCHASE_CURVE_SQL = _with(
    """
n AS (SELECT user_id, CAST(order_dt AS DATE) AS day, row_number() OVER (PARTITION BY user_id ORDER BY order_dt, order_id) AS n FROM clean_orders),
w AS (SELECT user_id, max(n) > 1 AS again,
             CASE WHEN max(n) > 1 THEN max(day) FILTER (n = 2) ELSE (SELECT max(day) FROM n) END - min(day) FILTER (n = 1) AS days
      FROM n GROUP BY user_id),
c AS (SELECT channel, CAST(days AS INTEGER) AS days, again FROM w JOIN clean_users USING (user_id)),
r AS (SELECT channel, days, count(*) AS reordered FROM c WHERE again GROUP BY ALL),
k AS (SELECT r.*, (SELECT count(*) FROM c WHERE c.channel = r.channel AND c.days >= r.days) AS at_risk FROM r)
SELECT channel, days, at_risk, reordered,
       1 - (SELECT product(1 - e.reordered / e.at_risk) FROM k e WHERE e.channel = k.channel AND e.days <= k.days) AS share_reordered
FROM k
"""
)

USER_PROFILES_SQL = _with(
    f"""
o AS (SELECT user_id, count(*) AS orders, CAST(sum(revenue) AS DOUBLE) AS revenue, min(order_dt) AS first_order, max(order_dt) AS last_order
      FROM clean_orders GROUP BY user_id),
l AS (SELECT o.user_id, {_LABEL} AS label, sum(line_amount) AS amount
      FROM clean_order_items i JOIN clean_orders o USING (order_id) JOIN clean_products p USING (sku_id) GROUP BY ALL),
t AS (SELECT user_id, label AS top_category FROM l
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY amount DESC, label) = 1),
e AS (SELECT user_id, count(*) AS events, max(ts) AS last_event FROM clean_events GROUP BY user_id),
x AS (SELECT user_id, CASE WHEN count(DISTINCT grp) = 2 THEN 'both' ELSE min(grp) END AS arm FROM clean_exposures GROUP BY user_id)
SELECT user_id, signup_dt, channel, arm, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue, first_order, last_order,
       top_category, coalesce(events, 0) AS events, last_event
FROM clean_users LEFT JOIN x USING (user_id) LEFT JOIN o USING (user_id) LEFT JOIN t USING (user_id) LEFT JOIN e USING (user_id)
"""
)
