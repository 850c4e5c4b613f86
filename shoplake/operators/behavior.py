"""What users do on the site: sessions, funnels, campaign clicks and experiment outcomes.

One busy account can send a tenth of all events. Every step that needs a user's events in
order therefore works within short stretches of time first, and then joins the few rows that
remain of each stretch.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.views import _with
from shoplake.session import in_small_parts
from shoplake.sources.store import EVENT_TYPES

FUNNEL = ("session_start", "page_view", "add_to_cart", "checkout_start", "purchase")


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session of the clean ``events``.

    A session begins at a user's first event, at every ``session_start`` and after a pause of
    more than ``gap_minutes``. Events are cut into pieces within each hour first. Only an
    hour's first and last piece can belong to a session of several hours, so only these are
    then looked at for each user as a whole.
    """
    rows = events.count()
    hour = Window.partitionBy("user_id", "day", "hour")
    in_order = hour.orderBy("ts", "event_id")
    pause = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    is_start = F.col("event_type") == "session_start"
    before = F.lag("ts").over(in_order)
    hours = events.select("user_id", "event_id", "ts", "event_type", F.to_date("ts").alias("day"), F.hour("ts").alias("hour"))
    cut = in_small_parts(hours, rows, "user_id", "day", "hour").withColumn("cut", (before.isNull() | is_start | (F.col("ts") > before + pause)).cast("int"))
    numbered = cut.withColumn("piece", F.sum("cut").over(in_order)).withColumn("pieces", F.sum("cut").over(hour))
    pieces = numbered.groupBy("user_id", "day", "hour", "piece", "pieces").agg(
        F.min(F.struct("ts", "event_id", is_start.alias("is_start"))).alias("first"),
        F.max("ts").alias("ended"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    )
    user = Window.partitionBy("user_id", "inner").orderBy("first.ts", "first.event_id")
    # Pieces inside an hour are whole sessions; each gets a group of its own.
    inner = F.when((F.col("piece") > 1) & (F.col("piece") < F.col("pieces")), F.col("first.event_id"))
    last_end = F.lag("ended").over(user)
    begins = (F.col("piece") > 1) | F.col("first.is_start") | last_end.isNull() | (F.col("first.ts") > last_end + pause)
    joined = in_small_parts(pieces.withColumn("inner", inner), rows, "user_id", "inner").withColumn("begins", begins.cast("int"))
    sessions = joined.withColumn("session", F.sum("begins").over(user)).groupBy("user_id", "inner", "session").agg(
        F.min("first").alias("first"), F.max("ended").alias("ended"), F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    )
    return sessions.select(
        F.col("first.event_id").alias("session_id"), "user_id", F.col("first.ts").alias("started"), "ended", "events", "purchases"
    )


def _advance(reached: Column, step: Column) -> Column:
    return F.when(step == reached, reached + 1).otherwise(reached)


def funnel_by_month(events: DataFrame, users: DataFrame, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Users of each month who reach each step in order, and their share of those at the first step.

    ``events`` may hold copies. Each hour of a user is reduced to one short list: how far it
    takes someone who enters it at any step. The hours of a month are then applied in turn.
    """
    number = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col("event_type")).cast("int") - 1
    month = F.date_format("ts", "yyyy-MM").alias("month_label")
    hours = events.where(F.col("event_type").isin(*steps)).groupBy(
        "user_id", month, F.dayofmonth("ts").alias("day"), F.hour("ts").alias("hour")
    ).agg(F.sort_array(F.collect_set(F.struct("ts", number.alias("step")))).alias("found"))
    after = F.array(
        *[F.aggregate("found", F.lit(i), lambda at, e: _advance(at, e["step"])) for i in range(len(steps))], F.lit(len(steps))
    )
    hours = hours.select("user_id", "month_label", F.struct("day", "hour", after.alias("after")).alias("hour"))
    months = hours.groupBy("user_id", "month_label").agg(F.sort_array(F.collect_list("hour")).alias("hours"))
    reached = F.aggregate("hours", F.lit(0), lambda at, h: F.get(h["after"], at)).alias("reached")
    per_user = months.select("user_id", "month_label", reached).where("reached > 0")
    per_user = per_user.join(users.select("user_id"), "user_id", "left_semi")
    counts = per_user.groupBy("month_label").agg(*[F.count_if(F.col("reached") > i).alias(s) for i, s in enumerate(steps)])
    rows = F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).alias("users")) for s in steps])
    first = F.col(steps[0]).alias("first")
    return counts.select("month_label", first, F.inline(rows)).select(
        "month_label", "step", "users", (F.col("users") / F.col("first")).alias("share")
    )


def event_type_variants(events: DataFrame) -> DataFrame:
    """Clean events whose type is a valid one but for case, spaces or tabs, per month and spelling."""
    plain = F.translate("event_type", ascii_uppercase + " \t", ascii_lowercase)
    found = events.where(~F.col("event_type").isin(*EVENT_TYPES) & plain.isin(*EVENT_TYPES))
    return found.groupBy(
        F.date_format("ts", "yyyy-MM").alias("month_label"), F.col("event_type").alias("variant"), plain.alias("valid_type")
    ).agg(F.count(F.lit(1)).alias("events"))


def email_campaign_revenue(orders: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """Clicks per campaign, and the orders whose buyer clicked it last within ``days`` before.

    Time is cut into stretches of ``days``. A click is entered in its own stretch and in the
    next one, so every order finds its click in its own stretch.
    """
    stretch = F.floor(F.datediff("ts", F.lit("1970-01-01").cast("date")) / days)
    clicks = events.where((F.col("event_type") == "email_click") & (F.col("detail") != "")).select(
        "user_id", "ts", "event_id", F.col("detail").alias("campaign"), F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    )
    clicks = clicks.withColumn("stretch", stretch + F.col("later"))
    bought = orders.select("user_id", F.col("order_dt").alias("ts"), "revenue").withColumn("stretch", stretch)
    both = clicks.unionByName(bought, allowMissingColumns=True)
    is_order = F.col("revenue").isNotNull()
    so_far = Window.partitionBy("user_id", "stretch").orderBy("ts", is_order, "event_id").rowsBetween(Window.unboundedPreceding, 0)
    click = F.when(~is_order, F.struct("ts", "campaign"))
    seen = both.withColumn("click", F.last(click, ignorenulls=True).over(so_far))
    recent = F.col("click.ts") >= F.col("ts") - F.expr(f"INTERVAL {int(days)} DAYS")
    credited = seen.where(is_order | (F.col("later") == 0)).select(
        F.when(recent, F.col("click.campaign")).alias("campaign"), F.col("later").alias("click"), "revenue"
    )
    nobody = orders.sparkSession.range(1).select(F.lit(None).cast("string").alias("campaign"))
    return credited.unionByName(nobody, allowMissingColumns=True).groupBy("campaign").agg(
        F.count("click").alias("clicks"),
        F.count("revenue").alias("orders"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def funnel_order_revenue(steps: DataFrame, orders: DataFrame) -> DataFrame:
    """What visits are worth by landing page: how far they get, and the orders that they end in.

    ``steps`` may hold copies. A visit lands on its first viewed page. An order belongs to the
    visit that first confirms it, so a confirmation sent twice counts once.
    """
    steps = steps.where(F.col("visit_id").isNotNull() & F.col("ts").isNotNull())
    viewed = (F.col("step") == "page_view") & F.col("page").isNotNull()
    visits = steps.groupBy("visit_id").agg(
        F.min(F.when(viewed, F.struct("ts", "step_id", "page")))["page"].alias("landing_page"),
        F.max(F.col("step") == "add_to_cart").alias("cart"),
        F.max(F.col("step") == "checkout_start").alias("checkout"),
    )
    confirmed = steps.where((F.col("step") == "purchase") & F.col("order_id").isNotNull())
    first = confirmed.groupBy("order_id").agg(F.min(F.struct("ts", "step_id", "visit_id"))["visit_id"].alias("visit_id"))
    earned = first.join(orders.select("order_id", "revenue"), "order_id").groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    pages = visits.join(earned, "visit_id", "left").groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if("cart").alias("carts"),
        F.count_if("checkout").alias("checkouts"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )
    return pages.withColumn("revenue_per_visit", F.col("revenue") / F.col("visits"))


def ab_significance(exposures: DataFrame, orders: DataFrame) -> DataFrame:
    """Conversion and revenue per user after first exposure, arm B against arm A, with 95% intervals.

    Users seen in both arms are left out.
    """
    exposed = exposures.groupBy("user_id").agg(
        F.min("grp").alias("arm"), F.max("grp").alias("other"), F.min("exp_ts").alias("since")
    ).where("arm = other")
    later = orders.join(exposed.select("user_id", "since"), "user_id").where("order_dt >= since")
    spent = later.groupBy("user_id").agg(F.sum("revenue").cast("double").alias("spent"))
    users = exposed.join(spent, "user_id", "left").select(
        "arm", F.col("spent").isNotNull().cast("double").alias("conversion"), F.coalesce("spent", F.lit(0.0)).alias("revenue")
    )

    def of(metric: str) -> Column:
        a, b = (F.when(F.col("arm") == arm, F.col(metric)) for arm in "AB")
        return F.struct(
            F.lit(metric).alias("metric"), F.count(a).alias("users_a"), F.count(b).alias("users_b"),
            F.avg(a).alias("mean_a"), F.avg(b).alias("mean_b"),
            F.sqrt(F.var_samp(a) / F.count(a) + F.var_samp(b) / F.count(b)).alias("std_error"),
        )

    both = users.agg(F.array(of("conversion"), of("revenue")).alias("metrics")).select(F.inline("metrics"))
    diff = F.col("mean_b") - F.col("mean_a")
    bounds = both.withColumns({"diff": diff, "ci_low": diff - 1.96 * F.col("std_error"), "ci_high": diff + 1.96 * F.col("std_error")})
    return bounds.select(
        "metric", "users_a", "users_b", "mean_a", "mean_b", "diff", "std_error", "ci_low", "ci_high",
        ((F.col("ci_low") > 0) | (F.col("ci_high") < 0)).alias("significant"),
    )


# ------------------------------------------------------------ reference SQL (DuckDB)

USER_SESSIONS_SQL = _with(
    """
p AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev FROM clean_events),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_type = 'session_start' OR ts > prev + INTERVAL 30 MINUTE
                         THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS s FROM p)
SELECT arg_min(event_id, (ts, event_id)) AS session_id, user_id, min(ts) AS started, max(ts) AS ended,
       count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases
FROM n GROUP BY user_id, s
"""
)

FUNNEL_BY_MONTH_SQL = _with(
    """
e AS (SELECT user_id, strftime(ts, '%Y-%m') AS m, ts, event_type AS t FROM clean_events),
s1 AS (SELECT user_id, m, min(ts) AS at FROM e WHERE t = 'session_start' GROUP BY ALL),
s2 AS (SELECT user_id, m, min(ts) AS at FROM e JOIN s1 USING (user_id, m) WHERE t = 'page_view' AND ts >= s1.at GROUP BY user_id, m),
s3 AS (SELECT user_id, m, min(ts) AS at FROM e JOIN s2 USING (user_id, m) WHERE t = 'add_to_cart' AND ts >= s2.at GROUP BY user_id, m),
s4 AS (SELECT user_id, m, min(ts) AS at FROM e JOIN s3 USING (user_id, m) WHERE t = 'checkout_start' AND ts >= s3.at GROUP BY user_id, m),
s5 AS (SELECT user_id, m, min(ts) AS at FROM e JOIN s4 USING (user_id, m) WHERE t = 'purchase' AND ts >= s4.at GROUP BY user_id, m),
steps AS (
  SELECT m, 1 AS k FROM s1 UNION ALL SELECT m, 2 FROM s2 UNION ALL SELECT m, 3 FROM s3
  UNION ALL SELECT m, 4 FROM s4 UNION ALL SELECT m, 5 FROM s5),
names(k, step) AS (VALUES (1, 'session_start'), (2, 'page_view'), (3, 'add_to_cart'), (4, 'checkout_start'), (5, 'purchase')),
c AS (SELECT months.m, names.k, step, (SELECT count(*) FROM steps WHERE steps.m = months.m AND steps.k = names.k) AS users
      FROM (SELECT DISTINCT m FROM s1) months, names)
SELECT m AS month_label, step, users, users / max(users) OVER (PARTITION BY m) AS share FROM c
"""
)

EVENT_TYPE_VARIANTS_SQL = _with(
    """
v AS (SELECT strftime(ts, '%Y-%m') AS month_label, event_type AS variant,
             translate(replace(replace(event_type, ' ', ''), chr(9), ''),
                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS valid_type
      FROM clean_events)
SELECT month_label, variant, valid_type, count(*) AS events FROM v
WHERE variant <> valid_type
  AND valid_type IN ('session_start', 'page_view', 'add_to_cart', 'checkout_start', 'purchase', 'email_click')
GROUP BY ALL
"""
)

EMAIL_CAMPAIGN_REVENUE_SQL = _with(
    """
k AS (SELECT user_id, ts, event_id, detail AS campaign FROM clean_events WHERE event_type = 'email_click' AND detail <> ''),
o AS (SELECT order_id, any_value(revenue) AS revenue, arg_max(campaign, (k.ts, event_id)) AS campaign
      FROM clean_orders c LEFT JOIN k ON k.user_id = c.user_id AND k.ts <= order_dt AND k.ts >= order_dt - INTERVAL 7 DAY
      GROUP BY order_id),
every AS (SELECT campaign, 1 AS clicks, 0 AS orders, 0 AS revenue FROM k
          UNION ALL SELECT campaign, 0, 1, revenue FROM o UNION ALL SELECT NULL, 0, 0, 0)
SELECT campaign, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM every GROUP BY campaign
"""
)

FUNNEL_ORDER_REVENUE_SQL = _with(
    """
s AS (SELECT DISTINCT * FROM store_visit_steps WHERE visit_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT visit_id, arg_min(page, (ts, step_id)) FILTER (step = 'page_view' AND page IS NOT NULL) AS landing_page,
             count(*) FILTER (step = 'add_to_cart') > 0 AS cart, count(*) FILTER (step = 'checkout_start') > 0 AS checkout
      FROM s GROUP BY visit_id),
f AS (SELECT order_id, visit_id FROM s WHERE step = 'purchase' AND order_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, step_id) = 1),
e AS (SELECT visit_id, count(*) AS n, sum(revenue) AS revenue FROM f JOIN clean_orders USING (order_id) GROUP BY visit_id)
SELECT landing_page, count(*) AS visits, count(*) FILTER (cart) AS carts, count(*) FILTER (checkout) AS checkouts,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS orders, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(revenue), 0) AS DOUBLE) / count(*) AS revenue_per_visit
FROM v LEFT JOIN e USING (visit_id) GROUP BY landing_page
"""
)

AB_SIGNIFICANCE_SQL = _with(
    """
x AS (SELECT user_id, min(grp) AS arm, min(exp_ts) AS since FROM clean_exposures GROUP BY user_id HAVING min(grp) = max(grp)),
u AS (SELECT x.user_id, arm, count(order_id) AS n, coalesce(sum(revenue), 0) AS spent
      FROM x LEFT JOIN clean_orders o ON o.user_id = x.user_id AND order_dt >= since GROUP BY ALL),
v AS (SELECT 'conversion' AS metric, arm, CAST(n > 0 AS DOUBLE) AS value FROM u
      UNION ALL SELECT 'revenue', arm, CAST(spent AS DOUBLE) FROM u),
g AS (SELECT metric, count(*) FILTER (arm = 'A') AS users_a, count(*) FILTER (arm = 'B') AS users_b,
             avg(value) FILTER (arm = 'A') AS mean_a, avg(value) FILTER (arm = 'B') AS mean_b,
             sqrt(var_samp(value) FILTER (arm = 'A') / count(*) FILTER (arm = 'A')
                  + var_samp(value) FILTER (arm = 'B') / count(*) FILTER (arm = 'B')) AS std_error
      FROM v GROUP BY metric)
SELECT metric, users_a, users_b, mean_a, mean_b, mean_b - mean_a AS diff, std_error,
       mean_b - mean_a - 1.96 * std_error AS ci_low, mean_b - mean_a + 1.96 * std_error AS ci_high,
       abs(mean_b - mean_a) > 1.96 * std_error AS significant
FROM g
"""
)
