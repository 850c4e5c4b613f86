"""Star (galaxy) schema: three shared dimensions and four facts.

Star keys are the natural ids renamed; facts carry an integer day key
``yyyyMMdd`` instead of a timestamp (the event fact keeps its timestamp too),
and order lines carry their order's day and buyer so that line metrics never
join the order table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import date_key, month_of_key, ts_window
from shoplake.operators.numbering import number_rows
from shoplake.operators.quarantine import CleanTables

STAR_TABLES = (
    "dim_users",
    "dim_date",
    "dim_products",
    "fact_orders",
    "fact_order_items",
    "fact_exposures",
    "fact_events",
)

# Normalized source of each star table (dim_date spans the data's days instead).
STAR_SOURCES = {
    "dim_users": "users",
    "dim_products": "products",
    "fact_orders": "orders",
    "fact_order_items": "order_items",
    "fact_exposures": "exposures",
    "fact_events": "events",
}


def dim_users(users: DataFrame) -> DataFrame:
    return users.select(F.col("user_id").alias("user_key"), "signup_dt", "channel")


def dim_products(products: DataFrame) -> DataFrame:
    return products.select(F.col("sku_id").alias("sku_key"), "sku_name", "category", "price")


def fact_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("order_id").alias("order_key"),
        F.col("user_id").alias("user_key"),
        date_key("order_dt").alias("date_key"),
        "revenue",
    )


def fact_order_items(order_lines: DataFrame) -> DataFrame:
    """Lines with their order's day and buyer; ``order_lines`` carries ``order_dt`` and ``order_user_id``."""
    return order_lines.select(
        F.col("order_item_id").alias("order_item_key"),
        F.col("order_id").alias("order_key"),
        F.col("sku_id").alias("sku_key"),
        date_key("order_dt").alias("date_key"),
        F.col("order_user_id").alias("user_key"),
        "qty",
        "line_amount",
    )


def fact_events(events: DataFrame) -> DataFrame:
    return events.select(
        F.col("event_id").alias("event_key"),
        F.col("user_id").alias("user_key"),
        date_key("ts").alias("date_key"),
        F.col("ts").alias("event_ts"),
        "event_type",
        "detail",
    )


def fact_exposures(exposures: DataFrame) -> DataFrame:
    """Exposure rows numbered 1..N by (user_id, exp_ts, grp); verbatim copies are kept."""
    numbered = number_rows(exposures, ["user_id", "exp_ts", "grp"], "exposure_key")
    return numbered.select(
        "exposure_key",
        F.col("user_id").alias("user_key"),
        date_key("exp_ts").alias("date_key"),
        "grp",
        "exp_ts",
    )


def sales_daily(fact_lines: DataFrame) -> DataFrame:
    """Line sales per (date_key, sku_key): lines, units and exact line amount.

    Its size is bounded by days x catalog, however many lines there are, so
    views that only need line revenue by day and SKU read it instead of the
    line fact. Sums of these exact decimal sums equal sums over the lines.
    """
    return fact_lines.groupBy("date_key", "sku_key").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("qty").cast("long").alias("qty"),
        F.sum("line_amount").alias("line_amount"),
    )


def date_bounds(users: DataFrame, orders: DataFrame, exposures: DataFrame, visits: DataFrame) -> DataFrame:
    """One row (lo, hi): first and last day over signups, orders, exposures and events of known users.

    ``visits`` may hold copies and unknown users; it is reduced to two rows for
    each user before it meets the users.
    """
    spans = visits.groupBy("user_id").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    events = spans.join(users, "user_id", "left_semi").select(F.explode(F.array("lo", "hi")).alias("ts"))
    days = [
        users.select(F.col("signup_dt").alias("d")),
        orders.select(F.to_date("order_dt").alias("d")),
        exposures.select(F.to_date("exp_ts").alias("d")),
        events.select(F.to_date("ts").alias("d")),
    ]
    parts = [d.agg(F.min("d").alias("lo"), F.max("d").alias("hi")) for d in days]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def date_spine(bounds: DataFrame) -> DataFrame:
    """Every day from lo to hi inclusive; no rows when lo is null."""
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))


def dim_date(spine: DataFrame) -> DataFrame:
    d = F.col("date")
    return spine.select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "EEEE").alias("weekday"),
    )


class Star:
    """The seven star tables, each built on first use.

    Build one from clean tables with :meth:`from_clean` (lazy plans) or from a
    stored snapshot with :meth:`from_paths`.
    """

    def __init__(self, loaders: dict, exposure_rows=None, daily_sales=None, visitors=None):
        self._loaders = loaders
        self._cache: dict[str, DataFrame] = {}
        self._exposure_rows = exposure_rows
        self._daily_sales = daily_sales
        self._visitors = visitors

    def active_users(self, start: str, end: str) -> DataFrame:
        """Distinct (ym, user_key) of users with an event in the window of whole days; ym is yyyyMM."""
        if self._visitors is not None:
            return self._visitors(start, end)
        lo, hi = int(start.replace("-", "")), int(end.replace("-", ""))
        in_window = self.fact_events.where(F.col("date_key").between(lo, hi))
        return in_window.select(month_of_key(F.col("date_key")).alias("ym"), "user_key").distinct()

    def line_sales(self) -> DataFrame:
        """(date_key, sku_key, line_amount) rows for revenue views.

        A stored snapshot answers from its daily sales rollup; otherwise the
        line fact itself is used, which avoids an extra aggregation step.
        """
        if self._daily_sales is not None:
            return self._daily_sales().select("date_key", "sku_key", "line_amount")
        return self.fact_order_items.select("date_key", "sku_key", "line_amount")

    def exposure_rows(self) -> DataFrame:
        """Exposure rows as (user_key, grp), without computing the surrogate key."""
        if self._exposure_rows is not None:
            return self._exposure_rows()
        return self.fact_exposures.select("user_key", "grp")

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._loaders[name]()
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in STAR_TABLES:
            raise AttributeError(name)
        return self.table(name)

    @classmethod
    def from_clean(cls, clean: CleanTables) -> Star:
        def bounds() -> DataFrame:
            return date_bounds(clean.users, clean.orders, clean.exposures, clean.visits)

        def visitors(start: str, end: str) -> DataFrame:
            in_window = clean.visits.where(ts_window("ts", start, end))
            month = (F.year("ts") * 100 + F.month("ts")).alias("ym")
            found = in_window.select(month, F.col("user_id").alias("user_key")).distinct()
            return found.join(dim_users(clean.users), "user_key", "left_semi")

        return cls(
            {
                "dim_users": lambda: dim_users(clean.users),
                "dim_products": lambda: dim_products(clean.products),
                "dim_date": lambda: dim_date(date_spine(bounds())),
                "fact_orders": lambda: fact_orders(clean.orders),
                "fact_order_items": lambda: fact_order_items(clean.order_lines),
                "fact_exposures": lambda: fact_exposures(clean.exposures),
                "fact_events": lambda: fact_events(clean.events),
            },
            exposure_rows=lambda: clean.exposures.select(F.col("user_id").alias("user_key"), "grp"),
            visitors=visitors,
        )

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: dict[str, str], daily_sales_path: str | None = None) -> Star:
        loaders = {name: (lambda p=paths[name]: spark.read.parquet(p)) for name in STAR_TABLES}
        rollup = None if daily_sales_path is None else (lambda: spark.read.parquet(daily_sales_path))
        return cls(loaders, daily_sales=rollup)



# ---------------------------------------------------------------- reference SQL (DuckDB)


def _with_clean(body: str) -> str:
    """Prefix the clean-row CTEs; ``body`` is either more CTEs then a SELECT, or a SELECT."""
    from shoplake.operators.quarantine import CLEAN_ROWS_SQL

    sep = "\n" if body.lstrip().upper().startswith("SELECT") else ",\n"
    return "WITH " + CLEAN_ROWS_SQL + sep + body


_DATE_BOUNDS_CTE = """
days AS (SELECT signup_dt AS d FROM clean_users
         UNION ALL SELECT CAST(order_dt AS DATE) FROM clean_orders
         UNION ALL SELECT CAST(exp_ts AS DATE) FROM clean_exposures
         UNION ALL SELECT CAST(ts AS DATE) FROM clean_events),
bounds AS (SELECT min(d) AS lo, max(d) AS hi FROM days),
spine AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
            AS date FROM bounds WHERE lo IS NOT NULL)"""

DIM_USERS_SQL = _with_clean("SELECT user_id AS user_key, signup_dt, channel FROM clean_users")
DIM_PRODUCTS_SQL = _with_clean(
    "SELECT sku_id AS sku_key, sku_name, category, price FROM clean_products"
)
DATE_BOUNDS_SQL = _with_clean(_DATE_BOUNDS_CTE + "\nSELECT lo, hi FROM bounds")
DATE_SPINE_SQL = _with_clean(_DATE_BOUNDS_CTE + "\nSELECT date FROM spine")
DIM_DATE_SQL = _with_clean(
    _DATE_BOUNDS_CTE
    + """
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month, dayname(date) AS weekday
FROM spine"""
)
FACT_ORDERS_SQL = _with_clean(
    """SELECT order_id AS order_key, user_id AS user_key, CAST(strftime(order_dt, '%Y%m%d') AS INTEGER) AS date_key, revenue
FROM clean_orders"""
)
FACT_ORDER_ITEMS_SQL = _with_clean(
    """SELECT i.order_item_id AS order_item_key, i.order_id AS order_key, i.sku_id AS sku_key,
       CAST(strftime(o.order_dt, '%Y%m%d') AS INTEGER) AS date_key, o.user_id AS user_key, i.qty, i.line_amount
FROM clean_order_items i JOIN clean_orders o USING (order_id)"""
)
FACT_EXPOSURES_SQL = _with_clean(
    """SELECT CAST(row_number() OVER (ORDER BY user_id, exp_ts, grp) AS BIGINT) AS exposure_key, user_id AS user_key,
       CAST(strftime(exp_ts, '%Y%m%d') AS INTEGER) AS date_key, grp, exp_ts
FROM clean_exposures"""
)
FACT_EVENTS_SQL = _with_clean(
    """SELECT event_id AS event_key, user_id AS user_key, CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS date_key,
       ts AS event_ts, event_type, detail
FROM clean_events"""
)

STAR_SQL = {
    "dim_users": DIM_USERS_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "fact_orders": FACT_ORDERS_SQL,
    "fact_order_items": FACT_ORDER_ITEMS_SQL,
    "fact_exposures": FACT_EXPOSURES_SQL,
    "fact_events": FACT_EVENTS_SQL,
}
