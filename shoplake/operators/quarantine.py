"""Split the raw store tables into clean rows and bad rows.

Rules, applied per table, parents before children:

* verbatim repeated rows count once (except exposures, which have no key and
  keep every row);
* a row is bad when a required column is null, when its key is held by rows
  that differ, when a channel or arm is outside its closed list, or when a
  reference has no clean parent (orders, events and exposures need a clean
  user; an order line needs a clean order and a clean product).

Later jobs read :class:`CleanTables`, which relies on what the tables promise:
user and product keys are unique, and rows that share an order, line or event
id are copies. :func:`mark_rows` relies on nothing and finds conflicting keys.

The latter collapses repeated keys with one aggregation per table: the exchange is
preceded by a map-side partial aggregate, so even a key that holds a third of
all rows leaves each map task as a single row. Rows of one key agree when the
smallest and the largest row of the key are equal.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import in_small_parts, stored
from shoplake.sources.store import ARMS, CHANNELS, KEYS, OPTIONAL, SCHEMAS, STORE_TABLES

# So many keys can be sent to every task; with more, the rows are shuffled instead.
KEYS_EVERYWHERE = 4_000_000

RULE_NOT_NULL = "not_null"
RULE_KEY_CONFLICT = "key_conflict"
RULE_DOMAIN = "domain"

# The clean parent each reference must point to: child -> [(column, parent table)].
PARENTS = {
    "store_orders": [("user_id", "store_users")],
    "store_order_items": [("order_id", "store_orders"), ("sku_id", "store_products")],
    "store_events": [("user_id", "store_users")],
    "store_exposures": [("user_id", "store_users")],
}


def collapse_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per key value with ``_copies`` (raw rows) and ``_agree`` (all rows equal).

    The kept row is the smallest of the key's rows; ``_other`` is the largest,
    which differs from it exactly when the key's rows disagree.
    """
    others = [c for c in df.columns if c != key]
    row = F.struct(*others)
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min(row).alias("_row"),
        F.max(row).alias("_other"),
    )
    return grouped.select(
        key,
        *[F.col("_row")[c].alias(c) for c in others],
        "_copies",
        F.col("_row").eqNullSafe(F.col("_other")).alias("_agree"),
        "_other",
    )


def _everywhere(keys: DataFrame, flag: str) -> DataFrame | None:
    """``keys`` with a true ``flag``, for joins that leave the other rows in place; None if they are too many."""
    keys = stored(keys, "keys")
    return F.broadcast(keys.withColumn(flag, F.lit(True))) if keys.count() <= KEYS_EVERYWHERE else None


def odd_ids(table: str, raw: DataFrame, clean_parents: dict[str, DataFrame]) -> dict[str, DataFrame | None]:
    """By column, the keys of ``table`` on several rows and the references without a clean parent.

    They are found and stored from their columns alone. None stands for too many to send to every task.
    """
    key, odd = KEYS[table], {}
    if key:
        repeated = raw.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
        odd[key] = _everywhere(repeated, "_repeated")
    for column, parent in PARENTS.get(table, []):
        keys = clean_parents[parent].select(F.col(KEYS[parent]).alias(column))
        odd[column] = _everywhere(raw.select(column).distinct().join(keys, column, "left_anti"), f"_found_{column}")
    return odd


def set_repeats_aside(df: DataFrame, key: str, repeated: DataFrame) -> DataFrame:
    """``df`` with ``_copies`` and ``_agree`` of each row; ``_copies`` is 0 where the key is null or one of ``repeated``."""
    again = F.col("_repeated").isNotNull() | F.col(key).isNull()
    copies = F.when(again, 0).otherwise(1).cast("long")
    return df.join(repeated, key, "left").select(*df.columns, copies.alias("_copies"), F.lit(True).alias("_agree"))


def collapse_repeated(df: DataFrame, key: str, repeated: DataFrame) -> DataFrame:
    """:func:`collapse_copies` that shuffles only the rows whose key is null or one of ``repeated``."""
    rows = set_repeats_aside(df, key, repeated)
    again = rows.where("_copies = 0").select(*df.columns)
    return rows.where("_copies = 1").unionByName(collapse_copies(again, key).drop("_other"))


def _any_null(table: str) -> Column:
    required = [c for c in SCHEMAS[table].fieldNames() if c not in OPTIONAL.get(table, ())]
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return cond


def _domain_bad(table: str) -> Column:
    if table == "store_users":
        return ~F.col("channel").isin(*CHANNELS)
    if table == "store_exposures":
        return ~F.col("grp").isin(*ARMS)
    return F.lit(False)


def _local_rule(table: str) -> Column:
    """First failed rule that needs no other table, or null."""
    agree = F.col("_agree") if KEYS[table] else F.lit(True)
    return (
        F.when(_any_null(table), F.lit(RULE_NOT_NULL))
        .when(~agree, F.lit(RULE_KEY_CONFLICT))
        .when(_domain_bad(table), F.lit(RULE_DOMAIN))
    )


def collapsed(table: str, raw: DataFrame) -> DataFrame:
    """Raw rows with ``_copies`` and ``_agree``, one for each key, or all rows of a table without keys."""
    if KEYS[table]:
        return collapse_copies(raw, KEYS[table])
    return raw.select(*raw.columns, F.lit(1).cast("long").alias("_copies"), F.lit(True).alias("_agree"))


class CleanTables:
    """Clean rows of the six store tables, built lazily from raw DataFrames.

    Attributes use the short names ``users``, ``products``, ``orders``,
    ``order_items``, ``events`` and ``exposures`` and keep the raw column names.
    ``order_lines`` is ``order_items`` with its order's ``order_dt`` and buyer
    (``order_user_id``) attached; the join that attaches them is the same one
    that checks the line's order, so it costs nothing extra.
    """

    def __init__(self, raw: dict[str, DataFrame]):
        self.raw = raw
        self._counted: dict[str, int] = {}

    def _valid(self, table: str) -> DataFrame:
        """Rows that break no rule of their own, with copies."""
        rows = self.raw[table].where(~_any_null(table) & ~_domain_bad(table))
        return rows.select(*SCHEMAS[table].fieldNames())

    def _once(self, table: str, *columns: str) -> DataFrame:
        """``columns``, or all, of the valid rows without copies."""
        rows = self._valid(table).select(*columns or ["*"])
        return in_small_parts(rows, self._rows(table), KEYS[table]).distinct()

    def _rows(self, table: str) -> int:
        if table not in self._counted:
            self._counted[table] = self.raw[table].count()
        return self._counted[table]

    @property
    def visits(self) -> DataFrame:
        """``(user_id, ts)`` of valid events with copies, of known and unknown users.

        For minima, maxima and distinct users: reduce these rows by user first
        and match the users after that, so that one busy account stays small.
        """
        return self.typed_visits.select("user_id", "ts")

    @property
    def typed_visits(self) -> DataFrame:
        """``visits`` with their ``event_type``."""
        return self._valid("store_events").select("user_id", "ts", "event_type")

    @cached_property
    def users(self) -> DataFrame:
        return self._valid("store_users")

    @cached_property
    def products(self) -> DataFrame:
        return self._valid("store_products")

    @cached_property
    def orders(self) -> DataFrame:
        good = self._once("store_orders").join(self.users.select("user_id"), "user_id", "left_semi")
        return good.select(*SCHEMAS["store_orders"].fieldNames())

    @property
    def product_lines(self) -> DataFrame:
        """Valid order lines of clean products, whether or not their order is there."""
        lines = self._once("store_order_items").join(self.products.select("sku_id"), "sku_id", "left_semi")
        return lines.select(*SCHEMAS["store_order_items"].fieldNames())

    @cached_property
    def order_lines(self) -> DataFrame:
        orders = self.orders.select("order_id", F.col("user_id").alias("order_user_id"), "order_dt")
        # Both sides are cut alike: else Spark may cut the lines into the fewer parts that the orders are in.
        lines, orders = (in_small_parts(df, self._rows("store_order_items"), "order_id") for df in (self.product_lines, orders))
        return lines.join(orders, "order_id", "inner").select(*SCHEMAS["store_order_items"].fieldNames(), "order_user_id", "order_dt")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.order_lines.select(*SCHEMAS["store_order_items"].fieldNames())

    @cached_property
    def events(self) -> DataFrame:
        good = self._once("store_events").join(self.users.select("user_id"), "user_id", "left_semi")
        return good.select(*SCHEMAS["store_events"].fieldNames())

    @property
    def typed_events(self) -> DataFrame:
        """Clean events without their long ``detail`` text, which is so left out before copies are dropped."""
        rows = self._once("store_events", "event_id", "user_id", "ts", "event_type")
        return rows.join(self.users.select("user_id"), "user_id", "left_semi")

    @cached_property
    def exposures(self) -> DataFrame:
        good = self._valid("store_exposures").join(self.users.select("user_id"), "user_id", "left_semi")
        return good.select(*SCHEMAS["store_exposures"].fieldNames())

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def store(self) -> CleanTables:
        """Write the clean rows once and read them from there on, for work that uses them many times."""
        for name in ("users", "products", "orders", "order_lines", "events", "exposures"):
            setattr(self, name, stored(self.table(name), f"clean-{name}"))
        return self


def mark_rows(table: str, raw: DataFrame, clean_parents: dict[str, DataFrame], in_place: bool = False) -> DataFrame:
    """Collapsed rows of ``table`` with ``_copies`` and ``_rule``, the first failed rule.

    ``clean_parents`` maps parent table names to their clean rows; references
    are checked with left joins so bad rows stay visible. With ``in_place``,
    repeated keys and references without a parent are looked up and stored first, from
    their columns alone, and the other rows are not shuffled; without it, nothing runs yet.
    """
    odd = odd_ids(table, raw, clean_parents) if in_place else {}
    repeated = odd.get(KEYS[table])
    rows = collapsed(table, raw) if repeated is None else collapse_repeated(raw, KEYS[table], repeated)
    return add_rules(table, rows, clean_parents, odd)


def add_rules(table: str, rows: DataFrame, clean_parents: dict[str, DataFrame], odd: dict[str, DataFrame | None]) -> DataFrame:
    """``rows``, which have ``_copies`` and ``_agree``, with ``_rule``, the first failed rule.

    References are looked up among the ``odd`` ones of their column, or else among the parents.
    """
    marked = rows.withColumn("_rule", _local_rule(table))
    for column, parent in PARENTS.get(table, []):
        flag, unknown = f"_found_{column}", odd.get(column)
        if unknown is None:
            keys = clean_parents[parent].select(F.col(KEYS[parent]).alias(column))
            marked, orphan = marked.join(keys.withColumn(flag, F.lit(True)), column, "left"), F.col(flag).isNull()
        else:
            marked, orphan = marked.join(unknown, column, "left"), F.col(flag).isNotNull()
        rule = F.when(F.col("_rule").isNotNull(), F.col("_rule")).when(orphan, F.lit(f"orphan_{column}"))
        marked = marked.withColumn("_rule", rule).drop(flag)
    return marked


def clean_of(marked: DataFrame, table: str) -> DataFrame:
    return marked.where(F.col("_rule").isNull()).select(*SCHEMAS[table].fieldNames())


def split_rows(marked: DataFrame, table: str) -> DataFrame:
    """Clean and bad rows with ``table_name``, ``rule`` (null: clean) and ``copies`` (raw rows of the key).

    The rows of a key that disagree are left to :func:`conflicting_rows`.
    """
    kept = marked.where(F.col("_rule").isNull() | F.col("_agree"))
    return kept.select(
        F.lit(table).alias("table_name"), *SCHEMAS[table].fieldNames(), F.col("_rule").alias("rule"), F.col("_copies").alias("copies")
    )


def conflicting_rows(marked: DataFrame, table: str, raw: DataFrame) -> DataFrame:
    """Every different row of the keys whose rows disagree, each with the first rule that it fails itself.

    ``marked`` holds one row for each key, so the others are fetched from ``raw``.
    """
    cols, key = SCHEMAS[table].fieldNames(), KEYS[table]
    mixed = marked.where(F.col("_rule").isNotNull() & ~F.col("_agree"))
    mixed = mixed.select(F.col(key).alias("_mixed"), F.col("_copies").alias("copies"))
    rows = raw.select(*cols).distinct().join(mixed, F.col(key).eqNullSafe(F.col("_mixed")))
    rule = F.when(_any_null(table), F.lit(RULE_NOT_NULL)).otherwise(F.lit(RULE_KEY_CONFLICT))
    return rows.select(F.lit(table).alias("table_name"), *cols, rule.alias("rule"), "copies")


def bad_of(marked: DataFrame, table: str, raw: DataFrame) -> DataFrame:
    """Every different bad row with ``table_name``, ``rule`` and ``copies`` (raw rows of its key)."""
    found = split_rows(marked, table).where(F.col("rule").isNotNull())
    return found if KEYS[table] is None else found.unionByName(conflicting_rows(marked, table, raw))


def summarize(marked: DataFrame, table: str) -> DataFrame:
    """One row: table_name, raw_rows, clean_rows, bad_rows, repeat_rows."""
    good = F.col("_rule").isNull()
    return marked.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count_if(good).cast("long").alias("clean_rows"),
        F.coalesce(F.sum(F.when(~good, F.col("_copies"))), F.lit(0)).cast("long").alias("bad_rows"),
        F.coalesce(F.sum(F.when(good, F.col("_copies") - 1)), F.lit(0)).cast("long").alias("repeat_rows"),
    ).select(F.lit(table).alias("table_name"), "*")


def quarantine_summary(raw: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the split for every store table (lazy; no files written)."""
    clean: dict[str, DataFrame] = {}
    parts = []
    for table in STORE_TABLES:
        marked = mark_rows(table, raw[table], clean)
        clean[table] = clean_of(marked, table)
        parts.append(summarize(marked, table))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Clean-row rules as DuckDB SQL common table expressions over the raw store tables.
CLEAN_ROWS_SQL = """
u_rows AS (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS variants
  FROM (SELECT DISTINCT user_id, signup_dt, channel FROM store_users)),
clean_users AS (
  SELECT user_id, signup_dt, channel FROM u_rows
  WHERE variants = 1 AND user_id IS NOT NULL AND signup_dt IS NOT NULL
    AND channel IN ('ads', 'seo', 'social', 'referral', 'direct')),
p_rows AS (
  SELECT *, count(*) OVER (PARTITION BY sku_id) AS variants
  FROM (SELECT DISTINCT sku_id, sku_name, category, price FROM store_products)),
clean_products AS (
  SELECT sku_id, sku_name, category, price FROM p_rows
  WHERE variants = 1 AND sku_id IS NOT NULL AND sku_name IS NOT NULL
    AND category IS NOT NULL AND price IS NOT NULL),
o_rows AS (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS variants
  FROM (SELECT DISTINCT order_id, user_id, order_dt, revenue FROM store_orders)),
clean_orders AS (
  SELECT order_id, user_id, order_dt, revenue FROM o_rows
  WHERE variants = 1 AND order_id IS NOT NULL AND user_id IS NOT NULL
    AND order_dt IS NOT NULL AND revenue IS NOT NULL
    AND user_id IN (SELECT user_id FROM clean_users)),
i_rows AS (
  SELECT *, count(*) OVER (PARTITION BY order_item_id) AS variants
  FROM (SELECT DISTINCT order_item_id, order_id, sku_id, qty, line_amount FROM store_order_items)),
clean_order_items AS (
  SELECT order_item_id, order_id, sku_id, qty, line_amount FROM i_rows
  WHERE variants = 1 AND order_item_id IS NOT NULL AND order_id IS NOT NULL
    AND sku_id IS NOT NULL AND qty IS NOT NULL AND line_amount IS NOT NULL
    AND order_id IN (SELECT order_id FROM clean_orders)
    AND sku_id IN (SELECT sku_id FROM clean_products)),
e_rows AS (
  SELECT *, count(*) OVER (PARTITION BY event_id) AS variants
  FROM (SELECT DISTINCT event_id, user_id, ts, event_type, detail FROM store_events)),
clean_events AS (
  SELECT event_id, user_id, ts, event_type, detail FROM e_rows
  WHERE variants = 1 AND event_id IS NOT NULL AND user_id IS NOT NULL
    AND ts IS NOT NULL AND event_type IS NOT NULL
    AND user_id IN (SELECT user_id FROM clean_users)),
clean_exposures AS (
  SELECT user_id, grp, exp_ts FROM store_exposures
  WHERE user_id IS NOT NULL AND exp_ts IS NOT NULL AND grp IN ('A', 'B')
    AND user_id IN (SELECT user_id FROM clean_users))
"""

# Split counts per table in DuckDB SQL, for comparison with ``quarantine_summary``.
QUARANTINE_SUMMARY_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """,
clean_counts AS (
  SELECT 'store_users' AS table_name, count(*) AS n FROM clean_users
  UNION ALL SELECT 'store_products', count(*) FROM clean_products
  UNION ALL SELECT 'store_orders', count(*) FROM clean_orders
  UNION ALL SELECT 'store_order_items', count(*) FROM clean_order_items
  UNION ALL SELECT 'store_events', count(*) FROM clean_events
  UNION ALL SELECT 'store_exposures', count(*) FROM clean_exposures),
raw_counts AS (
  SELECT 'store_users' AS table_name, count(*) AS n FROM store_users
  UNION ALL SELECT 'store_products', count(*) FROM store_products
  UNION ALL SELECT 'store_orders', count(*) FROM store_orders
  UNION ALL SELECT 'store_order_items', count(*) FROM store_order_items
  UNION ALL SELECT 'store_events', count(*) FROM store_events
  UNION ALL SELECT 'store_exposures', count(*) FROM store_exposures),
clean_raw AS (
  SELECT 'store_users' AS table_name, count(*) AS n FROM store_users WHERE user_id IN (SELECT user_id FROM clean_users)
  UNION ALL SELECT 'store_products', count(*) FROM store_products WHERE sku_id IN (SELECT sku_id FROM clean_products)
  UNION ALL SELECT 'store_orders', count(*) FROM store_orders WHERE order_id IN (SELECT order_id FROM clean_orders)
  UNION ALL SELECT 'store_order_items', count(*) FROM store_order_items
    WHERE order_item_id IN (SELECT order_item_id FROM clean_order_items)
  UNION ALL SELECT 'store_events', count(*) FROM store_events WHERE event_id IN (SELECT event_id FROM clean_events)
  UNION ALL SELECT 'store_exposures', count(*) FROM clean_exposures)
SELECT r.table_name,
       CAST(r.n AS BIGINT) AS raw_rows,
       CAST(c.n AS BIGINT) AS clean_rows,
       CAST(r.n - k.n AS BIGINT) AS bad_rows,
       CAST(k.n - c.n AS BIGINT) AS repeat_rows
FROM raw_counts r JOIN clean_counts c USING (table_name) JOIN clean_raw k USING (table_name)
"""
)
