"""The six raw store tables: names, schemas, keys and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "store_users": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("signup_dt", T.DateType()),
            T.StructField("channel", T.StringType()),
        ]
    ),
    "store_products": T.StructType(
        [
            T.StructField("sku_id", T.LongType()),
            T.StructField("sku_name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("price", MONEY),
        ]
    ),
    "store_orders": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("order_dt", T.TimestampNTZType()),
            T.StructField("revenue", MONEY),
        ]
    ),
    "store_order_items": T.StructType(
        [
            T.StructField("order_item_id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("sku_id", T.LongType()),
            T.StructField("qty", T.IntegerType()),
            T.StructField("line_amount", MONEY),
        ]
    ),
    "store_events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("detail", T.StringType()),
        ]
    ),
    "store_exposures": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("grp", T.StringType()),
            T.StructField("exp_ts", T.TimestampNTZType()),
        ]
    ),
}

STORE_TABLES = tuple(SCHEMAS)

# Primary key of each keyed table; exposures have none.
KEYS: dict[str, str | None] = {
    "store_users": "user_id",
    "store_products": "sku_id",
    "store_orders": "order_id",
    "store_order_items": "order_item_id",
    "store_events": "event_id",
    "store_exposures": None,
}

# Columns that may be null; every other column is required.
OPTIONAL = {"store_events": ("detail",)}

# Closed value lists.
CHANNELS = ("ads", "seo", "social", "referral", "direct")
ARMS = ("A", "B")
EVENT_TYPES = ("session_start", "page_view", "add_to_cart", "checkout_start", "purchase", "email_click")

# Short names used by the normalized layer and the raw CSV export.
SHORT_NAMES = {
    "store_users": "users",
    "store_products": "products",
    "store_orders": "orders",
    "store_order_items": "order_items",
    "store_events": "events",
    "store_exposures": "exposures",
}

# Foreign keys of the normalized model: (child, column, parent, parent column).
RELATIONS = (
    ("store_orders", "user_id", "store_users", "user_id"),
    ("store_order_items", "order_id", "store_orders", "order_id"),
    ("store_order_items", "sku_id", "store_products", "sku_id"),
    ("store_events", "user_id", "store_users", "user_id"),
    ("store_exposures", "user_id", "store_users", "user_id"),
)


def required_columns(table: str) -> list[str]:
    return [c for c in SCHEMAS[table].fieldNames() if c not in OPTIONAL.get(table, ())]


def read_store_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one store table from ``<root>/<table>.parquet`` in canonical column order."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
    return df.select(*SCHEMAS[table].fieldNames())


def read_store_tables(spark: SparkSession, root: str, tables=STORE_TABLES) -> dict[str, DataFrame]:
    """Lazily open the store tables below ``root``; nothing is scanned until an action."""
    return {t: read_store_table(spark, root, t) for t in tables}
