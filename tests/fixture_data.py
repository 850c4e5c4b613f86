"""A 34-row shop that satisfies every constraint and exercises each view's edge cases.

Made up for the tests: names, dates and amounts are invented.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from shoplake.sources.store import SCHEMAS


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def m(s: str) -> Decimal:
    return Decimal(s)


USERS = [
    (1, d("2025-01-15"), "ads"),
    (2, d("2025-01-31"), "ads"),
    (3, d("2025-03-10"), "seo"),
    (4, d("2024-12-20"), "social"),
    (5, d("2025-06-01"), "direct"),  # never orders
]

PRODUCTS = [
    (10, "mug", "cat_3", m("10.00")),
    (11, "mug", "cat_3", m("12.50")),  # repeated name
    (12, "lamp", "Home", m("30.00")),  # raw code equals a label
    (13, "cap", "cat_1", m("20.00")),
    (14, "tee", "cat_1", m("20.00")),  # revenue ties with cap
    (15, "kite", "cat_9", m("5.00")),  # no label
    (16, "ball", "cat_5", m("15.00")),
]

ORDERS = [
    (100, 1, ts("2025-01-10 09:00:00"), m("45.00")),  # before signup, same month; lines total 40
    (101, 2, ts("2025-02-01 00:00:00"), m("50.00")),  # one day after signup, age 1
    (102, 1, ts("2025-12-31 23:59:59"), m("50.00")),  # last second of the window
    (103, 3, ts("2025-02-20 12:00:00"), m("5.00")),  # the month before signup
    (104, 4, ts("2026-01-01 00:00:00"), m("15.00")),  # first second after the window
]

ORDER_ITEMS = [
    (1, 100, 10, 1, m("10.00")),
    (2, 100, 10, 1, m("10.00")),  # same SKU on two lines
    (3, 100, 13, 1, m("20.00")),
    (4, 101, 12, 1, m("30.00")),
    (5, 101, 14, 1, m("20.00")),
    (6, 102, 11, 2, m("25.00")),
    (7, 102, 12, 1, m("30.00")),
    (8, 103, 15, 1, m("5.00")),
    (9, 104, 16, 1, m("15.00")),
]

EVENTS = [
    (1, 1, ts("2025-01-01 00:00:00"), "session_start", "session"),
    (2, 1, ts("2025-05-05 10:00:00"), "page_view", "home"),
    (3, 5, ts("2025-12-31 23:59:59"), "add_to_cart", "sku:9999"),
    (4, 4, ts("2026-01-01 00:00:00"), "page_view", None),
]

EXPOSURES = [
    (1, "A", ts("2025-01-16 08:00:00")),
    (1, "A", ts("2025-01-17 08:00:00")),  # exposed twice
    (2, "B", ts("2025-02-02 08:00:00")),  # after the user's only order
    (5, "B", ts("2025-06-01 08:00:00")),
]

TABLES = {
    "store_users": USERS,
    "store_products": PRODUCTS,
    "store_orders": ORDERS,
    "store_order_items": ORDER_ITEMS,
    "store_events": EVENTS,
    "store_exposures": EXPOSURES,
}


def frames(spark: SparkSession, tables: dict | None = None) -> dict:
    tables = TABLES if tables is None else tables
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()}


def write_tables(spark: SparkSession, folder: str, tables: dict | None = None) -> str:
    """Store the tables as ``<folder>/<table>.parquet`` and return the folder."""
    for name, df in frames(spark, tables).items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
