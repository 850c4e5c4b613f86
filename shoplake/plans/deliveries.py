"""Facts that grow by deliveries of raw rows instead of being rebuilt.

Each fact table is a series of batches below ``<root>/<fact>``, with a folder for each month.
A delivery adds a batch with the rows whose key is not stored yet, and never touches earlier
ones. Copies of a row have its date too, so only the stored months that the delivery has
rows of are searched for them. Row totals and the schema are kept in the batches' commit records.

Order lines that come before their order wait beside the line fact and join it with the
delivery that brings the order. New lines are matched with the delivery's own orders first;
stored orders are read only if lines are left over. A delivery that stopped half-way, or
comes twice, can simply be added again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.operators.quarantine import CleanTables
from shoplake.operators.star import fact_events, fact_orders
from shoplake.plans.snapshot import in_parallel
from shoplake.session import stored
from shoplake.streaming.common import BatchLog

LINE_COLUMNS = ("order_item_key", "order_key", "sku_key", "date_key", "user_key", "qty", "line_amount")


def _log(spark: SparkSession, root: str, fact: str) -> BatchLog:
    return BatchLog(spark, f"{root.rstrip('/')}/{fact}")


def read_fact(spark: SparkSession, root: str, fact: str, months: list[int] | None = None) -> DataFrame | None:
    """Stored rows of ``fact_orders``, ``fact_order_items`` or ``fact_events``; None before the first delivery.

    With ``months`` (yyyyMM), only the files of these months are read.
    """
    log = _log(spark, root, fact)
    batches = len(log.committed())
    if not batches:
        return None
    rows = log.read_all(schema=StructType.fromJson(json.loads(log.notes(batches - 1)["schema"])))
    if months is not None:
        rows = rows.where(F.col("month").isin(months))
    return rows.drop("batch_id", "month")


def _add(spark: SparkSession, root: str, fact: str, rows: DataFrame, **beside: DataFrame) -> tuple[str, int, int]:
    """Append the rows with new keys (the first column); returns the fact, rows added and rows stored."""
    log, key, month = _log(spark, root, fact), rows.columns[0], F.floor(F.col("date_key") / 100).cast("int")
    number = len(log.committed())
    before = log.notes(number - 1)["rows_total"] if number else 0
    rows = stored(rows.withColumn("month", month), f"delivered-{fact}")
    counts = {r["month"]: r["count"] for r in rows.groupBy("month").count().collect()}
    if number and counts:
        rows = rows.join(read_fact(spark, root, fact, list(counts)).select(key), key, "left_anti")
        rows = stored(rows, f"new-{fact}")
        added = rows.count()
    else:
        added = sum(counts.values())
    notes = {"rows_added": added, "rows_total": before + added, "schema": rows.schema.json()}
    # One file or a few for each month, however many tasks have rows of it.
    log.write(number, {"data": rows.hint("rebalance", "month"), **beside}, split_by={"data": "month"}, notes=notes)
    return fact, added, before + added


def _place(lines: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order lines as rows of the line fact, and those whose order is not among ``orders``."""
    placed = lines.join(orders.select("order_key", "user_key", "date_key"), F.col("order_id") == F.col("order_key"), "left")
    placed = stored(placed, "placed-lines")
    found = placed.where(F.col("order_key").isNotNull())
    found = found.withColumnsRenamed({"order_item_id": "order_item_key", "sku_id": "sku_key"}).select(*LINE_COLUMNS)
    return found, placed.where(F.col("order_key").isNull()).select(*lines.columns)


def append_delivery(spark: SparkSession, root: str, raw: dict[str, DataFrame]) -> list[tuple[str, int, int]]:
    """Clean a delivery and add it to the facts below ``root``; returns ``(fact, rows added, rows stored)``.

    ``raw`` holds the delivery's ``store_orders``, ``store_order_items`` and ``store_events``,
    and ``store_users`` and ``store_products`` as they stand.
    """
    clean = CleanTables(raw)
    placed, events = in_parallel([
        lambda: _add_orders_and_lines(spark, root, clean),
        lambda: _add(spark, root, "fact_events", fact_events(clean.events)),
    ])
    return [*placed, events]


def _add_orders_and_lines(spark: SparkSession, root: str, clean: CleanTables) -> list[tuple[str, int, int]]:
    orders = stored(fact_orders(clean.orders), "delivered-orders")
    counts = _add(spark, root, "fact_orders", orders)

    lines, waiting = clean.product_lines, _log(spark, root, "fact_order_items").read_latest("waiting")
    items, left = _place(lines, orders)
    if waiting is not None:
        if not left.isEmpty():
            older, left = _place(left, read_fact(spark, root, "fact_orders"))
            items = items.unionByName(older)
        came, still = _place(waiting, orders)
        items, left = items.unionByName(came).dropDuplicates(["order_item_key"]), left.unionByName(still).distinct()
    return [counts, _add(spark, root, "fact_order_items", items, waiting=left)]
