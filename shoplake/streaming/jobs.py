"""Streaming jobs over a folder of store tables: ``fn(spark, root) -> DataFrame``.

Each job streams a store table from ``root`` to the end of the available files
(``availableNow``), with checkpoints and outputs below a fresh folder under
the session's shared checkpoint folder, and returns the stored final result.
Reference tables (users, orders, products) are read as they stand and cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.quarantine import CleanTables
from shoplake.session import scratch_root, stored
from shoplake.sources.store import read_store_tables
from shoplake.streaming import events, orders


def _clean(spark: SparkSession, root: str) -> CleanTables:
    return CleanTables(read_store_tables(spark, root))


def stream_ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """Stream events into the event fact; returns the stored fact."""
    work = scratch_root(spark, "stream-events")
    events.ingest_events(spark, root, _clean(spark, root).users, f"{work}/fact_events", f"{work}/quarantine", f"{work}/_checkpoints")
    return spark.read.parquet(f"{work}/fact_events")


def stream_daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream events into per-day, per-type counts; returns the current table."""
    work = scratch_root(spark, "stream-daily")
    events.daily_event_counts(spark, root, _clean(spark, root).users, f"{work}/counts", f"{work}/_checkpoint")
    return events.current_daily_counts(spark, f"{work}/counts")


def stream_monthly_gmv(spark: SparkSession, root: str) -> DataFrame:
    """Stream order lines into monthly GMV; returns the current table."""
    work = scratch_root(spark, "stream-gmv")
    clean = _clean(spark, root)
    known = stored(clean.orders.select("order_id", "order_dt"), "stream-gmv-orders")  # every micro-batch reads them
    orders.monthly_gmv(spark, root, known, clean.products, f"{work}/gmv", f"{work}/_checkpoint")
    return orders.current_monthly_gmv(spark, f"{work}/gmv")


def stream_upsert_orders(spark: SparkSession, root: str) -> DataFrame:
    """Merge the order stream into a stored order table; returns the merged table."""
    work = scratch_root(spark, "stream-orders")
    orders.upsert_orders(spark, root, _clean(spark, root).users, f"{work}/orders", f"{work}/_checkpoint")
    return orders.current_orders(spark, f"{work}/orders")
