"""Snapshot jobs over a folder of raw store tables: ``fn(spark, root) -> DataFrame``.

Each job writes below a fresh folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``) for the current UTC run month, and returns
the job's report. Use the ``*_to`` functions of :mod:`shoplake.plans.snapshot`
to choose the warehouse root and run month yourself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.star import Star
from shoplake.plans import snapshot as P
from shoplake.plans.queries import clean_from
from shoplake.session import scratch_root
from shoplake.sources import layout
from shoplake.sources.store import read_store_tables


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write clean and bad rows of every store table; report the split per table."""
    out = scratch_root(spark, "quarantine")
    month = layout.check_run_month(None)
    return P.quarantine_bad_rows_to(spark, read_store_tables(spark, root), out, month, layout.new_run_id())


def build_star_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw tables, then build and store the seven star tables; report their sizes."""
    out = scratch_root(spark, "star")
    month = layout.check_run_month(None)
    run_id = layout.new_run_id()
    P.quarantine_bad_rows_to(spark, read_store_tables(spark, root), out, month, run_id)
    return P.build_star_snapshot_to(spark, out, month, run_id, run_id)


def export_views_csv(spark: SparkSession, root: str) -> DataFrame:
    """Clean, model and write the nine views as CSV files; report rows per view."""
    out = scratch_root(spark, "views")
    month = layout.check_run_month(None)
    run_id = layout.new_run_id()
    P.quarantine_bad_rows_to(spark, read_store_tables(spark, root), out, month, run_id)
    P.build_star_snapshot_to(spark, out, month, run_id, run_id)
    return P.export_views_csv_to(spark, out, month, run_id)


def refresh_monthly_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The monthly entry point for the current UTC month; returns the manifest."""
    return P.refresh_monthly_snapshot_to(spark, root, scratch_root(spark, "refresh"), None)


def run_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every table a refreshed month wrote, read back from the stored manifest."""
    out = scratch_root(spark, "manifest")
    month = layout.check_run_month(None)
    P.refresh_monthly_snapshot_to(spark, root, out, month)
    return P.read_manifest(spark, out, month)


def ingest_normalized_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The 24 load checks; the normalized tables are written only when all are 0."""
    return P.ingest_normalized_snapshot_to(spark, root, scratch_root(spark, "ingest"), None)


def export_raw_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the six store tables as header CSV folders; report rows written per table."""
    out = scratch_root(spark, "raw_csv")
    return P.export_raw_csv_to(spark, read_store_tables(spark, root), out, layout.check_run_month(None))


def read_raw_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the store tables as CSV and read them back by header name; report rows and cast failures."""
    out = scratch_root(spark, "raw_csv")
    month = layout.check_run_month(None)
    P.export_raw_csv_to(spark, read_store_tables(spark, root), out, month)
    _, summary = P.read_raw_csv_from(spark, out, month)
    return summary


def write_fact_layout(spark: SparkSession, root: str) -> DataFrame:
    """Store the four facts split by month; report rows per table and month."""
    star = Star.from_clean(clean_from(spark, root))
    return P.write_fact_layout_to(spark, star, scratch_root(spark, "layout"), layout.check_run_month(None))


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a month, register its nine views over the stored star tables and describe them."""
    out = scratch_root(spark, "views")
    month = layout.check_run_month(None)
    P.refresh_monthly_snapshot_to(spark, root, out, month)
    names = P.register_views(spark, P.stored_star(spark, out, month))
    return P.describe_views(spark, names)


def refresh_month_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the store tables as CSV folders, then run the month from these; accounts for every line read."""
    out = scratch_root(spark, "refresh_csv")
    month = layout.check_run_month(None)
    P.export_raw_csv_to(spark, read_store_tables(spark, root), out, month)
    return P.refresh_month_from_csv_to(spark, out, out, month)


def export_user_views(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a month, then register and export its nine views and two more that are given as SQL."""
    out = scratch_root(spark, "user_views")
    month = layout.check_run_month(None)
    run_id = layout.new_run_id()
    P.quarantine_bad_rows_to(spark, read_store_tables(spark, root), out, month, run_id)
    P.build_star_snapshot_to(spark, out, month, run_id, run_id)
    return P.export_user_views_to(spark, out, month)
