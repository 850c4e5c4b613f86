"""Streaming jobs over several landing files, restarted on the same checkpoint."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplake.operators.quarantine import CleanTables
from shoplake.operators.star import fact_events
from shoplake.sources.store import read_store_tables
from shoplake.streaming import events, jobs, orders


def land(table, folder: str, first: int, slices: list[tuple[int, int]]):
    """Write row slices of an Arrow table as numbered landing files, oldest first."""
    os.makedirs(folder, exist_ok=True)
    for i, (lo, hi) in enumerate(slices):
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"{table_name(table)}-{first + i:04d}.parquet"))
        time.sleep(0.05)


def table_name(table) -> str:
    return table.schema.metadata[b"name"].decode()


def named(path: str, name: str):
    t = pq.read_table(path)
    return t.replace_schema_metadata({b"name": name.encode()})


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    return root, CleanTables(read_store_tables(spark, root))


def test_event_ingest_survives_restart_and_redeliveries(spark, odd, tmp_path):
    root, clean = odd
    ev = named(os.path.join(root, "store_events.parquet"), "store_events")
    n = ev.num_rows
    landing = str(tmp_path / "landing")
    work = str(tmp_path / "work")
    land(ev, landing, 1, [(0, n // 4), (n // 4, n // 2)])
    events.ingest_events(spark, landing, clean.users, f"{work}/fact", f"{work}/bad", f"{work}/ckpt", 1)
    # Restart on the same checkpoint: the rest arrives, plus a re-delivery of the first quarter.
    land(ev, landing, 3, [(n // 2, n), (0, n // 4)])
    events.ingest_events(spark, landing, clean.users, f"{work}/fact", f"{work}/bad", f"{work}/ckpt", 1)
    got = spark.read.parquet(f"{work}/fact")
    assert got.count() == got.select("event_key").distinct().count()
    assert same(got, fact_events(clean.events))
    assert spark.read.parquet(f"{work}/bad").where(F.col("rule").isNull()).count() == 0
    assert spark.read.parquet(f"{work}/bad").count() > 0


def test_daily_counts_match_batch_after_restart(spark, odd, tmp_path):
    root, clean = odd
    ev = named(os.path.join(root, "store_events.parquet"), "store_events")
    n = ev.num_rows
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land(ev, landing, 1, [(0, n // 3), (n // 3, 2 * n // 3)])
    events.daily_event_counts(spark, landing, clean.users, f"{work}/out", f"{work}/ckpt", 1)
    land(ev, landing, 3, [(2 * n // 3, n), (0, n // 3)])
    events.daily_event_counts(spark, landing, clean.users, f"{work}/out", f"{work}/ckpt", 1)
    got = events.current_daily_counts(spark, f"{work}/out")
    fe = fact_events(clean.events)
    expected = fe.groupBy("date_key", "event_type").agg(
        F.countDistinct("event_key").cast("long").alias("events"), F.countDistinct("user_key").cast("long").alias("users")
    )
    assert same(got.select("date_key", "event_type", "events", "users"), expected)


def test_monthly_gmv_counts_each_line_once(spark, odd, tmp_path):
    root, clean = odd
    lines = named(os.path.join(root, "store_order_items.parquet"), "store_order_items")
    n = lines.num_rows
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land(lines, landing, 1, [(0, n // 2)])
    orders.monthly_gmv(spark, landing, clean.orders, clean.products, f"{work}/out", f"{work}/ckpt", 1)
    land(lines, landing, 2, [(n // 2, n), (0, n // 2)])
    orders.monthly_gmv(spark, landing, clean.orders, clean.products, f"{work}/out", f"{work}/ckpt", 1)
    got = orders.current_monthly_gmv(spark, f"{work}/out")
    li = clean.order_lines
    expected = li.groupBy(F.date_format("order_dt", "yyyy-MM").alias("month_label")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"), F.sum("line_amount").cast("double").alias("gmv")
    )
    assert same(got, expected)


def test_order_upserts_never_duplicate_and_replays_change_nothing(spark, odd, tmp_path):
    root, clean = odd
    od = named(os.path.join(root, "store_orders.parquet"), "store_orders")
    n = od.num_rows
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land(od, landing, 1, [(0, n // 2), (n // 2, n)])
    orders.upsert_orders(spark, landing, clean.users, f"{work}/orders", f"{work}/ckpt", 1)
    first = orders.current_orders(spark, f"{work}/orders")
    assert same(first, clean.orders)
    orders.upsert_orders(spark, landing, clean.users, f"{work}/orders", f"{work}/ckpt", 1)
    assert same(orders.current_orders(spark, f"{work}/orders"), clean.orders)
    land(od, landing, 3, [(0, n // 3)])  # orders sent again
    orders.upsert_orders(spark, landing, clean.users, f"{work}/orders", f"{work}/ckpt", 1)
    again = orders.current_orders(spark, f"{work}/orders")
    assert again.count() == again.select("order_id").distinct().count()
    assert same(again, clean.orders)
    orders.compact_orders(spark, f"{work}/orders")
    compacted = orders.current_orders(spark, f"{work}/orders")
    assert same(compacted, clean.orders) and all("/base/" in f for f in compacted.inputFiles())
    land(od, landing, 4, [(0, n // 3)])
    orders.upsert_orders(spark, landing, clean.users, f"{work}/orders", f"{work}/ckpt", 1)
    later = orders.current_orders(spark, f"{work}/orders")
    assert same(later, clean.orders)
    assert {f.split("batch_id=")[1].split("/")[0] for f in later.inputFiles() if "/base/" not in f} == {"3"}


@pytest.fixture(scope="module")
def in_parts(spark, odd, tmp_path_factory):
    """The store tables as folders of several part files each."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for table, rows in read_store_tables(spark, odd[0]).items():
        rows.repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_daily_counts_read_tables_in_parts(spark, odd, in_parts):
    assert same(jobs.stream_daily_event_counts(spark, in_parts), jobs.stream_daily_event_counts(spark, odd[0]))


def test_event_ingest_reads_tables_in_parts(spark, odd, in_parts):
    assert same(jobs.stream_ingest_events(spark, in_parts), fact_events(odd[1].events))


def test_monthly_gmv_reads_tables_in_parts(spark, odd, in_parts):
    assert same(jobs.stream_monthly_gmv(spark, in_parts), jobs.stream_monthly_gmv(spark, odd[0]))
