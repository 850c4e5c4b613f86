"""Raw CSV folders: exact round trips, binding by header name and cast failures."""

from __future__ import annotations

import os

import pytest
from fixture_data import TABLES, frames

from shoplake.plans import snapshot as P
from shoplake.sources.store import STORE_TABLES, read_store_tables


def test_round_trip_of_dirty_tables_is_exact(spark, data_dir, scratch):
    raw = read_store_tables(spark, os.path.join(data_dir, "odd"))
    written = {r["table_name"]: r["rows_written"] for r in P.export_raw_csv_to(spark, raw, scratch, "2025-11").collect()}
    tables, summary = P.read_raw_csv_from(spark, scratch, "2025-11")
    for r in summary.collect():
        assert r["rows_read"] == written[r["table_name"]] and r["cast_failures"] == 0
    for t in STORE_TABLES:
        assert raw[t].count() == written[t]
        assert tables[t].exceptAll(raw[t]).count() == 0 and raw[t].exceptAll(tables[t]).count() == 0, t


def test_fixture_round_trip(spark, scratch):
    raw = frames(spark, TABLES)
    P.export_raw_csv_to(spark, raw, scratch, "2025-01")
    tables, _ = P.read_raw_csv_from(spark, scratch, "2025-01")
    assert tables["store_events"].where("detail IS NULL").count() == 1
