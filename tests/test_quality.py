"""Constraint checks on the tables as given, with planted faults."""

from __future__ import annotations

import copy
import os

from fixture_data import TABLES, frames, ts
from pyspark.sql import functions as F

from shoplake.operators import quality
from shoplake.operators.quarantine import CleanTables
from shoplake.operators.star import STAR_TABLES, Star
from shoplake.session import stored


def planted(**extra):
    tables = copy.deepcopy(TABLES)
    for name, rows in extra.items():
        tables[name] = tables[name] + rows
    return tables


def test_primary_keys_report_copies_and_ignore_null_keys(spark):
    tables = planted(store_orders=[TABLES["store_orders"][1], (101, 2, None, None)], store_events=[(None, 1, None, None, None)])
    rows = {tuple(r) for r in quality.check_primary_keys(frames(spark, tables)).collect()}
    assert rows == {("store_orders", 101, 3)}


def test_not_null_has_23_rows_and_blank_is_not_null(spark):
    tables = planted(store_users=[(9, None, "")], store_events=[(20, 1, ts("2025-02-01 00:00:00"), "page_view", None)])
    rows = {(r[0], r[1]): r[2] for r in quality.check_not_null(frames(spark, tables)).collect()}
    assert len(rows) == 23
    assert ("store_events", "detail") not in rows
    assert rows[("store_users", "signup_dt")] == 1 and rows[("store_users", "channel")] == 0
    assert sum(rows.values()) == 1


def test_domains_are_exact(spark):
    tables = planted(
        store_users=[(9, TABLES["store_users"][0][1], "Ads"), (10, TABLES["store_users"][0][1], " social"), (11, TABLES["store_users"][0][1], "")],
        store_exposures=[(1, "control", ts("2025-02-01 00:00:00")), (1, "control", ts("2025-02-02 00:00:00")), (2, None, ts("2025-02-01 00:00:00"))],
    )
    rows = {tuple(r) for r in quality.check_domains(frames(spark, tables)).collect()}
    assert rows == {
        ("store_users", "channel", "Ads", 1),
        ("store_users", "channel", " social", 1),
        ("store_users", "channel", "", 1),
        ("store_exposures", "grp", "control", 2),
    }


def test_foreign_keys_always_five_rows(spark):
    clean = {tuple(r)[:3] + (r[3], r[4]) for r in quality.check_foreign_keys(frames(spark, TABLES)).collect()}
    assert len(clean) == 5 and all(r[3] == 0 and r[4] == 0 for r in clean)
    tables = planted(store_order_items=[(50, 999, 10, 1, None), (51, 999, 77, 1, None), (52, None, 10, 1, None)])
    rows = {(r[0], r[1]): (r[3], r[4]) for r in quality.check_foreign_keys(frames(spark, tables)).collect()}
    assert rows[("store_order_items", "order_id")] == (2, 1)
    assert rows[("store_order_items", "sku_id")] == (1, 1)


def test_load_gate_counts(spark):
    rows = {(r[0], r[1]): r[2] for r in quality.load_violations(frames(spark, TABLES)).collect()}
    assert len(rows) == 24 and sum(rows.values()) == 0
    tables = planted(
        store_users=[(1, TABLES["store_users"][0][1], "tv")],
        store_order_items=[(50, 999, 77, 1, None)],
    )
    rows = {(r[0], r[1]): r[2] for r in quality.load_violations(frames(spark, tables)).collect()}
    assert rows[("store_users", "primary_key")] == 2
    assert rows[("store_users", "domain")] == 1
    assert rows[("store_order_items", "foreign_key")] == 1  # two orphan references, one row
    assert rows[("store_order_items", "not_null")] == 1
    assert rows[("store_exposures", "primary_key")] == 0


def test_star_integrity_is_clean_on_dirty_input(spark, data_dir):
    from shoplake.sources.store import read_store_tables

    raw = read_store_tables(spark, os.path.join(data_dir, "odd"))
    rows = quality.check_star_integrity(Star.from_clean(CleanTables(raw))).collect()
    assert len(rows) == 18
    assert all(r["violations"] == 0 for r in rows), rows


def test_each_star_check_finds_its_own_fault(spark):
    star = Star.from_clean(CleanTables(frames(spark, TABLES)))
    good = {name: stored(star.table(name), "star-fault") for name in STAR_TABLES}

    def found(**changed) -> dict[str, int]:
        tables = good | changed
        rows = quality.check_star_integrity(Star({name: (lambda t=t: t) for name, t in tables.items()})).collect()
        return {r["check_name"]: r["violations"] for r in rows if r["violations"]}

    assert found() == {}
    for check, table, key in quality.STAR_KEYS:
        first = good[table].orderBy(key).limit(1)
        assert found(**{table: good[table].unionByName(first)})[check] == 2
    for check, table, column, _, _ in quality.STAR_REFERENCES:
        lost = good[table].withColumn(column, F.lit(-1).cast(good[table].schema[column].dataType))
        assert found(**{table: lost})[check] == good[table].count()
    moved = good["dim_date"].orderBy("date_key").limit(1).withColumn("date_key", F.lit(-1))
    assert found(dim_date=good["dim_date"].unionByName(moved)) == {"unique_dim_date_date": 2}


def test_a_task_of_the_key_check_gets_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr("shoplake.session.ROWS_PER_PART", 100)
    raw = frames(spark, TABLES) | {"store_events": spark.range(5000).select(F.greatest("id", F.lit(1)).alias("event_id"))}
    found = quality.check_primary_keys(raw)
    events = found.where("table_name = 'store_events'")
    assert [tuple(r) for r in events.collect()] == [("store_events", 1, 2)]
    assert events.rdd.getNumPartitions() >= 50
