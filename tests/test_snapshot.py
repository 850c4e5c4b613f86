"""Monthly snapshot jobs: manifest, view files, reruns, load gate, layout and registered views."""

from __future__ import annotations

import csv
import os
from pathlib import Path

import pytest
from fixture_data import TABLES, write_tables
from shoplake.plans import snapshot as P
from shoplake.sources import files
from shoplake.sources.store import read_store_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("shop")))


@pytest.fixture(scope="module")
def refreshed(spark, shop, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("warehouse"))
    manifest = P.refresh_monthly_snapshot_to(spark, shop, out, "2025-12")
    return out, manifest


def test_manifest_counts(spark, refreshed):
    out, manifest = refreshed
    rows = {(r["layer"], r["table_name"]): r["row_count"] for r in manifest.collect()}
    assert len(rows) == 13
    assert rows[("normalized", "users")] == 5 and rows[("normalized", "order_items")] == 9
    assert rows[("star", "dim_date")] == 378 and rows[("star", "fact_exposures")] == 4
    stored = P.read_manifest(spark, out, "2025-12")
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in manifest.collect())


def test_view_files_have_header_and_order(spark, refreshed):
    out, _ = refreshed
    folder = os.path.join(out, "views", "run_month=2025-12")
    names = sorted(n for n in os.listdir(folder) if n.endswith("_v.csv"))
    assert len(names) == 9
    with open(os.path.join(folder, "category_summary_v.csv"), newline="", encoding="utf-8") as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["category", "rev", "pct_of_total", "cum_share", "tier"]
    assert [r[0] for r in rows[1:]] == ["Home", "Apparel", "Sports", "cat_9"]
    with open(os.path.join(folder, "monthly_gmv_stats_v.csv"), newline="", encoding="utf-8") as f:
        rows = list(csv.reader(f))
    assert [r[2] for r in rows[1:]] == ["2025-01", "2025-02", "2025-12"]


def _files(folder):
    return {path: path.read_bytes() for path in sorted(Path(folder).rglob("*")) if path.is_file()}


def test_rerun_publishes_a_new_snapshot_and_leaves_other_months(spark, shop, refreshed):
    out, first = refreshed
    first = sorted(tuple(r) for r in first.collect())
    P.refresh_monthly_snapshot_to(spark, shop, out, "2025-11")
    other = _files(f"{out}/views/run_month=2025-11") | _files(f"{out}/manifest/run_month=2025-11")
    views = _files(f"{out}/views/run_month=2025-12")
    again = P.refresh_monthly_snapshot_to(spark, shop, out, "2025-12")
    assert sorted(tuple(r) for r in again.collect()) == first
    assert _files(f"{out}/views/run_month=2025-11") | _files(f"{out}/manifest/run_month=2025-11") == other
    assert {path.name for path in views} == {path.name for path in _files(f"{out}/views/run_month=2025-12")}
    assert len(spark.read.csv(f"{out}/views/run_month=2025-12/kpi_core_v.csv", header=True).collect()) == 4


def test_raw_export_replaces_its_month_only(spark, shop, tmp_path):
    raw, out = read_store_tables(spark, shop), str(tmp_path)
    P.export_raw_csv_to(spark, raw, out, "2025-11")
    other = _files(f"{out}/raw/store_users/run_month=2025-11")
    for _ in range(2):
        P.export_raw_csv_to(spark, raw, out, "2025-12")
    for table, rows in raw.items():
        plain = spark.read.csv(f"{out}/raw/{table}/run_month=2025-12", header=True, multiLine=True)
        assert plain.count() == rows.count(), table
    assert _files(f"{out}/raw/store_users/run_month=2025-11") == other


def test_stopped_run_leaves_month_incomplete_until_rerun(spark, shop, tmp_path, monkeypatch):
    out = str(tmp_path)
    P.refresh_monthly_snapshot_to(spark, shop, out, "2025-10")
    assert P.read_manifest(spark, out, "2025-10").count() == 13

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(P, "build_star_snapshot_to", stop)
        with pytest.raises(RuntimeError):
            P.refresh_monthly_snapshot_to(spark, shop, out, "2025-10")
    assert P.read_manifest(spark, out, "2025-10") is None
    P.refresh_monthly_snapshot_to(spark, shop, out, "2025-10")
    assert P.read_manifest(spark, out, "2025-10").count() == 13


def test_run_month_is_validated(spark, shop, tmp_path):
    for bad in ("2025-13", "2025/01", "25-01", "2025-1"):
        with pytest.raises(ValueError):
            P.refresh_monthly_snapshot_to(spark, shop, str(tmp_path), bad)


def test_registered_views_answer_sql(spark, refreshed):
    out, _ = refreshed
    names = P.register_views(spark, P.stored_star(spark, out, "2025-12"))
    described = {r["view_name"]: (r["column_list"], r["row_count"]) for r in P.describe_views(spark, names).collect()}
    assert described["kpi_core_v"] == ("metric,value", 4)
    assert described["basket_pairs_top20_v"] == ("a_name,b_name,cnt", 3)
    assert spark.sql("SELECT value FROM kpi_core_v WHERE metric = 'GMV'").first()[0] == 150.0


def test_empty_shop_gives_four_zero_kpis_and_empty_views(spark, tmp_path):
    empty = {name: [] for name in TABLES}
    shop = write_tables(spark, str(tmp_path / "empty"), empty)
    out = str(tmp_path / "out")
    manifest = P.refresh_monthly_snapshot_to(spark, shop, out, "2025-12")
    assert all(r["row_count"] == 0 for r in manifest.collect())
    counts = {r["view_name"]: r["rows_written"] for r in P.export_views_csv_to(spark, out, "2025-12").collect()}
    assert counts.pop("kpi_core") == 4
    assert set(counts.values()) == {0}


def test_month_from_csv_folders_to_views_of_ones_own(spark, shop, refreshed, tmp_path):
    """The same month from CSV has the same manifest, accounts for all lines and takes a user's view."""
    _, manifest = refreshed
    csv_root, out = str(tmp_path / "csv"), str(tmp_path / "warehouse")
    exported = P.export_raw_csv_to(spark, read_store_tables(spark, shop), csv_root, "2025-12")
    report = {r["table_name"]: r for r in P.refresh_month_from_csv_to(spark, csv_root, out, "2025-12").collect()}
    for row in exported.collect():
        found = report[row["table_name"]]
        assert found["rows_read"] == row["rows_written"] == found["clean_rows"] + found["bad_rows"] + found["repeat_rows"]
        assert found["cast_failures"] == 0
    assert sorted(map(tuple, P.read_manifest(spark, out, "2025-12").collect())) == sorted(map(tuple, manifest.collect()))

    own = [*P.USER_VIEWS, ("nothing_v", "SELECT category FROM top_categories_v WHERE rev < 0")]
    views = {r["view_name"]: r for r in P.export_user_views_to(spark, out, "2025-12", own).collect()}
    assert len(views) == 12 and views["top_categories_v"]["rows_written"] == 3
    folder = tmp_path / "warehouse" / "views" / "run_month=2025-12"
    assert (folder / "nothing_v.csv").read_text(encoding="utf-8").strip().strip('"') == "category"
    lines = (folder / "top_categories_v.csv").read_text(encoding="utf-8").splitlines()
    assert [line.split(",")[0].strip('"') for line in lines] == ["category", "Home", "Apparel", "Sports"]
    with pytest.raises(ValueError):
        P.export_user_views_to(spark, out, "2025-12", [("KPI_core_v", "SELECT 1 AS x")])


def test_missing_csv_folder_fails_before_writing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        P.refresh_month_from_csv_to(spark, str(tmp_path / "none"), str(tmp_path / "out"), "2025-12")
    assert not (tmp_path / "out").exists()
