"""Sketch-based variants stay within their error bounds of the exact views."""

from __future__ import annotations

import os

import pytest

from shoplake.plans import queries as Q


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_kpi_core_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = {r["metric"]: r["value"] for r in Q.kpi_core(spark, root).collect()}
    approx = {r["metric"]: r["value"] for r in Q.approx_kpi_core(spark, root).collect()}
    assert approx["GMV"] == exact["GMV"]
    for metric in ("Users", "Conversion", "ARPU"):
        assert abs(approx[metric] - exact[metric]) <= 0.05 * abs(exact[metric]), metric


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_cohort_heatmap_cells_and_bounds(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = {(r[0], r[1]): r[2] for r in Q.cohort_heatmap(spark, root).collect()}
    approx = {(r[0], r[1]): r[2] for r in Q.approx_cohort_heatmap(spark, root).collect()}
    assert set(approx) == set(exact)
    for cell, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(approx[cell] - n) <= allowed, (cell, n, approx[cell])
