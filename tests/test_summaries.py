"""Answers from daily summaries against exact counts and ranks."""

from __future__ import annotations

import datetime as dt
import glob

from oracle import duck_rows

from shoplake.operators import summaries
from shoplake.operators.views import _with
from shoplake.plans import queries as Q


def test_visitors_are_near_the_exact_number(spark, sf001):
    _, rows = duck_rows(sf001, _with("v AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM clean_events) SELECT * FROM v"))
    found = Q.visitors_any_window(spark, sf001).collect()
    assert len(found) == 365 and min(r.first_day for r in found) == dt.date(2024, 12, 5)
    for r in found:
        exact = len({user for user, day in rows if r.first_day <= day <= r.last_day})
        assert abs(r.visitors - exact) <= max(0.05 * exact, 2 if exact < 40 else 0)


def test_order_values_are_near_their_rank(spark, sf001):
    sql = "v AS (SELECT channel, strftime(order_dt, '%Y-%m') AS m, CAST(revenue AS DOUBLE) FROM clean_orders JOIN clean_users USING (user_id)) SELECT * FROM v"
    _, rows = duck_rows(sf001, _with(sql))
    found = Q.order_value_quantiles(spark, sf001).collect()
    assert len({(r.last_month, r.channel) for r in found}) == len(found) == len({(f"2025-{k:02}", c) for c, m, _ in rows for k in range(1, 13) if "2025-01" <= m <= f"2025-{k:02}"})
    for r in found:
        values = [v for c, m, v in rows if c == r.channel and r.first_month <= m <= r.last_month]
        assert r.orders == len(values)
        for q, value in ((0.5, r.median), (0.9, r.p90)):
            assert value in values
            assert sum(v < value for v in values) <= (q + 0.01) * len(values)
            assert sum(v <= value for v in values) >= (q - 0.01) * len(values)


def test_a_new_day_leaves_the_files_of_others(spark, scratch):
    users = spark.createDataFrame([(i,) for i in range(9)], "user_id long")
    path, day = f"{scratch}/visitors", dt.datetime(2025, 5, 1, 8)

    def add(days, people):
        rows = [(i, day + dt.timedelta(days=days)) for i in people]
        summaries.add_summaries(summaries.daily_visitors(spark.createDataFrame(rows, "user_id long, ts timestamp_ntz"), users), path)

    add(0, [1, 2, 3, 77])
    before = set(glob.glob(f"{path}/day=*/*.parquet"))
    add(1, [3, 4])
    add(0, [2, 3])  # delivered again
    assert before < set(glob.glob(f"{path}/day=*/*.parquet"))
    first, second, empty = (day.date() + dt.timedelta(days=i) for i in (0, 1, 2))
    found = summaries.visitors_in(spark, path, [(first, first), (first, second), (empty, empty)]).orderBy("last_day").collect()
    assert [r.visitors for r in found] == [3, 4, 0]
