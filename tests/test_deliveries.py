"""Facts that grow by deliveries."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from fixture_data import TABLES, frames

from shoplake.operators.quarantine import CleanTables
from shoplake.operators.star import Star
from shoplake.plans.deliveries import append_delivery, read_fact


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_lines_wait_for_their_order_and_repeats_add_nothing(spark, scratch):
    cut = dt.datetime(2025, 2, 10)
    early = [o for o in TABLES["store_orders"] if o[2] < cut]
    late = [o for o in TABLES["store_orders"] if o[2] >= cut]
    early_lines = [i for i in TABLES["store_order_items"] if i[1] in {o[0] for o in early}]
    every = frames(spark, TABLES)
    first = frames(spark, TABLES | {"store_orders": early})  # has the lines of all orders
    second = frames(spark, TABLES | {"store_orders": late, "store_order_items": []})

    added = {fact: (new, total) for fact, new, total in append_delivery(spark, scratch, first)}
    assert added["fact_orders"] == (len(early), len(early))
    assert added["fact_order_items"] == (len(early_lines), len(early_lines))
    assert added["fact_events"] == (len(TABLES["store_events"]), len(TABLES["store_events"]))
    stored = set(read_fact(spark, scratch, "fact_order_items").inputFiles())

    added = {fact: new for fact, new, _ in append_delivery(spark, scratch, second)}
    lines = len(TABLES["store_order_items"])
    assert added == {"fact_orders": len(late), "fact_order_items": lines - len(early_lines), "fact_events": 0}
    assert stored < set(read_fact(spark, scratch, "fact_order_items").inputFiles())  # earlier files stay as they are

    assert {new for _, new, _ in append_delivery(spark, scratch, second)} == {0}
    star = Star.from_clean(CleanTables(every))
    for fact in ("fact_orders", "fact_order_items", "fact_events"):
        assert same(read_fact(spark, scratch, fact).select(*star.table(fact).columns), star.table(fact))


def test_later_delivery_reads_only_the_months_it_touches(spark, scratch):
    cut = dt.datetime(2025, 3, 1)
    orders, events = TABLES["store_orders"], TABLES["store_events"]
    first = TABLES | {
        "store_orders": [o for o in orders if o[2] < cut], "store_events": [e for e in events if e[2] is not None and e[2] < cut]
    }
    second = TABLES | {
        "store_orders": [o for o in orders if o[2] >= cut],
        "store_events": [e for e in events if e[2] is not None and e[2] >= cut],
        "store_order_items": [],
    }
    assert second["store_orders"] and second["store_events"]
    append_delivery(spark, scratch, frames(spark, first))
    old = {path: path.read_bytes() for path in Path(scratch).glob("fact_*/data/**/*.parquet")}
    assert len({path.parent.name for path in old}) > 1
    for path in old:  # made unreadable for the test
        path.with_name(f".{path.name}.crc").unlink()
        path.write_bytes(b"not a table")
    added = {fact: (new, total) for fact, new, total in append_delivery(spark, scratch, frames(spark, second))}
    for path, data in old.items():
        path.write_bytes(data)
    assert added["fact_orders"] == (len(second["store_orders"]), read_fact(spark, scratch, "fact_orders").count())
    assert added["fact_order_items"][1] == read_fact(spark, scratch, "fact_order_items").count()
    assert added["fact_events"][0] > 0
