"""The clean/bad split, with faults planted one at a time in the fixture shop."""

from __future__ import annotations

import copy
import os

from fixture_data import TABLES, frames, ts
from pyspark.sql import functions as F

from shoplake.operators.quarantine import CleanTables, bad_of, mark_rows, quarantine_summary
from shoplake.plans import queries as Q
from shoplake.sources.store import STORE_TABLES


def with_rows(**extra):
    tables = copy.deepcopy(TABLES)
    for name, rows in extra.items():
        tables[name] = tables[name] + rows
    return tables


def split(spark, tables):
    raw = frames(spark, tables)
    return {r["table_name"]: tuple(r)[1:] for r in quarantine_summary(raw).collect()}, CleanTables(raw)


def test_clean_fixture_keeps_everything(spark):
    counts, clean = split(spark, TABLES)
    for table in STORE_TABLES:
        n = len(TABLES[table])
        assert counts[table] == (n, n, 0, 0), table
    assert clean.order_lines.count() == len(TABLES["store_order_items"])


def test_verbatim_repeats_count_once_but_exposure_copies_stay(spark):
    tables = with_rows(
        store_orders=[TABLES["store_orders"][0]] * 2,
        store_exposures=[TABLES["store_exposures"][0]],
    )
    counts, clean = split(spark, tables)
    assert counts["store_orders"] == (7, 5, 0, 2)
    assert counts["store_exposures"] == (5, 5, 0, 0)
    assert clean.orders.count() == 5
    assert clean.exposures.count() == 5


def test_conflicting_key_makes_the_user_and_its_children_bad(spark):
    tables = with_rows(store_users=[(1, TABLES["store_users"][0][1], "seo")])
    counts, clean = split(spark, tables)
    assert counts["store_users"] == (6, 4, 2, 0)
    assert counts["store_orders"] == (5, 3, 2, 0)  # orders 100 and 102 belong to user 1
    assert counts["store_order_items"] == (9, 4, 5, 0)
    assert counts["store_events"] == (4, 2, 2, 0)
    assert counts["store_exposures"] == (4, 2, 2, 0)
    raw = frames(spark, tables)
    marked = mark_rows("store_users", raw["store_users"], {})
    bad = bad_of(marked, "store_users", raw["store_users"]).collect()
    assert {(r["user_id"], r["channel"], r["rule"], r["copies"]) for r in bad} == {(1, "ads", "key_conflict", 2), (1, "seo", "key_conflict", 2)}


def test_null_domain_and_orphan_rules(spark):
    tables = with_rows(
        store_users=[(6, None, "ads"), (7, TABLES["store_users"][0][1], "tv"), (8, TABLES["store_users"][0][1], "Ads ")],
        store_orders=[(200, 3, None, TABLES["store_orders"][0][3])],
        store_order_items=[(50, 999, 10, 1, TABLES["store_order_items"][0][4]), (51, 200, 10, 1, TABLES["store_order_items"][0][4])],
        store_events=[(9, 7, ts("2025-03-01 00:00:00"), "page_view", None), (10, 1, ts("2025-03-01 00:00:00"), "page_view", "")],
        store_exposures=[(2, "C", ts("2025-03-01 00:00:00")), (3, "a", ts("2025-03-01 00:00:00"))],
    )
    counts, clean = split(spark, tables)
    assert counts["store_users"] == (8, 5, 3, 0)
    assert counts["store_orders"] == (6, 5, 1, 0)
    assert counts["store_order_items"] == (11, 9, 2, 0)
    assert counts["store_events"] == (6, 5, 1, 0)  # an empty detail is fine, user 7 is not clean
    assert counts["store_exposures"] == (6, 4, 2, 0)
    raw = frames(spark, tables)
    users = mark_rows("store_users", raw["store_users"], {})
    rules = {r["user_id"]: r["_rule"] for r in users.collect()}
    assert (rules[6], rules[7], rules[8], rules[1]) == ("not_null", "domain", "domain", None)
    parents = {t: CleanTables(raw).table(n) for t, n in (("store_orders", "orders"), ("store_products", "products"))}
    lines = mark_rows("store_order_items", raw["store_order_items"], parents)
    rules = {r["order_item_id"]: r["_rule"] for r in lines.collect()}
    assert (rules[50], rules[51]) == ("orphan_order_id", "orphan_order_id")


def test_marking_in_place_shuffles_only_repeated_rows(spark, monkeypatch, capsys):
    day = ts("2025-03-01 00:00:00")
    # Made up: a copy, an id on two different events, an unknown user, and events without an id or a user.
    faults = [TABLES["store_events"][0], (2, 1, day, "purchase", "home"), (20, 99, day, "page_view", None)]
    faults += [(None, 1, day, "page_view", None)] * 2 + [(None, 2, day, "page_view", None), (21, None, day, "page_view", None)]
    raw = frames(spark, with_rows(store_events=faults))
    events, parents = raw["store_events"], {"store_users": raw["store_users"]}

    def rows(marked):
        return sorted(map(str, marked.select(*events.columns, "_copies", "_agree", "_rule").collect()))

    plain = rows(mark_rows("store_events", events, parents))
    assert len(plain) == 7
    marked = mark_rows("store_events", events, parents, in_place=True)
    assert rows(marked) == plain
    marked.explain()
    text = capsys.readouterr().out
    once = text[text.index("Union") :]  # its first part: rows whose key is theirs alone
    assert "Exchange hashpartitioning" not in once[: once.index("Scan ExistingRDD")]
    monkeypatch.setattr("shoplake.operators.quarantine.KEYS_EVERYWHERE", 0)  # too many to send to every task
    assert rows(mark_rows("store_events", events, parents, in_place=True)) == plain


def test_split_law_holds_on_dirty_data(spark, data_dir):
    rows = Q.quarantine_counts(spark, os.path.join(data_dir, "odd")).collect()
    assert len(rows) == 6
    for r in rows:
        assert r["raw_rows"] == r["clean_rows"] + r["bad_rows"] + r["repeat_rows"], r
    assert sum(r["repeat_rows"] for r in rows) > 0 and sum(r["bad_rows"] for r in rows) > 0


def test_clean_rows_have_canonical_columns(spark, sf0001):
    clean = Q.clean_from(spark, sf0001)
    for name, table in (("users", "store_users"), ("orders", "store_orders"), ("order_items", "store_order_items"),
                        ("events", "store_events"), ("exposures", "store_exposures"), ("products", "store_products")):
        assert clean.table(name).columns == frames(spark, {table: []})[table].columns
    assert clean.orders.where(F.col("user_id").isNull()).count() == 0
