"""Credit for orders against hand-worked walks, with made-up users and clicks."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shoplake.operators.customers import channel_attribution, journey_moves

T0 = dt.datetime(2025, 3, 1, 23, 50)
EVENTS = "event_id long, user_id long, ts timestamp_ntz, event_type string"
ORDERS = "order_id long, user_id long, order_dt timestamp_ntz"


def journeys(spark, paths, minutes=7):
    """Events and orders from one list of states per user; ``order`` places an order."""
    events, orders = [], []
    for user, path in enumerate(paths):
        for i, state in enumerate(path):
            row = (len(events) + len(orders), user, T0 + dt.timedelta(minutes=minutes * i))
            orders.append(row) if state == "order" else events.append((*row, state))
    return spark.createDataFrame(orders, ORDERS), spark.createDataFrame(events, EVENTS)


def test_hand_worked_credit(spark):
    # Half of the journeys see a page and order; of those with an e-mail, half order and half do not.
    paths = [["page_view", "order"]] * 2 + [["email_click", "order"], ["email_click"]]
    rows = {r.event_type: r for r in channel_attribution(*journeys(spark, paths)).collect()}
    assert len(rows) == 6 and (rows["page_view"].events, rows["email_click"].events, rows["purchase"].events) == (2, 2, 0)
    assert rows["page_view"].removal_effect == pytest.approx(2 / 3) and rows["email_click"].removal_effect == pytest.approx(1 / 3)
    assert rows["page_view"].credit == pytest.approx(2 / 3) and rows["purchase"].credit == 0


def test_moves_match_a_plain_walk(spark):
    rng = random.Random(5)
    states = ["session_start", "page_view", "add_to_cart", "order", "order", "other"]
    paths = [[rng.choice(states) for _ in range(rng.randrange(1, 60))] for _ in range(40)]
    expected = {}
    for path in paths:
        at = "start"
        for state in [s for s in path if s != "other"]:
            expected[at, state] = expected.get((at, state), 0) + 1
            at = "start" if state == "order" else state
        if at != "start":
            expected[at, "nothing"] = expected.get((at, "nothing"), 0) + 1
    assert {(r.origin, r.state): r.moves for r in journey_moves(*journeys(spark, paths)).collect()} == expected


def test_events_come_before_orders_of_the_same_second(spark):
    moves = {(r.origin, r.state) for r in journey_moves(*journeys(spark, [["order", "page_view"]], minutes=0)).collect()}
    assert moves == {("start", "page_view"), ("page_view", "order")}


def test_without_orders_there_is_no_credit(spark):
    rows = channel_attribution(*journeys(spark, [["page_view"]])).collect()
    assert len(rows) == 6 and all(r.removal_effect is None and r.credit is None for r in rows)
