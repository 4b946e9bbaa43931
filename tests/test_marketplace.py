"""Shared building blocks against brute force on made-up rows."""

from __future__ import annotations

import random

from lakezones.operators import marketplace as M


def test_order_states_follow_every_distinct_state_else_null(spark):
    rng = random.Random(4)
    # Made-up customers: repeated rows, lower case, blanks, NULL states, missing customers.
    states = ["SP", "sp", " RJ", "RJ", None, "mg "]
    customers = [(f"c{rng.randrange(30)}", rng.choice(states)) for _ in range(60)]
    orders = [(f"o{i}", f"c{rng.randrange(35)}") for i in range(80)]
    cdf = spark.createDataFrame(customers, "customer_id string, customer_state string")
    odf = spark.createDataFrame(orders, "order_id string, customer_id string")
    got = {(r.order_id, r.state) for r in M.order_states(odf, cdf).collect()}
    expected = set()
    for o, c in orders:
        found = {s.strip().upper() for cid, s in customers if cid == c and s is not None}
        for s in found or {None}:
            expected.add((o, s))
    assert got == expected


def test_current_orders_pick_the_latest_snapshot(spark):
    rows = [
        ("o1", "created", 1), ("o1", "shipped", 3), ("o1", "shipped", 3), ("o1", "approved", 2),
        ("o2", "created", 5),
    ]
    df = spark.createDataFrame(rows, "order_id string, order_status string, updated_at int")
    got = sorted((r.order_id, r.order_status) for r in M.current_orders(df).collect())
    assert got == [("o1", "shipped"), ("o2", "created")]
