"""Identity stitching against a union-find computed row by row in Python.

All rows below are made up for these tests.
"""

from __future__ import annotations

import random

from ledgerloom.functions import spread
from ledgerloom.operators import identity


def _brute_force(events, orders):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for s, c, o in events:
        if s is None:
            continue
        find(("0", s))
        if c is not None:
            union(("0", s), ("1", c))
        if o is not None:
            union(("0", s), ("2", o))
    for o, c in orders:
        if o is not None and c is not None:
            union(("2", o), ("1", c))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        sessions = sorted(v for k, v in members if k == "0")
        customers = sum(1 for k, _ in members if k == "1")
        orders_n = sum(1 for k, _ in members if k == "2")
        for s in sessions:
            out[s] = (sessions[0], customers, orders_n)
    return out


def test_identity_matches_union_find(spark):
    rng = random.Random(7)
    events = []
    for _ in range(400):
        s = f"S{rng.randrange(120):03d}"
        c = f"C{rng.randrange(60):03d}" if rng.random() < 0.4 else None
        o = f"O{rng.randrange(80):03d}" if rng.random() < 0.2 else None
        events.append((s if rng.random() < 0.97 else None, c, o))
    orders = [(f"O{rng.randrange(80):03d}", f"C{rng.randrange(60):03d}" if rng.random() < 0.8 else None) for _ in range(60)]
    ev = spark.createDataFrame(events, "session_id_clean string, customer_id_clean string, order_id_clean string")
    od = spark.createDataFrame(orders, "order_id_clean string, customer_id_clean string")
    got = {r[0]: (r[1], r[2], r[3]) for r in identity.identity_stitching(ev, od).collect()}
    assert got == _brute_force(events, orders)


def test_identity_is_independent_of_order_and_repeats(spark):
    events = [("S2", "C1", None), ("S1", None, "O1"), ("S3", None, None)]
    orders = [("O1", "C1")]
    ev = spark.createDataFrame(events * 3, "session_id_clean string, customer_id_clean string, order_id_clean string")
    od = spark.createDataFrame(orders, "order_id_clean string, customer_id_clean string")
    got = sorted(tuple(r) for r in identity.identity_stitching(ev.repartition(5), od).collect())
    assert got == [("S1", "S1", 1, 1), ("S2", "S1", 1, 1), ("S3", "S3", 0, 0)]


def test_nodes_with_many_edges_give_the_same_identities(spark, monkeypatch):
    monkeypatch.setattr(spread, "COMMON_ROWS", 5)
    monkeypatch.setattr(identity, "COMMON_ROWS", 5)
    test_identity_matches_union_find(spark)
