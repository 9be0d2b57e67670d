"""Tables of IDs that grow with the data are not sent whole to every task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import analyses, health, near_ids


@pytest.fixture
def session(spark):
    """A session that refuses to send a table of more than 8 MB to all tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxBroadcastTableSize", "8MB")
    return session


def ids(session, number: int, prefix: str, column: str = "order_id_clean"):
    return session.range(number).select(F.concat(F.lit(prefix), F.format_string("%06d", "id")).alias(column))


def test_order_id_candidates_of_many_orders(session):
    used = session.createDataFrame([("ORD000007",), ("ORD-000008",), ("other",)], "order_id_clean string")
    found = near_ids.order_id_candidates({"fact_shipments": used}, ids(session, 200_000, "ORD-")).collect()
    assert [tuple(r) for r in found] == [("fact_shipments", "ORD000007", "ORD-000007", 1, 1)]


def test_links_to_many_orders_and_customers_are_repaired(session):
    shipments = ids(session, 100, "ORD").withColumn("shipment_id", F.lit("s"))
    warranty = ids(session, 10, "OR-").withColumn("claim_id", F.lit("c"))
    events = ids(session, 20, "CST-", "customer_id_clean").withColumn("event_id", F.lit(1))
    orders, customers = ids(session, 200_000, "ORD-"), ids(session, 200_000, "CUS-", "customer_id_clean")
    found = analyses.broken_link_repair(shipments, warranty, events, orders, customers)
    assert {r[0]: r[1] for r in found.groupBy("source").count().collect()} == {"fact_shipments": 100, "fact_warranty_claims": 10, "fact_web_events": 20}


def test_orphans_among_many_orders(session):
    rows = ids(session, 100, "ORD-").union(ids(session, 5, "none-")).select("order_id_clean", F.col("order_id_clean").alias("order_id"), F.lit("s").alias("shipment_id"))
    assert health.orphan_rows(rows, ids(session, 200_000, "ORD-"), "fact_shipments", "shipment_id").count() == 5
