"""Shipment summary and order fulfilment.

All rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from conftest import stored, strings
from ledgerloom.operators import fulfillment, silver

SHIP_COLUMNS = [
    "shipment_id", "order_id", "warehouse_id", "carrier", "ship_date",
    "promised_delivery_date", "actual_delivery_date", "shipping_cost",
]
ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "sales_channel_id", "attributed_campaign_id",
    "order_date", "delivery_date", "return_date", "units_sold", "unit_price",
    "net_unit_price", "discount_pct", "msrp",
]


def _ships(spark, scratch, rows, name):
    return stored(spark, strings(spark, SHIP_COLUMNS, rows), f"{scratch}/ships-{name}")


def test_rollup_takes_last_non_null_carrier_in_stored_order(spark, scratch):
    rows = [
        ("S3", "ORD-1", "WH-1", "A", "2024-01-01", "2024-01-05", "2024-01-04", "$10"),
        ("S1", "ORD-1", "WH-2", "B", "2024-01-02", "2024-01-03", None, "free"),
        ("S2", "ORD-1", None, None, "2024-01-01", "2024-01-04", "2024-01-06", "20"),
    ]
    ships = silver.silver_shipments(_ships(spark, scratch, rows, "last"))
    row = fulfillment.shipment_rollup(ships).first()
    assert row["carrier"] == "B" and row["warehouse_id"] == "WH-2"
    assert row["ship_dt"] == dt.datetime(2024, 1, 2)
    assert row["promised_dt"] == dt.datetime(2024, 1, 5)
    assert row["actual_dt"] == dt.datetime(2024, 1, 6)
    assert row["shipping_cost_num"] == 15.0


def test_fulfillment_null_ids_match_and_days_late_floor(spark, scratch):
    ships = [
        ("S1", None, "WH-1", "A", "2024-01-01", "2024-01-05 00:00", "2024-01-05 12:00", "1"),
        ("S2", "ORD-2", "WH-1", "A", "2024-01-01", "2024-01-05 12:00", "2024-01-05 00:00", "1"),
        ("S3", "ORD-3", "WH-1", "A", "2024-01-01", "2024-01-05", None, "1"),
    ]
    orders = strings(
        spark,
        ORDER_COLUMNS,
        [
            (None, "C", "P", "SC", None, "2024-01-01", None, None, None, "1", "2", "0", "1"),
            ("ORD-2", "C", "P", "SC", None, "2024-01-01", None, None, "2", "1", "2.5", "0", "1"),
            ("ORD-3", "C", "P", "SC", None, "2024-01-01", None, None, "2", "1", "$3", "0", "1"),
            ("ORD-4", "C", "P", "SC", None, "2024-01-01", None, None, "1", "1", "1", "0", "1"),
        ],
    )
    rollup = fulfillment.shipment_rollup(silver.silver_shipments(_ships(spark, scratch, ships, "late")))
    out = fulfillment.order_fulfillment(silver.silver_orders(orders), rollup)
    got = {r["order_id"]: (r["is_late"], r["days_late"], r["revenue"]) for r in out.collect()}
    assert got[None] == (1, 0, 0.0)
    assert got["ORD-2"] == (0, -1, 5.0)
    assert got["ORD-3"] == (0, None, 0.0)
    assert got["ORD-4"] == (0, None, 1.0)
    assert out.count() == 4
