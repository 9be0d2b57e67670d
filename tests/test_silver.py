"""Silver builds keep every row and add derived columns; optional inputs.

All rows below are made up for these tests.
"""

from __future__ import annotations

from conftest import strings
from ledgerloom.operators import silver
from ledgerloom.sources.extracts import RAW_TABLES, Extracts

ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "sales_channel_id", "attributed_campaign_id",
    "order_date", "delivery_date", "return_date", "units_sold", "unit_price",
    "net_unit_price", "discount_pct", "msrp",
]


def test_silver_orders_without_optional_columns(spark):
    orders = strings(spark, ORDER_COLUMNS, [("ORD-1", None, "PRD-1", "SC-1", None, "2024-01-01", "2024-01-05", None, "2", "$5", "4.5", "15%", "9")])
    out = silver.silver_orders(orders.drop("msrp", "return_date"))
    assert "msrp_num" not in out.columns and "is_msrp_bad" not in out.columns
    row = out.first()
    assert row["return_dt"] is None
    assert row["unit_price_num"] is None and row["is_unit_price_bad"] == 1
    assert row["discount_pct_num"] is None and row["is_discount_pct_bad"] == 1
    assert row["net_unit_price_num"] == 4.5 and row["is_net_unit_price_bad"] == 0


def test_silver_shipments_defaults_and_flags(spark):
    ships = strings(
        spark,
        ["shipment_id", "order_id", "carrier", "ship_date", "promised_delivery_date", "actual_delivery_date"],
        [("S1", "ORD0012", "A", "2024-01-01", "2024-01-03", None), ("S2", " ORD-7 ", None, "x", None, None)],
    )
    out = silver.silver_shipments(ships).orderBy("shipment_id").collect()
    assert [r["is_order_id_format_bad"] for r in out] == [1, 0]
    assert [r["order_id_clean"] for r in out] == ["ORD0012", "ORD-7"]
    assert out[0]["warehouse_id_clean"] is None and out[0]["shipping_cost_num"] is None


def test_silver_web_events_flags_wrong_customer_prefix(spark):
    events = spark.createDataFrame(
        [(1, "2024-01-01 10:00", "purchase", " S1", "CST-9", None, None, None, None, "NaN")],
        "event_id bigint, event_ts string, event_type string, session_id string, customer_id string, "
        "order_id string, product_id string, campaign_id string, sales_channel_id string, event_value string",
    )
    row = silver.silver_web_events(events).first()
    assert row["session_id_clean"] == "S1"
    assert row["is_customer_id_prefix_bad"] == 1
    assert row["event_value_num"] is None


def test_every_silver_table_keeps_raw_rows_and_columns(spark, sf0001):
    src = Extracts(spark, sf0001)
    for name in RAW_TABLES:
        raw = src.table(name)
        built = silver.to_silver(name, raw)
        assert built.columns[: len(raw.columns)] == raw.columns
        assert built.count() == raw.count()
