"""Marts: rounding, lanes, spend parsing, MAPE guards, orphan weighting, claims.

All rows below are made up for these tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import strings
from ledgerloom.operators import marts

FULFILLMENT_SCHEMA = (
    "order_id_clean string, order_dt timestamp_ntz, return_flag bigint, is_late int, "
    "days_late bigint, revenue double, carrier string, warehouse_id string, "
    "sales_channel_id_clean string, product_id_clean string"
)


def test_kpi_daily_rounds_ties_away_from_zero(spark):
    import datetime as dt

    day = dt.datetime(2024, 1, 1, 9)
    rows = [(f"O{i}", day, 1 if i == 0 else 0, 0, None, 1.0, "A", "W") for i in range(32)]
    rows = [r + (None, None) for r in rows]
    kpi = marts.kpi_daily(spark.createDataFrame(rows, FULFILLMENT_SCHEMA)).first()
    assert kpi["return_rate"] == Decimal("0.0313")
    assert kpi["on_time_rate"] == Decimal("1.0000")
    assert kpi["orders"] == 32 and kpi["avg_days_late"] is None


def test_shipping_sla_unknown_lane(spark):
    rows = [("O1", None, 0, 0, None, 1.0, None, None, None, None)]
    row = marts.shipping_sla(spark.createDataFrame(rows, FULFILLMENT_SCHEMA)).first()
    assert (row["carrier"], row["warehouse_id"]) == ("UNKNOWN", "UNKNOWN")
    assert row["late_rate"] == Decimal("0.0000") and row["avg_days_late"] is None


PERF_SCHEMA = (
    "campaign_id string, region string, impressions bigint, clicks bigint, "
    "conversions bigint, spend string, attributed_revenue double"
)


def test_marketing_spend_parsing(spark):
    perf = spark.createDataFrame(
        [("C1", "NA", 100, 10, 1, "$10", 30.0), ("C1", "NA", 0, 0, 0, " 5 ", 0.0), ("C1", "NA", 0, 0, 0, None, 0.0), ("C2", "EU", 0, 0, 0, "1", 1.0)],
        PERF_SCHEMA,
    )
    campaign = strings(spark, ["campaign_id", "campaign_name", "objective"], [("C1", "Spring", "Reach")])
    out = {r["campaign_id"]: r for r in marts.marketing_performance(perf, campaign).collect()}
    assert out["C1"]["spend"] == Decimal("15.0000")
    assert out["C1"]["region"] == "NA"
    assert out["C1"]["roas"] == Decimal("2.0000")
    assert out["C2"]["ctr"] is None and out["C2"]["campaign_name"] is None


def test_marketing_unreadable_spend_fails_or_counts_zero(spark):
    perf = spark.createDataFrame([("C1", "NA", 1, 1, 1, "abc", 1.0)], PERF_SCHEMA)
    campaign = strings(spark, ["campaign_id", "campaign_name", "objective"], [("C1", "x", "y")])
    with pytest.raises(PySparkException):
        marts.marketing_performance(perf, campaign).collect()
    zero = marts.marketing_performance(perf, campaign, on_bad_spend="zero").first()
    assert zero["spend"] == Decimal("0.0000") and zero["roas"] is None


def test_forecast_mape_guards_and_months(spark):
    rows = [
        ("F1", "2024-05", "NA", "Soundbar", 90, 100),
        ("F2", "2024-05", "NA", "Soundbar", 90, 0),
        ("F3", "2024-05", "NA", "Soundbar", 90, -5),
        ("F4", "2024-05", "NA", "Soundbar", 90, None),
        ("F5", "2024/05", "NA", "Soundbar", 90, None),
    ]
    forecast = spark.createDataFrame(
        rows,
        "forecast_id string, month string, region string, product_type string, "
        "forecast_units bigint, actual_units bigint",
    )
    out = {r["month"]: r["mape"] for r in marts.forecast_accuracy(forecast).collect()}
    assert out == {"2024-05": Decimal("0.1000"), "2024/05": None}


def test_orphan_rates_weight_by_parent_rows(spark):
    orders = strings(spark, ["order_id_clean"], [("O1",), ("O1",)])
    shipments = strings(spark, ["order_id_clean"], [("O1",), ("O9",)])
    claims = strings(spark, ["order_id_clean"], [(None,)])
    out = {r["metric"]: r["value"] for r in marts.orphan_rates(shipments, claims, orders).collect()}
    assert out["shipments_without_orders_rate"] == Decimal("0.3333")
    assert out["warranty_without_orders_rate"] == Decimal("1.0000")


def test_null_rates_count_true_nulls_only(spark):
    events = strings(
        spark, ["customer_id", "event_type", "order_id"],
        [(None, "purchase", None), ("null", "purchase", "O1"), ("C1", "view", None), (None, " purchase", None)],
    )
    out = {r["metric"]: r["value"] for r in marts.null_rates(events).collect()}
    assert out["web_customer_null_rate"] == Decimal("0.5000")
    assert out["purchase_missing_order_rate"] == Decimal("0.5000")


def test_product_quality_repeats_claims_per_day(spark):
    import datetime as dt

    health = spark.createDataFrame(
        [(dt.date(2024, 1, d), "Soundbar", 0.5, 0.25, 30.0, 4) for d in (1, 2, 3)] + [(dt.date(2024, 1, 1), None, 1.0, 0.0, None, 1)],
        "telemetry_date date, product_type string, avg_disconnects double, crash_rate double, avg_temp_c double, rows bigint",
    )
    warranty = strings(spark, ["claim_id", "device_id"], [("K1", " DEV-1 "), ("K2", "dev-1")])
    warranty = warranty.withColumn("warranty_approved", F.lit(1))
    device = strings(spark, ["device_id", "product_id"], [("DEV-1", "P1")])
    product = strings(spark, ["product_id", "product_type"], [("P1", "Soundbar")])
    orders = strings(spark, ["order_id_clean", "product_id_clean"], [("O1", "P1"), ("O2", "P1"), ("O2", "P1")])
    rows = marts.product_quality(health, warranty, device, product, orders).collect()
    typed = [r for r in rows if r["product_type"] == "Soundbar"]
    assert len(typed) == 3 and all(r["claims"] == 2 for r in typed)
    assert typed[0]["claim_rate_per_1k_orders"] == Decimal("1000.00")
    untyped = [r for r in rows if r["product_type"] is None]
    assert untyped[0]["claims"] is None
