"""Business questions, previews and KPIs.

All rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import kpis, reports
from ledgerloom.plans import jobs

FUNNEL_SCHEMA = (
    "event_date date, sales_channel_id string, channel_name string, product_type string, "
    "product_view bigint, add_to_cart bigint, purchase bigint, pv_to_atc_rate double, "
    "atc_to_purchase_rate double"
)


def test_funnel_hotspots_puts_null_day_first_and_zero_fills(spark):
    rows = [
        (dt.date(2024, 1, 2), "SC1", "Web", "Soundbar", 2, 1, None, 0.5, None),
        (None, "SC1", "Web", "Soundbar", None, None, None, None, None),
        (dt.date(2024, 1, 1), "SC1", "Web", "Soundbar", 1, 0, 0, 0.0, None),
    ]
    out = reports.funnel_hotspots(spark.createDataFrame(rows, FUNNEL_SCHEMA)).collect()
    assert out[0]["date"] is None and out[0]["product_view"] == 0
    assert out[1]["date"] == dt.date(2024, 1, 2) and out[1]["purchase"] == 0


def test_top_k_is_stable_under_repartitioning(spark, sf0001):
    sales_mix = jobs.sales_mix(spark, sf0001)
    first = [tuple(r) for r in reports.top_sales_segments(sales_mix).collect()]
    again = [tuple(r) for r in reports.top_sales_segments(sales_mix.repartition(7)).collect()]
    assert first == again and len(first) == 10


def test_funnel_by_segment_levels(spark):
    rows = [
        (dt.date(2024, 1, 1), "SC1", "Web", "Soundbar", 4, 1, 0, None, None),
        (dt.date(2024, 1, 1), "SC2", None, "In-Ear", 6, 3, 0, None, None),
        (dt.date(2024, 1, 2), "SC1", "Web", None, None, 2, 0, None, None),
    ]
    out = kpis.funnel_by_segment(spark.createDataFrame(rows, FUNNEL_SCHEMA)).collect()
    by = {(r["level"], r["channel_name"], r["product_type"]): r for r in out}
    assert by[("overall", None, None)]["product_view"] == 10
    assert by[("overall", None, None)]["pv_to_atc_rate"] == Decimal("0.6000")
    assert by[("channel", None, None)]["add_to_cart"] == 3
    assert by[("product_type", None, None)]["pv_to_atc_rate"] is None
    assert len(out) == 1 + 2 + 3


def test_late_delivery_profile_has_total_row(spark):
    rows = [("A", 1, 3), ("A", 0, -1), (None, 0, None), ("B", 1, 2)]
    of = spark.createDataFrame(rows, "carrier string, is_late int, days_late bigint")
    out = {r["carrier"]: r for r in kpis.late_delivery_profile(of).collect()}
    assert out[None]["orders"] == 4 and out[None]["late_orders"] == 2
    assert out[None]["avg_days_late_when_late"] == Decimal("2.50")
    assert out["UNKNOWN"]["late_rate"] == Decimal("0.0000")
    assert out["A"]["avg_days_late_when_late"] == Decimal("3.00")


def test_scorecard_and_attribution_are_single_rows(spark, sf0001):
    assert jobs.executive_scorecard(spark, sf0001).count() == 1
    row = jobs.attribution_reconciliation(spark, sf0001).first()
    assert row["spend"] > 0 and row["booked_revenue"] > 0


def test_marts_keep_their_totals(spark, sf0001):
    of = jobs.order_fulfillment(spark, sf0001)
    orders = jobs.lineage(spark, sf0001).silver_orders
    assert of.count() == orders.count()
    sla_rows = jobs.shipping_sla(spark, sf0001).agg({"shipments": "sum"}).first()[0]
    assert sla_rows == of.count()
    mix_revenue = jobs.sales_mix(spark, sf0001).agg({"revenue": "sum"}).first()[0]
    total = of.agg({"revenue": "sum"}).first()[0]
    assert abs(mix_revenue - total) < 1e-6 * max(1.0, abs(total))


@pytest.fixture(scope="module")
def absurd(spark, scratch, sf0001):
    """Extracts to which an absurd price, ad revenue and temperature were added."""
    folder = f"{scratch}/absurd"
    shutil.copytree(sf0001, folder, ignore=shutil.ignore_patterns(*[f"{t}.parquet" for t in ABSURD]))
    os.chmod(folder, 0o755)  # The copy of a read-only folder is read-only too.
    for table, values in ABSURD.items():
        df = spark.read.parquet(f"{sf0001}/{table}.parquet")
        df.union(df.limit(1).withColumns({c: F.lit(v).cast(df.schema[c].dataType) for c, v in values.items()})).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder


# Made-up mistakes in otherwise ordinary rows.
ABSURD = {
    "fact_orders": {"net_unit_price": "1e40", "units_sold": "1", "order_id": "ORD-ABSURD", "order_date": "2024-02-03"},
    "fact_device_telemetry": {"temp_c": "1e30", "telemetry_ts": "2024-02-03"},
    "fact_campaign_performance": {"attributed_revenue": 1e40},
}


@pytest.mark.parametrize("name", [
    "kpi_daily", "sales_mix", "device_health_daily", "product_quality", "executive_scorecard", "attribution_reconciliation",
    "revenue_by_product_type", "quality_hotspots", "latest_kpi_days", "top_sales_segments", "marketing_performance", "campaign_reconciliation",
])
def test_absurd_values_do_not_stop_a_query(spark, absurd, sf0001, name):
    got, usual = (getattr(jobs, name)(spark, folder).collect() for folder in (absurd, sf0001))
    assert len(got) >= len(usual)
    if name == "executive_scorecard":
        assert got[0].revenue == pytest.approx(1e40)
    if name == "kpi_daily":
        other = {r.date: r.revenue for r in usual}
        assert {r.date for r in got if r.revenue != other.get(r.date)} == {dt.date(2024, 2, 3)}
