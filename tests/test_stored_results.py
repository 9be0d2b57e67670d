"""Stored silver and gold tables, CSV deliveries, firmware updates and single scans.

All rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.operators import devices
from ledgerloom.plans import jobs, refresh


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job, table", [
    (jobs.silver_shipments, "silver.fact_shipments"),
    (jobs.silver_firmware, "silver.fact_firmware_updates"),
    (jobs.order_fulfillment, "gold.order_fulfillment"),
    (jobs.device_health_daily, "gold.device_health_daily"),
])
def test_silver_and_gold_results_are_stored(spark, sf0001, job, table):
    result = rows(job(spark, sf0001))
    assert result and result == rows(spark.table(table))


def test_funnel_mart_shows_the_table_as_it_stands(spark, sf0001):
    refresh.funnel_rebuild(spark, sf0001)
    shown = refresh.mart_funnel_daily(spark, sf0001)
    assert shown.count() > 0 and shown.where("purchase IS NOT NULL").isEmpty()
    strict = rows(jobs.funnel_daily_strict(spark, sf0001))
    assert rows(refresh.mart_funnel_daily(spark, sf0001)) == strict


def test_each_table_is_scanned_once(spark, sf0001):
    lineage = jobs.lineage(spark, sf0001)
    for df, scans in ((lineage.order_fulfillment, 2), (lineage.null_rates, 1)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == scans


def test_firmware_updates_are_new_highest_versions(spark):
    readings = [  # device, day, version, crashed
        ("a", 1, "3.1.0", 1), ("a", 2, "3.1.0", 1), ("a", 3, "3.10.0", 0), ("a", 4, "3.1.0", 0), ("a", 5, "3.10.0", 1),
        ("b", 1, "4.0.0", 0), ("b", 2, "3.1.0", 0),
        ("c", 1, "4.0.0-beta", 1), ("c", 2, "4.0.0", 0), ("c", None, "5.0.0", 0),
    ]
    telemetry = spark.createDataFrame(
        [(d, day and dt.datetime(2024, 1, day), v, c, c) for d, day, v, c in readings],
        "device_id_clean string, telemetry_ts_dt timestamp_ntz, firmware_version string, crash_flag long, bt_disconnects long",
    )
    updates = rows(devices.firmware_updates(telemetry))
    assert updates == [("a", dt.datetime(2024, 1, 3), "3.1.0", "3.10.0"), ("c", dt.datetime(2024, 1, 2), "4.0.0-beta", "4.0.0")]
    metrics = {r.firmware_version: r for r in devices.firmware_success_metrics(telemetry, telemetry).collect()}
    moved = metrics["3.10.0"]
    assert (moved.updated_devices, moved.crash_rate_before_update, round(moved.crash_rate_after_update, 3)) == (1, 1.0, 0.333)
    assert metrics["3.1.0"].updated_devices == 0 and metrics["4.0.0"].update_improved_crashes
