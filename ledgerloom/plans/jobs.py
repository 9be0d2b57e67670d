"""One entry point per query: ``job(spark, extracts_dir) -> DataFrame``.

Each job reads the raw extracts in ``extracts_dir`` (``<table>.parquet``)
and returns the query's result as a lazy DataFrame. Jobs that maintain the
warehouse (loads, builds, publishing, exports) write to the session's
warehouse folder and return their per-table report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.cleaning import clean_id
from ledgerloom.operators import (
    analyses, attribution, demand, devices, drivers, firmware, identity, kpis, lateness, near_ids, reports, shifts, silver,
    sketches, survival,
)
from ledgerloom.plans.lineage import Lineage
from ledgerloom.plans.refresh import load_raw, silver_of, stored
from ledgerloom.sources.extracts import Extracts
from ledgerloom.sources.warehouse import Warehouse


def lineage(spark: SparkSession, extracts_dir: str) -> Lineage:
    """Lazy silver/gold/mart DataFrames over an extract folder."""
    return Lineage(Extracts(spark, extracts_dir).table)


def _raw(spark: SparkSession, extracts_dir: str, name: str) -> DataFrame:
    return Extracts(spark, extracts_dir).table(name)


# ---- cleaning -------------------------------------------------------------


def clean_ids(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Order extract with ``*_clean`` added for its five identifier columns."""
    from ledgerloom.functions.cleaning import clean_id

    orders = _raw(spark, extracts_dir, "fact_orders")
    return orders.withColumns({f"{c}_clean": clean_id(c) for c in silver.ORDER_ID_COLUMNS})


def clean_device_ids(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Telemetry extract with the lower-cased ``device_id_clean`` added."""
    from ledgerloom.functions.cleaning import clean_device_id

    telemetry = _raw(spark, extracts_dir, "fact_device_telemetry")
    return telemetry.withColumn("device_id_clean", clean_device_id("device_id"))


def standardize_dates(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Shipment extract with its three dates parsed to timestamps."""
    from ledgerloom.functions.cleaning import parse_timestamp

    shipments = _raw(spark, extracts_dir, "fact_shipments")
    return shipments.withColumns(
        {
            "ship_dt": parse_timestamp("ship_date"),
            "promised_dt": parse_timestamp("promised_delivery_date"),
            "actual_dt": parse_timestamp("actual_delivery_date"),
        }
    )


def standardize_numbers(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Telemetry extract with the temperature parsed (capital C removed)."""
    from ledgerloom.functions.cleaning import parse_number

    telemetry = _raw(spark, extracts_dir, "fact_device_telemetry")
    return telemetry.withColumn("temp_c_num", parse_number("temp_c", strip_capital_c=True))


def flag_parse_failures(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Order extract with parse-failure flags for two dates and two numbers."""
    from ledgerloom.functions.cleaning import parse_failed, parse_number, parse_timestamp

    orders = _raw(spark, extracts_dir, "fact_orders")
    return orders.withColumns(
        {
            "is_order_date_bad": parse_failed("order_date", parse_timestamp("order_date")),
            "is_delivery_date_bad": parse_failed("delivery_date", parse_timestamp("delivery_date")),
            "is_units_sold_bad": parse_failed("units_sold", parse_number("units_sold")),
            "is_net_unit_price_bad": parse_failed("net_unit_price", parse_number("net_unit_price")),
        }
    )


def flag_id_format(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Shipment extract with the missing-hyphen order ID flag."""
    from ledgerloom.functions.cleaning import missing_hyphen_flag

    shipments = _raw(spark, extracts_dir, "fact_shipments")
    return shipments.withColumn("is_order_id_format_bad", missing_hyphen_flag("order_id"))


def flag_id_prefix(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Warranty claims with the cleaned order ID and the ``OR-`` prefix flag."""
    from ledgerloom.functions.cleaning import clean_id, prefix_flag

    claims = _raw(spark, extracts_dir, "fact_warranty_claims")
    claims = claims.withColumn("order_id_clean", clean_id("order_id"))
    return claims.withColumn("is_order_prefix_bad", prefix_flag("order_id_clean", "OR-"))


# ---- silver ---------------------------------------------------------------


def _stored_silver(spark: SparkSession, extracts_dir: str, name: str) -> DataFrame:
    """Build one silver table from its extract, write it and return the stored table."""
    return stored(silver_of(name, _raw(spark, extracts_dir, name)), "silver", name)


def silver_customer(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _stored_silver(spark, extracts_dir, "dim_customer")


def silver_product(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _stored_silver(spark, extracts_dir, "dim_product")


def silver_sales_channel(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _stored_silver(spark, extracts_dir, "dim_sales_channel")


def silver_device(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _stored_silver(spark, extracts_dir, "dim_device")


def silver_orders(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _stored_silver(spark, extracts_dir, "fact_orders")


def silver_shipments(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _stored_silver(spark, extracts_dir, "fact_shipments")


def silver_web_events(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _stored_silver(spark, extracts_dir, "fact_web_events")


def silver_telemetry(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _stored_silver(spark, extracts_dir, "fact_device_telemetry")


def silver_firmware(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _stored_silver(spark, extracts_dir, "fact_firmware_updates")


def silver_warranty(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _stored_silver(spark, extracts_dir, "fact_warranty_claims")


# ---- gold -----------------------------------------------------------------


def shipment_rollup(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).shipment_rollup


def order_fulfillment(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return stored(lineage(spark, extracts_dir).order_fulfillment, "gold", "order_fulfillment")


def web_event_enrichment(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).web_event_enrichment


def session_stage_flags(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).session_stage_flags


def funnel_daily_strict(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return stored(lineage(spark, extracts_dir).funnel_daily_strict, "gold", "funnel_daily")


def funnel_daily_events(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).funnel_daily_events


def device_health_daily(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return stored(lineage(spark, extracts_dir).device_health_daily, "gold", "device_health_daily")


# ---- marts ----------------------------------------------------------------


def kpi_daily(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).kpi_daily


def shipping_sla(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).shipping_sla


def sales_mix(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).sales_mix


def marketing_performance(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).marketing_performance


def warranty_claim_rate(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).warranty_claim_rate


def product_quality(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).product_quality


def forecast_accuracy(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).forecast_accuracy


def null_rates(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).null_rates


def orphan_rates(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).orphan_rates


def data_health(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).data_health


def orphan_rows_listing(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).orphan_rows_listing


def parse_failure_summary(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).parse_failure_summary


# ---- business questions and previews --------------------------------------


def revenue_by_product_type(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return reports.revenue_by_product_type(lineage(spark, extracts_dir).sales_mix)


def return_rate_by_channel(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return reports.return_rate_by_channel(lineage(spark, extracts_dir).sales_mix)


def late_rate_by_carrier(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return reports.late_rate_by_carrier(lineage(spark, extracts_dir).shipping_sla)


def best_campaigns(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return reports.best_campaigns(lineage(spark, extracts_dir).marketing_performance)


def funnel_hotspots(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return reports.funnel_hotspots(lineage(spark, extracts_dir).funnel_daily_strict)


def quality_hotspots(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return reports.quality_hotspots(lineage(spark, extracts_dir).product_quality)


def worst_forecast_segments(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return reports.worst_forecast_segments(lineage(spark, extracts_dir).forecast_accuracy)


def latest_kpi_days(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return reports.latest_kpi_days(lineage(spark, extracts_dir).kpi_daily)


def top_sales_segments(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return reports.top_sales_segments(lineage(spark, extracts_dir).sales_mix)


def worst_shipping_lanes(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return reports.worst_shipping_lanes(lineage(spark, extracts_dir).shipping_sla)


def top_roas(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return reports.top_roas(lineage(spark, extracts_dir).marketing_performance)


def data_health_report(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return reports.data_health_report(lineage(spark, extracts_dir).data_health)


# ---- KPIs -----------------------------------------------------------------


def executive_scorecard(spark: SparkSession, extracts_dir: str) -> DataFrame:
    lin = lineage(spark, extracts_dir)
    return kpis.executive_scorecard(
        lin.order_fulfillment, lin.funnel_daily_strict, lin.forecast_accuracy
    )


def late_delivery_profile(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return kpis.late_delivery_profile(lineage(spark, extracts_dir).order_fulfillment)


def returns_by_segment(spark: SparkSession, extracts_dir: str) -> DataFrame:
    lin = lineage(spark, extracts_dir)
    return kpis.returns_by_segment(
        lin.order_fulfillment, lin.raw("dim_sales_channel"), lin.raw("dim_product")
    )


def funnel_by_segment(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return kpis.funnel_by_segment(lineage(spark, extracts_dir).funnel_daily_strict)


def attribution_reconciliation(spark: SparkSession, extracts_dir: str) -> DataFrame:
    lin = lineage(spark, extracts_dir)
    return kpis.attribution_reconciliation(lin.marketing_performance, lin.order_fulfillment)


def mape_by_category(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return kpis.mape_by_category(lineage(spark, extracts_dir).forecast_accuracy)


def quality_by_category(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return lineage(spark, extracts_dir).quality_by_category


# ---- identity, sketches, firmware ------------------------------------------


def identity_stitching(spark: SparkSession, extracts_dir: str) -> DataFrame:
    lin = lineage(spark, extracts_dir)
    return identity.identity_stitching(lin.silver_web_events, lin.silver_orders)


def approx_daily_sessions(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return sketches.approx_daily_sessions(lineage(spark, extracts_dir).silver_web_events)


def days_late_quantiles(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return sketches.days_late_quantiles(lineage(spark, extracts_dir).order_fulfillment)


def approx_product_reach(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return sketches.approx_product_reach(lineage(spark, extracts_dir).web_event_enrichment)


def firmware_success_metrics(spark: SparkSession, extracts_dir: str) -> DataFrame:
    lin = lineage(spark, extracts_dir)
    return devices.firmware_success_metrics(lin.silver_telemetry, lin.silver_device)


def firmware_updates(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Firmware updates seen in telemetry (device, time, from and to version)."""
    return devices.firmware_updates(lineage(spark, extracts_dir).silver_telemetry)


def late_delivery_model(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Late-delivery risk of undelivered orders and of those in the latest fifth of the period."""
    lin = lineage(spark, extracts_dir)
    return lateness.late_delivery_model(
        lin.order_fulfillment, lin.raw("dim_sales_channel"), lin.raw("dim_product")
    )


# ---- analyses -------------------------------------------------------------


def order_book(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Each order once; rows without an order ID go to ``silver.fact_orders_quarantine``."""
    lin = lineage(spark, extracts_dir)
    stored(lin.silver_orders.where("order_id_clean IS NULL"), "silver", "fact_orders_quarantine")
    return analyses.order_book(lin.silver_orders, lin.raw("fact_orders").columns)


def repeat_customer_rate(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return analyses.repeat_customer_rate(lineage(spark, extracts_dir).silver_orders)


def carrier_late_rate_trend(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return analyses.carrier_late_rate_trend(lineage(spark, extracts_dir).order_fulfillment)


def session_funnel_paths(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return analyses.session_funnel_paths(lineage(spark, extracts_dir).silver_web_events)


def campaign_reconciliation(spark: SparkSession, extracts_dir: str) -> DataFrame:
    lin = lineage(spark, extracts_dir)
    return analyses.campaign_reconciliation(lin.marketing_performance, lin.raw("dim_campaign"), lin.silver_orders)


def forecast_version_accuracy(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return analyses.forecast_version_accuracy(_raw(spark, extracts_dir, "fact_demand_forecast_vs_actual"))


def broken_link_repair(spark: SparkSession, extracts_dir: str) -> DataFrame:
    lin = lineage(spark, extracts_dir)
    return analyses.broken_link_repair(
        lin.silver_shipments, lin.silver_warranty, lin.silver_web_events, lin.silver_orders, lin.silver("dim_customer")
    )


def stockout_risk(spark: SparkSession, extracts_dir: str) -> DataFrame:
    lin = lineage(spark, extracts_dir)
    return analyses.stockout_risk(
        lin.raw("fact_inventory_snapshot"), lin.silver_orders, lin.silver("dim_product"), lin.raw("dim_supplier")
    )


def late_delivery_impact(spark: SparkSession, extracts_dir: str) -> DataFrame:
    lin = lineage(spark, extracts_dir)
    return analyses.late_delivery_impact(
        lin.order_fulfillment, lin.raw("fact_support"), lin.raw("dim_product"), lin.raw("dim_sales_channel")
    )


def table_scan(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Load the order extract into the raw layer, then scan three of its columns."""
    wh = Warehouse(spark)
    load_raw(spark, extracts_dir, ["fact_orders"], wh=wh)
    return wh.table("raw", "fact_orders", ["order_id", "order_date", "net_unit_price"])


def customer_cohorts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    lin = lineage(spark, extracts_dir)
    return analyses.customer_cohorts(analyses.order_book(lin.silver_orders, lin.raw("fact_orders").columns))


def carrier_rebalancing(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return analyses.carrier_rebalancing(lineage(spark, extracts_dir).order_fulfillment)


# ---- forecasts, attribution and device history ------------------------------


def silver_updates(lin: Lineage) -> DataFrame:
    """Silver firmware updates: cleaned device IDs and parsed times."""
    return lin.silver("fact_firmware_updates")


def demand_forecast(spark: SparkSession, extracts_dir: str) -> DataFrame:
    lin = lineage(spark, extracts_dir)
    return demand.demand_forecast(lin.silver_orders, lin.raw("dim_product"))


def campaign_path_credit(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return attribution.campaign_path_credit(lineage(spark, extracts_dir).silver_web_events)


def claim_firmware(spark: SparkSession, extracts_dir: str) -> DataFrame:
    lin = lineage(spark, extracts_dir)
    return firmware.claim_firmware(lin.silver_warranty, silver_updates(lin))


def device_health_shifts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    lin = lineage(spark, extracts_dir)
    return shifts.device_health_shifts(lin.silver_telemetry, silver_updates(lin), lin.silver_device, lin.raw("dim_product"))


def health_drift(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Temperature drift from ``gold.device_temperature_sketches``, which this job writes first."""
    lin = lineage(spark, extracts_dir)
    summaries = shifts.temperature_summaries(lin.silver_telemetry, lin.silver_device, lin.raw("dim_product"))
    return shifts.health_drift(stored(summaries, "gold", "device_temperature_sketches"))


def revenue_change_drivers(spark: SparkSession, extracts_dir: str) -> DataFrame:
    lin = lineage(spark, extracts_dir)
    book = analyses.order_book(lin.silver_orders, lin.raw("fact_orders").columns)
    return drivers.revenue_change_drivers(book, lin.raw("dim_product"), lin.raw("dim_sales_channel"), lin.silver("dim_customer"))


def warranty_survival(spark: SparkSession, extracts_dir: str) -> DataFrame:
    lin = lineage(spark, extracts_dir)
    return survival.warranty_survival(lin.silver_device, lin.raw("dim_product"), lin.silver_warranty)


def order_id_candidates(spark: SparkSession, extracts_dir: str) -> DataFrame:
    lin = lineage(spark, extracts_dir)
    tickets = lin.raw("fact_support").select(clean_id("order_id").alias("order_id_clean"))
    children = {"fact_shipments": lin.silver_shipments, "fact_warranty_claims": lin.silver_warranty, "fact_support": tickets}
    return near_ids.order_id_candidates(children, lin.silver_orders)
