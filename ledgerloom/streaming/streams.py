"""Incremental jobs: keep the funnel, device health, KPIs and data health current.

Each job consumes its raw extracts as file streams (Structured Streaming,
``availableNow`` trigger: process what has arrived, then stop) and keeps a
small state in the warehouse. Rows that arrive late for their day are
added to that day: no watermark drops them, and the state stays small
because it is keyed by day and segment. What is kept for each order lies in
the state store (``streaming/orders.py``). The published result is computed from the state tables when it
is read, so once everything has been consumed it equals the batch job over
the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import devices, fulfillment, funnel, marts, silver
from ledgerloom.sources.extracts import Extracts
from ledgerloom.streaming.common import (
    read_extract_stream,
    stream_target,
    write_batches,
    written_batches,
)
from ledgerloom.streaming.orders import keyed_state, order_states


def _maintain(spark: SparkSession, job: str, source: str, aggregate: DataFrame) -> DataFrame:
    """Bring a complete-mode streaming aggregate up to date and read its last state."""
    target = stream_target(spark, job, source)
    write_batches(aggregate.writeStream.outputMode("complete"), target)
    states = written_batches(spark, target, aggregate.schema)
    last = states.agg(F.max("batch")).first()[0]
    return states.where(F.col("batch") == F.lit(last)).drop("batch")


def web_funnel_stream(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Event-count daily funnel, kept current as web events arrive."""
    src = Extracts(spark, extracts_dir)
    events = silver.silver_web_events(read_extract_stream(spark, extracts_dir, "fact_web_events"))
    enriched = funnel.web_event_enrichment(
        events, src.table("dim_product"), src.table("dim_sales_channel")
    )
    counts = _maintain(
        spark,
        "web_funnel",
        src.path("fact_web_events"),
        funnel.funnel_event_counts(enriched),
    )
    return funnel.funnel_event_rates(counts)


def telemetry_health_stream(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Daily device health per product type, kept current as readings arrive.

    Each micro-batch of readings is joined to the static device and product
    dimensions; the running sums per (day, type) are the streaming state.
    """
    src = Extracts(spark, extracts_dir)
    readings = silver.silver_telemetry(
        read_extract_stream(spark, extracts_dir, "fact_device_telemetry")
    ).withColumn("telemetry_date", F.to_date("telemetry_ts_dt"))
    types = devices.device_types(silver.silver_device(src.table("dim_device")), src.table("dim_product"))
    joined = readings.join(types, "device_id_clean", "left")
    sums = _maintain(
        spark,
        "telemetry_health",
        src.path("fact_device_telemetry"),
        devices.health_sums(joined, ["telemetry_date", "product_type"]),
    )
    return devices.health_means(sums, ["telemetry_date", "product_type"])


def _appended(spark: SparkSession, job: str, source: str, rows: DataFrame) -> DataFrame:
    """Append the ``rows`` that have arrived and return everything appended so far."""
    target = stream_target(spark, job, source)
    write_batches(rows.writeStream, target)
    return written_batches(spark, target, rows.schema).drop("batch")


def kpi_daily_stream(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Daily order KPIs kept current as orders and shipments arrive.

    Delivery dates come from the kept state of each order; order rows are
    appended as they come. The KPI mart joins the two when read, so a
    shipment that arrives before its order is counted once the order lands.
    """
    known = order_states(spark, extracts_dir).where("shipment_rows > 0").select("order_id_clean", "promised_dt", "actual_dt")
    orders = silver.silver_orders(read_extract_stream(spark, extracts_dir, "fact_orders"))
    source = Extracts(spark, extracts_dir).path("fact_orders")
    order_rows = _appended(spark, "order_rows", source, orders)
    return marts.kpi_daily(fulfillment.order_fulfillment(order_rows, known))


def data_health_stream(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The four data-health metrics, kept current as all four facts arrive.

    The state is small: global event counters, the state of each order, and
    claims per cleaned order ID. Orphan shares are
    computed from those counts when read, so a child row stops being an
    orphan as soon as its order has arrived.
    """
    src = Extracts(spark, extracts_dir)
    events = read_extract_stream(spark, extracts_dir, "fact_web_events")
    event_counts = _maintain(
        spark,
        "event_counts",
        src.path("fact_web_events"),
        events.agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("customer_id").isNull()).alias("anonymous"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
            F.count_if((F.col("event_type") == "purchase") & F.col("order_id").isNull()).alias(
                "unlinked"
            ),
        ),
    )

    claims = silver.silver_warranty(read_extract_stream(spark, extracts_dir, "fact_warranty_claims"))
    claim = keyed_state(
        spark,
        "claims_of_orders",
        src.path("fact_warranty_claims"),
        claims.groupBy("order_id_clean").agg(F.count(F.lit(1))),
        "struct<n:bigint>",
    )
    states = order_states(spark, extracts_dir)
    rows = lambda count: states.where(F.col(count) > 0).select("order_id_clean", F.col(count).alias("n"))
    return marts.data_health_from_counts(event_counts, rows("shipment_rows"), claim, rows("order_rows"))
