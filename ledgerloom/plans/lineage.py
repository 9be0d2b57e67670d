"""The warehouse's lineage as lazy DataFrames: raw -> silver -> gold -> marts.

``Lineage`` wires the operators together over any source of raw tables.
Every attribute is a lazy plan; nothing runs until an action, so a query
that needs only the KPI mart never touches web events or telemetry.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from ledgerloom.operators import devices, fulfillment, funnel, health, kpis, marts, silver


class Lineage:
    """Silver, gold and mart DataFrames derived from raw tables.

    ``raw`` returns the raw table of a given name (an extract folder, the
    raw warehouse layer, or a test fixture). Dimension lookups use the raw
    dimension tables, as the marts do.
    """

    def __init__(self, raw: Callable[[str], DataFrame]):
        self.raw = raw

    def silver(self, name: str) -> DataFrame:
        return silver.to_silver(name, self.raw(name))

    # ---- silver -------------------------------------------------------
    @cached_property
    def silver_orders(self) -> DataFrame:
        return self.silver("fact_orders")

    @cached_property
    def silver_shipments(self) -> DataFrame:
        return self.silver("fact_shipments")

    @cached_property
    def silver_web_events(self) -> DataFrame:
        return self.silver("fact_web_events")

    @cached_property
    def silver_telemetry(self) -> DataFrame:
        return self.silver("fact_device_telemetry")

    @cached_property
    def silver_warranty(self) -> DataFrame:
        return self.silver("fact_warranty_claims")

    @cached_property
    def silver_device(self) -> DataFrame:
        return self.silver("dim_device")

    # ---- gold ---------------------------------------------------------
    @cached_property
    def shipment_rollup(self) -> DataFrame:
        return fulfillment.shipment_rollup(self.silver_shipments)

    @cached_property
    def order_fulfillment(self) -> DataFrame:
        return fulfillment.order_fulfillment(self.silver_orders, self.shipment_rollup)

    @cached_property
    def web_event_enrichment(self) -> DataFrame:
        return funnel.web_event_enrichment(
            self.silver_web_events, self.raw("dim_product"), self.raw("dim_sales_channel")
        )

    @cached_property
    def session_stage_flags(self) -> DataFrame:
        return funnel.session_stage_flags(self.web_event_enrichment)

    @cached_property
    def funnel_daily_strict(self) -> DataFrame:
        return funnel.funnel_daily_strict(self.session_stage_flags)

    @cached_property
    def funnel_daily_events(self) -> DataFrame:
        return funnel.funnel_daily_events(self.web_event_enrichment)

    @cached_property
    def device_health_daily(self) -> DataFrame:
        return devices.device_health_daily(
            self.silver_telemetry, self.silver_device, self.raw("dim_product")
        )

    # ---- marts --------------------------------------------------------
    @cached_property
    def kpi_daily(self) -> DataFrame:
        return marts.kpi_daily(self.order_fulfillment)

    @cached_property
    def shipping_sla(self) -> DataFrame:
        return marts.shipping_sla(self.order_fulfillment)

    @cached_property
    def sales_mix(self) -> DataFrame:
        return marts.sales_mix(
            self.order_fulfillment, self.raw("dim_sales_channel"), self.raw("dim_product")
        )

    @cached_property
    def marketing_performance(self) -> DataFrame:
        return marts.marketing_performance(
            self.raw("fact_campaign_performance"), self.raw("dim_campaign")
        )

    @cached_property
    def warranty_claim_rate(self) -> DataFrame:
        return marts.warranty_claim_rate(
            self.silver_warranty, self.raw("dim_device"), self.raw("dim_product"), self.silver_orders
        )

    @cached_property
    def product_quality(self) -> DataFrame:
        return marts.product_quality(
            self.device_health_daily,
            self.silver_warranty,
            self.raw("dim_device"),
            self.raw("dim_product"),
            self.silver_orders,
        )

    @cached_property
    def forecast_accuracy(self) -> DataFrame:
        return marts.forecast_accuracy(self.raw("fact_demand_forecast_vs_actual"))

    @cached_property
    def null_rates(self) -> DataFrame:
        return marts.null_rates(self.raw("fact_web_events"))

    @cached_property
    def orphan_rates(self) -> DataFrame:
        return marts.orphan_rates(self.silver_shipments, self.silver_warranty, self.silver_orders)

    @cached_property
    def data_health(self) -> DataFrame:
        return marts.data_health(
            self.raw("fact_web_events"),
            self.silver_shipments,
            self.silver_warranty,
            self.silver_orders,
        )

    @cached_property
    def orphan_rows_listing(self) -> DataFrame:
        return health.orphan_rows_listing(
            self.silver_shipments, self.silver_warranty, self.silver_orders
        )

    @cached_property
    def parse_failure_summary(self) -> DataFrame:
        return health.parse_failure_summary(
            {name: self.silver(name) for name in health.QUALITY_FLAGS}
        )

    @cached_property
    def quality_by_category(self) -> DataFrame:
        return kpis.quality_by_category(
            self.silver_telemetry, self.silver_device, self.raw("dim_product"),
            self.warranty_claim_rate,
        )
