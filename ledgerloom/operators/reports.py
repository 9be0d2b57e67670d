"""Business questions and top-k previews over the marts.

Every sort states where NULLs go and ends with the grain columns, so a
top-k cut is the same however the data is partitioned. Means of rates are
unweighted means of the mart's already rounded values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.rates import money_sum


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def _mean_of_rounded(c: str) -> Column:
    # A double mean: averaging decimal(10,4) values would stop at 8 places.
    return F.avg(F.col(c).cast("double"))


def revenue_by_product_type(sales_mix: DataFrame) -> DataFrame:
    """Total revenue per product type, highest first."""
    return (
        sales_mix.groupBy("product_type")
        .agg(money_sum("revenue").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), *_asc("product_type"))
    )


def return_rate_by_channel(sales_mix: DataFrame) -> DataFrame:
    """Mean of the rounded return rates per channel name, highest first."""
    return (
        sales_mix.groupBy("channel_name")
        .agg(_mean_of_rounded("return_rate").alias("avg_return_rate"))
        .orderBy(F.col("avg_return_rate").desc_nulls_last(), *_asc("channel_name"))
    )


def late_rate_by_carrier(shipping_sla: DataFrame) -> DataFrame:
    """Mean of the lanes' rounded late rates per carrier, highest first."""
    return (
        shipping_sla.groupBy("carrier")
        .agg(_mean_of_rounded("late_rate").alias("late_rate"))
        .orderBy(F.col("late_rate").desc_nulls_last(), *_asc("carrier"))
    )


_CAMPAIGN_GRAIN = ("campaign_id", "campaign_name", "objective", "region")


def best_campaigns(marketing: DataFrame, min_spend: float = 500, k: int = 15) -> DataFrame:
    """Top ``k`` campaign-region rows by ROAS among those spending over ``min_spend``."""
    return (
        marketing.where(F.col("spend") > F.lit(min_spend))
        .orderBy(F.col("roas").desc_nulls_last(), *_asc(*_CAMPAIGN_GRAIN))
        .limit(k)
        .select("campaign_name", "objective", "region", "spend", "attributed_revenue", "roas")
    )


def funnel_hotspots(funnel: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most recent daily funnel rows (NULL days first), counts NULL as 0."""
    order = [F.col("event_date").desc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in ("sales_channel_id", "channel_name", "product_type")
    ]
    return (
        funnel.orderBy(*order)
        .limit(k)
        .select(
            F.col("event_date").alias("date"),
            "channel_name",
            "product_type",
            F.coalesce(F.col("product_view"), F.lit(0)).cast("long").alias("product_view"),
            F.coalesce(F.col("add_to_cart"), F.lit(0)).cast("long").alias("add_to_cart"),
            F.coalesce(F.col("purchase"), F.lit(0)).cast("long").alias("purchase"),
            "pv_to_atc_rate",
            "atc_to_purchase_rate",
        )
    )


def quality_hotspots(product_quality: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product-type days with the highest crash rate, then disconnects."""
    return (
        product_quality.orderBy(
            F.col("crash_rate").desc_nulls_last(),
            F.col("avg_disconnects").desc_nulls_last(),
            *_asc("date", "product_type"),
        )
        .limit(k)
        .select(
            "date", "product_type", "crash_rate", "avg_disconnects", "avg_temp_c", "telemetry_rows"
        )
    )


def worst_forecast_segments(forecast_accuracy: DataFrame) -> DataFrame:
    """Mean of the monthly MAPE per region and product type, worst first."""
    return (
        forecast_accuracy.groupBy("region", "product_type")
        .agg(_mean_of_rounded("mape").alias("avg_mape"))
        .orderBy(F.col("avg_mape").desc_nulls_last(), *_asc("region", "product_type"))
    )


def latest_kpi_days(kpi_daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recent days of the KPI mart."""
    return kpi_daily.orderBy(F.col("date").desc_nulls_last()).limit(k)


def top_sales_segments(sales_mix: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` channel and product-type segments with the most revenue."""
    return sales_mix.orderBy(
        F.col("revenue").desc_nulls_last(),
        *_asc("sales_channel_id", "channel_name", "product_type"),
    ).limit(k)


def worst_shipping_lanes(shipping_sla: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` carrier-warehouse lanes with the highest late rate."""
    return shipping_sla.orderBy(
        F.col("late_rate").desc_nulls_last(), *_asc("carrier", "warehouse_id")
    ).limit(k)


def top_roas(marketing: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` campaign-region rows with the highest ROAS, no spend floor."""
    return marketing.orderBy(F.col("roas").desc_nulls_last(), *_asc(*_CAMPAIGN_GRAIN)).limit(k)


def data_health_report(data_health: DataFrame) -> DataFrame:
    """The data-health metrics ordered by name."""
    return data_health.orderBy("metric")
