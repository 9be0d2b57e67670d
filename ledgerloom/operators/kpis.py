"""Period KPIs: the scorecard and the breakdowns behind the headline numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.rates import money_sum, rate, rounded
from ledgerloom.operators import devices


def stack_single_rows(*rows: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row.

    Each input is a global aggregate (exactly one row). They are stacked with
    ``unionByName`` (missing columns NULL) and folded with ``max``, so no join
    of any kind is needed.
    """
    stacked = rows[0]
    for r in rows[1:]:
        stacked = stacked.unionByName(r, allowMissingColumns=True)
    names = [c for r in rows for c in r.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def executive_scorecard(
    order_fulfillment: DataFrame, funnel_daily: DataFrame, forecast_accuracy: DataFrame
) -> DataFrame:
    """One row: revenue, distinct orders, on-time and return rate, view-to-cart
    rate of the published funnel, and the mean of the monthly MAPE values."""
    orders = order_fulfillment.agg(
        money_sum("revenue").alias("revenue"),
        F.count_distinct("order_id_clean").alias("orders"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("is_late") == 1).alias("_late"),
        F.count_if(F.col("return_flag") == 1).alias("_returns"),
    )
    funnel = funnel_daily.agg(
        F.sum("add_to_cart").alias("_carts"), F.sum("product_view").alias("_views")
    )
    mape = forecast_accuracy.agg(F.avg("mape").alias("_mape"))
    row = stack_single_rows(orders, funnel, mape)
    return row.select(
        F.col("revenue").cast("double").alias("revenue"),
        F.col("orders").cast("long").alias("orders"),
        rate(F.col("_rows") - F.col("_late"), F.col("_rows"), 4).alias("on_time_rate"),
        rate(F.col("_returns"), F.col("_rows"), 4).alias("return_rate"),
        rate(F.col("_carts"), F.col("_views"), 4).alias("pv_to_atc_rate"),
        rounded(F.col("_mape"), 4).alias("mape"),
    )


def late_delivery_profile(order_fulfillment: DataFrame) -> DataFrame:
    """Late orders, late rate and mean delay of late orders only, per carrier
    (NULL shown as ``UNKNOWN``) plus a total row whose carrier is NULL.

    Early and unshipped orders do not enter the mean delay."""
    late = F.col("is_late") == 1
    per = order_fulfillment.withColumn("carrier", F.coalesce(F.col("carrier"), F.lit("UNKNOWN")))
    out = per.rollup("carrier").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(late).alias("late_orders"),
        F.avg(F.when(late, F.col("days_late"))).alias("_delay"),
    )
    return out.select(
        "carrier",
        F.col("orders").cast("long").alias("orders"),
        F.col("late_orders").cast("long").alias("late_orders"),
        rate(F.col("late_orders"), F.col("orders"), 4).alias("late_rate"),
        rounded(F.col("_delay"), 2).alias("avg_days_late_when_late"),
    )


def _with_segments(
    order_fulfillment: DataFrame, sales_channel: DataFrame, product: DataFrame
) -> DataFrame:
    channels = sales_channel.select(
        F.col("sales_channel_id").alias("_channel_key"), "channel_name"
    )
    products = product.select(F.col("product_id").alias("_product_key"), "product_type")
    out = order_fulfillment.join(
        channels, order_fulfillment["sales_channel_id_clean"] == channels["_channel_key"], "left"
    ).join(products, F.col("product_id_clean") == products["_product_key"], "left")
    return out.drop("_channel_key", "_product_key")


def returns_by_segment(
    order_fulfillment: DataFrame, sales_channel: DataFrame, product: DataFrame
) -> DataFrame:
    """Return rate by product type, channel name and late flag."""
    seg = _with_segments(order_fulfillment, sales_channel, product)
    out = seg.groupBy("product_type", "channel_name", "is_late").agg(
        F.count_distinct("order_id_clean").alias("orders"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("return_flag") == 1).alias("_returns"),
    )
    return out.select(
        "product_type",
        "channel_name",
        "is_late",
        F.col("orders").cast("long").alias("orders"),
        rate(F.col("_returns"), F.col("_rows"), 4).alias("return_rate"),
    )


def funnel_by_segment(funnel_daily: DataFrame) -> DataFrame:
    """Period views, carts and view-to-cart rate: overall, per channel, per type.

    One pass with grouping sets; ``grouping_id`` tells the levels apart, so a
    NULL channel or type stays a value of its own."""
    views = F.sum(F.coalesce(F.col("product_view"), F.lit(0))).cast("long")
    carts = F.sum(F.coalesce(F.col("add_to_cart"), F.lit(0))).cast("long")
    out = funnel_daily.groupingSets(
        [[], ["channel_name"], ["product_type"]], "channel_name", "product_type"
    ).agg(views.alias("product_view"), carts.alias("add_to_cart"), F.grouping_id().alias("_gid"))
    level: Column = (
        F.when(F.col("_gid") == 3, "overall").when(F.col("_gid") == 1, "channel").otherwise(
            "product_type"
        )
    )
    return out.select(
        level.alias("level"),
        "channel_name",
        "product_type",
        "product_view",
        "add_to_cart",
        rate(F.col("add_to_cart"), F.col("product_view"), 4).alias("pv_to_atc_rate"),
    )


def attribution_reconciliation(marketing: DataFrame, order_fulfillment: DataFrame) -> DataFrame:
    """Total spend, attributed revenue and ROAS against booked order revenue."""
    ads = marketing.agg(
        F.sum("spend").alias("_spend"), money_sum("attributed_revenue").alias("attributed_revenue")
    )
    booked = order_fulfillment.agg(money_sum("revenue").alias("booked_revenue"))
    row = stack_single_rows(ads, booked)
    return row.select(
        F.col("_spend").try_cast("decimal(18,4)").alias("spend"),
        F.col("attributed_revenue").cast("double").alias("attributed_revenue"),
        rate(F.col("attributed_revenue"), F.col("_spend"), 4).alias("roas"),
        F.col("booked_revenue").cast("double").alias("booked_revenue"),
        rate(F.col("attributed_revenue"), F.col("booked_revenue"), 4).alias(
            "attributed_to_booked"
        ),
    )


def mape_by_category(forecast_accuracy: DataFrame) -> DataFrame:
    """Mean of the mart's MAPE per product type, plus a total row (type NULL)."""
    out = forecast_accuracy.rollup("product_type").agg(F.avg("mape").alias("_mape"))
    return out.select("product_type", rounded(F.col("_mape"), 4).alias("mape"))


def quality_by_category(
    telemetry: DataFrame, device: DataFrame, product: DataFrame, claim_rates: DataFrame
) -> DataFrame:
    """All-time crash rate and disconnects per type, with that type's claims.

    ``claim_rates`` is the warranty_claim_rate result; a NULL type never
    matches it, so its claim columns stay NULL."""
    sums = devices.telemetry_by_type(telemetry, device, product, day_column=None)
    claims = claim_rates.select(
        F.col("product_type").alias("_claim_type"), "claims", "claim_rate_per_1k_orders"
    )
    out = sums.join(claims, sums["product_type"] == claims["_claim_type"], "left")
    return out.select(
        "product_type",
        rounded(F.try_divide(F.col("crashes_sum"), F.col("crashes_n")), 4).alias("crash_rate"),
        rounded(F.try_divide(F.col("disconnects_sum"), F.col("disconnects_n")), 3).alias(
            "avg_disconnects"
        ),
        "claims",
        "claim_rate_per_1k_orders",
    )
