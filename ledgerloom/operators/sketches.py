"""Approximate distinct counts and quantiles.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles): each task builds a fixed-size
sketch, so a hot day, carrier or product type costs no more memory than a
cold one and nothing is collected to one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation for distinct counts; 1% keeps every estimate
# well inside a 5% error bound and small counts practically exact.
DISTINCT_RSD = 0.01

# Quantile summaries with rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_daily_sessions(web_events: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct sessions and exact event count per event day."""
    daily = web_events.groupBy(F.to_date("event_ts_dt").alias("event_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id_clean", F.lit(sketch_bits))).alias("sessions_est"),
        F.count(F.lit(1)).alias("events"),
    )
    return daily.select(
        "event_date",
        F.col("sessions_est").cast("double").alias("sessions_est"),
        F.col("events").cast("long").alias("events"),
    )


def days_late_quantiles(
    order_fulfillment: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th percentile of signed days late per carrier."""
    rows = order_fulfillment.where(F.col("days_late").isNotNull()).withColumn(
        "carrier", F.coalesce(F.col("carrier"), F.lit("UNKNOWN"))
    )
    out = rows.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("days_late", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select(
        "carrier",
        F.col("n").cast("long").alias("n"),
        F.col("_q")[0].cast("long").alias("p50_days_late"),
        F.col("_q")[1].cast("long").alias("p90_days_late"),
    )


def approx_product_reach(enriched: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct known customers and sessions viewing each product type."""
    views = enriched.where(F.col("event_type") == "product_view")
    out = views.groupBy("product_type").agg(
        F.approx_count_distinct("customer_id_clean", rsd).alias("customers_est"),
        F.approx_count_distinct("session_id_clean", rsd).alias("sessions_est"),
    )
    return out.select(
        "product_type",
        F.col("customers_est").cast("double").alias("customers_est"),
        F.col("sessions_est").cast("double").alias("sessions_est"),
    )
