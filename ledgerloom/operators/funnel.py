"""Web funnel: event enrichment, per-session stage flags and two daily funnels.

The strict funnel counts sessions per day, channel and product type that
viewed a product, then carted it (only after a view), then bought it (only
after a gated cart). The event funnel counts raw events per stage, without
sessions or gating, so its rates can exceed 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Funnel stages, matched exactly against the recorded event_type; they are
# also the names of the stage columns.
STAGES = ("product_view", "add_to_cart", "purchase")

DAY_KEYS = ["event_date", "sales_channel_id_clean", "channel_name", "product_type"]
SESSION_KEYS = DAY_KEYS + ["session_id_clean", "product_id_clean"]


def web_event_enrichment(
    events: DataFrame, product: DataFrame, sales_channel: DataFrame
) -> DataFrame:
    """Silver events + product_type, channel_name and event_date.

    Dimensions join on their raw keys (exact text), so an unknown or
    mis-spelled key leaves the attribute NULL; a dimension key listed twice
    repeats the event. Dimensions are projected to the two columns needed;
    they are fixed-size tables, so the planner broadcasts them after its own
    size check.
    """
    products = product.select(
        F.col("product_id").alias("_product_key"), F.col("product_type")
    )
    channels = sales_channel.select(
        F.col("sales_channel_id").alias("_channel_key"), F.col("channel_name")
    )
    out = events.join(
        products, events["product_id_clean"] == products["_product_key"], "left"
    ).join(channels, F.col("sales_channel_id_clean") == channels["_channel_key"], "left")
    return out.drop("_product_key", "_channel_key").withColumn(
        "event_date", F.to_date(F.col("event_ts_dt"))
    )


def session_stage_flags(enriched: DataFrame, stages: tuple[str, ...] = STAGES) -> DataFrame:
    """One row per day, channel, type, session and product with gated 0/1 flags.

    ``add_to_cart`` is 1 only if the group also viewed; ``purchase`` only if
    the gated cart is 1. Event order and repeats are ignored; NULL is a key
    value of its own. Groups with only other event types appear with zeros.
    """
    view, cart, buy = STAGES
    seen = [
        F.max(F.when(F.col("event_type") == s, 1).otherwise(0)).alias(name)
        for s, name in zip(stages, STAGES)
    ]
    flags = enriched.groupBy(*SESSION_KEYS).agg(*seen)
    gated_cart = F.col(view) * F.col(cart)
    return flags.select(
        *SESSION_KEYS,
        F.col(view).cast("int").alias(view),
        gated_cart.cast("int").alias(cart),
        (gated_cart * F.col(buy)).cast("int").alias(buy),
    )


def _rates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "pv_to_atc_rate": F.try_divide(
                F.col("add_to_cart").cast("double"), F.col("product_view").cast("double")
            ),
            "atc_to_purchase_rate": F.try_divide(
                F.col("purchase").cast("double"), F.col("add_to_cart").cast("double")
            ),
        }
    )


def funnel_daily_strict(stage_flags: DataFrame) -> DataFrame:
    """Daily strict funnel: sums of the session flags and stage conversion rates.

    Rates are unrounded and NULL on a zero denominator; by construction
    purchase <= add_to_cart <= product_view, so both rates lie in [0, 1].
    """
    daily = stage_flags.groupBy(*DAY_KEYS).agg(
        F.sum("product_view").cast("long").alias("product_view"),
        F.sum("add_to_cart").cast("long").alias("add_to_cart"),
        F.sum("purchase").cast("long").alias("purchase"),
    )
    return _rates(daily).select(
        "event_date",
        F.col("sales_channel_id_clean").alias("sales_channel_id"),
        "channel_name",
        "product_type",
        "product_view",
        "add_to_cart",
        "purchase",
        "pv_to_atc_rate",
        "atc_to_purchase_rate",
    )


def funnel_daily_events(enriched: DataFrame, stages: tuple[str, ...] = STAGES) -> DataFrame:
    """Daily event-count funnel, per channel and product type.

    Rows missing the day, channel ID, channel name or product type are
    dropped. Each stage counts rows with a non-NULL ``event_id`` and exactly
    that type; repeats count each time. ``purchase`` only feeds the second
    rate and is not returned.
    """
    return funnel_event_rates(funnel_event_counts(enriched, stages))


def funnel_event_counts(enriched: DataFrame, stages: tuple[str, ...] = STAGES) -> DataFrame:
    """Per-day stage counts of the event funnel (also used incrementally).

    Rows with a NULL key are dropped as whole groups after aggregating:
    the test is an aggregate (``keyed``), so the optimizer cannot push it
    below the projection where it would parse every timestamp a second time.
    """
    keyed = F.col("event_date").isNotNull()
    for key in DAY_KEYS[1:]:
        keyed = keyed & F.col(key).isNotNull()
    counted = enriched.groupBy(*DAY_KEYS).agg(
        *[
            F.count_if(F.col("event_id").isNotNull() & (F.col("event_type") == s)).alias(name)
            for s, name in zip(stages, STAGES)
        ],
        F.bool_and(keyed).alias("_keyed"),
    )
    return counted.where("_keyed").drop("_keyed")


def funnel_event_rates(counted: DataFrame) -> DataFrame:
    """Shape per-day stage counts into the event funnel's output columns."""
    return _rates(counted).select(
        "event_date",
        F.col("sales_channel_id_clean").alias("sales_channel_id"),
        "channel_name",
        "product_type",
        "add_to_cart",
        "product_view",
        "pv_to_atc_rate",
        "atc_to_purchase_rate",
    )
