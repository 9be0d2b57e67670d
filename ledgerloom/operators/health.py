"""Data-health listings and summaries beyond the mart's four rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.spread import spread_key, spread_width

from ledgerloom.functions.rates import rate
from ledgerloom.session import cut_lineage

# Silver quality flags per raw table name, in report order.
QUALITY_FLAGS: dict[str, list[str]] = {
    "dim_customer": ["is_signup_date_bad"],
    "dim_product": ["is_launch_date_bad", "is_msrp_bad"],
    "dim_sales_channel": ["is_launch_date_bad"],
    "dim_device": ["is_activated_date_bad"],
    "fact_orders": [
        "is_order_date_bad",
        "is_delivery_date_bad",
        "is_units_sold_bad",
        "is_unit_price_bad",
        "is_net_unit_price_bad",
        "is_discount_pct_bad",
        "is_msrp_bad",
    ],
    "fact_shipments": ["is_order_id_format_bad"],
    "fact_web_events": ["is_event_ts_bad", "is_customer_id_prefix_bad"],
    "fact_warranty_claims": ["is_order_prefix_bad"],
}


def flag_summary(table_name: str, silver: DataFrame, flags: list[str]) -> DataFrame:
    """Rows, flagged rows and flagged share for each flag of one silver table.

    One scan and one global aggregate per table; the wide result is turned
    into one row per flag with ``unpivot``.
    """
    present = [f for f in flags if f in silver.columns]
    wide = silver.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f) == 1).alias(f) for f in present],
    )
    long = wide.unpivot(["rows"], present, "flag", "bad_rows")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "flag",
        F.col("rows").cast("long").alias("rows"),
        F.col("bad_rows").cast("long").alias("bad_rows"),
        rate(F.col("bad_rows"), F.col("rows"), 4).alias("bad_rate"),
    )


def parse_failure_summary(silver_tables: dict[str, DataFrame]) -> DataFrame:
    """Count and share of rows carrying each silver quality flag, per table."""
    parts = [
        flag_summary(name, df, QUALITY_FLAGS[name])
        for name, df in silver_tables.items()
        if name in QUALITY_FLAGS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_rows(
    child: DataFrame, orders: DataFrame, source: str, record_id: str
) -> DataFrame:
    """Child rows whose cleaned order ID is NULL or matches no silver order.

    An anti-join against the distinct order IDs; repeats of a child row are
    all listed. Rows without an ID are orphans by definition; instead of all
    hashing to one partition they get one of several keys starting with a
    space, which no cleaned ID can, so they match nothing and spread across
    tasks. The order IDs are stored first: next to a stored table, adaptive
    execution can split any other hot key. They grow with the orders, so they are never
    sent whole to every task.
    """
    keys = orders.select("order_id_clean").where(F.col("order_id_clean").isNotNull()).distinct()
    keys = cut_lineage(keys.withColumnRenamed("order_id_clean", "_parent_key")).hint("merge")
    width = spread_width(child.sparkSession)
    spread = child.withColumn("_join_key", spread_key(child, "order_id_clean", width))
    lonely = spread.join(keys, spread["_join_key"] == keys["_parent_key"], "left_anti")
    return lonely.select(
        F.lit(source).alias("source"),
        F.col(record_id).alias("record_id"),
        "order_id",
        "order_id_clean",
    )


def orphan_rows_listing(
    shipments: DataFrame, warranty: DataFrame, orders: DataFrame
) -> DataFrame:
    """Shipment and warranty-claim rows whose order cannot be found."""
    return orphan_rows(shipments, orders, "fact_shipments", "shipment_id").unionByName(
        orphan_rows(warranty, orders, "fact_warranty_claims", "claim_id")
    )
