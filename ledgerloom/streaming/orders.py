"""The current state of every order, kept while orders and shipments arrive.

Both facts are read as one stream and summed up by order ID. The sums live in
Spark's state store: a batch writes only the orders that it touched, Spark merges
these changes into snapshots and deletes old ones, and a restart goes on from the
last finished batch. Readers take the state of that batch from the store.

Only sums, counts, least and greatest values are kept, so neither the division
into batches nor the order of arrival can change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.rates import EXACT_BELOW
from ledgerloom.operators import fulfillment, silver
from ledgerloom.sources.extracts import Extracts
from ledgerloom.streaming.common import read_extract_stream, run_until_caught_up, stream_target

_FACTS = "order_rows int, shipment_rows int, order_dt timestamp_ntz, revenue double, return_flag long, promised_dt timestamp_ntz, actual_dt timestamp_ntz"

#: What the store holds for an order, in the order of the aggregates in ``_order_sums``.
#: A sum of decimals comes with a mark that tells whether it had no values.
_ORDER_STATE = (
    "struct<order_rows:bigint, shipment_rows:bigint, order_dt:timestamp_ntz, exact:decimal(38,6), no_exact:boolean,"
    " rest:double, returned:int, promised_dt:timestamp_ntz, actual_dt:timestamp_ntz>"
)


def keyed_state(spark: SparkSession, job: str, source: str, sums: DataFrame, state: str) -> DataFrame:
    """Bring streaming sums by ``order_id_clean`` up to date and read them.

    ``state`` names and types what the store holds for each key.
    """
    target = stream_target(spark, job, source)
    run_until_caught_up(sums.writeStream.format("noop").outputMode("update"), target.checkpoint)
    stored = spark.read.format("statestore").load(target.checkpoint)
    return stored.select("key.order_id_clean", F.col("value").cast(state).alias("state")).select("order_id_clean", "state.*")


def _facts(rows: DataFrame, **known: Column) -> DataFrame:
    """Rows of either fact with the columns of both."""
    columns = [column.split() for column in _FACTS.split(", ")]
    return rows.select("order_id_clean", *[known.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in columns])


def _order_sums(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    one = F.lit(1)
    placed = _facts(
        orders, order_rows=one, order_dt=F.col("order_dt"), revenue=fulfillment.order_revenue(), return_flag=F.col("return_flag")
    )
    sent = _facts(shipments, shipment_rows=one, promised_dt=F.col("promised_dt"), actual_dt=F.col("actual_dt"))
    ordinary = F.abs("revenue") < float(EXACT_BELOW)
    return placed.unionByName(sent).groupBy("order_id_clean").agg(
        F.count("order_rows"), F.count("shipment_rows"), F.min("order_dt"),
        F.sum(F.when(ordinary, F.col("revenue").cast("decimal(28,6)"))), F.sum(F.when(~ordinary, F.col("revenue"))),
        F.max(F.when(F.col("return_flag") == 1, 1).otherwise(0)), F.max("promised_dt"), F.max("actual_dt"),
    )


def order_states(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The state of each order ID, and of all rows without one together (NULL)."""
    read = lambda name: silver.to_silver(name, read_extract_stream(spark, extracts_dir, name))
    src = Extracts(spark, extracts_dir)
    source = f"{src.path('fact_orders')}|{src.path('fact_shipments')}"
    sums = _order_sums(read("fact_orders"), read("fact_shipments"))
    return keyed_state(spark, "order_state", source, sums, _ORDER_STATE)


def order_state_log(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """One row for each order ID seen in orders or shipments: rows, revenue, dates, and whether it is late or returned."""
    late = F.coalesce(F.col("actual_dt") > F.col("promised_dt"), F.lit(False)).cast("int")
    exact = F.when(~F.col("no_exact"), F.col("exact").cast("double"))
    return order_states(spark, extracts_dir).where("order_id_clean IS NOT NULL").select(
        "order_id_clean", "order_rows", "shipment_rows", "order_dt",
        F.coalesce(exact + F.col("rest"), exact, "rest", F.lit(0.0)).alias("revenue"),
        "promised_dt", "actual_dt", "returned", late.alias("is_late"),
    )
