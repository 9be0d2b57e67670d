"""Joins split the rows of a very common key over several tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.functions import spread
from ledgerloom.operators import health

SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
}


def test_orphans_of_one_order_with_a_third_of_all_rows_are_spread(spark):
    session = spark.newSession()
    for name, value in SETTINGS.items():
        session.conf.set(name, value)
    order = F.when(F.col("id") % 3 == 0, "ORD-hot").otherwise(F.concat(F.lit("ORD-"), "id"))
    rows = session.range(0, 300_000, 1, 8).select(
        order.alias("order_id"), order.alias("order_id_clean"), F.col("id").cast("string").alias("shipment_id")
    )
    orders = session.range(50_000).select(F.concat(F.lit("ORD-"), "id").alias("order_id_clean"))
    lonely = health.orphan_rows(rows, orders, "fact_shipments", "shipment_id")
    placed = lonely.select("order_id", "record_id", F.spark_partition_id().alias("task")).toPandas()
    hot = placed.loc[placed["order_id"] == "ORD-hot", "task"]
    assert len(hot) == 100_000
    assert hot.nunique() > 1


def test_rows_of_a_common_key_stay_in_their_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = session.range(0, 250_000, 1, 8).select(F.when(F.col("id") % 2 == 0, "guest").otherwise(F.col("id").cast("string")).alias("u"), "id")
    joined = spread.join_common(rows, rows.groupBy("u").agg(F.min("id").alias("m"), F.count("*").alias("n")), "u")
    placed = joined.groupBy("u", F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"), F.max("m").alias("m")).where("u = 'guest'").collect()
    assert joined.count() == 250_000
    assert sum(r["rows"] for r in placed) == 125_000 and max(r["rows"] for r in placed) < 20_000 and {r["m"] for r in placed} == {0}
