"""How long devices stay without a warranty claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def warranty_survival(device: DataFrame, product: DataFrame, warranty: DataFrame) -> DataFrame:
    """Kaplan-Meier survival by days in use, per product type.

    ``device`` and ``warranty`` are silver tables. A device without a claim counts as
    at risk until the latest claim of the table, where observation ends; it is neither
    a success nor a failure. Only counts by type and age are put in order.
    """
    choice = F.struct("activated_dt", F.col("product_id_clean").isNull(), "product_id_clean")
    devices = device.where("device_id_clean IS NOT NULL AND activated_dt IS NOT NULL").groupBy("device_id_clean").agg(F.min(choice).alias("first"))
    types = product.select(F.col("product_id").alias("product_id_clean"), "product_type")
    devices = devices.select("device_id_clean", F.to_date("first.activated_dt").alias("start"), "first.product_id_clean").join(types, "product_id_clean", "left")
    dated = warranty.where("claim_dt IS NOT NULL").select("device_id_clean", F.to_date("claim_dt").alias("day"))
    claims = dated.distinct()
    end = dated.agg(F.max("day")).scalar()

    first = (
        devices.join(claims, "device_id_clean").where("day >= start")
        .groupBy("device_id_clean").agg(F.min("day").alias("claimed"))
    )
    aged = (
        devices.join(first, "device_id_clean", "left").withColumn("end", end).where("start <= end")
        .groupBy("product_type", F.datediff(F.coalesce("claimed", "end"), "start").alias("age_days"))
        .agg(F.count("*").alias("devices"), F.count("claimed").alias("claims"))
    )
    older = Window.partitionBy("product_type").orderBy(F.desc("age_days"))
    younger = Window.partitionBy("product_type").orderBy("age_days")
    return (
        aged.withColumn("at_risk", F.sum("devices").over(older)).where("claims > 0")
        .withColumn("survival", F.product(1 - F.col("claims") / F.col("at_risk")).over(younger))
        .select("product_type", "age_days", "at_risk", "claims", "survival")
    )
