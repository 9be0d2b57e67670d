"""Warranty claims by the firmware that was running, against the time it ran."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.timeline import latest_known

_MICROS_PER_DAY = 86_400_000_000


def running_versions(updates: DataFrame) -> DataFrame:
    """(device, at, version): what each device runs from each moment of a successful update.

    ``updates`` is the silver table. Of several updates at one moment the greatest version counts.
    """
    done = updates.where((F.col("update_status") == "success") & F.col("device_id_clean").isNotNull() & F.col("update_ts_dt").isNotNull())
    return done.groupBy(F.col("device_id_clean").alias("device"), F.col("update_ts_dt").alias("at")).agg(F.max("to_version").alias("version")).where("version IS NOT NULL")


def claim_firmware(warranty: DataFrame, updates: DataFrame) -> DataFrame:
    """Claims per firmware version in force when they were made, and the days that devices ran it.

    An as-of join: claims and updates of a device are put into one history, in which
    every row knows the update before it. Observation ends at the latest claim. Claims
    without device, date or earlier update are counted under the NULL version.
    """
    runs = running_versions(updates)
    claims = warranty.dropDuplicates(["claim_id"]).select(F.col("device_id_clean").alias("device"), F.col("claim_dt").alias("at"))
    end = claims.agg(F.max("at")).scalar()
    placed = claims.where("device IS NOT NULL AND at IS NOT NULL").groupBy("device", "at").agg(F.count("*").alias("claims"))

    update = F.struct("at", "version")
    history = runs.select("device", "at", F.lit(0).alias("kind"), update.alias("run"), F.lit(0).cast("long").alias("claims")).union(
        placed.select("device", "at", F.lit(1), F.lit(None).cast("struct<at:timestamp_ntz,version:string>"), "claims")
    )
    history = history.withColumn("place", F.struct("at", "kind"))
    known = latest_known(history, ["device"], F.trunc("at", "month"), "place", "run", own=False)

    # An update ends the run before it; the last run of a device ends with the observation.
    ended = known.where("kind = 0 AND known IS NOT NULL").select(F.col("known.version").alias("version"), F.col("known.at").alias("start"), F.col("at").alias("stop"))
    last = runs.groupBy("device").agg(F.max(update).alias("run"))
    spans = ended.union(last.select("run.version", "run.at", F.lit(None).cast("timestamp_ntz"))).withColumn("end", end)
    ran = F.greatest(F.timestamp_diff("MICROSECOND", F.col("start"), F.least("stop", "end")), F.lit(0))
    days = spans.groupBy(F.col("version").alias("firmware_version")).agg(
        F.lit(0).cast("long").alias("claims"), F.sum(F.when(F.col("end").isNull(), 0).otherwise(ran).cast("decimal(38,0)")).alias("micros")
    )

    unplaced = claims.where("device IS NULL OR at IS NULL").select(F.lit(None).cast("string").alias("firmware_version"), F.lit(1).cast("long").alias("claims"))
    made = known.where("kind = 1").select("known.version", "claims").union(unplaced).groupBy(F.col("version").alias("firmware_version")).agg(F.sum("claims").alias("claims"))
    both = days.union(made.select("firmware_version", "claims", F.lit(None).cast("decimal(38,0)")))
    total = both.groupBy("firmware_version").agg(F.sum("claims").alias("claims"), (F.sum("micros").cast("double") / _MICROS_PER_DAY).alias("device_days"))
    return total.withColumn("claims_per_1k_device_days", F.try_divide(1000.0 * F.col("claims"), "device_days"))
