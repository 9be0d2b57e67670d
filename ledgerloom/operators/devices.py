"""Device health from telemetry, and firmware roll-out metrics.

Telemetry is the second-largest fact and a few devices report far more
often than the rest, so readings are first reduced to one row per
(day, device) on the map side. Only those partial sums travel to the join
with the device dimension, which grows with the data and is therefore
joined by shuffle, not broadcast. Joining partial sums is exact: a device
listed twice in the dimension repeats its readings, and repeating a partial
sum does the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MEASURES = {
    "disconnects": "bt_disconnects",
    "crashes": "crash_flag",
    "temp": "temp_c_num",
}

# Sum types: counts are exact as longs; temperatures are summed as exact
# decimals, so a mean that is exactly a rounding tie (31.975) stays one and
# later rounding does not depend on the order in which doubles were added.
_SUM_TYPES = {"disconnects": "long", "crashes": "long", "temp": "decimal(38,10)"}
#: Readings from here on, surely mistakes, don't fit and are summed as doubles (``temp_far``).
_FAR = 1e15


def health_sums(telemetry: DataFrame, keys: list) -> DataFrame:
    """Sums and non-NULL counts of each health measure, plus telemetry rows."""
    sums = []
    for name, source in _MEASURES.items():
        value = F.when(F.abs(source) < _FAR, F.col(source).cast(_SUM_TYPES[name])) if name == "temp" else F.col(source).cast(_SUM_TYPES[name])
        sums.append(F.sum(value).alias(f"{name}_sum"))
        sums.append(F.count(source).alias(f"{name}_n"))
    sums.append(F.sum(F.when(F.abs(_MEASURES["temp"]) >= _FAR, F.col(_MEASURES["temp"]))).alias("temp_far"))
    sums.append(F.count("telemetry_id").alias("rows"))
    return telemetry.groupBy(*keys).agg(*sums)


def device_types(device: DataFrame, product: DataFrame) -> DataFrame:
    """device_id_clean -> product_type, one row per device row (repeats kept)."""
    products = product.select(
        F.col("product_id").alias("_product_key"), F.col("product_type")
    )
    devices = device.select("device_id_clean", F.col("product_id").alias("_device_product"))
    return devices.join(
        products, devices["_device_product"] == products["_product_key"], "left"
    ).select("device_id_clean", "product_type")


def telemetry_by_type(
    telemetry: DataFrame,
    device: DataFrame,
    product: DataFrame,
    day_column: str | None = "telemetry_date",
) -> DataFrame:
    """Per (day, product type) sums and counts of the health measures.

    ``telemetry`` is silver telemetry and ``device`` silver devices; the
    product dimension is raw. With ``day_column=None`` the day is left out.
    Readings whose device is unknown land in the NULL product type.
    """
    keys = ["device_id_clean"]
    if day_column:
        telemetry = telemetry.withColumn(day_column, F.to_date("telemetry_ts_dt"))
        keys = [day_column, "device_id_clean"]
    partial = health_sums(telemetry, keys)
    types = device_types(device, product)
    joined = partial.join(types, "device_id_clean", "left")
    group = ([day_column] if day_column else []) + ["product_type"]
    agg = []
    for name in _MEASURES:
        agg.append(F.sum(f"{name}_sum").alias(f"{name}_sum"))
        agg.append(F.sum(f"{name}_n").alias(f"{name}_n"))
    agg.append(F.sum("temp_far").alias("temp_far"))
    agg.append(F.sum("rows").cast("long").alias("rows"))
    return joined.groupBy(*group).agg(*agg)


def health_means(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Turn per-group sums and counts into the daily health columns."""
    far = F.try_divide("temp_far", "temp_n")
    return sums.select(
        *keys,
        _mean("disconnects").alias("avg_disconnects"),
        _mean("crashes").alias("crash_rate"),
        F.coalesce(_mean("temp") + far, _mean("temp"), far).alias("avg_temp_c"),
        F.col("rows").cast("long").alias("rows"),
    )


def _mean(name: str):
    return F.try_divide(F.col(f"{name}_sum"), F.col(f"{name}_n")).cast("double")


def device_health_daily(telemetry: DataFrame, device: DataFrame, product: DataFrame) -> DataFrame:
    """Daily health per product type: mean disconnects, crash rate, mean temperature.

    Means ignore NULL readings (NULL when there are none); ``rows`` counts
    non-NULL telemetry IDs. NULL day and NULL type are groups of their own.
    """
    sums = telemetry_by_type(telemetry, device, product)
    return health_means(sums, ["telemetry_date", "product_type"])


def _version_rank(version: Column) -> Column:
    """Sort key of a version such as ``4.0.0-beta``: its numbers, a pre-release before its release."""
    numbers = F.split(F.regexp_extract(version, r"^\s*v?([0-9.]*)", 1), r"\.")
    return F.struct(
        F.transform(numbers, lambda n: n.try_cast("long")).alias("numbers"),
        (~version.contains("-")).alias("released"),
        version.alias("version"),
    )


def firmware_updates(telemetry: DataFrame) -> DataFrame:
    """Firmware updates seen in telemetry: a device reports a higher version than ever before.

    Old readings that arrive between new ones, and devices that fall back to a
    lower version, are no updates. Versions first seen at the same moment count as
    one, the highest. ``from_version`` is the highest version until then. Readings
    without device, time or version are ignored. Readings are first reduced to one row for
    each device and version, so the window sorts only a few rows for a chatty device.
    """
    first_seen = (
        telemetry.where("device_id_clean IS NOT NULL AND telemetry_ts_dt IS NOT NULL AND firmware_version IS NOT NULL")
        .groupBy("device_id_clean", "firmware_version").agg(F.min("telemetry_ts_dt").alias("update_ts_dt"))
        .groupBy("device_id_clean", "update_ts_dt").agg(F.max(_version_rank(F.col("firmware_version"))).alias("to"))
    )
    earlier = Window.partitionBy("device_id_clean").orderBy("update_ts_dt").rowsBetween(Window.unboundedPreceding, -1)
    return first_seen.withColumn("from", F.max("to").over(earlier)).where(F.col("to") > F.col("from")).select(
        "device_id_clean", "update_ts_dt", F.col("from.version").alias("from_version"), F.col("to.version").alias("to_version")
    )


def health_around_updates(readings: DataFrame) -> DataFrame:
    """Each update with the device's crash rate and disconnects before and after it.

    "Before" reaches back to the device's previous update, "after" on to its next one.
    """
    moves = firmware_updates(readings).groupBy("device_id_clean").agg(
        F.array_sort(F.collect_list(F.struct("update_ts_dt", "to_version"))).alias("moves")
    )
    done = F.filter("moves", lambda m: m["update_ts_dt"] <= F.col("telemetry_ts_dt"))
    periods = (
        readings.where("telemetry_ts_dt IS NOT NULL").join(moves, "device_id_clean")
        .withColumn("period", F.size(done))
        .groupBy("device_id_clean", "period").agg(
            F.max(F.get(F.col("moves"), F.col("period") - 1)["to_version"]).alias("to_version"),
            F.avg("crash_flag").alias("crash_after"),
            F.avg("bt_disconnects").alias("disconnects_after"),
        )
    )
    in_time = Window.partitionBy("device_id_clean").orderBy("period")
    return periods.withColumns(
        {"crash_before": F.lag("crash_after").over(in_time), "disconnects_before": F.lag("disconnects_after").over(in_time)}
    ).where("period > 0")


def firmware_success_metrics(telemetry: DataFrame, device: DataFrame) -> DataFrame:
    """Health of each firmware version and how devices fared after moving to it.

    Per ``firmware_version``: devices reporting it, readings, crash rate and
    mean disconnects while on it; devices that updated *to* it and their mean
    crash rate and disconnects before and after that moment. An update helped
    when it lowered the crash rate. Only devices listed in the device dimension
    count, so unknown devices do not skew the figures.
    """
    known = device.select("device_id_clean").where(F.col("device_id_clean").isNotNull()).distinct()
    readings = telemetry.join(known, "device_id_clean", "left_semi").where(
        F.col("firmware_version").isNotNull()
    )
    per_version = readings.groupBy("firmware_version").agg(
        F.count_distinct("device_id_clean").alias("devices"),
        F.count("*").alias("readings"),
        F.avg("crash_flag").alias("crash_rate"),
        F.avg("bt_disconnects").alias("avg_disconnects"),
    )
    by_target = health_around_updates(readings).groupBy(F.col("to_version").alias("firmware_version")).agg(
        F.count("*").alias("updated_devices"),
        F.avg("crash_before").alias("crash_rate_before_update"),
        F.avg("crash_after").alias("crash_rate_after_update"),
        F.avg("disconnects_before").alias("disconnects_before_update"),
        F.avg("disconnects_after").alias("disconnects_after_update"),
    )
    out = per_version.join(by_target, "firmware_version", "left")
    change = F.col("crash_rate_after_update") - F.col("crash_rate_before_update")
    return out.withColumns(
        {
            "updated_devices": F.coalesce(F.col("updated_devices"), F.lit(0)).cast("long"),
            "crash_rate_change": change,
            "update_improved_crashes": change < 0,
        }
    ).orderBy("firmware_version")
