"""When device health moved to a new level, and how temperatures drift from month to month."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.devices import device_types

#: What another period costs, for each natural logarithm of the number of days.
PERIOD_COST = 3.0
#: Items per level of a stored sketch: ranks are right within about 0.3%.
SKETCH_SIZE = 1000
#: Ranks at which two months are compared.
GRID = 200
#: Months before that a month is compared with.
MONTHS_BACK = 3


def misfit(hits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Minus twice the log-likelihood of ``hits`` among ``rows`` at their own rate."""
    misses = rows - hits
    term = lambda part: part * np.log(np.where(part > 0, part, 1) / rows)
    return -2 * (term(hits) + term(misses))


def level_periods(hits: np.ndarray, rows: np.ndarray) -> list[int]:
    """First days of the periods that split a series of daily counts best.

    Finds the best split of every beginning of the series in turn. A start that is
    already worse than the best split so far can't lead to a better one and is
    dropped. Of equally good splits, the one with fewer and earlier periods counts.
    """
    days = len(rows)
    penalty = PERIOD_COST * np.log(days)
    h, n = np.concatenate([[0], np.cumsum(hits)]), np.concatenate([[0], np.cumsum(rows)])
    least, splits = np.zeros(days + 1), [()] * (days + 1)
    starts = np.array([0])
    for end in range(1, days + 1):
        fit = least[starts] + misfit(h[end] - h[starts], n[end] - n[starts])
        total = fit + penalty * (starts > 0)
        close = 1e-9 * (1 + abs(total.min()))
        tied = starts[total <= total.min() + close]
        splits[end] = min((splits[s] + (int(s),) for s in tied), key=lambda split: (len(split), split))
        least[end] = total.min()
        starts = np.append(starts[fit <= least[end] + penalty * (starts == 0) + close], end)
    return list(splits[days])


def daily_hits(rows: DataFrame, measure: str, hit: Column, device: DataFrame, product: DataFrame) -> DataFrame:
    """(measure, product_type, day) with the number of rows and of those where ``hit`` is true.

    ``rows`` has ``device_id_clean`` and ``day``. It is counted by device before it meets the dimension.
    """
    counted = rows.where("day IS NOT NULL").groupBy("device_id_clean", "day").agg(F.count("*").alias("n"), F.count_if(hit).alias("h"))
    joined = counted.join(device_types(device, product), "device_id_clean", "left")
    return joined.groupBy(F.lit(measure).alias("measure"), "product_type", "day").agg(F.sum("n").alias("n"), F.sum("h").alias("h"))


def device_health_shifts(telemetry: DataFrame, updates: DataFrame, device: DataFrame, product: DataFrame) -> DataFrame:
    """Periods in which a product type's crash rate, or rate of failed firmware updates, kept one level.

    ``telemetry``, ``updates`` and ``device`` are silver tables. Only daily counts are
    searched, one series for each measure and type.
    """
    readings = telemetry.where("crash_flag IS NOT NULL").withColumn("day", F.to_date("telemetry_ts_dt"))
    attempts = updates.where("update_status IS NOT NULL").withColumn("day", F.to_date("update_ts_dt"))
    daily = daily_hits(readings, "crash", F.col("crash_flag") == 1, device, product).union(
        daily_hits(attempts, "failed_update", F.col("update_status") != "success", device, product)
    )

    def split(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("day")
        hits, rows, day = group["h"].to_numpy(), group["n"].to_numpy(), group["day"].to_numpy()
        starts = np.array(level_periods(hits, rows))
        h, n = np.add.reduceat(hits, starts), np.add.reduceat(rows, starts)
        return pd.DataFrame({
            "measure": group["measure"].iloc[0], "product_type": group["product_type"].iloc[0],
            "from_date": day[starts], "to_date": day[np.append(starts[1:], len(day)) - 1],
            "readings": n, "rate": h / n, "change": [None, *np.diff(h / n)],
        })

    schema = "measure string, product_type string, from_date date, to_date date, readings long, rate double, change double"
    return daily.groupBy("measure", "product_type").applyInPandas(split, schema)


def temperature_summaries(telemetry: DataFrame, device: DataFrame, product: DataFrame) -> DataFrame:
    """(product_type, month, sketch): a few kilobytes that stand for a month's temperatures.

    Summaries of further deliveries can be appended; ``health_drift`` merges them.
    """
    readings = telemetry.where("temp_c_num IS NOT NULL AND telemetry_ts_dt IS NOT NULL").select(
        "device_id_clean", F.trunc("telemetry_ts_dt", "month").alias("month"), "temp_c_num"
    )
    joined = readings.join(device_types(device, product), "device_id_clean", "left")
    return joined.groupBy("product_type", "month").agg(F.kll_sketch_agg_double("temp_c_num", F.lit(SKETCH_SIZE)).alias("sketch"))


def health_drift(summaries: DataFrame) -> DataFrame:
    """Median and 95th percentile of each month's temperatures, and their drift from the three months before.

    ``drift`` is the largest difference between the shares of readings up to any
    temperature. Everything comes from stored summaries, not from readings.
    """
    merged = F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE))
    months = summaries.groupBy("product_type", "month").agg(merged.alias("sketch"))
    later = F.explode(F.sequence(F.add_months("month", 1), F.add_months("month", MONTHS_BACK), F.expr("INTERVAL 1 MONTH")))
    before = months.select(F.col("product_type").alias("type"), later.alias("next"), "sketch").groupBy("type", "next").agg(merged.alias("earlier"))
    both = months.join(before, F.col("product_type").eqNullSafe(F.col("type")) & (F.col("month") == F.col("next")), "left")
    ranks = F.array(*[F.lit((i + 0.5) / GRID) for i in range(GRID)])
    both = both.withColumns({"now": F.kll_sketch_get_quantile_double("sketch", ranks), "then": F.kll_sketch_get_quantile_double("earlier", ranks)})
    up_to = lambda values, t: F.size(F.filter(values, lambda v: v <= t))
    gap = F.transform(F.array_distinct(F.concat("now", "then")), lambda t: F.abs(up_to("now", t) - up_to("then", t)) / GRID)
    return both.select(
        "product_type", "month", F.kll_sketch_get_n_double("sketch").alias("readings"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("p50_temp_c"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.95)).alias("p95_temp_c"),
        F.array_max(gap).alias("drift"),
    )
