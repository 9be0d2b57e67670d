"""Monthly demand per product type, forecast from its own history."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.rates import money_sum

#: Months forecast ahead, and held back for the backtest.
AHEAD = 3
SEASON = 12
#: Another model replaces the mean only if its error in the past is below this part of the mean's.
BETTER = 0.8
#: Forecasts of the past that decide between models.
TRIALS = 12


def smoothed(level_weight: float, trend_weight: float, damping: float = 0.9) -> Callable[[np.ndarray], np.ndarray]:
    """Exponential smoothing with a trend that fades out."""

    def predict(past: np.ndarray) -> np.ndarray:
        level, trend = past[0], 0.0
        for value in past[1:]:
            expected = level + damping * trend
            level = expected + level_weight * (value - expected)
            trend = damping * trend + level_weight * trend_weight * (value - expected)
        return level + trend * np.cumsum(damping ** np.arange(1, AHEAD + 1))

    return predict


def mean(past: np.ndarray) -> np.ndarray:
    return np.full(AHEAD, past.mean())


def seasonal(past: np.ndarray) -> np.ndarray:
    """The mean of the last season, by each calendar month's share of the seasons before."""
    whole = past[len(past) % SEASON :].reshape(-1, SEASON)
    share = (whole / np.maximum(whole.mean(axis=1, keepdims=True), 1e-9)).mean(axis=0)
    return whole[-1].mean() * share[:AHEAD]


def forecast(past: np.ndarray) -> np.ndarray:
    """The next ``AHEAD`` months, by the model that would have done best on the months so far."""
    if not len(past):
        return np.zeros(AHEAD)
    models = [mean, *(smoothed(a, b) for a in (0.2, 0.5, 0.8) for b in (0.0, 0.3))]
    starts = [t for t in range(max(4, len(past) - AHEAD - TRIALS), len(past) - AHEAD + 1)]
    if len(past) >= 3 * SEASON:
        models.append(seasonal)
    errors = [sum(np.abs(model(past[:t]) - past[t : t + AHEAD]).sum() for t in starts) for model in models]
    best = int(np.argmin(errors))
    chosen = models[best] if errors[best] < BETTER * errors[0] else mean
    return np.maximum(chosen(past), 0.0)


def demand_forecast(orders: DataFrame, product: DataFrame) -> DataFrame:
    """Units per product type for the last three months (as a backtest) and the next three.

    Orders are summed by type and month first; only these short series are fitted,
    each by itself. The backtest sees no order of the months that it predicts.
    """
    types = product.select(F.col("product_id").alias("product_id_clean"), "product_type")
    monthly = (
        orders.where("order_dt IS NOT NULL").groupBy("product_id_clean", F.trunc("order_dt", "month").alias("month"))
        .agg(money_sum(F.coalesce("units_sold_num", F.lit(0.0))).alias("units"))
        .join(types, "product_id_clean").groupBy("product_type", "month").agg(money_sum("units").alias("units"))
    )
    last = monthly.agg(F.max("month")).scalar()
    series = monthly.withColumn("last", last).withColumn("ago", F.months_between("last", "month").cast("int"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        units = np.zeros(max(group["ago"].max() + 1, AHEAD))
        units[len(units) - 1 - group["ago"]] = group["units"]
        held, past = units[-AHEAD:], units[:-AHEAD]
        first = np.flatnonzero(past)
        back = forecast(past[first[0] :] if len(first) else past[:0])
        start = np.flatnonzero(units)
        coming = forecast(units[start[0] :] if len(start) else units[:0])
        return pd.DataFrame({
            "product_type": group["product_type"].iloc[0], "last": group["last"].iloc[0], "step": np.arange(1 - AHEAD, AHEAD + 1),
            "forecast_units": np.concatenate([back, coming]), "actual_units": [*held, *[None] * AHEAD],
        })

    fitted = series.groupBy("product_type").applyInPandas(fit, "product_type string, last date, step int, forecast_units double, actual_units double")
    kind = F.when(F.col("step") > 0, "forecast").otherwise("backtest").alias("kind")
    return fitted.select("product_type", F.add_months("last", "step").alias("month"), kind, "forecast_units", "actual_units")
