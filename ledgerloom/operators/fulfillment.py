"""Gold order fulfilment: one shipment summary per order, joined to every order row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.spread import all_keys, spread_key, spread_width

_MICROS_PER_DAY = 86_400_000_000


def stored_order(row: Column | None = None) -> Column:
    """Sort key for "stored row order": file order, then position in the file.

    Built from the hidden ``_metadata`` column of a file scan, so it is only
    available on DataFrames that read a file-based table or extract. Files
    written by Spark (``part-00012-...``) are ordered by their part number,
    other files by name. ``row`` is the position for formats that do not record
    it: any number that grows within a file.
    """
    name = F.col("_metadata.file_name")
    # Cast only names that carry a part number: a failed cast costs far more
    # per row than the regex test.
    part = F.when(name.rlike(r"^part-\d+"), F.regexp_extract(name, r"^part-(\d+)", 1).cast("long"))
    return F.struct(
        part.alias("part"), name.alias("file"), (F.col("_metadata.row_index") if row is None else row).alias("row")
    )


def last_non_null(value: Column | str, order: Column) -> Column:
    """Last non-NULL ``value`` by ``order``; NULL when every value is NULL.

    ``max_by`` skips rows whose ordering key is NULL, so masking the key
    where the value is NULL picks the last *present* value. Unlike
    ``last()``, the answer does not depend on shuffle order.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.max_by(v, F.when(v.isNotNull(), order))


def shipment_rollup(shipments: DataFrame, order: Column | None = None) -> DataFrame:
    """One row per ``order_id_clean`` (NULL IDs form one group).

    Each date is the group's maximum, independently; the cost is the mean of
    non-NULL costs; carrier and warehouse are the last non-NULL values in
    stored row order. ``order`` overrides the stored-order key, e.g. for a
    source that is not a file scan.

    A hot order ID (the NULL group in particular) costs nothing extra: all
    of these aggregates combine map-side before the shuffle.
    """
    seq = order if order is not None else stored_order()
    return shipments.groupBy("order_id_clean").agg(
        F.max("ship_dt").alias("ship_dt"),
        F.max("promised_dt").alias("promised_dt"),
        F.max("actual_dt").alias("actual_dt"),
        F.avg("shipping_cost_num").alias("shipping_cost_num"),
        last_non_null("carrier", seq).alias("carrier"),
        last_non_null("warehouse_id_clean", seq).alias("warehouse_id"),
    )


def order_revenue() -> Column:
    """Units x net unit price of a silver order, NULL counting as 0."""
    return F.coalesce(F.col("units_sold_num"), F.lit(0.0)) * F.coalesce(F.col("net_unit_price_num"), F.lit(0.0))


def floor_days_between(start: Column, end: Column) -> Column:
    """Signed whole days from ``start`` to ``end``, floored (exact integer maths).

    Twelve hours early is -1 and twelve hours late is 0; NULL if either is NULL.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    day = F.lit(_MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("long")


_SUMMARY_COLUMNS = ["ship_dt", "promised_dt", "actual_dt", "shipping_cost_num", "carrier", "warehouse_id"]


def _attach_summary(orders: DataFrame, rollup: DataFrame, width: int) -> DataFrame:
    """Left-join each order to the summary of its ID, NULL matching NULL.

    Orders without an ID could be a large share of all rows, so they are spread
    over ``width`` join keys; the one summary of ID-less shipments is repeated
    under each of them.
    """
    columns = [c for c in _SUMMARY_COLUMNS if c in rollup.columns]
    summaries = rollup.select(F.explode(all_keys("order_id_clean", width)).alias("_summary_key"), *columns)
    keyed = orders.withColumn("_join_key", spread_key(orders, "order_id_clean", width))
    joined = keyed.join(summaries, keyed["_join_key"] == summaries["_summary_key"], "left")
    return joined.select(*orders.columns, *columns)


def order_fulfillment(orders: DataFrame, rollup: DataFrame) -> DataFrame:
    """Every silver order row with its shipment summary and delivery outcome.

    The join matches NULL to NULL, so an order without an ID takes the
    summary of all ID-less shipments. Orders without shipments get NULL
    summary columns and count as on time (``is_late`` 0). ``revenue`` is
    units x net unit price with NULL as 0; returns are not deducted.

    A rollup needs both dates; other columns that it lacks are missing in the result too.

    The rollup has one row per key, so this is a many-to-one join. ID-less
    orders are spread over several join keys (see ``_attach_summary``); any
    other hot key is split across tasks by adaptive skew-join handling.
    """
    joined = _attach_summary(orders, rollup, spread_width(orders.sparkSession))
    late = F.col("actual_dt").isNotNull() & F.col("promised_dt").isNotNull()
    late = late & (F.col("actual_dt") > F.col("promised_dt"))
    return joined.withColumns(
        {
            "is_late": F.when(late, 1).otherwise(0),
            "days_late": floor_days_between(F.col("promised_dt"), F.col("actual_dt")),
            "revenue": order_revenue(),
        }
    )
