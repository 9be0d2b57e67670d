"""The latest value known at each moment of a key's history.

A window over all rows of a key puts them into one task, which a key with very
many rows would overload. Here each key's history is cut into periods: values are
carried forward within a period by one window and from period to period by another
that only sees one row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_known(rows: DataFrame, keys: list[str], period: Column, order: str, value: str, own: bool = True) -> DataFrame:
    """Add ``known``: the latest non-NULL ``value`` of the same ``keys`` up to each row.

    ``order`` sorts a key's rows without ties and ``period`` is a coarser time that
    grows with it. With ``own=False`` the row's own value doesn't count. Keys must
    not be NULL.
    """
    rows = rows.withColumn("_period", period)
    within = Window.partitionBy(*keys, "_period").orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    before = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(*keys, "_period").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_end"))
    carried = ends.select(*keys, "_period", F.last("_end", True).over(before).alias("_carried"))
    here = rows.withColumn("_here", F.last(value, True).over(within))
    return here.join(carried, [*keys, "_period"]).withColumn("known", F.coalesce("_here", "_carried")).drop("_period", "_here", "_carried")
