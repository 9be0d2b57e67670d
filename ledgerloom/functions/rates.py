"""Rounded rates and ordering helpers shared by marts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded(value: Column, places: int) -> Column:
    """Round half away from zero and type the result as ``decimal(10, places)``.

    A value too large for that type, such as a mean with an absurd outlier, gives NULL.

    Spark rounds a double through its shortest decimal spelling, so a ratio
    that is exactly a tie (1/32 = 0.03125) rounds up to 0.0313.
    """
    return F.round(value.cast("double"), places).try_cast(f"decimal(10,{places})")


def rate(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded; NULL when the denominator is 0."""
    return rounded(F.try_divide(numerator.cast("double"), denominator.cast("double")), places)


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


#: Money below this is summed as exact decimals, larger amounts (surely mistakes) as doubles.
EXACT_BELOW = "1e20"


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, returned as a double.

    Adding doubles gives totals whose last digits depend on the order of
    addition, and so on partitioning; summing exact decimals does not.
    """
    col = F.col(c) if isinstance(c, str) else c
    ordinary = F.abs(col) < float(EXACT_BELOW)
    exact = F.sum(F.when(ordinary, col.cast("decimal(38,6)"))).cast("double")
    rest = F.sum(F.when(~ordinary, col.cast("double")))
    return F.coalesce(exact + rest, exact, rest)


def money_sum_sql(column: str) -> str:
    """``money_sum`` as SQL text."""
    exact = f"CAST(sum(CASE WHEN abs({column}) < {EXACT_BELOW} THEN CAST({column} AS DECIMAL(38,6)) END) AS DOUBLE)"
    rest = f"sum(CASE WHEN NOT abs({column}) < {EXACT_BELOW} THEN CAST({column} AS DOUBLE) END)"
    return f"coalesce({exact} + {rest}, {exact}, {rest})"
