"""Joins that spread rows without an identifier, or with a very common one, over many tasks.

Such rows may be a large share of a table and would all hash to one shuffle
partition. Those without an identifier get one of several keys that start with
a space, which no cleaned identifier does. Those with a common one stay where
they are, and its partner row is sent to all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_NO_ID = " no-id-"
#: Rows that share a key and are still joined in one task, at most.
COMMON_ROWS = 100_000


def spread_width(spark: SparkSession) -> int:
    """Keys to spread over: as many as there are shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread_key(df: DataFrame, column: str, width: int) -> Column:
    """``column`` of ``df``, or one of ``width`` spare keys where it is NULL.

    The spare key follows the row's recorded texts; parsed and cleaned columns
    would only make it dear to compute.
    """
    recorded = [f.name for f in df.schema if f.dataType == StringType() and not f.name.endswith("_clean")]
    salt = F.pmod(F.xxhash64(*recorded), F.lit(width))
    return F.coalesce(F.col(column), F.concat(F.lit(_NO_ID), salt.cast("string")))


def all_keys(column: str, width: int) -> Column:
    """Every key under which ``spread_key`` looks for ``column``, as an array."""
    spare = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.concat(F.lit(_NO_ID), i.cast("string")))
    return F.when(F.col(column).isNull(), spare).otherwise(F.array(column))


def join_common(rows: DataFrame, partners: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``partners``, which has one row per ``key``.

    Column ``n`` of ``partners`` tells how many of the rows have the key, or more. Of
    a billion rows, at most 10,000 keys can be common, so their partners are few.
    """
    common = F.broadcast(partners.where(F.col("n") > COMMON_ROWS))
    others = rows.join(common.select(key), key, "left_anti")
    return rows.join(common, key).unionByName(others.join(partners, key)).drop("n")
