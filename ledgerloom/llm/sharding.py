"""A reproducible shuffle of a stored table into shards of equal row counts.

Rows are numbered by their place in the table's files. A keyed Feistel network
permutes these numbers; where its domain is slightly larger than the table,
cycle walking (applying it again until the number is in range) keeps it a
permutation. A row's shard and slot follow from its new number alone, so any
task can compute them, and shard counts differ by one row at most. Nothing but
one row count for each file is shuffled.

Odd input: texts and ids play no part, so NULLs and repeated rows get places of
their own. An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerloom.llm import textscan as ts
from ledgerloom.llm.tables import small_or_shuffled
from ledgerloom.session import cut_lineage

ROUNDS = 6
#: Files whose row counts (16 bytes each) are sent to all tasks, at most.
MAX_BROADCAST_FILES = 2_000_000


def permuted(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Where the Feistel permutation of 0 to ``total`` - 1 puts ``numbers``."""
    left_size = max(1, math.isqrt(max(0, total - 1)) + 1)
    right_size = -(-total // left_size)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x // np.uint64(right_size), x % np.uint64(right_size)
        for turn in range(ROUNDS):
            key = ts.scramble(np.array([seed * ROUNDS + turn + 1], np.int64).view(np.uint64))
            if turn % 2:
                right = (right + ts.scramble(left ^ key) % np.uint64(right_size)) % np.uint64(right_size)
            else:
                left = (left + ts.scramble(right ^ key) % np.uint64(left_size)) % np.uint64(left_size)
        return left * np.uint64(right_size) + right

    out = once(numbers.astype(np.uint64))
    while len(outside := np.flatnonzero(out >= total)):
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def numbered(table: DataFrame, columns: dict[str, Column]) -> tuple[DataFrame, int]:
    """``columns`` of a table read from files, with each row's ``number``; and how many rows there are."""
    place = table.metadataColumn("_metadata")
    rows = table.select(
        *[c.alias(name) for name, c in columns.items()],
        F.xxhash64(place["file_path"]).alias("file"), place["file_path"].alias("path"), place["row_index"].alias("row_index"),
    )
    files = rows.groupBy("file", "path").agg((F.max("row_index") + 1).alias("rows"))
    before = F.sum("rows").over(W.orderBy("path").rowsBetween(W.unboundedPreceding, -1))
    files = cut_lineage(files.select("file", "rows", F.coalesce(before, F.lit(0)).alias("before")))
    total = files.agg(F.sum("rows")).first()[0] or 0
    placed = rows.join(small_or_shuffled(files.select("file", "before"), MAX_BROADCAST_FILES), "file")
    return placed.select(*columns, (F.col("before") + F.col("row_index")).alias("number")), total


def shuffled_shards(table: DataFrame, columns: dict[str, Column], shards: int, seed: int = 0) -> DataFrame:
    """``columns`` of each row with its ``shard`` and ``slot`` (0 upwards, without gaps)."""
    rows, total = numbered(table, columns)

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), total, seed))

    placed = rows.withColumn("place", place("number"))
    return placed.select(*columns, (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot"))
