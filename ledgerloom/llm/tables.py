"""Helpers for joins and groups whose size is not known beforehand."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage

#: Rows of up to about 1 kB that are sent to every task, at most.
MAX_BROADCAST_ROWS = 50_000
#: Rows of a bitmap of keys, each with 64 bits.
MARK_WORDS = 1 << 20


def small_or_shuffled(rows: DataFrame, most: int = MAX_BROADCAST_ROWS, parts: str | None = None) -> DataFrame:
    """Mark a stored table for broadcast if it has few rows; a larger one is joined by shuffle.

    Where rows hold lists of any length, ``parts`` names their column and its entries are counted.
    """
    number = rows.agg(F.coalesce(F.sum(F.size(parts)), F.lit(0))).first()[0] if parts else rows.count()
    return F.broadcast(rows) if number <= most else rows


def key_marks(stored: DataFrame, key: str) -> DataFrame:
    """A bitmap of the long ``key`` values of a stored table, with ``MARK_WORDS`` rows at most, for ``marked``."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(key, F.lit(64)).cast("int"))
    words = stored.groupBy(_mark_word(key).alias("word")).agg(F.bit_or(bit).alias("bits"))
    return F.broadcast(cut_lineage(words))


def _mark_word(key: str) -> Column:
    return F.pmod(F.shiftright(key, 6), F.lit(MARK_WORDS))


def marked(rows: DataFrame, marks: DataFrame, key: str, wanted: bool = True) -> DataFrame:
    """Rows whose ``key`` may be among the marked ones, or with ``wanted`` off those whose key is surely not.

    It spares large rows a shuffle to a join in which they would find no partner.
    """
    bit = F.getbit("bits", F.pmod(key, F.lit(64)).cast("int"))
    return rows.join(marks, (_mark_word(key) == F.col("word")) & (bit == 1), "left_semi" if wanted else "left_anti")


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup batches of rows sorted by ``keys`` so that none splits a group."""
    held: list[pd.DataFrame] = []
    for pdf in batches:
        if not len(pdf):
            continue
        last = (pdf[keys] == pdf[keys].iloc[-1]).all(axis=1)
        if held and not (held[-1][keys].iloc[-1] == pdf[keys].iloc[-1]).all() or not last.all():
            yield pd.concat([*held, pdf[~last]])
            held = [pdf[last]]
        else:
            held.append(pdf)
    if held:
        yield pd.concat(held)
