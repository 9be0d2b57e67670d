"""Table writes under overlap, and results that must survive them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import parse_number, parse_timestamp
from ledgerloom.sources.warehouse import Warehouse
from tests.conftest import strings


def test_overlapping_writes_all_succeed(spark):
    def write(i: int) -> int:
        return Warehouse(spark).write(spark.range(i + 1).withColumn(f"c{i % 2}", F.lit(i)), "raw", "overlap")

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(write, range(8))) == list(range(1, 9))
    assert spark.table("raw.overlap").count() in range(1, 9)


def test_open_result_and_failed_write_keep_the_old_version(spark):
    wh = Warehouse(spark)
    wh.write(spark.range(5), "raw", "versions")
    opened = wh.table("raw", "versions")
    wh.write(spark.range(7), "raw", "versions")
    assert opened.count() == 5
    with pytest.raises(Exception, match="made to fail"):
        wh.write(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), "raw", "versions")
    assert wh.table("raw", "versions").count() == 7
    assert wh.remove_replaced() == 1
    assert wh.table("raw", "versions").count() == 7


def test_marked_text_is_no_date_and_huge_numbers_are_null(spark):
    rows = strings(spark, ["d", "n"], [("#2024-3-7", "1e999"), ("2024/3/7", "12.5"), ("#12345", "1" * 400)])
    got = rows.select(parse_timestamp("d").isNotNull(), parse_number("n")).collect()
    assert [tuple(r) for r in got] == [(False, None), (True, 12.5), (False, None)]
