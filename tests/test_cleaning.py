"""Identifier cleaning, date and number parsing, and quality flags.

All values below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import strings
from ledgerloom.functions import (
    clean_device_id,
    clean_id,
    missing_hyphen_flag,
    parse_failed,
    parse_number,
    parse_timestamp,
    prefix_flag,
)


def values(df, position):
    return [r[position] for r in df.collect()]


def test_clean_id_strips_any_white_space_and_nulls_tokens(spark):
    df = strings(spark, ["v"], [("\tAb-1 ",), ("NoNe",), ("   ",), ("n/a",), (None,), (" X y\n",), ("NULL",), ("nan",)])
    assert values(df.select(clean_id("v")), 0) == ["Ab-1", None, None, "n/a", None, "X y", None, None]


def test_clean_device_id_lower_cases(spark):
    df = strings(spark, ["v"], [("\tAb-1 ",), ("DEV-0001",), ("dev-0001",), ("null",)])
    assert values(df.select(clean_device_id("v")), 0) == ["ab-1", "dev-0001", "dev-0001", None]


def test_parse_timestamp_accepts_listed_layouts_only(spark):
    df = strings(
        spark,
        ["v"],
        [
            ("2024-03-07",),
            ("03/07/2024",),
            ("25/07/2024",),
            ("2024-02-30",),
            ("12345",),
            ("TBD",),
            (" 2024/3/7 5:06 ",),
            ("2024-03-07T10:11:12",),
            ("2024-03-07 24:00",),
            ("02/30/2024",),
            ("2024-3/7",),
            (None,),
        ],
    )
    got = values(df.select(parse_timestamp("v")), 0)
    assert got == [
        dt.datetime(2024, 3, 7),
        dt.datetime(2024, 3, 7),
        dt.datetime(2024, 7, 25),
        None,
        None,
        None,
        dt.datetime(2024, 3, 7, 5, 6),
        dt.datetime(2024, 3, 7, 10, 11, 12),
        None,
        None,
        None,
        None,
    ]
    assert df.select(parse_timestamp("v")).schema[0].dataType.simpleString() == "timestamp_ntz"


def test_parse_number_plain_decimals_and_stripping(spark):
    df = strings(
        spark,
        ["v"],
        [("$8.50",), ("31.5C",), ("31.5c",), ("1,200",), ("12d",), ("NaN",), ("5.",), (".5",), ("-1e3",), (" 7 ",), ("Infinity",), ("15%",), (None,)],
    )
    plain = values(df.select(parse_number("v")), 0)
    dollar = values(df.select(parse_number("v", strip_dollar=True)), 0)
    capital_c = values(df.select(parse_number("v", strip_capital_c=True)), 0)
    assert plain == [None, None, None, None, None, None, 5.0, 0.5, -1000.0, 7.0, None, None, None]
    assert dollar[0] == 8.5
    assert capital_c[1] == 31.5 and capital_c[2] is None


def test_parse_failure_flag(spark):
    df = strings(spark, ["v"], [(None,), ("soon",), ("   ",), ("2024-01-01",)])
    got = values(df.select(parse_failed(F.col("v"), parse_timestamp("v"))), 0)
    assert got == [0, 1, 1, 0]


def test_id_format_and_prefix_flags(spark):
    df = strings(spark, ["v"], [("ORD17",), ("ORD-17",), (None,), (" ord0012",), ("OR-17",), ("or-17",), ("  OR-9\t",)])
    assert values(df.select(missing_hyphen_flag("v")), 0) == [1, 0, 0, 0, 0, 0, 0]
    assert values(df.select(prefix_flag(clean_id("v"), "OR-")), 0) == [0, 0, 0, 0, 1, 0, 1]
