"""Warehouse tables, CSV ingest and export, and whole-warehouse jobs.

All rows below are made up for these tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import strings
from ledgerloom.plans import refresh
from ledgerloom.sources.extracts import MissingExtractError
from ledgerloom.sources.warehouse import Warehouse


def test_overwrite_replaces_data_and_schema(spark):
    wh = Warehouse(spark)
    wh.ensure_layers()
    wh.write(spark.range(5).withColumn("note", F.lit("old")), "raw", "swap_test")
    rows = wh.write(strings(spark, ["a", "b"], [("x", "y")]), "raw", "swap_test")
    back = wh.table("raw", "swap_test")
    assert rows == 1 and back.columns == ["a", "b"] and back.count() == 1


def test_reload_aligns_by_name_and_keeps_schema(spark):
    wh = Warehouse(spark)
    wh.ensure_layers()
    target = spark.createDataFrame([(1, "a", "n")], "id bigint, name string, note string")
    wh.write(target, "silver", "reload_test")
    wh.reload(strings(spark, ["NAME", "Id"], [("b", "2"), ("c", "3")]), "silver", "reload_test")
    back = wh.table("silver", "reload_test")
    assert back.schema.simpleString() == "struct<id:bigint,name:string,note:string>"
    assert sorted(tuple(r) for r in back.collect()) == [(2, "b", None), (3, "c", None)]
    with pytest.raises(ValueError):
        wh.reload(strings(spark, ["id", "extra"], [("1", "x")]), "silver", "reload_test")


def test_scan_selects_listed_columns_and_rejects_unknown(spark):
    wh = Warehouse(spark)
    wh.ensure_layers()
    wh.write(strings(spark, ["a", "b", "c"], [("1", "2", "3")]), "raw", "scan_test")
    assert wh.table("raw", "scan_test", ["c", "a"]).columns == ["c", "a"]
    with pytest.raises(ValueError):
        wh.table("raw", "scan_test", ["nope"])


def test_missing_extract_stops_the_load_naming_it(spark, scratch, sf0001):
    with pytest.raises(MissingExtractError, match="fact_nothing"):
        refresh.load_raw(spark, sf0001, ["dim_product", "fact_nothing"])


def test_refresh_twice_gives_the_same_tables(spark, sf0001):
    def table_rows(name):
        return sorted((tuple(r) for r in spark.table(name).collect()), key=repr)

    first = sorted(tuple(r) for r in refresh.warehouse_refresh(spark, sf0001).collect())
    gold = table_rows("gold.device_health_daily")
    second = sorted(tuple(r) for r in refresh.warehouse_refresh(spark, sf0001).collect())
    assert first == second
    assert gold == table_rows("gold.device_health_daily")
    assert dict(((l, t), c) for l, t, c in first)[("gold", "order_fulfillment")] == dict(
        ((l, t), c) for l, t, c in first
    )[("raw", "fact_orders")]


def test_published_funnel_view_follows_gold_rebuild(spark, sf0001):
    refresh.refresh(spark, sf0001)
    refresh.publish(spark)
    strict = spark.table("mart.funnel_daily").where("purchase IS NOT NULL").count()
    assert strict > 0
    refresh.rebuild_funnel_with_events(spark)
    assert spark.table("mart.funnel_daily").where("purchase IS NOT NULL").count() == 0
    assert spark.table("gold.funnel_daily").columns[-3] == "purchase"
