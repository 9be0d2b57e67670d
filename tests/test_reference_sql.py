"""Spark jobs against the independently written DuckDB reference SQL.

Run over the sf0.01 tables and over the small "odd" copy, which holds NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb
import pytest

from ledgerloom.plans import jobs
from ledgerloom.plans.reference_sql import REFERENCE_SQL

# Queries whose row order is part of the result.
ORDERED = {
    "revenue_by_product_type",
    "late_rate_by_carrier",
    "worst_shipping_lanes",
    "top_sales_segments",
    "latest_kpi_days",
    "top_roas",
    "worst_forecast_segments",
    "data_health_report",
    "return_rate_by_channel",
    "best_campaigns",
    "funnel_hotspots",
    "quality_hotspots",
}


def _norm(value):
    if isinstance(value, (float, Decimal)):
        return float(f"{float(value):.10g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _rows(rows, ordered):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=repr)


DATASETS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def duck(test_data_dir):
    connections = {}
    for dataset in DATASETS:
        con = duckdb.connect()
        for path in glob.glob(f"{test_data_dir}/{dataset}/*.parquet"):
            name = os.path.basename(path).removesuffix(".parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        connections[dataset] = con
    return connections


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, duck, test_data_dir, name, dataset):
    spark_df = getattr(jobs, name)(spark, f"{test_data_dir}/{dataset}")
    ref = duck[dataset].execute(REFERENCE_SQL[name])
    ref_columns = [d[0] for d in ref.description]
    assert spark_df.columns == ref_columns
    expected = _rows(ref.fetchall(), name in ORDERED)
    got = _rows(spark_df.collect(), name in ORDERED)
    assert len(got) == len(expected)
    assert got == expected
