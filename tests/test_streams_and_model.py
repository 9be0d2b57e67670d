"""Incremental jobs equal their batch versions; the lateness model beats chance."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from ledgerloom.operators import lateness
from ledgerloom.plans import jobs
from ledgerloom.streaming import orders, streams


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_web_funnel_stream_equals_batch_and_restarts_cleanly(spark, sf0001):
    batch = _rows(jobs.funnel_daily_events(spark, sf0001))
    assert _rows(streams.web_funnel_stream(spark, sf0001)) == batch
    assert _rows(streams.web_funnel_stream(spark, sf0001)) == batch


def _extracts_of_events(spark, sf0001, scratch):
    """A new extract folder without events yet, and the events in two halves."""
    folder = tempfile.mkdtemp(prefix="extracts-", dir=scratch)
    for name in ("dim_product", "dim_sales_channel"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    os.mkdir(f"{folder}/fact_web_events.parquet")
    events = spark.read.parquet(f"{sf0001}/fact_web_events.parquet").toArrow()
    half = events.num_rows // 2
    return folder, events.slice(0, half), events.slice(half)


def test_telemetry_stream_equals_batch(spark, sf0001):
    def rounded(rows):
        return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]

    batch = rounded(_rows(jobs.device_health_daily(spark, sf0001)))
    assert rounded(_rows(streams.telemetry_health_stream(spark, sf0001))) == batch


def test_kpi_and_health_streams_equal_batch(spark, sf0001):
    kpi = _rows(jobs.kpi_daily(spark, sf0001))
    assert [r[:2] + r[3:] for r in _rows(streams.kpi_daily_stream(spark, sf0001))] == [r[:2] + r[3:] for r in kpi]
    assert _rows(streams.data_health_stream(spark, sf0001)) == _rows(jobs.data_health(spark, sf0001))


def _states_row_by_row(spark, folder):
    """The state of every order, summed up in plain Python from the silver rows."""
    found = {}
    for table in ("orders", "shipments"):
        for row in getattr(jobs, f"silver_{table}")(spark, folder).toLocalIterator():
            if row.order_id_clean is None:
                continue
            state = found.setdefault(row.order_id_clean, {"orders": 0, "shipments": 0, "revenue": 0.0, "returned": 0, "order": [], "promised": [], "actual": []})
            state[table] += 1
            if table == "orders":
                state["order"].append(row.order_dt)
                state["revenue"] += (row.units_sold_num or 0) * (row.net_unit_price_num or 0)
                state["returned"] |= int(row.return_flag == 1)
            else:
                state["promised"].append(row.promised_dt)
                state["actual"].append(row.actual_dt)
    out = []
    for key, s in found.items():
        known = {name: [d for d in s[name] if d] for name in ("order", "promised", "actual")}
        first, promised, actual = min(known["order"], default=None), max(known["promised"], default=None), max(known["actual"], default=None)
        late = int(bool(promised and actual and actual > promised))
        out.append((key, s["orders"], s["shipments"], first, round(s["revenue"], 4), promised, actual, s["returned"], late))
    return sorted(out)


def test_order_states_do_not_depend_on_batches_or_arrival(spark, sf0001, scratch):
    folder = tempfile.mkdtemp(prefix="extracts-", dir=scratch)
    rows = {name: spark.read.parquet(f"{sf0001}/{name}.parquet").toArrow() for name in ("fact_orders", "fact_shipments")}
    for name in rows:
        os.mkdir(f"{folder}/{name}.parquet")
    half = {name: table.num_rows // 2 for name, table in rows.items()}
    # All shipments but few of their orders come first, then the other orders.
    pq.write_table(rows["fact_orders"].slice(0, 10), f"{folder}/fact_orders.parquet/a.parquet")
    pq.write_table(rows["fact_shipments"].slice(half["fact_shipments"]), f"{folder}/fact_shipments.parquet/a.parquet")
    rounded = lambda df: sorted(tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect())
    assert rounded(orders.order_state_log(spark, folder)) == _states_row_by_row(spark, folder)
    pq.write_table(rows["fact_orders"].slice(10), f"{folder}/fact_orders.parquet/b.parquet")
    pq.write_table(rows["fact_shipments"].slice(0, half["fact_shipments"]), f"{folder}/fact_shipments.parquet/b.parquet")
    for _ in range(2):
        # A later session takes in the new files once, and then nothing.
        assert rounded(orders.order_state_log(spark.newSession(), folder)) == _states_row_by_row(spark, folder)


def _planted_orders(spark):
    """Made-up shipped orders: carrier "Slow" and short promised lead times run late."""
    import datetime as dt
    import random

    rng = random.Random(11)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for i in range(3000):
        order_dt = start + dt.timedelta(hours=3 * i)
        carrier = rng.choice(["Slow", "Fast", "Steady"])
        lead = rng.choice([2, 3, 4, 5, 6])
        ship_dt = order_dt + dt.timedelta(days=1)
        promised = ship_dt + dt.timedelta(days=lead)
        risk = (0.7 if carrier == "Slow" else 0.1) + (0.2 if lead <= 3 else 0.0)
        late = rng.random() < risk
        actual = promised + dt.timedelta(days=1 if late else -1)
        rows.append((f"O{i}", order_dt, ship_dt, promised, actual, carrier, f"WH-{i % 4}", "SC1", "P1", 2.0, 10.0, 0.1, int(late)))
    schema = (
        "order_id_clean string, order_dt timestamp_ntz, ship_dt timestamp_ntz, promised_dt timestamp_ntz, "
        "actual_dt timestamp_ntz, carrier string, warehouse_id string, sales_channel_id_clean string, "
        "product_id_clean string, units_sold_num double, net_unit_price_num double, "
        "discount_pct_num double, is_late int"
    )
    return spark.createDataFrame(rows, schema)


def test_lateness_model_learns_a_planted_signal_on_later_orders(spark):
    channel = spark.createDataFrame([("SC1", "Web")], "sales_channel_id string, channel_name string")
    product = spark.createDataFrame([("P1", "Soundbar")], "product_id string, product_type string")
    features = lateness.lateness_features(_planted_orders(spark), channel, product)
    _, train, holdout = lateness.split_by_time(features, 0.25)
    model = lateness.fit_lateness_model(train)
    assert lateness.holdout_auc(model, holdout) > 0.8


def test_lateness_model_is_calibrated_on_test_tables(spark, test_data_dir):
    lin = jobs.lineage(spark, f"{test_data_dir}/sf0.01")
    scored = jobs.late_delivery_model(spark, f"{test_data_dir}/sf0.01")
    delivered = scored.where("is_late IS NOT NULL")
    predicted, observed = delivered.selectExpr("avg(late_probability)", "avg(is_late)").first()
    assert abs(predicted - observed) < 0.05
    assert scored.count() > 0 and lin is not None
