"""Approximate counts against exact ones; late events against a row-by-row scan.

All rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.operators import sketches
from ledgerloom.plans import jobs


def test_daily_sessions_estimate_is_close(spark, sf0001):
    events = jobs.lineage(spark, sf0001).silver_web_events
    est = sketches.approx_daily_sessions(events)
    exact = events.groupBy(F.to_date("event_ts_dt").alias("event_date")).agg(
        F.count_distinct("session_id_clean").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = est.join(exact, est["event_date"].eqNullSafe(exact["event_date"])).collect()
    assert rows
    for r in rows:
        assert r["events"] == r["n"]
        assert abs(r["sessions_est"] - r["exact"]) <= max(0.01 * r["exact"], 0.5)


def test_days_late_quantiles_rank_error(spark, sf0001):
    of = jobs.order_fulfillment(spark, sf0001)
    quantiles = {r["carrier"]: r for r in sketches.days_late_quantiles(of).collect()}
    values = {}
    for r in of.where("days_late IS NOT NULL").select("carrier", "days_late").collect():
        values.setdefault(r[0] or "UNKNOWN", []).append(r[1])
    for carrier, vals in values.items():
        vals.sort()
        n = len(vals)
        q = quantiles[carrier]
        assert q["n"] == n
        for p, got in ((0.5, q["p50_days_late"]), (0.9, q["p90_days_late"])):
            import math

            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(rank - target) for rank in ranks) <= max(0.01 * n, 1)


def _brute_late(rows, delay_seconds=3600):
    out, seen = [], None
    for event_id, session, ts in rows:
        if ts is not None:
            if seen is not None and (seen - ts).total_seconds() > delay_seconds:
                out.append((event_id, session, ts, seen, int((seen - ts).total_seconds())))
            seen = ts if seen is None else max(seen, ts)
    return out
