"""Forecasts, campaign paths, firmware, shifts, drift, survival and near IDs against plain Python.

The plain versions work row by row on the cleaned rows of small tables.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.timeline import latest_known
from ledgerloom.operators import attribution, demand, shifts
from ledgerloom.plans import jobs

DATASETS = ("sf0.001", "odd")
DAY = dt.timedelta(days=1)


@pytest.fixture(params=DATASETS)
def folder(request, test_data_dir):
    return f"{test_data_dir}/{request.param}"


def rows(df):
    return {tuple(r) for r in df.collect()}


def close(got, want):
    """Equal rows, doubles within rounding."""
    key = lambda r: [(v is not None, v) for v in r if not isinstance(v, float)]
    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        assert a == tuple(pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v for v in b)


def test_latest_known_carries_values_over_periods(spark):
    pick = random.Random(2)
    history = [(k, t, pick.choice([None, None, f"v{t}"])) for k in "ab" for t in pick.sample(range(400), 150)]
    df = spark.createDataFrame(history, "k string, t int, v string")
    for own in (True, False):
        got = {(r.k, r.t): r.known for r in latest_known(df, ["k"], F.floor(F.col("t") / 40), "t", "v", own).collect()}
        for k, t, _ in history:
            past = [(u, v) for j, u, v in history if j == k and v and (u <= t if own else u < t)]
            assert got[k, t] == (max(past)[1] if past else None)


def test_claim_firmware_matches_a_search_for_each_claim(spark, folder):
    lin = jobs.lineage(spark, folder)
    runs = defaultdict(dict)
    for u in jobs.silver_updates(lin).collect():
        if u.update_status == "success" and u.device_id_clean and u.update_ts_dt:
            own = runs[u.device_id_clean]
            own[u.update_ts_dt] = max(u.to_version, own.get(u.update_ts_dt, ""))
    claims = {c.claim_id: c for c in lin.silver_warranty.collect()}.values()
    end = max(c.claim_dt for c in claims if c.claim_dt)
    number, days = Counter(), defaultdict(float)
    for own in runs.values():
        times = sorted(own)
        for start, stop in zip(times, [*times[1:], end]):
            days[own[start]] += max((min(stop, end) - start) / DAY, 0)
    for c in claims:
        past = [t for t in runs[c.device_id_clean] if c.claim_dt and t <= c.claim_dt]
        number[runs[c.device_id_clean][max(past)] if past else None] += 1
    want = {(v, number[v], days.get(v), 1000 * number[v] / days[v] if days.get(v) else None) for v in {*number, *days}}
    close(rows(jobs.claim_firmware(spark, folder)), want)


def plain_paths(events):
    """Every visitor's campaigns and whether they led to a sale, walked event by event."""
    moments = defaultdict(lambda: defaultdict(lambda: [set(), False]))
    for e in events:
        visitor = ("customer", e.customer_id_clean) if e.customer_id_clean else ("session", e.session_id_clean)
        if e.event_ts_dt and visitor[1]:
            moment = moments[visitor][e.event_ts_dt]
            moment[0] |= {e.campaign_id_clean} - {None}
            moment[1] |= e.event_type == "purchase"
    for own in moments.values():
        path = []
        for _, (campaigns, bought) in sorted(own.items()):
            path += sorted(campaigns)
            if bought:
                yield path, True
                path = []
        yield path, False


def test_path_credit_matches_removing_each_campaign(spark, folder):
    events = jobs.lineage(spark, folder).silver_web_events
    paths = [(p, sold) for p, sold in plain_paths(events.collect()) if p]
    steps = Counter(s for p, sold in paths for s in zip([attribution.START, *p], [*p, attribution.SALE if sold else attribution.NO_SALE]))
    assert {(r.step, r.next_step): r.times for r in attribution.path_steps(events).collect()} == steps

    names = sorted({c for p, _ in paths for c in p})
    place = {n: i for i, n in enumerate([attribution.START, *names])}
    out = Counter()
    for (a, _), times in steps.items():
        out[a] += times

    def chance(without=None):
        """The share of paths that end with a sale if reaching ``without`` meant no sale."""
        a, b = np.eye(len(place)), np.zeros(len(place))
        for (step, after), times in steps.items():
            if step != without and after == attribution.SALE:
                b[place[step]] += times / out[step]
            elif step != without and after in place:
                a[place[step], place[after]] -= times / out[step]
        return np.linalg.solve(a, b)[0]

    got = {r.campaign_id: r for r in jobs.campaign_path_credit(spark, folder).collect()}
    sales = sum(sold for _, sold in paths)
    assert got.keys() == set(names) and sum(r.credit for r in got.values()) == pytest.approx(sales)
    for name in names[:: max(1, len(names) // 12)]:
        assert got[name].removal_effect == pytest.approx(1 - chance(name) / chance(), abs=1e-9)
        assert got[name].last_touch_sales == sum(sold and p[-1] == name for p, sold in paths)


def test_paths_without_sales_give_no_credit():
    steps = [(attribution.START, "a", 2), ("a", attribution.NO_SALE, 2)]
    assert attribution.removal_credit(steps) == [("a", None, 0.0, 0)] and attribution.removal_credit([]) == []


def test_survival_matches_a_count_of_devices(spark, folder):
    lin = jobs.lineage(spark, folder)
    types = {p.product_id: p.product_type for p in lin.raw("dim_product").collect()}
    known = {}
    for d in lin.silver_device.collect():
        if d.device_id_clean and d.activated_dt:
            row = (d.activated_dt, d.product_id_clean is None, d.product_id_clean or "")
            known[d.device_id_clean] = min(row, known.get(d.device_id_clean, row))
    claims = [c for c in lin.silver_warranty.collect() if c.claim_dt]
    end, dated = max(c.claim_dt for c in claims).date(), defaultdict(list)
    for c in claims:
        dated[c.device_id_clean].append(c.claim_dt.date())
    ages = defaultdict(list)
    for device, (start, _, product) in known.items():
        later = [day for day in dated[device] if day >= start.date()]
        if start.date() <= end:
            ages[types.get(product)].append(((min(later, default=end) - start.date()).days, bool(later)))
    want = set()
    for kind, own in ages.items():
        left = 1.0
        for age in sorted({a for a, claimed in own if claimed}):
            risk, hit = sum(a >= age for a, _ in own), sum(a == age and claimed for a, claimed in own)
            left *= 1 - hit / risk
            want.add((kind, age, risk, hit, left))
    close(rows(jobs.warranty_survival(spark, folder)), want)


def one_error(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def test_near_order_ids_match_all_pairs(spark):
    from ledgerloom.operators.near_ids import order_id_candidates

    pick = random.Random(4)
    words = lambda n: ["".join(pick.choices("ab-é😀", k=pick.randint(0, 5))) for _ in range(n)]
    ids, used = [*words(60), None], {"fact_support": [*words(50), None], "fact_shipments": [*words(50), "", "aa"]}
    table = lambda values: spark.createDataFrame([(v,) for v in values], "order_id_clean string")
    want = set()
    for source, own in used.items():
        for orphan, times in Counter(own).items():
            near = {i for i in ids if i is not None and orphan is not None and orphan not in ids and one_error(i, orphan)}
            want |= {(source, orphan, i, times, len(near)) for i in near}
    assert len(want) > 50 and rows(order_id_candidates({s: table(v) for s, v in used.items()}, table(ids))) == want


def test_order_id_candidates_are_one_error_away(spark, folder):
    found = jobs.order_id_candidates(spark, folder).collect()
    assert found and {r.source for r in found} <= {"fact_shipments", "fact_warranty_claims", "fact_support"}
    assert all(one_error(r.orphan_id, r.candidate_id) for r in found)


def best_split(hits, rows_):
    """The cheapest of all splits, by trying each."""

    def cost(h, n):
        return -2 * sum(k * math.log(k / n) for k in (h, n - h) if k)

    days = len(rows_)
    options = []
    for size in range(days):
        for inner in combinations(range(1, days), size):
            ends = [*inner, days]
            total = sum(cost(sum(hits[a:b]), sum(rows_[a:b])) for a, b in zip([0, *inner], ends)) + 3 * math.log(days) * size
            options.append((round(total, 7), size, [0, *inner]))
    return min(options)[2]


def test_level_periods_match_all_splits():
    dice = np.random.default_rng(6)
    found = 0
    for _ in range(60):
        size = int(dice.integers(1, 11))
        n = dice.integers(1, 60, size)
        h = dice.binomial(n, np.where(np.arange(size) < size // 2, 0.05, dice.choice([0.05, 0.6])))
        split = shifts.level_periods(h, n)
        assert split == best_split(h.tolist(), n.tolist())
        found += len(split) > 1
    assert found > 10


def test_planted_shift_is_found_and_a_flat_series_has_none():
    dice = np.random.default_rng(1)
    n = np.full(700, 200)
    flat, risen = np.full(700, 0.02), np.where(np.arange(700) < 430, 0.02, 0.05)
    assert shifts.level_periods(dice.binomial(n, flat), n) == [0]
    split = shifts.level_periods(dice.binomial(n, risen), n)
    assert len(split) == 2 and abs(split[1] - 430) <= 5


def test_health_shifts_cover_all_days(spark, folder):
    daily = jobs.device_health_daily(spark, folder).where("telemetry_date IS NOT NULL AND crash_rate IS NOT NULL")
    want = {(r.product_type, r.first, r.last) for r in daily.groupBy("product_type").agg(F.min("telemetry_date").alias("first"), F.max("telemetry_date").alias("last")).collect()}
    got = sorted(jobs.device_health_shifts(spark, folder).where("measure = 'crash'").collect(), key=lambda r: (r.product_type or "", r.from_date))
    spans = set()
    for kind, own in groupby(got, key=lambda r: r.product_type):
        own = list(own)
        assert own[0].change is None and all(a.to_date < b.from_date and b.change is not None for a, b in zip(own, own[1:]))
        spans.add((kind, own[0].from_date, own[-1].to_date))
    assert spans == want


def test_drift_from_merged_summaries_is_within_the_rank_error(spark, folder):
    lin = jobs.lineage(spark, folder)
    types = shifts.device_types(lin.silver_device, lin.raw("dim_product"))
    readings = lin.silver_telemetry.where("temp_c_num IS NOT NULL AND telemetry_ts_dt IS NOT NULL").join(types, "device_id_clean", "left")
    months = defaultdict(list)
    for r in readings.select("product_type", F.trunc("telemetry_ts_dt", "month").alias("month"), "temp_c_num").collect():
        months[r.product_type, r.month.year * 12 + r.month.month].append(r.temp_c_num)
    # Two deliveries, summed up apart.
    parts = [lin.silver_telemetry.where(f"telemetry_id % 2 = {i}") for i in (0, 1)]
    summaries = [shifts.temperature_summaries(p, lin.silver_device, lin.raw("dim_product")) for p in parts]
    got = shifts.health_drift(summaries[0].union(summaries[1])).collect()
    assert len(got) == len(months)
    for r in got:
        at = r.month.year * 12 + r.month.month
        own = np.sort(months[r.product_type, at])
        assert r.readings == len(own)
        for share, value in ((0.5, r.p50_temp_c), (0.95, r.p95_temp_c)):
            rank = math.ceil(share * len(own))
            assert (own < value).sum() + 1 - 0.01 * len(own) <= rank <= (own <= value).sum() + 0.01 * len(own)
        before = np.sort([t for back in (1, 2, 3) for t in months.get((r.product_type, at - back), [])])
        if not len(before):
            assert r.drift is None
            continue
        points = np.concatenate([own, before])
        gap = np.searchsorted(own, points, "right") / len(own) - np.searchsorted(before, points, "right") / len(before)
        assert r.drift == pytest.approx(np.abs(gap).max(), abs=0.02)


def test_demand_forecast_keeps_to_the_mean_of_flat_series_and_follows_a_trend():
    dice = np.random.default_rng(8)
    flat = dice.normal(100, 8, 24)
    assert demand.forecast(flat) == pytest.approx(np.full(3, flat.mean()))
    rising = 50 + 10.0 * np.arange(24)
    assert np.abs(demand.forecast(rising) - [290, 300, 310]).max() < 25
    season = np.tile(np.arange(12.0) * 10, 4)
    assert demand.forecast(season) == pytest.approx([0, 10, 20], abs=1e-6)
    assert demand.forecast(np.array([])).tolist() == [0, 0, 0]


def test_demand_forecast_backtest(spark, folder):
    lin = jobs.lineage(spark, folder)
    types = {p.product_id: p.product_type for p in lin.raw("dim_product").collect()}
    units = defaultdict(Counter)
    for o in lin.silver_orders.collect():
        if o.order_dt and o.product_id_clean in types:
            units[types[o.product_id_clean]][o.order_dt.year * 12 + o.order_dt.month] += o.units_sold_num or 0
    last, first = max(max(u) for u in units.values()), min(min(u) for u in units.values())
    got = jobs.demand_forecast(spark, folder).collect()
    error = plain = 0
    assert len(got) == 6 * len(units)
    for r in got:
        at = r.month.year * 12 + r.month.month
        assert r.month.day == 1 and r.forecast_units >= 0 and r.kind == ("forecast" if at > last else "backtest")
        assert r.actual_units == (None if at > last else pytest.approx(units[r.product_type][at]))
        if at <= last:
            past = [units[r.product_type][m] for m in range(first, last - 2)]
            error += abs(r.forecast_units - r.actual_units)
            plain += abs(np.mean(past) - r.actual_units)
    assert error <= 1.25 * plain


def test_revenue_drivers_name_the_planted_segment(spark, scratch):
    from ledgerloom.operators.drivers import revenue_change_drivers

    pick, start, book = random.Random(9), dt.datetime(2025, 1, 1), []
    for i in range(4000):
        now, country, product, channel = i % 2, pick.choice(["DE", "FR"]), pick.choice(["P1", "P2", "P9"]), pick.choice(["C1", "C2"])
        revenue = 100.0 if (now and country == "DE" and product == "P1") else 20.0
        book.append((country, product, channel, start + dt.timedelta(days=pick.randint(0, 89) + 90 * now), revenue))
    book += [("DE", "P1", "C1", start + dt.timedelta(days=179), 20.0), ("DE", "P1", "C1", start - DAY, 1e9), ("DE", "P1", "C1", None, 1e9)]
    orders = spark.createDataFrame(book, "customer_id_clean string, product_id_clean string, sales_channel_id_clean string, order_dt timestamp_ntz, revenue double")
    product = spark.createDataFrame([("P1", "Speaker", "Pro"), ("P2", "Phones", "Pro")], "product_id string, product_type string, product_line string")
    channel = spark.createDataFrame([("C1", "Shop"), ("C2", "Web")], "sales_channel_id string, channel_name string")
    spark.createDataFrame([("DE", "DE", "Home"), ("FR", "FR", None)], "customer_id_clean string, country string, segment string").coalesce(1).write.parquet(f"{scratch}/drivers")
    got = revenue_change_drivers(orders, product, channel, spark.read.parquet(f"{scratch}/drivers")).collect()
    assert len(got) == 20
    top = {(r.product_type, r.country) for r in got[:4]}
    assert (got[0].product_type, got[0].product_line, got[0].country) in {("Speaker", None, "DE"), ("Speaker", None, None)} and ("Speaker", "DE") in top

    def label(row):
        names = {"P1": ("Speaker", "Pro"), "P2": ("Phones", "Pro")}.get(row[1], ("UNKNOWN", "UNKNOWN"))
        return [*names, {"C1": "Shop", "C2": "Web"}[row[2]], row[0], {"DE": "Home", "FR": "UNKNOWN"}[row[0]]]

    sums, total = defaultdict(lambda: [0.0, 0.0]), [0.0, 0.0]
    for row in book:
        age = 179 - (row[3] - start).days if row[3] else 999
        if age < 180:
            now = age < 90
            total[now] += row[4]
            for size in (1, 2, 3):
                for chosen in combinations(range(5), size):
                    values = label(row)
                    sums[tuple(v if i in chosen else None for i, v in enumerate(values))][now] += row[4]
    want = sorted(((-abs(round(n - b * total[1] / total[0], 2)), 5 - k.count(None), [(v is not None, v or "") for v in k], k, b, n) for k, (b, n) in sums.items()))[:20]
    assert [tuple(r)[:7] for r in got] == [(*w[3], pytest.approx(w[4]), pytest.approx(w[5])) for w in want]


def test_campaign_path_credit_reads_the_events_once(spark):
    from ledgerloom.operators.attribution import campaign_path_credit

    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for pdf in batches:
            read.add(len(pdf))
            yield pdf

    events = spark.range(100).selectExpr(
        "concat('CUS-', id % 10) AS customer_id_clean", "'S' AS session_id_clean", "timestamp'2024-01-01' + make_dt_interval(id) AS event_ts_dt",
        "concat('CAM-', id % 3) AS campaign_id_clean", "if(id % 7 = 0, 'purchase', 'view') AS event_type",
    )
    credit = campaign_path_credit(events.mapInPandas(count, events.schema)).collect()
    assert sum(r.last_touch_sales for r in credit) == 15
    assert read.value == 100
