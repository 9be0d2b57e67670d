"""Credit for purchases along visitors' paths through campaigns, by a Markov chain."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.timeline import latest_known
from ledgerloom.session import cut_lineage

#: Steps of a path that are no campaign. Cleaned campaign IDs never start with a space.
START, SALE, NO_SALE = " start", " sale", " no sale"
CREDIT = "campaign_id string, removal_effect double, credit double, last_touch_sales long"


def path_steps(events: DataFrame) -> DataFrame:
    """How often each step follows another: (step, next_step, times).

    A path lists a visitor's campaigns up to a purchase; what follows starts a new
    one. Moments, not events, are put in order, so repeated events don't matter.
    """
    visitor = F.when(F.col("customer_id_clean").isNotNull(), F.struct(F.lit("customer").alias("kind"), F.col("customer_id_clean").alias("id"))).when(
        F.col("session_id_clean").isNotNull(), F.struct(F.lit("session").alias("kind"), F.col("session_id_clean").alias("id"))
    )
    bought = F.col("event_type") == "purchase"
    moments = (
        events.where(F.col("event_ts_dt").isNotNull() & (F.col("campaign_id_clean").isNotNull() | bought))
        .select(visitor.alias("visitor"), F.col("event_ts_dt").alias("at"), "campaign_id_clean", bought.alias("bought"))
        .where("visitor IS NOT NULL")
        .groupBy("visitor.kind", "visitor.id", "at")
        .agg(F.array_sort(F.collect_set("campaign_id_clean")).alias("campaigns"), F.bool_or("bought").alias("bought"))
        .withColumn("steps", F.concat("campaigns", F.when(F.col("bought"), F.array(F.lit(SALE))).otherwise(F.array().cast("array<string>"))))
        .select("kind", "id", "at", "steps", F.element_at("steps", -1).alias("last"))
    )
    # Several steps below read the moments; stored, the events are parsed and grouped once.
    moments = cut_lineage(moments)
    known = latest_known(moments, ["kind", "id"], F.trunc("at", "month"), "at", "last", own=False)
    before = F.when(F.col("known") == SALE, START).otherwise(F.coalesce("known", F.lit(START)))
    pairs = F.zip_with(F.concat(F.array(before), "steps"), "steps", lambda a, b: F.struct(a.alias("step"), b.alias("next_step")))
    walked = known.select(F.inline(pairs))
    ends = moments.groupBy("kind", "id").agg(F.max_by("last", "at").alias("step")).where(F.col("step") != SALE).select("step", F.lit(NO_SALE))
    return (
        walked.where(F.col("next_step").isNotNull() & ~((F.col("step") == START) & (F.col("next_step") == SALE)))
        .union(ends).groupBy("step", "next_step").agg(F.count("*").alias("times"))
    )


def removal_credit(steps: list[tuple[str, str, int]]) -> list[tuple[str, float | None, float, int]]:
    """(campaign, removal effect, credit, last-touch sales) from counted steps.

    In a Markov chain, the share of paths lost without a campaign is the chance to
    ever reach it times the chance of a sale from there. One matrix inverse gives both.
    """
    names = sorted({s for step in steps for s in step[:2]} - {START, SALE, NO_SALE}, key=str.encode)
    if not names:
        return []
    place = {name: i for i, name in enumerate([START, *names, SALE, NO_SALE])}
    times = np.zeros((len(place), len(place)))
    for step, after, count in steps:
        times[place[step], place[after]] += count
    inner = len(names) + 1
    share = times[:inner] / times[:inner].sum(axis=1, keepdims=True)
    visits = np.linalg.inv(np.eye(inner) - share[:, :inner])
    sale = visits @ share[:, inner]
    last = times[1:inner, inner].astype(int).tolist()
    if not sum(last):
        return [(name, None, 0.0, 0) for name in names]
    reached = visits[0, 1:] / np.diag(visits)[1:]
    effect = reached * sale[1:] / sale[0]
    credit = sum(last) * effect / effect.sum()
    return [(n, round(float(e), 12), round(float(c), 12), t) for n, e, c, t in zip(names, effect, credit, last)]


def campaign_path_credit(events: DataFrame) -> DataFrame:
    """Purchases credited to all campaigns on the way to them, by what would be lost without each.

    Only the counted steps between campaigns reach the driver: at most the square of
    the number of campaigns, however many events there are.
    """
    steps = [tuple(r) for r in path_steps(events).collect()]
    return events.sparkSession.createDataFrame(removal_credit(steps), CREDIT)
