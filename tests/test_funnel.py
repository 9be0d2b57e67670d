"""Strict and event-count funnels.

All rows below are made up for these tests.
"""

from __future__ import annotations

from conftest import strings
from ledgerloom.operators import funnel, silver

EVENT_SCHEMA = (
    "event_id bigint, event_ts string, event_type string, session_id string, customer_id string, "
    "order_id string, product_id string, campaign_id string, sales_channel_id string, event_value string"
)


def _dims(spark):
    product = strings(spark, ["product_id", "product_type"], [("P1", "Soundbar")])
    channel = strings(spark, ["sales_channel_id", "channel_name"], [("SC1", "Web")])
    return product, channel


def _enriched(spark, rows):
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    product, channel = _dims(spark)
    return funnel.web_event_enrichment(silver.silver_web_events(events), product, channel)


def test_strict_funnel_gates_stages(spark):
    day = "2024-01-01 10:00"
    rows = [
        (1, day, "product_view", "S1", None, None, "P1", None, "SC1", None),
        (2, day, "add_to_cart", "S1", None, None, "P1", None, "SC1", None),
        (3, day, "purchase", "S1", None, None, "P1", None, "SC1", None),
        (4, day, "add_to_cart", "S2", None, None, "P1", None, "SC1", None),
        (5, day, "purchase", "S2", None, None, "P1", None, "SC1", None),
        (6, day, "product_view", "S3", None, None, "P1", None, "SC1", None),
        (7, day, "purchase", "S3", None, None, "P1", None, "SC1", None),
        (8, day, "ADD_TO_CART", "S3", None, None, "P1", None, "SC1", None),
    ]
    strict = funnel.funnel_daily_strict(funnel.session_stage_flags(_enriched(spark, rows))).first()
    assert (strict["product_view"], strict["add_to_cart"], strict["purchase"]) == (2, 1, 1)
    assert strict["pv_to_atc_rate"] == 0.5 and strict["atc_to_purchase_rate"] == 1.0


def test_event_funnel_counts_events_and_drops_unknown_keys(spark):
    day = "2024-01-01 10:00"
    rows = [
        (1, day, "product_view", "S1", None, None, "P1", None, "SC1", None),
        (2, day, "add_to_cart", "S1", None, None, "P1", None, "SC1", None),
        (3, day, "add_to_cart", "S1", None, None, "P1", None, "SC1", None),
        (None, day, "add_to_cart", "S1", None, None, "P1", None, "SC1", None),
        (4, day, "product_view", "S2", None, None, "P-unknown", None, "SC1", None),
    ]
    enriched = _enriched(spark, rows)
    events = funnel.funnel_daily_events(enriched).collect()
    assert len(events) == 1
    assert (events[0]["product_view"], events[0]["add_to_cart"]) == (1, 2)
    assert events[0]["pv_to_atc_rate"] == 2.0
    strict = funnel.funnel_daily_strict(funnel.session_stage_flags(enriched))
    assert strict.count() == 2  # the unknown product keeps a NULL-type group


def test_strict_funnel_laws_on_test_tables(spark, sf0001):
    from ledgerloom.plans import jobs

    strict = jobs.funnel_daily_strict(spark, sf0001)
    broken = strict.where(
        "purchase > add_to_cart OR add_to_cart > product_view "
        "OR pv_to_atc_rate > 1 OR atc_to_purchase_rate > 1"
    )
    assert broken.count() == 0
