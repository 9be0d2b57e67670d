"""Mart definitions: one Spark SQL query per mart over gold and silver inputs.

Each mart is written once, as SQL with ``{placeholders}`` for its inputs.
The same text serves two purposes:

* as a DataFrame function, where the placeholders are bound to DataFrames
  (``spark.sql(text, order_fulfillment=df)``), and
* as a published view, ``CREATE OR REPLACE VIEW mart.<name>``, where they
  are bound to warehouse tables, so the view always reads the current gold
  and silver data.

Money is summed as exact decimals (then returned as double), so totals do
not depend on partitioning. Rates are rounded half away from zero and typed
as ``decimal(10, s)``;
dimension lookups are left joins on the raw dimension key, where NULL
never matches. The dimensions are small, fixed tables: the planner
broadcasts them after checking their size, and falls back to a shuffle
join if they ever outgrow the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.rates import money_sum_sql, rate

# Rows without an order time are dropped as one group after aggregating;
# testing an aggregate keeps the optimizer from pushing the test below the
# projection, where it would parse every order date a second time.
KPI_DAILY_SQL = f"""
SELECT to_date(order_dt) AS date,
       count(DISTINCT order_id_clean) AS orders,
       {money_sum_sql("revenue")} AS revenue,
       TRY_CAST(round(try_divide(count_if(return_flag = 1), count(*)), 4) AS DECIMAL(10,4)) AS return_rate,
       TRY_CAST(round(try_divide(count_if(is_late = 0), count(*)), 4) AS DECIMAL(10,4)) AS on_time_rate,
       TRY_CAST(round(avg(days_late), 2) AS DECIMAL(10,2)) AS avg_days_late
FROM {{order_fulfillment}}
GROUP BY to_date(order_dt)
HAVING bool_and(order_dt IS NOT NULL)
"""

SHIPPING_SLA_SQL = """
SELECT coalesce(carrier, 'UNKNOWN') AS carrier,
       coalesce(warehouse_id, 'UNKNOWN') AS warehouse_id,
       count(*) AS shipments,
       TRY_CAST(round(avg(is_late), 4) AS DECIMAL(10,4)) AS late_rate,
       TRY_CAST(round(avg(days_late), 2) AS DECIMAL(10,2)) AS avg_days_late,
       count_if(is_late = 1) AS late_shipments
FROM {order_fulfillment}
GROUP BY coalesce(carrier, 'UNKNOWN'), coalesce(warehouse_id, 'UNKNOWN')
"""

SALES_MIX_SQL = f"""
SELECT f.sales_channel_id_clean AS sales_channel_id,
       c.channel_name,
       p.product_type,
       count(DISTINCT f.order_id_clean) AS orders,
       {money_sum_sql("f.revenue")} AS revenue,
       TRY_CAST(round(try_divide(count_if(f.return_flag = 1), count(*)), 4) AS DECIMAL(10,4)) AS return_rate,
       TRY_CAST(round(avg(f.is_late), 4) AS DECIMAL(10,4)) AS late_rate
FROM {{order_fulfillment}} f
LEFT JOIN (SELECT sales_channel_id, channel_name FROM {{sales_channel}}) c
       ON f.sales_channel_id_clean = c.sales_channel_id
LEFT JOIN (SELECT product_id, product_type FROM {{product}}) p
       ON f.product_id_clean = p.product_id
GROUP BY f.sales_channel_id_clean, c.channel_name, p.product_type
"""

# Spend is text: NULL counts as 0; surrounding spaces are ignored; a value
# starting with "$" has every "$" removed; it is then read as an exact
# decimal. Anything else stops the job (``on_bad_spend="fail"``) or counts
# as 0 (``on_bad_spend="zero"``).
_SPEND_TEXT = (
    "CASE WHEN startswith(trim(spend), '$') THEN replace(trim(spend), '$', '') "
    "ELSE trim(spend) END"
)
_SPEND_VALUE = {
    "fail": f"""CASE WHEN spend IS NULL THEN CAST(0 AS DECIMAL(18,4))
                     WHEN try_cast({_SPEND_TEXT} AS DECIMAL(18,4)) IS NULL
                     THEN raise_error(concat('unreadable spend value: ', spend))
                     ELSE try_cast({_SPEND_TEXT} AS DECIMAL(18,4)) END""",
    "zero": f"coalesce(try_cast({_SPEND_TEXT} AS DECIMAL(18,4)), CAST(0 AS DECIMAL(18,4)))",
}

_ATTRIBUTED_SUM = money_sum_sql("p.attributed_revenue")

_MARKETING_TEMPLATE = """
WITH perf AS (
  SELECT campaign_id, region, impressions, clicks, conversions, attributed_revenue,
         {spend_value} AS spend_value
  FROM {{campaign_performance}}
),
totals AS (
  SELECT p.campaign_id, c.campaign_name, c.objective, p.region,
         sum(p.impressions) AS impressions,
         sum(p.clicks) AS clicks,
         sum(p.conversions) AS conversions,
         TRY_CAST(sum(p.spend_value) AS DECIMAL(18,4)) AS spend,
         {attributed_sum} AS attributed_revenue
  FROM perf p
  LEFT JOIN (SELECT campaign_id, campaign_name, objective FROM {{campaign}}) c
         ON p.campaign_id = c.campaign_id
  GROUP BY p.campaign_id, c.campaign_name, c.objective, p.region
)
SELECT campaign_id, campaign_name, objective, region,
       impressions, clicks, conversions, spend, attributed_revenue,
       TRY_CAST(round(try_divide(clicks, impressions), 4) AS DECIMAL(10,4)) AS ctr,
       TRY_CAST(round(try_divide(conversions, clicks), 4) AS DECIMAL(10,4)) AS cvr,
       TRY_CAST(round(try_divide(attributed_revenue, CAST(spend AS DOUBLE)), 4) AS DECIMAL(10,4)) AS roas
FROM totals
"""

MARKETING_PERFORMANCE_SQL = _MARKETING_TEMPLATE.format(spend_value=_SPEND_VALUE["fail"], attributed_sum=_ATTRIBUTED_SUM)

MART_FUNNEL_DAILY_SQL = """
SELECT event_date, sales_channel_id, channel_name, product_type,
       product_view, add_to_cart, purchase, pv_to_atc_rate, atc_to_purchase_rate
FROM {funnel_daily}
"""

# Claims per product type. Claims are first counted per normalised device
# key (spaces trimmed, lower case) so only one row per device meets the
# growing device dimension; a device listed twice still counts its claims
# twice. Orders per type are distinct cleaned order IDs.
WARRANTY_CLAIM_RATE_SQL = """
WITH claim_counts AS (
  SELECT lower(trim(device_id)) AS device_key,
         count(*) AS claims,
         count_if(warranty_approved = 1) AS approved
  FROM {warranty}
  GROUP BY lower(trim(device_id))
),
device_types AS (
  SELECT lower(trim(d.device_id)) AS device_key, p.product_type
  FROM {device} d
  LEFT JOIN (SELECT product_id, product_type FROM {product}) p ON d.product_id = p.product_id
),
claims_by_type AS (
  SELECT t.product_type, sum(c.claims) AS claims, sum(c.approved) AS approved_claims
  FROM claim_counts c
  LEFT JOIN device_types t ON c.device_key = t.device_key
  GROUP BY t.product_type
),
orders_by_type AS (
  SELECT p.product_type, count(DISTINCT o.order_id_clean) AS orders
  FROM {orders} o
  JOIN (SELECT product_id, product_type FROM {product}) p ON o.product_id_clean = p.product_id
  GROUP BY p.product_type
)
SELECT c.product_type,
       CAST(c.claims AS BIGINT) AS claims,
       CAST(c.approved_claims AS BIGINT) AS approved_claims,
       TRY_CAST(round(try_divide(c.claims * 1000, o.orders), 2) AS DECIMAL(10,2)) AS claim_rate_per_1k_orders
FROM claims_by_type c
LEFT JOIN orders_by_type o ON c.product_type = o.product_type
"""

PRODUCT_QUALITY_SQL = f"""
WITH claim_rates AS ({WARRANTY_CLAIM_RATE_SQL})
SELECT h.telemetry_date AS date,
       h.product_type,
       h.rows AS telemetry_rows,
       TRY_CAST(round(h.avg_disconnects, 3) AS DECIMAL(10,3)) AS avg_disconnects,
       TRY_CAST(round(h.crash_rate, 4) AS DECIMAL(10,4)) AS crash_rate,
       TRY_CAST(round(h.avg_temp_c, 2) AS DECIMAL(10,2)) AS avg_temp_c,
       w.claims,
       w.approved_claims,
       w.claim_rate_per_1k_orders
FROM {{device_health_daily}} h
LEFT JOIN claim_rates w ON h.product_type = w.product_type
"""

# Rows whose actual is a whole number above zero take part; the rest are
# left out of the mean, and a group with none of them keeps a NULL MAPE.
FORECAST_ACCURACY_SQL = """
SELECT month, region, product_type,
       TRY_CAST(round(avg(CASE WHEN actual_units > 0 AND actual_units = floor(actual_units)
                           THEN abs(actual_units - forecast_units) / actual_units END), 4)
            AS DECIMAL(10,4)) AS mape
FROM {forecast}
GROUP BY month, region, product_type
"""

# Shares of raw NULLs: only true NULLs count, not tokens such as "null".
_NULL_RATES_BODY = """
SELECT metric, TRY_CAST(round(try_divide(missing, total), 4) AS DECIMAL(10,4)) AS value
FROM (
  SELECT stack(2, 'web_customer_null_rate', anonymous, events,
                  'purchase_missing_order_rate', unlinked, purchases) AS (metric, missing, total)
  FROM (SELECT count(*) AS events,
               count_if(customer_id IS NULL) AS anonymous,
               count_if(event_type = 'purchase') AS purchases,
               count_if(event_type = 'purchase' AND order_id IS NULL) AS unlinked
        FROM {web_events})
)
"""

# Orphan shares. Children and parents are both reduced to one row per
# cleaned order ID before they meet, so the join is one-to-one and a hot
# key (the NULL key in particular) is a single pre-aggregated row. A child
# matching k order rows weighs k; an orphan, or a NULL key, weighs 1.
_ORPHAN_RATES_BODY = """
SELECT metric,
       TRY_CAST(round(try_divide(orphans, weight), 4) AS DECIMAL(10,4)) AS value
FROM (
  SELECT 'shipments_without_orders_rate' AS metric,
         sum(CASE WHEN p.n IS NULL THEN c.n ELSE 0 END) AS orphans,
         sum(c.n * coalesce(p.n, 1)) AS weight
  FROM (SELECT order_id_clean, count(*) AS n FROM {shipments} GROUP BY order_id_clean) c
  LEFT JOIN (SELECT order_id_clean, count(*) AS n FROM {orders}
             WHERE order_id_clean IS NOT NULL GROUP BY order_id_clean) p
         ON c.order_id_clean = p.order_id_clean
  UNION ALL
  SELECT 'warranty_without_orders_rate' AS metric,
         sum(CASE WHEN p.n IS NULL THEN c.n ELSE 0 END) AS orphans,
         sum(c.n * coalesce(p.n, 1)) AS weight
  FROM (SELECT order_id_clean, count(*) AS n FROM {warranty} GROUP BY order_id_clean) c
  LEFT JOIN (SELECT order_id_clean, count(*) AS n FROM {orders}
             WHERE order_id_clean IS NOT NULL GROUP BY order_id_clean) p
         ON c.order_id_clean = p.order_id_clean
)
"""

NULL_RATES_SQL = _NULL_RATES_BODY
ORPHAN_RATES_SQL = _ORPHAN_RATES_BODY
DATA_HEALTH_SQL = f"{_NULL_RATES_BODY}\nUNION ALL\n{_ORPHAN_RATES_BODY}"


def run_sql(text: str, **inputs: DataFrame) -> DataFrame:
    """Run a mart's SQL with its placeholders bound to DataFrames."""
    spark = next(iter(inputs.values())).sparkSession
    return spark.sql(text, **inputs)


def kpi_daily(order_fulfillment: DataFrame) -> DataFrame:
    """Daily KPIs by order day (NULL days dropped): distinct orders, revenue,
    return rate, on-time rate (unshipped counts as on time) and mean signed
    days late (early deliveries are negative)."""
    return run_sql(KPI_DAILY_SQL, order_fulfillment=order_fulfillment)


def shipping_sla(order_fulfillment: DataFrame) -> DataFrame:
    """Lateness per carrier and warehouse lane; unknown lanes are ``UNKNOWN``.

    ``shipments`` counts order rows in the lane, shipped or not."""
    return run_sql(SHIPPING_SLA_SQL, order_fulfillment=order_fulfillment)


def sales_mix(
    order_fulfillment: DataFrame, sales_channel: DataFrame, product: DataFrame
) -> DataFrame:
    """Orders, revenue, return and late rate per sales channel and product type."""
    return run_sql(
        SALES_MIX_SQL,
        order_fulfillment=order_fulfillment,
        sales_channel=sales_channel,
        product=product,
    )


def marketing_performance(
    campaign_performance: DataFrame, campaign: DataFrame, on_bad_spend: str = "fail"
) -> DataFrame:
    """Totals per campaign and region with CTR, CVR and ROAS as ratios of sums.

    ``on_bad_spend`` decides what an unreadable spend value does: ``"fail"``
    stops the job naming the value, ``"zero"`` counts it as 0.
    """
    text = _MARKETING_TEMPLATE.format(spend_value=_SPEND_VALUE[on_bad_spend], attributed_sum=_ATTRIBUTED_SUM)
    return run_sql(text, campaign_performance=campaign_performance, campaign=campaign)


def mart_funnel_daily(funnel_daily: DataFrame) -> DataFrame:
    """The daily funnel table as currently written to gold."""
    return run_sql(MART_FUNNEL_DAILY_SQL, funnel_daily=funnel_daily)


def warranty_claim_rate(
    warranty: DataFrame, device: DataFrame, product: DataFrame, orders: DataFrame
) -> DataFrame:
    """All-time claims, approved claims and claims per 1,000 orders, per type.

    ``warranty`` and ``orders`` are silver tables; ``device`` and ``product``
    are the raw dimensions."""
    return run_sql(
        WARRANTY_CLAIM_RATE_SQL, warranty=warranty, device=device, product=product, orders=orders
    )


def product_quality(
    device_health_daily: DataFrame,
    warranty: DataFrame,
    device: DataFrame,
    product: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Daily device health with the type's all-time claim figures on every day.

    Summing ``claims`` over days therefore overstates the total; take totals
    from ``warranty_claim_rate``."""
    return run_sql(
        PRODUCT_QUALITY_SQL,
        device_health_daily=device_health_daily,
        warranty=warranty,
        device=device,
        product=product,
        orders=orders,
    )


def forecast_accuracy(forecast: DataFrame) -> DataFrame:
    """MAPE per raw (month, region, product type), all forecast versions pooled."""
    return run_sql(FORECAST_ACCURACY_SQL, forecast=forecast)


def null_rates(web_events: DataFrame) -> DataFrame:
    """Share of anonymous events and of purchases with no order link."""
    return run_sql(NULL_RATES_SQL, web_events=web_events)


def orphan_rates(shipments: DataFrame, warranty: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of shipments and of claims whose cleaned order ID matches no order."""
    return run_sql(ORPHAN_RATES_SQL, shipments=shipments, warranty=warranty, orders=orders)


def data_health(
    web_events: DataFrame, shipments: DataFrame, warranty: DataFrame, orders: DataFrame
) -> DataFrame:
    """The four data-health metrics as one long (metric, value) table."""
    return run_sql(
        DATA_HEALTH_SQL,
        web_events=web_events,
        shipments=shipments,
        warranty=warranty,
        orders=orders,
    )


def orphan_share(metric: str, child_counts: DataFrame, parent_counts: DataFrame) -> DataFrame:
    """One (metric, value) row from row counts per cleaned order ID.

    ``child_counts`` and ``parent_counts`` have columns ``order_id_clean``
    and ``n``; this is the orphan-rate formula over pre-aggregated counts,
    as kept by the incremental data-health job.
    """
    parents = parent_counts.where(F.col("order_id_clean").isNotNull()).select(
        F.col("order_id_clean").alias("_parent_key"), F.col("n").alias("_parents")
    )
    joined = child_counts.join(
        parents, child_counts["order_id_clean"] == parents["_parent_key"], "left"
    )
    totals = joined.agg(
        F.sum(F.when(F.col("_parents").isNull(), F.col("n")).otherwise(0)).alias("orphans"),
        F.sum(F.col("n") * F.coalesce(F.col("_parents"), F.lit(1))).alias("weight"),
    )
    return totals.select(
        F.lit(metric).alias("metric"), rate(F.col("orphans"), F.col("weight"), 4).alias("value")
    )


def data_health_from_counts(
    event_counts: DataFrame,
    shipment_counts: DataFrame,
    claim_counts: DataFrame,
    order_counts: DataFrame,
) -> DataFrame:
    """The four data-health rows from maintained counters.

    ``event_counts`` is one row of ``events``, ``anonymous``, ``purchases``
    and ``unlinked``; the others are row counts per cleaned order ID.
    """
    anonymous = event_counts.select(
        F.lit("web_customer_null_rate").alias("metric"),
        rate(F.col("anonymous"), F.col("events"), 4).alias("value"),
    )
    unlinked = event_counts.select(
        F.lit("purchase_missing_order_rate").alias("metric"),
        rate(F.col("unlinked"), F.col("purchases"), 4).alias("value"),
    )
    return (
        anonymous.unionByName(unlinked)
        .unionByName(orphan_share("shipments_without_orders_rate", shipment_counts, order_counts))
        .unionByName(orphan_share("warranty_without_orders_rate", claim_counts, order_counts))
    )


# Published views: mart name -> (SQL, placeholder -> warehouse table).
MART_VIEWS: dict[str, tuple[str, dict[str, str]]] = {
    "kpi_daily": (KPI_DAILY_SQL, {"order_fulfillment": "gold.order_fulfillment"}),
    "shipping_sla": (SHIPPING_SLA_SQL, {"order_fulfillment": "gold.order_fulfillment"}),
    "sales_mix": (
        SALES_MIX_SQL,
        {
            "order_fulfillment": "gold.order_fulfillment",
            "sales_channel": "silver.dim_sales_channel",
            "product": "silver.dim_product",
        },
    ),
    "marketing_performance": (
        MARKETING_PERFORMANCE_SQL,
        {
            "campaign_performance": "silver.fact_campaign_performance",
            "campaign": "silver.dim_campaign",
        },
    ),
    "funnel_daily": (MART_FUNNEL_DAILY_SQL, {"funnel_daily": "gold.funnel_daily"}),
    "product_quality": (
        PRODUCT_QUALITY_SQL,
        {
            "device_health_daily": "gold.device_health_daily",
            "warranty": "silver.fact_warranty_claims",
            "device": "silver.dim_device",
            "product": "silver.dim_product",
            "orders": "silver.fact_orders",
        },
    ),
    "forecast_accuracy": (
        FORECAST_ACCURACY_SQL,
        {"forecast": "silver.fact_demand_forecast_vs_actual"},
    ),
    "data_health": (
        DATA_HEALTH_SQL,
        {
            "web_events": "silver.fact_web_events",
            "shipments": "silver.fact_shipments",
            "warranty": "silver.fact_warranty_claims",
            "orders": "silver.fact_orders",
        },
    ),
}
