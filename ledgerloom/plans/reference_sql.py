"""Reference SQL for DuckDB: an independent statement of what the queries return.

Each constant computes one query from the raw tables alone (registered as
views under their table names), re-deriving the cleaning rules in DuckDB's
dialect. The test suite runs them next to the Spark jobs and compares the
results; they are written separately from the Spark code on purpose.
"""

from __future__ import annotations

from ledgerloom.functions.cleaning import WHITE_SPACE

# --- cleaning rules in DuckDB ------------------------------------------------

_WS = " || ".join(f"chr({ord(ch)})" for ch in WHITE_SPACE)
_TIME = r"([ T]\d{1,2}:\d{2}(:\d{2})?)?"
_FORMATS = "['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']"


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _clean(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN lower({s}) IN ('', 'nan', 'none', 'null') THEN NULL ELSE {s} END)"


def _dclean(x: str) -> str:
    return f"lower({_clean(x)})"


def _pdate(x: str) -> str:
    s = _strip(x)
    dash = rf"regexp_full_match({s}, '\d{{4}}-\d{{1,2}}-\d{{1,2}}{_TIME}')"
    slash_year = rf"regexp_full_match({s}, '\d{{4}}/\d{{1,2}}/\d{{1,2}}{_TIME}')"
    slash = rf"regexp_full_match({s}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}{_TIME}')"
    iso = f"replace(replace({s}, '/', '-'), 'T', ' ')"
    # M/d/yyyy or, when the first number exceeds 12, d/M/yyyy: put into y-M-d.
    first = f"CAST(split_part({s}, '/', 1) AS INTEGER)"
    second = f"split_part({s}, '/', 2)"
    rest = f"replace(split_part({s}, '/', 3), 'T', ' ')"
    year = f"substr({rest}, 1, 4)"
    tail = f"substr({rest}, 5)"
    month = f"(CASE WHEN {first} > 12 THEN {second} ELSE CAST({first} AS VARCHAR) END)"
    day = f"(CASE WHEN {first} > 12 THEN CAST({first} AS VARCHAR) ELSE {second} END)"
    us = f"{year} || '-' || {month} || '-' || {day} || {tail}"
    return (
        f"CAST(CASE WHEN {dash} OR {slash_year} THEN try_strptime({iso}, {_FORMATS}) "
        f"WHEN {slash} THEN try_strptime({us}, {_FORMATS}) END AS TIMESTAMP)"
    )


def _num(x: str, dollar: bool = False, capital_c: bool = False) -> str:
    s = _strip(x)
    if dollar:
        s = f"replace({s}, '$', '')"
    if capital_c:
        s = f"replace({s}, 'C', '')"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"(CASE WHEN regexp_full_match({s}, '{pattern}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _money(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38,6))) AS DOUBLE)"


def _bad(raw: str, parsed: str) -> str:
    return f"CAST(CASE WHEN {raw} IS NOT NULL AND {parsed} IS NULL THEN 1 ELSE 0 END AS INTEGER)"


def _round(x: str, places: int) -> str:
    # Round the value's shortest decimal spelling half away from zero, so a
    # mean that is exactly a tie (36.175) rounds up whatever its binary error.
    exact = f"CAST(CAST(CAST({x} AS DOUBLE) AS VARCHAR) AS DECIMAL(38,12))"
    return f"CAST(round({exact}, {places}) AS DECIMAL(10,{places}))"


def _rate(n: str, d: str, places: int) -> str:
    return _round(f"(CASE WHEN ({d}) = 0 THEN NULL ELSE CAST({n} AS DOUBLE) / ({d}) END)", places)


# --- shared steps as CTE bodies ----------------------------------------------

_ORDER_NUMS = ["units_sold", "unit_price", "net_unit_price", "discount_pct", "msrp"]

_CTE = {
    "s_orders_parsed": f"""
SELECT *,
  {_clean('order_id')} AS order_id_clean, {_clean('customer_id')} AS customer_id_clean,
  {_clean('product_id')} AS product_id_clean, {_clean('sales_channel_id')} AS sales_channel_id_clean,
  {_clean('attributed_campaign_id')} AS attributed_campaign_id_clean,
  {_pdate('order_date')} AS order_dt, {_pdate('delivery_date')} AS delivery_dt,
  {_pdate('return_date')} AS return_dt,
  {', '.join(f"{_num(c)} AS {c}_num" for c in _ORDER_NUMS)}
FROM fact_orders""",
    "silver_orders": f"""
SELECT order_id, customer_id, product_id, sales_channel_id, attributed_campaign_id, order_date,
  delivery_date, return_date, units_sold, unit_price, net_unit_price, discount_pct, msrp,
  return_flag, channel_note, order_id_clean, customer_id_clean, product_id_clean,
  sales_channel_id_clean, attributed_campaign_id_clean, order_dt, delivery_dt, return_dt,
  {_bad('order_date', 'order_dt')} AS is_order_date_bad,
  {_bad('delivery_date', 'delivery_dt')} AS is_delivery_date_bad,
  {', '.join(f"{c}_num, {_bad(c, c + '_num')} AS is_{c}_bad" for c in _ORDER_NUMS)}
FROM s_orders_parsed""",
    "silver_shipments": f"""
SELECT shipment_id, order_id, warehouse_id, carrier, ship_date, promised_delivery_date,
  actual_delivery_date, shipping_cost,
  {_clean('order_id')} AS order_id_clean, {_clean('warehouse_id')} AS warehouse_id_clean,
  {_pdate('ship_date')} AS ship_dt, {_pdate('promised_delivery_date')} AS promised_dt,
  {_pdate('actual_delivery_date')} AS actual_dt,
  {_num('shipping_cost', dollar=True)} AS shipping_cost_num,
  CAST(CASE WHEN contains(order_id, 'ORD') AND NOT contains(order_id, '-') THEN 1 ELSE 0 END
       AS INTEGER) AS is_order_id_format_bad,
  row_number() OVER () AS stored_position
FROM fact_shipments""",
    "s_events_parsed": f"""
SELECT *,
  {', '.join(f"{_clean(c)} AS {c}_clean" for c in ['customer_id', 'order_id', 'product_id', 'campaign_id', 'sales_channel_id', 'session_id'])},
  {_pdate('event_ts')} AS event_ts_dt, {_num('event_value')} AS event_value_num
FROM fact_web_events""",
    "silver_web_events": f"""
SELECT event_id, event_ts, event_type, session_id, customer_id, order_id, product_id,
  campaign_id, sales_channel_id, event_value, customer_id_clean, order_id_clean,
  product_id_clean, campaign_id_clean, sales_channel_id_clean, session_id_clean, event_ts_dt,
  {_bad('event_ts', 'event_ts_dt')} AS is_event_ts_bad, event_value_num,
  CAST(CASE WHEN starts_with(customer_id_clean, 'CST-') THEN 1 ELSE 0 END AS INTEGER)
    AS is_customer_id_prefix_bad
FROM s_events_parsed""",
    "silver_telemetry": f"""
SELECT *, {_dclean('device_id')} AS device_id_clean, {_pdate('telemetry_ts')} AS telemetry_ts_dt,
  {_num('temp_c', capital_c=True)} AS temp_c_num
FROM fact_device_telemetry""",
    "silver_warranty": f"""
SELECT *, {_clean('order_id')} AS order_id_clean, {_dclean('device_id')} AS device_id_clean,
  {_pdate('claim_date')} AS claim_dt,
  CAST(CASE WHEN starts_with({_clean('order_id')}, 'OR-') THEN 1 ELSE 0 END AS INTEGER)
    AS is_order_prefix_bad
FROM fact_warranty_claims""",
    "silver_device": f"""
SELECT *, {_dclean('device_id')} AS device_id_clean, {_clean('product_id')} AS product_id_clean
FROM dim_device""",
    "shipment_rollup": """
SELECT order_id_clean, max(ship_dt) AS ship_dt, max(promised_dt) AS promised_dt,
  max(actual_dt) AS actual_dt, avg(shipping_cost_num) AS shipping_cost_num,
  arg_max(carrier, stored_position) FILTER (WHERE carrier IS NOT NULL) AS carrier,
  arg_max(warehouse_id_clean, stored_position) FILTER (WHERE warehouse_id_clean IS NOT NULL)
    AS warehouse_id
FROM silver_shipments GROUP BY order_id_clean""",
    "order_fulfillment": """
SELECT o.*, r.ship_dt, r.promised_dt, r.actual_dt, r.shipping_cost_num, r.carrier, r.warehouse_id,
  CAST(CASE WHEN r.actual_dt IS NOT NULL AND r.promised_dt IS NOT NULL
            AND r.actual_dt > r.promised_dt THEN 1 ELSE 0 END AS INTEGER) AS is_late,
  CAST(floor(datediff('microsecond', r.promised_dt, r.actual_dt) / 86400000000.0) AS BIGINT)
    AS days_late,
  coalesce(o.units_sold_num, 0) * coalesce(o.net_unit_price_num, 0) AS revenue
FROM silver_orders o
LEFT JOIN shipment_rollup r ON o.order_id_clean IS NOT DISTINCT FROM r.order_id_clean""",
    "web_event_enrichment": """
SELECT e.*, p.product_type, c.channel_name, CAST(e.event_ts_dt AS DATE) AS event_date
FROM silver_web_events e
LEFT JOIN (SELECT product_id, product_type FROM dim_product) p ON e.product_id_clean = p.product_id
LEFT JOIN (SELECT sales_channel_id, channel_name FROM dim_sales_channel) c
  ON e.sales_channel_id_clean = c.sales_channel_id""",
    "session_stage_flags": """
SELECT event_date, sales_channel_id_clean, channel_name, product_type, session_id_clean,
  product_id_clean,
  CAST(max(CASE WHEN event_type = 'product_view' THEN 1 ELSE 0 END) AS INTEGER) AS product_view,
  CAST(max(CASE WHEN event_type = 'product_view' THEN 1 ELSE 0 END)
       * max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS INTEGER) AS add_to_cart,
  CAST(max(CASE WHEN event_type = 'product_view' THEN 1 ELSE 0 END)
       * max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END)
       * max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS purchase
FROM web_event_enrichment
GROUP BY event_date, sales_channel_id_clean, channel_name, product_type, session_id_clean,
  product_id_clean""",
    "funnel_daily_strict": """
SELECT event_date, sales_channel_id_clean AS sales_channel_id, channel_name, product_type,
  CAST(sum(product_view) AS BIGINT) AS product_view, CAST(sum(add_to_cart) AS BIGINT) AS add_to_cart,
  CAST(sum(purchase) AS BIGINT) AS purchase,
  CASE WHEN sum(product_view) = 0 THEN NULL ELSE sum(add_to_cart) / sum(product_view) END
    AS pv_to_atc_rate,
  CASE WHEN sum(add_to_cart) = 0 THEN NULL ELSE sum(purchase) / sum(add_to_cart) END
    AS atc_to_purchase_rate
FROM session_stage_flags
GROUP BY event_date, sales_channel_id_clean, channel_name, product_type""",
    "device_types": """
SELECT d.device_id_clean, p.product_type
FROM silver_device d
LEFT JOIN (SELECT product_id, product_type FROM dim_product) p ON d.product_id = p.product_id""",
    "device_health_daily": """
SELECT CAST(t.telemetry_ts_dt AS DATE) AS telemetry_date, d.product_type,
  avg(t.bt_disconnects) AS avg_disconnects, avg(t.crash_flag) AS crash_rate,
  round(CAST(sum(CAST(t.temp_c_num AS DECIMAL(38,10))) AS DOUBLE) / count(t.temp_c_num), 10)
    AS avg_temp_c,
  count(t.telemetry_id) AS rows
FROM silver_telemetry t LEFT JOIN device_types d ON t.device_id_clean = d.device_id_clean
GROUP BY CAST(t.telemetry_ts_dt AS DATE), d.product_type""",
    "sales_mix": f"""
SELECT f.sales_channel_id_clean AS sales_channel_id, c.channel_name, p.product_type,
  count(DISTINCT f.order_id_clean) AS orders, {_money("f.revenue")} AS revenue,
  {_rate("count(*) FILTER (WHERE f.return_flag = 1)", "count(*)", 4)} AS return_rate,
  {_round("avg(f.is_late)", 4)} AS late_rate
FROM order_fulfillment f
LEFT JOIN (SELECT sales_channel_id, channel_name FROM dim_sales_channel) c
  ON f.sales_channel_id_clean = c.sales_channel_id
LEFT JOIN (SELECT product_id, product_type FROM dim_product) p ON f.product_id_clean = p.product_id
GROUP BY 1, 2, 3""",
    "shipping_sla": f"""
SELECT coalesce(carrier, 'UNKNOWN') AS carrier, coalesce(warehouse_id, 'UNKNOWN') AS warehouse_id,
  count(*) AS shipments, {_round("avg(is_late)", 4)} AS late_rate,
  {_round("avg(days_late)", 2)} AS avg_days_late,
  count(*) FILTER (WHERE is_late = 1) AS late_shipments
FROM order_fulfillment GROUP BY 1, 2""",
    "kpi_daily": f"""
SELECT CAST(order_dt AS DATE) AS date, count(DISTINCT order_id_clean) AS orders,
  {_money("revenue")} AS revenue,
  {_rate("count(*) FILTER (WHERE return_flag = 1)", "count(*)", 4)} AS return_rate,
  {_rate("count(*) FILTER (WHERE is_late = 0)", "count(*)", 4)} AS on_time_rate,
  {_round("avg(days_late)", 2)} AS avg_days_late
FROM order_fulfillment WHERE order_dt IS NOT NULL GROUP BY 1""",
    "marketing_performance": f"""
SELECT p.campaign_id, c.campaign_name, c.objective, p.region,
  sum(p.impressions) AS impressions, sum(p.clicks) AS clicks, sum(p.conversions) AS conversions,
  CAST(sum(CASE WHEN p.spend IS NULL THEN 0
                ELSE CAST(CASE WHEN starts_with(trim(p.spend), '$') THEN replace(trim(p.spend), '$', '')
                               ELSE trim(p.spend) END AS DECIMAL(18,4)) END) AS DECIMAL(18,4)) AS spend,
  {_money("p.attributed_revenue")} AS attributed_revenue,
  {_rate("sum(p.clicks)", "sum(p.impressions)", 4)} AS ctr,
  {_rate("sum(p.conversions)", "sum(p.clicks)", 4)} AS cvr,
  {_rate(_money("p.attributed_revenue"), "CAST(sum(CASE WHEN p.spend IS NULL THEN 0 ELSE CAST(CASE WHEN starts_with(trim(p.spend), '$') THEN replace(trim(p.spend), '$', '') ELSE trim(p.spend) END AS DECIMAL(18,4)) END) AS DOUBLE)", 4)} AS roas
FROM fact_campaign_performance p
LEFT JOIN (SELECT campaign_id, campaign_name, objective FROM dim_campaign) c
  ON p.campaign_id = c.campaign_id
GROUP BY 1, 2, 3, 4""",
    "forecast_accuracy": f"""
SELECT month, region, product_type,
  {_round("avg(CASE WHEN actual_units > 0 AND actual_units = floor(actual_units) THEN abs(actual_units - forecast_units) / actual_units END)", 4)} AS mape
FROM fact_demand_forecast_vs_actual GROUP BY 1, 2, 3""",
    "null_rates": f"""
SELECT 'web_customer_null_rate' AS metric,
  {_rate("count(*) FILTER (WHERE customer_id IS NULL)", "count(*)", 4)} AS value
FROM fact_web_events
UNION ALL
SELECT 'purchase_missing_order_rate',
  {_rate("count(*) FILTER (WHERE event_type = 'purchase' AND order_id IS NULL)", "count(*) FILTER (WHERE event_type = 'purchase')", 4)}
FROM fact_web_events""",
    "orphan_rates": f"""
SELECT 'shipments_without_orders_rate' AS metric,
  {_rate("count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id_clean = s.order_id_clean))", "sum((SELECT greatest(count(*), 1) FROM silver_orders o WHERE o.order_id_clean = s.order_id_clean))", 4)} AS value
FROM silver_shipments s
UNION ALL
SELECT 'warranty_without_orders_rate',
  {_rate("count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id_clean = w.order_id_clean))", "sum((SELECT greatest(count(*), 1) FROM silver_orders o WHERE o.order_id_clean = w.order_id_clean))", 4)}
FROM silver_warranty w""",
    "warranty_claim_rate": f"""
SELECT t.product_type, count(*) AS claims,
  count(*) FILTER (WHERE w.warranty_approved = 1) AS approved_claims,
  {_rate("count(*) * 1000", "(SELECT count(DISTINCT o.order_id_clean) FROM silver_orders o JOIN dim_product p2 ON o.product_id_clean = p2.product_id WHERE p2.product_type = t.product_type)", 2)} AS claim_rate_per_1k_orders
FROM fact_warranty_claims w
LEFT JOIN (SELECT d.device_id, p.product_type FROM dim_device d
           LEFT JOIN dim_product p ON d.product_id = p.product_id) t
  ON lower(trim(w.device_id)) = lower(trim(t.device_id))
GROUP BY t.product_type""",
}

# Dependencies between the steps above, in build order.
_ORDER = list(_CTE)
_NEEDS = {
    "silver_orders": ["s_orders_parsed"],
    "silver_web_events": ["s_events_parsed"],
    "shipment_rollup": ["silver_shipments"],
    "order_fulfillment": ["silver_orders", "shipment_rollup"],
    "web_event_enrichment": ["silver_web_events"],
    "session_stage_flags": ["web_event_enrichment"],
    "funnel_daily_strict": ["session_stage_flags"],
    "device_types": ["silver_device"],
    "device_health_daily": ["silver_telemetry", "device_types"],
    "sales_mix": ["order_fulfillment"],
    "shipping_sla": ["order_fulfillment"],
    "kpi_daily": ["order_fulfillment"],
    "orphan_rates": ["silver_orders", "silver_shipments", "silver_warranty"],
    "warranty_claim_rate": ["silver_orders"],
}


def _closure(name: str) -> set[str]:
    seen: set[str] = set()
    todo = [name]
    while todo:
        step = todo.pop()
        if step not in seen:
            seen.add(step)
            todo.extend(_NEEDS.get(step, []))
    return seen


def _query(final: str, *steps: str) -> str:
    """``WITH`` the steps (and what they need), then ``final``."""
    wanted: set[str] = set()
    for step in steps:
        wanted |= _closure(step)
    ctes = ",\n".join(f"{s} AS ({_CTE[s]}\n)" for s in _ORDER if s in wanted)
    return f"WITH {ctes}\n{final}"


def _step(name: str) -> str:
    return _query(f"SELECT * FROM {name}", name)


SILVER_ORDERS_REFERENCE_SQL = _step("silver_orders")
SILVER_SHIPMENTS_REFERENCE_SQL = _query(
    "SELECT * EXCLUDE (stored_position) FROM silver_shipments", "silver_shipments"
)
SILVER_WEB_EVENTS_REFERENCE_SQL = _step("silver_web_events")
SILVER_TELEMETRY_REFERENCE_SQL = _step("silver_telemetry")
SILVER_WARRANTY_REFERENCE_SQL = _step("silver_warranty")
SHIPMENT_ROLLUP_REFERENCE_SQL = _step("shipment_rollup")
ORDER_FULFILLMENT_REFERENCE_SQL = _step("order_fulfillment")
FUNNEL_DAILY_STRICT_REFERENCE_SQL = _step("funnel_daily_strict")
SESSION_STAGE_FLAGS_REFERENCE_SQL = _step("session_stage_flags")
FUNNEL_DAILY_EVENTS_REFERENCE_SQL = _query(
    """SELECT event_date, sales_channel_id_clean AS sales_channel_id, channel_name, product_type,
  count(*) FILTER (WHERE event_id IS NOT NULL AND event_type = 'add_to_cart') AS add_to_cart,
  count(*) FILTER (WHERE event_id IS NOT NULL AND event_type = 'product_view') AS product_view,
  CASE WHEN count(*) FILTER (WHERE event_id IS NOT NULL AND event_type = 'product_view') = 0 THEN NULL
       ELSE count(*) FILTER (WHERE event_id IS NOT NULL AND event_type = 'add_to_cart')
            / count(*) FILTER (WHERE event_id IS NOT NULL AND event_type = 'product_view') END
    AS pv_to_atc_rate,
  CASE WHEN count(*) FILTER (WHERE event_id IS NOT NULL AND event_type = 'add_to_cart') = 0 THEN NULL
       ELSE count(*) FILTER (WHERE event_id IS NOT NULL AND event_type = 'purchase')
            / count(*) FILTER (WHERE event_id IS NOT NULL AND event_type = 'add_to_cart') END
    AS atc_to_purchase_rate
FROM web_event_enrichment
WHERE event_date IS NOT NULL AND sales_channel_id_clean IS NOT NULL
  AND channel_name IS NOT NULL AND product_type IS NOT NULL
GROUP BY 1, 2, 3, 4""",
    "web_event_enrichment",
)
DEVICE_HEALTH_DAILY_REFERENCE_SQL = _step("device_health_daily")
KPI_DAILY_REFERENCE_SQL = _step("kpi_daily")
SHIPPING_SLA_REFERENCE_SQL = _step("shipping_sla")
SALES_MIX_REFERENCE_SQL = _step("sales_mix")
MARKETING_PERFORMANCE_REFERENCE_SQL = _step("marketing_performance")
FORECAST_ACCURACY_REFERENCE_SQL = _step("forecast_accuracy")
NULL_RATES_REFERENCE_SQL = _step("null_rates")
ORPHAN_RATES_REFERENCE_SQL = _step("orphan_rates")
DATA_HEALTH_REFERENCE_SQL = _query(
    "SELECT * FROM null_rates UNION ALL SELECT * FROM orphan_rates", "null_rates", "orphan_rates"
)
WARRANTY_CLAIM_RATE_REFERENCE_SQL = _step("warranty_claim_rate")
PRODUCT_QUALITY_REFERENCE_SQL = _query(
    f"""SELECT h.telemetry_date AS date, h.product_type, h.rows AS telemetry_rows,
  {_round("h.avg_disconnects", 3)} AS avg_disconnects, {_round("h.crash_rate", 4)} AS crash_rate,
  {_round("h.avg_temp_c", 2)} AS avg_temp_c, w.claims, w.approved_claims, w.claim_rate_per_1k_orders
FROM device_health_daily h LEFT JOIN warranty_claim_rate w ON h.product_type = w.product_type""",
    "device_health_daily",
    "warranty_claim_rate",
)
REVENUE_BY_PRODUCT_TYPE_REFERENCE_SQL = _query(
    f"SELECT product_type, {_money('revenue')} AS revenue FROM sales_mix GROUP BY 1 "
    "ORDER BY revenue DESC NULLS LAST, product_type ASC NULLS LAST",
    "sales_mix",
)
LATE_RATE_BY_CARRIER_REFERENCE_SQL = _query(
    "SELECT carrier, avg(CAST(late_rate AS DOUBLE)) AS late_rate FROM shipping_sla GROUP BY 1 "
    "ORDER BY late_rate DESC NULLS LAST, carrier ASC NULLS LAST",
    "shipping_sla",
)
WORST_SHIPPING_LANES_REFERENCE_SQL = _query(
    "SELECT * FROM shipping_sla ORDER BY late_rate DESC NULLS LAST, carrier ASC NULLS LAST, "
    "warehouse_id ASC NULLS LAST LIMIT 10",
    "shipping_sla",
)
TOP_SALES_SEGMENTS_REFERENCE_SQL = _query(
    "SELECT * FROM sales_mix ORDER BY revenue DESC NULLS LAST, sales_channel_id ASC NULLS LAST, "
    "channel_name ASC NULLS LAST, product_type ASC NULLS LAST LIMIT 10",
    "sales_mix",
)
LATEST_KPI_DAYS_REFERENCE_SQL = _query(
    "SELECT * FROM kpi_daily ORDER BY date DESC NULLS LAST LIMIT 10", "kpi_daily"
)
TOP_ROAS_REFERENCE_SQL = _query(
    "SELECT * FROM marketing_performance ORDER BY roas DESC NULLS LAST, campaign_id ASC NULLS LAST, "
    "campaign_name ASC NULLS LAST, objective ASC NULLS LAST, region ASC NULLS LAST LIMIT 10",
    "marketing_performance",
)
WORST_FORECAST_SEGMENTS_REFERENCE_SQL = _query(
    "SELECT region, product_type, avg(CAST(mape AS DOUBLE)) AS avg_mape FROM forecast_accuracy "
    "GROUP BY 1, 2 ORDER BY avg_mape DESC NULLS LAST, region ASC NULLS LAST, product_type ASC NULLS LAST",
    "forecast_accuracy",
)
DATA_HEALTH_REPORT_REFERENCE_SQL = _query(
    "SELECT * FROM (SELECT * FROM null_rates UNION ALL SELECT * FROM orphan_rates) ORDER BY metric",
    "null_rates",
    "orphan_rates",
)
LATE_DELIVERY_PROFILE_REFERENCE_SQL = _query(
    f"""SELECT carrier, orders, late_orders, {_rate("late_orders", "orders", 4)} AS late_rate,
  {_round("delay", 2)} AS avg_days_late_when_late
FROM (SELECT coalesce(carrier, 'UNKNOWN') AS carrier, count(*) AS orders,
        count(*) FILTER (WHERE is_late = 1) AS late_orders,
        avg(days_late) FILTER (WHERE is_late = 1) AS delay
      FROM order_fulfillment GROUP BY 1
      UNION ALL
      SELECT NULL, count(*), count(*) FILTER (WHERE is_late = 1),
        avg(days_late) FILTER (WHERE is_late = 1)
      FROM order_fulfillment)""",
    "order_fulfillment",
)
MAPE_BY_CATEGORY_REFERENCE_SQL = _query(
    f"""SELECT product_type, {_round("avg(mape)", 4)} AS mape FROM forecast_accuracy GROUP BY 1
UNION ALL
SELECT NULL, {_round("avg(mape)", 4)} FROM forecast_accuracy""",
    "forecast_accuracy",
)

SILVER_CUSTOMER_REFERENCE_SQL = f"""
SELECT *, {_clean('customer_id')} AS customer_id_clean, {_pdate('signup_date')} AS signup_dt,
  {_bad('signup_date', _pdate('signup_date'))} AS is_signup_date_bad
FROM dim_customer"""
SILVER_PRODUCT_REFERENCE_SQL = f"""
SELECT *, {_clean('product_id')} AS product_id_clean,
  {_clean('primary_supplier_id')} AS primary_supplier_id_clean,
  {_pdate('launch_date')} AS launch_dt, {_bad('launch_date', _pdate('launch_date'))} AS is_launch_date_bad,
  {_num('msrp')} AS msrp_num, {_bad('msrp', _num('msrp'))} AS is_msrp_bad
FROM dim_product"""
SILVER_SALES_CHANNEL_REFERENCE_SQL = f"""
SELECT *, {_clean('sales_channel_id')} AS sales_channel_id_clean,
  {_pdate('launch_date')} AS launch_dt, {_bad('launch_date', _pdate('launch_date'))} AS is_launch_date_bad
FROM dim_sales_channel"""
SILVER_DEVICE_REFERENCE_SQL = f"""
SELECT *, {_dclean('device_id')} AS device_id_clean, {_clean('product_id')} AS product_id_clean,
  {_pdate('activated_date')} AS activated_dt,
  {_bad('activated_date', _pdate('activated_date'))} AS is_activated_date_bad
FROM dim_device"""
WEB_EVENT_ENRICHMENT_REFERENCE_SQL = _step("web_event_enrichment")
RETURN_RATE_BY_CHANNEL_REFERENCE_SQL = _query(
    "SELECT channel_name, avg(CAST(return_rate AS DOUBLE)) AS avg_return_rate FROM sales_mix "
    "GROUP BY 1 ORDER BY avg_return_rate DESC NULLS LAST, channel_name ASC NULLS LAST",
    "sales_mix",
)
BEST_CAMPAIGNS_REFERENCE_SQL = _query(
    "SELECT campaign_name, objective, region, spend, attributed_revenue, roas "
    "FROM marketing_performance WHERE spend > 500 ORDER BY roas DESC NULLS LAST, "
    "campaign_id ASC NULLS LAST, campaign_name ASC NULLS LAST, objective ASC NULLS LAST, "
    "region ASC NULLS LAST LIMIT 15",
    "marketing_performance",
)
FUNNEL_HOTSPOTS_REFERENCE_SQL = _query(
    """SELECT event_date AS date, channel_name, product_type, coalesce(product_view, 0) AS product_view,
  coalesce(add_to_cart, 0) AS add_to_cart, coalesce(purchase, 0) AS purchase, pv_to_atc_rate,
  atc_to_purchase_rate
FROM funnel_daily_strict
ORDER BY event_date DESC NULLS FIRST, sales_channel_id ASC NULLS FIRST, channel_name ASC NULLS FIRST,
  product_type ASC NULLS FIRST LIMIT 50""",
    "funnel_daily_strict",
)
QUALITY_HOTSPOTS_REFERENCE_SQL = (
    "SELECT date, product_type, crash_rate, avg_disconnects, avg_temp_c, telemetry_rows FROM ("
    + PRODUCT_QUALITY_REFERENCE_SQL
    + ") ORDER BY crash_rate DESC NULLS LAST, avg_disconnects DESC NULLS LAST, "
    "date ASC NULLS LAST, product_type ASC NULLS LAST LIMIT 20"
)
RETURNS_BY_SEGMENT_REFERENCE_SQL = _query(
    f"""SELECT p.product_type, c.channel_name, f.is_late, count(DISTINCT f.order_id_clean) AS orders,
  {_rate("count(*) FILTER (WHERE f.return_flag = 1)", "count(*)", 4)} AS return_rate
FROM order_fulfillment f
LEFT JOIN (SELECT sales_channel_id, channel_name FROM dim_sales_channel) c
  ON f.sales_channel_id_clean = c.sales_channel_id
LEFT JOIN (SELECT product_id, product_type FROM dim_product) p ON f.product_id_clean = p.product_id
GROUP BY 1, 2, 3""",
    "order_fulfillment",
)
FUNNEL_BY_SEGMENT_REFERENCE_SQL = _query(
    f"""SELECT level, channel_name, product_type, product_view, add_to_cart,
  {_rate("add_to_cart", "product_view", 4)} AS pv_to_atc_rate
FROM (
  SELECT 'overall' AS level, NULL AS channel_name, NULL AS product_type,
    CAST(sum(coalesce(product_view, 0)) AS BIGINT) AS product_view,
    CAST(sum(coalesce(add_to_cart, 0)) AS BIGINT) AS add_to_cart FROM funnel_daily_strict
  UNION ALL
  SELECT 'channel', channel_name, NULL, CAST(sum(coalesce(product_view, 0)) AS BIGINT),
    CAST(sum(coalesce(add_to_cart, 0)) AS BIGINT) FROM funnel_daily_strict GROUP BY channel_name
  UNION ALL
  SELECT 'product_type', NULL, product_type, CAST(sum(coalesce(product_view, 0)) AS BIGINT),
    CAST(sum(coalesce(add_to_cart, 0)) AS BIGINT) FROM funnel_daily_strict GROUP BY product_type)""",
    "funnel_daily_strict",
)
ATTRIBUTION_RECONCILIATION_REFERENCE_SQL = _query(
    f"""SELECT m.spend, m.attributed_revenue, {_rate("m.attributed_revenue", "CAST(m.spend AS DOUBLE)", 4)} AS roas,
  b.booked_revenue, {_rate("m.attributed_revenue", "b.booked_revenue", 4)} AS attributed_to_booked
FROM (SELECT CAST(sum(spend) AS DECIMAL(18,4)) AS spend, {_money("attributed_revenue")} AS attributed_revenue
      FROM marketing_performance) m,
     (SELECT {_money("revenue")} AS booked_revenue FROM order_fulfillment) b""",
    "marketing_performance",
    "order_fulfillment",
)
EXECUTIVE_SCORECARD_REFERENCE_SQL = _query(
    f"""SELECT o.revenue, o.orders,
  {_rate("o.rows - o.late", "o.rows", 4)} AS on_time_rate,
  {_rate("o.returns", "o.rows", 4)} AS return_rate,
  {_rate("f.carts", "f.views", 4)} AS pv_to_atc_rate,
  {_round("m.mape", 4)} AS mape
FROM (SELECT {_money("revenue")} AS revenue, count(DISTINCT order_id_clean) AS orders, count(*) AS rows,
        count(*) FILTER (WHERE is_late = 1) AS late,
        count(*) FILTER (WHERE return_flag = 1) AS returns FROM order_fulfillment) o,
     (SELECT sum(add_to_cart) AS carts, sum(product_view) AS views FROM funnel_daily_strict) f,
     (SELECT avg(mape) AS mape FROM forecast_accuracy) m""",
    "order_fulfillment",
    "funnel_daily_strict",
    "forecast_accuracy",
)
ORPHAN_ROWS_LISTING_REFERENCE_SQL = _query(
    """SELECT 'fact_shipments' AS source, shipment_id AS record_id, order_id, order_id_clean
FROM silver_shipments s
WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id_clean = s.order_id_clean)
UNION ALL
SELECT 'fact_warranty_claims', claim_id, order_id, order_id_clean
FROM silver_warranty w
WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id_clean = w.order_id_clean)""",
    "silver_shipments",
    "silver_warranty",
    "silver_orders",
)

CLEAN_IDS_REFERENCE_SQL = f"""
SELECT *, {', '.join(f"{_clean(c)} AS {c}_clean" for c in ['order_id', 'customer_id', 'product_id', 'sales_channel_id', 'attributed_campaign_id'])}
FROM fact_orders"""
CLEAN_DEVICE_IDS_REFERENCE_SQL = f"""
SELECT *, {_dclean('device_id')} AS device_id_clean FROM fact_device_telemetry"""
STANDARDIZE_DATES_REFERENCE_SQL = f"""
SELECT *, {_pdate('ship_date')} AS ship_dt, {_pdate('promised_delivery_date')} AS promised_dt,
  {_pdate('actual_delivery_date')} AS actual_dt
FROM fact_shipments"""
STANDARDIZE_NUMBERS_REFERENCE_SQL = f"""
SELECT *, {_num('temp_c', capital_c=True)} AS temp_c_num FROM fact_device_telemetry"""
FLAG_PARSE_FAILURES_REFERENCE_SQL = f"""
SELECT *, {_bad('order_date', _pdate('order_date'))} AS is_order_date_bad,
  {_bad('delivery_date', _pdate('delivery_date'))} AS is_delivery_date_bad,
  {_bad('units_sold', _num('units_sold'))} AS is_units_sold_bad,
  {_bad('net_unit_price', _num('net_unit_price'))} AS is_net_unit_price_bad
FROM fact_orders"""
FLAG_ID_FORMAT_REFERENCE_SQL = """
SELECT *, CAST(CASE WHEN contains(order_id, 'ORD') AND NOT contains(order_id, '-') THEN 1 ELSE 0 END
              AS INTEGER) AS is_order_id_format_bad
FROM fact_shipments"""
FLAG_ID_PREFIX_REFERENCE_SQL = f"""
SELECT *, {_clean('order_id')} AS order_id_clean,
  CAST(CASE WHEN starts_with({_clean('order_id')}, 'OR-') THEN 1 ELSE 0 END AS INTEGER)
    AS is_order_prefix_bad
FROM fact_warranty_claims"""
QUALITY_BY_CATEGORY_REFERENCE_SQL = _query(
    f"""SELECT q.product_type, {_round("q.crash_rate", 4)} AS crash_rate,
  {_round("q.disconnects", 3)} AS avg_disconnects, w.claims, w.claim_rate_per_1k_orders
FROM (SELECT d.product_type, avg(t.crash_flag) AS crash_rate, avg(t.bt_disconnects) AS disconnects
      FROM silver_telemetry t LEFT JOIN device_types d ON t.device_id_clean = d.device_id_clean
      GROUP BY d.product_type) q
LEFT JOIN warranty_claim_rate w ON q.product_type = w.product_type""",
    "silver_telemetry",
    "device_types",
    "warranty_claim_rate",
)

# Query name -> reference SQL.
ORDER_BOOK_REFERENCE_SQL = f"""
WITH placed AS (
  SELECT {_clean('order_id')} AS order_id_clean, o AS recorded, file_row FROM
    (SELECT o, row_number() OVER () AS file_row, o.order_id FROM fact_orders o)),
book AS (SELECT order_id_clean, arg_max(recorded, file_row) AS r, count(*) AS source_rows,
    count(DISTINCT recorded) AS versions FROM placed WHERE order_id_clean IS NOT NULL GROUP BY 1)
SELECT order_id_clean, {_clean('r.customer_id')} AS customer_id_clean, {_clean('r.product_id')} AS product_id_clean,
  {_clean('r.sales_channel_id')} AS sales_channel_id_clean, {_pdate('r.order_date')} AS order_dt,
  {_num('r.units_sold')} AS units_sold_num, {_num('r.net_unit_price')} AS net_unit_price_num, r.return_flag AS return_flag,
  coalesce({_num('r.units_sold')}, 0) * coalesce({_num('r.net_unit_price')}, 0) AS revenue, source_rows, versions
FROM book"""
REPEAT_CUSTOMER_RATE_REFERENCE_SQL = _query(
    f"""SELECT month, count(*) AS customers, count(*) FILTER (WHERE n > 1) AS repeat_customers,
  {_rate("count(*) FILTER (WHERE n > 1)", "count(*)", 4)} AS repeat_rate
FROM (SELECT CAST(date_trunc('month', order_dt) AS DATE) AS month, customer_id_clean, count(DISTINCT order_id_clean) AS n
      FROM silver_orders WHERE order_dt IS NOT NULL AND order_id_clean IS NOT NULL AND customer_id_clean IS NOT NULL GROUP BY 1, 2)
GROUP BY 1""",
    "silver_orders",
)
CARRIER_LATE_RATE_TREND_REFERENCE_SQL = _query(
    f"""SELECT carrier, warehouse_id, week, count(*) AS shipments, count(*) FILTER (WHERE is_late = 1) AS late_shipments,
  {_rate("count(*) FILTER (WHERE is_late = 1)", "count(*)", 4)} AS late_rate, any_value(trend) AS trend_per_week
FROM (SELECT *, {_round("CASE WHEN min(week) OVER lane < max(week) OVER lane THEN regr_slope(is_late, datediff('day', DATE '2024-01-01', week) / 7) OVER lane END", 6)} AS trend
      FROM (SELECT coalesce(carrier, 'UNKNOWN') AS carrier, coalesce(warehouse_id, 'UNKNOWN') AS warehouse_id, is_late,
              CAST(date_trunc('week', order_dt) AS DATE) AS week FROM order_fulfillment WHERE order_dt IS NOT NULL)
      WINDOW lane AS (PARTITION BY carrier, warehouse_id))
GROUP BY 1, 2, 3""",
    "order_fulfillment",
)
SESSION_FUNNEL_PATHS_REFERENCE_SQL = _query(
    f"""SELECT event_date, path, count(*) AS sessions, {_rate("count(*)", "sum(count(*)) OVER (PARTITION BY event_date)", 4)} AS share,
  CAST(path IN ('product_view', 'product_view>add_to_cart', 'product_view>add_to_cart>purchase') AS INTEGER) AS in_order
FROM (SELECT event_date, session_id_clean, string_agg(event_type, '>' ORDER BY first_at, place) AS path
      FROM (SELECT CAST(event_ts_dt AS DATE) AS event_date, session_id_clean, event_type, min(event_ts_dt) AS first_at,
              list_position(['product_view', 'add_to_cart', 'purchase'], event_type) AS place
            FROM silver_web_events WHERE event_type IN ('product_view', 'add_to_cart', 'purchase')
              AND session_id_clean IS NOT NULL AND event_ts_dt IS NOT NULL GROUP BY ALL) GROUP BY 1, 2)
GROUP BY 1, 2""",
    "silver_web_events",
)
CAMPAIGN_RECONCILIATION_REFERENCE_SQL = _query(
    f"""SELECT campaign_id, any_value(campaign_name) AS campaign_name, CAST(sum(spend) AS DECIMAL(18,4)) AS spend,
  {_money("attributed")} AS attributed_revenue, CAST(sum(orders) AS BIGINT) AS booked_orders, {_money("booked")} AS booked_revenue,
  CAST(round({_money("attributed")} / nullif({_money("booked")}, 0), 4) AS DECIMAL(18,4)) AS credit_ratio,
  CAST(round({_money("booked")} / nullif(CAST(sum(spend) AS DOUBLE), 0), 4) AS DECIMAL(18,4)) AS booked_roas
FROM (SELECT campaign_id, spend, attributed_revenue AS attributed, 0 AS orders, 0 AS booked FROM marketing_performance
      UNION ALL
      SELECT attributed_campaign_id_clean, 0, 0, count(DISTINCT order_id_clean), {_money("revenue")} FROM order_fulfillment
      WHERE attributed_campaign_id_clean IS NOT NULL GROUP BY 1)
LEFT JOIN (SELECT campaign_id, campaign_name FROM dim_campaign) USING (campaign_id)
GROUP BY campaign_id""",
    "marketing_performance", "order_fulfillment",
)
FORECAST_VERSION_ACCURACY_REFERENCE_SQL = f"""
SELECT CAST(try_strptime(replace({_strip('month')}, '/', '-') || '-01', '%Y-%m-%d') AS DATE) AS month, region,
  lower({_strip('product_type')}) AS product_type, forecast_version, count(*) FILTER (WHERE used) AS forecasts,
  {_round("avg(abs(actual_units - forecast_units) / actual_units) FILTER (WHERE used)", 4)} AS mape,
  {_round("(sum(forecast_units) FILTER (WHERE used) - sum(actual_units) FILTER (WHERE used)) / sum(actual_units) FILTER (WHERE used)", 4)} AS bias
FROM (SELECT *, coalesce(actual_units > 0 AND forecast_units IS NOT NULL, false) AS used FROM fact_demand_forecast_vs_actual)
GROUP BY 1, 2, 3, 4"""
BROKEN_LINK_REPAIR_REFERENCE_SQL = f"""
WITH known_orders AS (SELECT DISTINCT {_clean('order_id')} AS id FROM fact_orders),
known_customers AS (SELECT DISTINCT {_clean('customer_id')} AS id FROM dim_customer),
links AS (
  SELECT 'fact_shipments' AS source, shipment_id AS record_id, {_clean('order_id')} AS faulty_id, 'ORD-' || substr({_clean('order_id')}, 4) AS repaired_id
  FROM fact_shipments WHERE starts_with({_clean('order_id')}, 'ORD') AND NOT contains({_clean('order_id')}, '-')
  UNION ALL
  SELECT 'fact_warranty_claims', claim_id, {_clean('order_id')}, 'ORD-' || substr({_clean('order_id')}, 4)
  FROM fact_warranty_claims WHERE starts_with({_clean('order_id')}, 'OR-'))
SELECT * FROM links WHERE repaired_id IN (SELECT id FROM known_orders WHERE id IS NOT NULL) AND faulty_id NOT IN (SELECT id FROM known_orders WHERE id IS NOT NULL)
UNION ALL
SELECT 'fact_web_events', CAST(event_id AS VARCHAR), c, 'CUS-' || substr(c, 5) FROM (SELECT event_id, {_clean('customer_id')} AS c FROM fact_web_events)
WHERE starts_with(c, 'CST-') AND 'CUS-' || substr(c, 5) IN (SELECT id FROM known_customers WHERE id IS NOT NULL)
  AND c NOT IN (SELECT id FROM known_customers WHERE id IS NOT NULL)"""
STOCKOUT_RISK_REFERENCE_SQL = _query(
    f"""SELECT s.product_id, p.product_type, s.snapshot_day, CAST(s.units AS BIGINT) AS available_units, s.demand AS daily_demand,
  s.units / nullif(s.demand, 0) AS days_of_cover, v.sla_days,
  CASE WHEN s.units / nullif(s.demand, 0) < v.sla_days THEN 1 WHEN s.units / nullif(s.demand, 0) >= v.sla_days THEN 0 END AS at_risk
FROM (SELECT product_id, snapshot_day, units, coalesce((SELECT sum(units_sold_num) FROM silver_orders o WHERE o.product_id_clean = c.product_id
         AND CAST(order_dt AS DATE) BETWEEN snapshot_day - 89 AND snapshot_day), 0) / 90 AS demand
      FROM (SELECT product_id, snapshot_day, sum(coalesce(on_hand_units, 0) - coalesce(reserved_units, 0)) AS units
            FROM (SELECT DISTINCT snapshot_id, {_clean('product_id')} AS product_id, CAST({_pdate('snapshot_date')} AS DATE) AS snapshot_day,
                    on_hand_units, reserved_units FROM fact_inventory_snapshot)
            WHERE product_id IS NOT NULL AND snapshot_day IS NOT NULL GROUP BY 1, 2
            QUALIFY snapshot_day = max(snapshot_day) OVER (PARTITION BY product_id)) c) s
LEFT JOIN (SELECT product_id, product_type, {_clean('primary_supplier_id')} AS supplier_id FROM dim_product) p ON p.product_id = s.product_id
LEFT JOIN dim_supplier v ON v.supplier_id = p.supplier_id""",
    "silver_orders",
)
LATE_DELIVERY_IMPACT_REFERENCE_SQL = _query(
    f""", rows AS (
  SELECT is_late, product_type, channel_name, unnest([
      {{'outcome': 'return', 'hit': coalesce(return_flag = 1, false)}},
      {{'outcome': 'support', 'hit': coalesce(order_id_clean IN (SELECT {_clean('order_id')} FROM fact_support WHERE {_clean('order_id')} IS NOT NULL), false)}}], recursive := true)
  FROM order_fulfillment f LEFT JOIN (SELECT sales_channel_id AS c, channel_name FROM dim_sales_channel) ON sales_channel_id_clean = c
  LEFT JOIN (SELECT product_id AS p, product_type FROM dim_product) ON product_id_clean = p WHERE days_late IS NOT NULL),
segments AS (
  SELECT outcome, count(*) FILTER (WHERE is_late = 1) AS late, avg(CAST(hit AS INTEGER)) FILTER (WHERE is_late = 1)
      - avg(CAST(hit AS INTEGER)) FILTER (WHERE is_late = 0) AS effect FROM rows GROUP BY outcome, product_type, channel_name),
adjusted AS (SELECT outcome, sum(effect * late) / sum(late) AS effect FROM segments WHERE effect IS NOT NULL GROUP BY 1),
shares AS (SELECT outcome, count(*) FILTER (WHERE is_late = 1) AS l, count(*) FILTER (WHERE is_late = 0) AS o,
    avg(CAST(hit AS INTEGER)) FILTER (WHERE is_late = 1) AS ls, avg(CAST(hit AS INTEGER)) FILTER (WHERE is_late = 0) AS os FROM rows GROUP BY 1)
SELECT outcome, l AS late_orders, o AS on_time_orders, {_round('ls', 4)} AS late_share, {_round('os', 4)} AS on_time_share,
  {_round('ls - os', 4)} AS raw_effect, {_round('effect', 4)} AS adjusted_effect FROM shares LEFT JOIN adjusted USING (outcome)""",
    "order_fulfillment",
)


CUSTOMER_COHORTS_REFERENCE_SQL = f"""
WITH book AS ({ORDER_BOOK_REFERENCE_SQL}),
dated AS (SELECT customer_id_clean AS c, CAST(date_trunc('month', order_dt) AS DATE) AS m, revenue,
    CAST(date_trunc('month', min(order_dt) OVER (PARTITION BY customer_id_clean)) AS DATE) AS cohort
  FROM book WHERE customer_id_clean IS NOT NULL AND order_dt IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT c) AS customers FROM dated GROUP BY 1)
SELECT cohort, datediff('month', cohort, m) AS months_since, any_value(customers) AS customers,
  count(DISTINCT c) AS active_customers, {_rate("count(DISTINCT c)", "any_value(customers)", 4)} AS retention, {_money("revenue")} AS revenue
FROM dated JOIN sizes USING (cohort) GROUP BY 1, 2"""
CARRIER_REBALANCING_REFERENCE_SQL = _query(
    """SELECT warehouse_id, carrier, shipments, late_rate, planned_shipments, planned_shipments * late_rate AS expected_late
FROM (SELECT *, CAST(greatest(0, least(most, sum(shipments) OVER (PARTITION BY warehouse_id) -
        coalesce(sum(most) OVER (PARTITION BY warehouse_id ORDER BY late_rate, carrier ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS BIGINT) AS planned_shipments
      FROM (SELECT warehouse_id, carrier, count(*) AS shipments, avg(is_late) AS late_rate, count(*) + count(*) // 5 AS most
            FROM order_fulfillment WHERE carrier IS NOT NULL AND warehouse_id IS NOT NULL GROUP BY 1, 2))""",
    "order_fulfillment",
)
CLAIM_FIRMWARE_REFERENCE_SQL = f"""
WITH runs AS (SELECT {_dclean('device_id')} AS device, {_pdate('update_ts')} AS start, max(to_version) AS version
  FROM fact_firmware_updates WHERE update_status = 'success' GROUP BY 1, 2 HAVING device IS NOT NULL AND start IS NOT NULL),
claims AS (SELECT claim_id, any_value({_dclean('device_id')}) AS device, any_value({_pdate('claim_date')}) AS made FROM fact_warranty_claims GROUP BY 1),
spans AS (SELECT version, start, least(coalesce(lead(start) OVER (PARTITION BY device ORDER BY start), made), made) AS stop
  FROM runs, (SELECT max(made) AS made FROM claims)),
days AS (SELECT version, sum(greatest(datediff('microsecond', start, stop), 0)) / 86400000000 AS device_days FROM spans GROUP BY 1),
counts AS (SELECT version, count(*) AS claims FROM claims ASOF LEFT JOIN runs ON claims.device = runs.device AND claims.made >= runs.start GROUP BY 1)
SELECT version AS firmware_version, coalesce(claims, 0) AS claims, device_days,
  CASE WHEN device_days > 0 THEN 1000 * claims / device_days END AS claims_per_1k_device_days
FROM (SELECT coalesce(d.version, c.version) AS version, c.claims, d.device_days FROM days d FULL JOIN counts c ON d.version = c.version)"""
ORDER_ID_CANDIDATES_REFERENCE_SQL = f"""
WITH known AS (SELECT DISTINCT {_clean('order_id')} AS candidate_id FROM fact_orders),
used AS ({" UNION ALL ".join(f"SELECT '{t}' AS source, {_clean('order_id')} AS orphan_id FROM {t}" for t in ("fact_shipments", "fact_warranty_claims", "fact_support"))}),
orphans AS (SELECT source, orphan_id, count(*) AS child_rows FROM used ANTI JOIN known ON orphan_id = candidate_id WHERE orphan_id IS NOT NULL GROUP BY 1, 2)
SELECT source, orphan_id, candidate_id, child_rows, count(*) OVER (PARTITION BY source, orphan_id) AS candidates
FROM orphans JOIN known ON levenshtein(orphan_id, candidate_id) = 1"""
REFERENCE_SQL: dict[str, str] = {
    "silver_orders": SILVER_ORDERS_REFERENCE_SQL,
    "silver_shipments": SILVER_SHIPMENTS_REFERENCE_SQL,
    "silver_web_events": SILVER_WEB_EVENTS_REFERENCE_SQL,
    "silver_telemetry": SILVER_TELEMETRY_REFERENCE_SQL,
    "silver_warranty": SILVER_WARRANTY_REFERENCE_SQL,
    "shipment_rollup": SHIPMENT_ROLLUP_REFERENCE_SQL,
    "order_fulfillment": ORDER_FULFILLMENT_REFERENCE_SQL,
    "session_stage_flags": SESSION_STAGE_FLAGS_REFERENCE_SQL,
    "funnel_daily_strict": FUNNEL_DAILY_STRICT_REFERENCE_SQL,
    "funnel_daily_events": FUNNEL_DAILY_EVENTS_REFERENCE_SQL,
    "device_health_daily": DEVICE_HEALTH_DAILY_REFERENCE_SQL,
    "kpi_daily": KPI_DAILY_REFERENCE_SQL,
    "shipping_sla": SHIPPING_SLA_REFERENCE_SQL,
    "sales_mix": SALES_MIX_REFERENCE_SQL,
    "marketing_performance": MARKETING_PERFORMANCE_REFERENCE_SQL,
    "forecast_accuracy": FORECAST_ACCURACY_REFERENCE_SQL,
    "null_rates": NULL_RATES_REFERENCE_SQL,
    "orphan_rates": ORPHAN_RATES_REFERENCE_SQL,
    "data_health": DATA_HEALTH_REFERENCE_SQL,
    "warranty_claim_rate": WARRANTY_CLAIM_RATE_REFERENCE_SQL,
    "product_quality": PRODUCT_QUALITY_REFERENCE_SQL,
    "revenue_by_product_type": REVENUE_BY_PRODUCT_TYPE_REFERENCE_SQL,
    "late_rate_by_carrier": LATE_RATE_BY_CARRIER_REFERENCE_SQL,
    "worst_shipping_lanes": WORST_SHIPPING_LANES_REFERENCE_SQL,
    "top_sales_segments": TOP_SALES_SEGMENTS_REFERENCE_SQL,
    "latest_kpi_days": LATEST_KPI_DAYS_REFERENCE_SQL,
    "top_roas": TOP_ROAS_REFERENCE_SQL,
    "worst_forecast_segments": WORST_FORECAST_SEGMENTS_REFERENCE_SQL,
    "data_health_report": DATA_HEALTH_REPORT_REFERENCE_SQL,
    "late_delivery_profile": LATE_DELIVERY_PROFILE_REFERENCE_SQL,
    "mape_by_category": MAPE_BY_CATEGORY_REFERENCE_SQL,
    "silver_customer": SILVER_CUSTOMER_REFERENCE_SQL,
    "silver_product": SILVER_PRODUCT_REFERENCE_SQL,
    "silver_sales_channel": SILVER_SALES_CHANNEL_REFERENCE_SQL,
    "silver_device": SILVER_DEVICE_REFERENCE_SQL,
    "web_event_enrichment": WEB_EVENT_ENRICHMENT_REFERENCE_SQL,
    "return_rate_by_channel": RETURN_RATE_BY_CHANNEL_REFERENCE_SQL,
    "best_campaigns": BEST_CAMPAIGNS_REFERENCE_SQL,
    "funnel_hotspots": FUNNEL_HOTSPOTS_REFERENCE_SQL,
    "quality_hotspots": QUALITY_HOTSPOTS_REFERENCE_SQL,
    "returns_by_segment": RETURNS_BY_SEGMENT_REFERENCE_SQL,
    "funnel_by_segment": FUNNEL_BY_SEGMENT_REFERENCE_SQL,
    "attribution_reconciliation": ATTRIBUTION_RECONCILIATION_REFERENCE_SQL,
    "executive_scorecard": EXECUTIVE_SCORECARD_REFERENCE_SQL,
    "orphan_rows_listing": ORPHAN_ROWS_LISTING_REFERENCE_SQL,
    "clean_ids": CLEAN_IDS_REFERENCE_SQL,
    "clean_device_ids": CLEAN_DEVICE_IDS_REFERENCE_SQL,
    "standardize_dates": STANDARDIZE_DATES_REFERENCE_SQL,
    "standardize_numbers": STANDARDIZE_NUMBERS_REFERENCE_SQL,
    "flag_parse_failures": FLAG_PARSE_FAILURES_REFERENCE_SQL,
    "flag_id_format": FLAG_ID_FORMAT_REFERENCE_SQL,
    "flag_id_prefix": FLAG_ID_PREFIX_REFERENCE_SQL,
    "quality_by_category": QUALITY_BY_CATEGORY_REFERENCE_SQL,
    "order_book": ORDER_BOOK_REFERENCE_SQL,
    "repeat_customer_rate": REPEAT_CUSTOMER_RATE_REFERENCE_SQL,
    "carrier_late_rate_trend": CARRIER_LATE_RATE_TREND_REFERENCE_SQL,
    "session_funnel_paths": SESSION_FUNNEL_PATHS_REFERENCE_SQL,
    "campaign_reconciliation": CAMPAIGN_RECONCILIATION_REFERENCE_SQL,
    "forecast_version_accuracy": FORECAST_VERSION_ACCURACY_REFERENCE_SQL,
    "broken_link_repair": BROKEN_LINK_REPAIR_REFERENCE_SQL,
    "stockout_risk": STOCKOUT_RISK_REFERENCE_SQL,
    "late_delivery_impact": LATE_DELIVERY_IMPACT_REFERENCE_SQL,
    "customer_cohorts": CUSTOMER_COHORTS_REFERENCE_SQL,
    "carrier_rebalancing": CARRIER_REBALANCING_REFERENCE_SQL,
    "claim_firmware": CLAIM_FIRMWARE_REFERENCE_SQL,
    "order_id_candidates": ORDER_ID_CANDIDATES_REFERENCE_SQL,
}
