"""Silver layer: every raw row and column, plus cleaned and parsed columns.

Nothing is dropped, repaired or de-duplicated here; each builder is a
single projection over its raw table (one ``withColumns``), so it streams
through whole-stage codegen with no shuffle.

Some raw columns are optional. Under the *skip* rule the derived columns
of an absent input simply do not appear; under the *default* rule they
appear, all NULL, so later layers can rely on them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import (
    clean_device_id,
    clean_id,
    missing_hyphen_flag,
    parse_failed,
    parse_number,
    parse_timestamp,
    prefix_flag,
)


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


class _Derivation:
    """Collects derived columns in output order for one table."""

    def __init__(self, df: DataFrame):
        self.df = df
        self.present = set(df.columns)
        self.columns: dict[str, Column] = {}

    def has(self, name: str) -> bool:
        return name in self.present

    def add(self, name: str, expr: Column) -> None:
        self.columns[name] = expr

    def ids(self, names: list[str], optional: bool = True, device: bool = False) -> None:
        """``<name>_clean`` for each ID column; absent optional ones are skipped."""
        for name in names:
            if not self.has(name):
                if optional:
                    continue
                raise ValueError(f"missing required column {name!r}")
            cleaner = clean_device_id if device else clean_id
            self.add(f"{name}_clean", cleaner(F.col(name)))

    def timestamp(self, source: str, target: str, default_null: bool = False) -> None:
        if self.has(source):
            self.add(target, parse_timestamp(F.col(source)))
        elif default_null:
            self.add(target, _null("timestamp_ntz"))
        else:
            raise ValueError(f"missing required column {source!r}")

    def build(self, flags: dict[str, tuple[str, str]] | None = None) -> DataFrame:
        """Apply the derived columns, then the parse-failure flags.

        ``flags`` maps a flag name to (raw column, parsed column); flags are
        placed right after their parsed column in the output.
        """
        out = self.df.withColumns(self.columns)
        if not flags:
            return out
        out = out.withColumns(
            {flag: parse_failed(F.col(raw), F.col(parsed)) for flag, (raw, parsed) in flags.items()}
        )
        return out

    def ordered(self, df: DataFrame, order: list[str]) -> DataFrame:
        raw = [c for c in self.df.columns]
        return df.select(*raw, *[c for c in order if c in df.columns])


def silver_customer(raw: DataFrame) -> DataFrame:
    """dim_customer + customer_id_clean, signup_dt, is_signup_date_bad."""
    d = _Derivation(raw)
    d.ids(["customer_id"], optional=False)
    d.timestamp("signup_date", "signup_dt")
    out = d.build({"is_signup_date_bad": ("signup_date", "signup_dt")})
    return d.ordered(out, ["customer_id_clean", "signup_dt", "is_signup_date_bad"])


def silver_product(raw: DataFrame) -> DataFrame:
    """dim_product + cleaned IDs, launch_dt, msrp_num and their failure flags.

    The list price is parsed without stripping ``$``, so ``$199.00`` fails.
    """
    d = _Derivation(raw)
    d.ids(["product_id", "primary_supplier_id"], optional=False)
    d.timestamp("launch_date", "launch_dt")
    d.add("msrp_num", parse_number(F.col("msrp")))
    out = d.build(
        {"is_launch_date_bad": ("launch_date", "launch_dt"), "is_msrp_bad": ("msrp", "msrp_num")}
    )
    return d.ordered(
        out,
        [
            "product_id_clean",
            "primary_supplier_id_clean",
            "launch_dt",
            "is_launch_date_bad",
            "msrp_num",
            "is_msrp_bad",
        ],
    )


def silver_sales_channel(raw: DataFrame) -> DataFrame:
    """dim_sales_channel + sales_channel_id_clean, launch_dt, is_launch_date_bad."""
    d = _Derivation(raw)
    d.ids(["sales_channel_id"], optional=False)
    d.timestamp("launch_date", "launch_dt")
    out = d.build({"is_launch_date_bad": ("launch_date", "launch_dt")})
    return d.ordered(out, ["sales_channel_id_clean", "launch_dt", "is_launch_date_bad"])


def silver_device(raw: DataFrame) -> DataFrame:
    """dim_device + lower-cased device_id_clean, product_id_clean, activated_dt."""
    d = _Derivation(raw)
    d.ids(["device_id"], optional=False, device=True)
    d.ids(["product_id"], optional=False)
    d.timestamp("activated_date", "activated_dt")
    out = d.build({"is_activated_date_bad": ("activated_date", "activated_dt")})
    return d.ordered(
        out, ["device_id_clean", "product_id_clean", "activated_dt", "is_activated_date_bad"]
    )


ORDER_ID_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "sales_channel_id",
    "attributed_campaign_id",
]
ORDER_NUMBER_COLUMNS = ["units_sold", "unit_price", "net_unit_price", "discount_pct", "msrp"]


def silver_orders(raw: DataFrame) -> DataFrame:
    """fact_orders + cleaned IDs, parsed dates and numbers, failure flags.

    IDs and numbers are optional (skip rule); ``return_date`` is optional
    with the default rule, so ``return_dt`` always exists. Prices are
    parsed without stripping ``$``: such rows get a NULL price, a failure
    flag and, downstream, zero revenue. Repeated and re-issued orders stay.
    """
    d = _Derivation(raw)
    d.ids(ORDER_ID_COLUMNS)
    d.timestamp("order_date", "order_dt")
    d.timestamp("delivery_date", "delivery_dt")
    d.timestamp("return_date", "return_dt", default_null=True)
    flags = {
        "is_order_date_bad": ("order_date", "order_dt"),
        "is_delivery_date_bad": ("delivery_date", "delivery_dt"),
    }
    order = [f"{c}_clean" for c in ORDER_ID_COLUMNS]
    order += ["order_dt", "delivery_dt", "return_dt", "is_order_date_bad", "is_delivery_date_bad"]
    for name in ORDER_NUMBER_COLUMNS:
        if d.has(name):
            d.add(f"{name}_num", parse_number(F.col(name)))
            flags[f"is_{name}_bad"] = (name, f"{name}_num")
        order += [f"{name}_num", f"is_{name}_bad"]
    return d.ordered(d.build(flags), order)


def silver_shipments(raw: DataFrame) -> DataFrame:
    """fact_shipments + order and warehouse IDs, parsed dates and cost, ID-format flag.

    ``warehouse_id_clean`` and ``shipping_cost_num`` default to NULL when
    their raw column is absent. Every ``$`` is removed from the cost first.
    """
    d = _Derivation(raw)
    d.ids(["order_id"], optional=False)
    if d.has("warehouse_id"):
        d.add("warehouse_id_clean", clean_id(F.col("warehouse_id")))
    else:
        d.add("warehouse_id_clean", _null("string"))
    d.timestamp("ship_date", "ship_dt")
    d.timestamp("promised_delivery_date", "promised_dt")
    d.timestamp("actual_delivery_date", "actual_dt")
    if d.has("shipping_cost"):
        d.add("shipping_cost_num", parse_number(F.col("shipping_cost"), strip_dollar=True))
    else:
        d.add("shipping_cost_num", _null("double"))
    d.add("is_order_id_format_bad", missing_hyphen_flag(F.col("order_id")))
    return d.ordered(
        d.build(),
        [
            "order_id_clean",
            "warehouse_id_clean",
            "ship_dt",
            "promised_dt",
            "actual_dt",
            "shipping_cost_num",
            "is_order_id_format_bad",
        ],
    )


WEB_EVENT_ID_COLUMNS = [
    "customer_id",
    "order_id",
    "product_id",
    "campaign_id",
    "sales_channel_id",
    "session_id",
]


def silver_web_events(raw: DataFrame) -> DataFrame:
    """fact_web_events + cleaned IDs (session included), parsed time and value, flags.

    ``is_customer_id_prefix_bad`` marks customers carrying the wrong
    ``CST-`` prefix. ``event_type`` is left exactly as recorded.
    """
    d = _Derivation(raw)
    d.ids(WEB_EVENT_ID_COLUMNS)
    d.timestamp("event_ts", "event_ts_dt")
    if d.has("event_value"):
        d.add("event_value_num", parse_number(F.col("event_value")))
    else:
        d.add("event_value_num", _null("double"))
    out = d.build({"is_event_ts_bad": ("event_ts", "event_ts_dt")})
    order = [f"{c}_clean" for c in WEB_EVENT_ID_COLUMNS]
    order += ["event_ts_dt", "is_event_ts_bad", "event_value_num"]
    if d.has("customer_id"):
        out = out.withColumn(
            "is_customer_id_prefix_bad", prefix_flag(F.col("customer_id_clean"), "CST-")
        )
        order.append("is_customer_id_prefix_bad")
    return d.ordered(out, order)


def silver_telemetry(raw: DataFrame) -> DataFrame:
    """fact_device_telemetry + device_id_clean, telemetry_ts_dt, temp_c_num.

    Every capital ``C`` is removed from the temperature before parsing, so
    ``33.1C`` is 33.1 while ``33.1c`` and ``33.1 °C`` are NULL.
    """
    d = _Derivation(raw)
    d.ids(["device_id"], optional=False, device=True)
    d.timestamp("telemetry_ts", "telemetry_ts_dt")
    if d.has("temp_c"):
        d.add("temp_c_num", parse_number(F.col("temp_c"), strip_capital_c=True))
    else:
        d.add("temp_c_num", _null("double"))
    return d.ordered(d.build(), ["device_id_clean", "telemetry_ts_dt", "temp_c_num"])


def silver_firmware(raw: DataFrame) -> DataFrame:
    """fact_firmware_updates + device_id_clean (NULL if absent), update_ts_dt."""
    d = _Derivation(raw)
    if d.has("device_id"):
        d.add("device_id_clean", clean_device_id(F.col("device_id")))
    else:
        d.add("device_id_clean", _null("string"))
    d.timestamp("update_ts", "update_ts_dt")
    return d.ordered(d.build(), ["device_id_clean", "update_ts_dt"])


def silver_warranty(raw: DataFrame) -> DataFrame:
    """fact_warranty_claims + order and device IDs, claim_dt, wrong-prefix flag.

    ``is_order_prefix_bad`` marks order IDs recorded with ``OR-``.
    Free-text notes are kept byte for byte.
    """
    d = _Derivation(raw)
    d.ids(["order_id"], optional=False)
    if d.has("device_id"):
        d.add("device_id_clean", clean_device_id(F.col("device_id")))
    else:
        d.add("device_id_clean", _null("string"))
    d.timestamp("claim_date", "claim_dt")
    out = d.build().withColumn("is_order_prefix_bad", prefix_flag(F.col("order_id_clean"), "OR-"))
    return d.ordered(
        out, ["order_id_clean", "device_id_clean", "claim_dt", "is_order_prefix_bad"]
    )


def passthrough(raw: DataFrame) -> DataFrame:
    """Tables that need no cleaning are copied to silver unchanged."""
    return raw


# Raw table name -> silver builder. Tables not listed are copied unchanged.
SILVER_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dim_customer": silver_customer,
    "dim_product": silver_product,
    "dim_sales_channel": silver_sales_channel,
    "dim_device": silver_device,
    "fact_orders": silver_orders,
    "fact_shipments": silver_shipments,
    "fact_web_events": silver_web_events,
    "fact_device_telemetry": silver_telemetry,
    "fact_firmware_updates": silver_firmware,
    "fact_warranty_claims": silver_warranty,
}

# Tables the silver layer copies as they are.
PASSTHROUGH_TABLES = [
    "dim_campaign",
    "fact_campaign_performance",
    "fact_demand_forecast_vs_actual",
    "dim_supplier",
    "dim_page",
    "dim_warehouse",
    "fact_support",
    "fact_product_reviews",
    "fact_inventory_snapshot",
    "fact_manufacturing_throughput",
]


def to_silver(name: str, raw: DataFrame) -> DataFrame:
    """Silver version of raw table ``name``."""
    return SILVER_BUILDERS.get(name, passthrough)(raw)
