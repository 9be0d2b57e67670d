"""Analyses beyond the marts: order book, repeat customers, trends, paths, stock and repairs.

All inputs are silver tables unless said otherwise. Facts are reduced to counts or sums
before they meet another table, so hot keys travel as one row for each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import clean_id, parse_timestamp, strip_edges
from ledgerloom.functions.rates import count_where, money_sum, rate, rounded
from ledgerloom.operators.fulfillment import order_revenue, stored_order
from ledgerloom.session import cut_lineage

BOOK_COLUMNS = (
    "customer_id_clean", "product_id_clean", "sales_channel_id_clean", "order_dt",
    "units_sold_num", "net_unit_price_num", "return_flag",
)
#: Funnel stages in order.
STAGES = ("product_view", "add_to_cart", "purchase")
#: Days of orders behind a product's daily demand.
DEMAND_DAYS = 90


def order_book(orders: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Each order once, as in its last stored row, with its row count and distinct versions.

    ``orders`` must be a file scan. Rows without an order ID are left out.
    """
    latest = F.max_by(F.struct(*BOOK_COLUMNS), stored_order())
    book = orders.where("order_id_clean IS NOT NULL").groupBy("order_id_clean").agg(
        latest.alias("latest"),
        F.count("*").alias("source_rows"),
        F.count_distinct(F.struct(*raw_columns)).alias("versions"),
    )
    return book.select("order_id_clean", "latest.*", "source_rows", "versions").select(
        "order_id_clean", *BOOK_COLUMNS, order_revenue().alias("revenue"), "source_rows", "versions"
    )


def repeat_customer_rate(orders: DataFrame) -> DataFrame:
    """Share of each month's customers with more than one distinct order in that month."""
    known = orders.where("customer_id_clean IS NOT NULL AND order_id_clean IS NOT NULL AND order_dt IS NOT NULL")
    several = F.min("order_id_clean") < F.max("order_id_clean")
    customers = known.groupBy(F.trunc("order_dt", "month").alias("month"), "customer_id_clean").agg(several.alias("several"))
    months = customers.groupBy("month").agg(F.count("*").alias("customers"), F.count_if("several").alias("repeat_customers"))
    return months.withColumn("repeat_rate", rate(F.col("repeat_customers"), F.col("customers"), 4))


def carrier_late_rate_trend(order_fulfillment: DataFrame) -> DataFrame:
    """Weekly late rate of each carrier and warehouse, with the slope of lateness over its weeks.

    The slope is that of the least-squares line through all order rows, from exact sums.
    """
    lane = ["carrier", "warehouse_id"]
    weeks = (
        order_fulfillment.groupBy(
            *[F.coalesce(c, F.lit("UNKNOWN")).alias(c) for c in lane], F.trunc("order_dt", "week").alias("week")
        )
        .agg(F.count("*").alias("shipments"), F.count_if(F.col("is_late") == 1).alias("late_shipments"), F.count("order_dt").alias("dated"))
        .where("dated > 0")
    )
    own = Window.partitionBy(*lane)
    number = (F.datediff("week", F.min("week").over(own)) / 7).cast("long")
    total = lambda value: F.sum(value).over(own).cast("decimal(18,0)")
    n, late, x = F.col("shipments"), F.col("late_shipments"), F.col("number")
    slope = F.try_divide(
        (total(n) * total(x * late) - total(x * n) * total(late)).cast("double"),
        (total(n) * total(x * x * n) - total(x * n) * total(x * n)).cast("double"),
    )
    return weeks.withColumn("number", number).select(
        *lane, "week", "shipments", "late_shipments", rate(late, n, 4).alias("late_rate"), rounded(slope, 6).alias("trend_per_week")
    )


def session_funnel_paths(events: DataFrame) -> DataFrame:
    """Share of each day's sessions by the order in which they first reached the funnel stages."""
    reached = [F.min(F.when(F.col("event_type") == stage, F.col("event_ts_dt"))) for stage in STAGES]
    sessions = (
        events.where(F.col("event_type").isin(*STAGES) & F.col("session_id_clean").isNotNull() & F.col("event_ts_dt").isNotNull())
        .groupBy(F.to_date("event_ts_dt").alias("event_date"), "session_id_clean")
        .agg(F.array(*[F.struct(at.alias("at"), F.lit(i).alias("place"), F.lit(s).alias("stage")) for i, (s, at) in enumerate(zip(STAGES, reached))]).alias("stages"))
    )
    steps = F.array_sort(F.filter("stages", lambda s: s["at"].isNotNull()))
    paths = sessions.groupBy("event_date", F.array_join(F.transform(steps, lambda s: s["stage"]), ">").alias("path")).agg(F.count("*").alias("sessions"))
    of_day = F.sum("sessions").over(Window.partitionBy("event_date"))
    straight = [">".join(STAGES[:n]) for n in range(1, len(STAGES) + 1)]
    return paths.select(
        "event_date", "path", "sessions", rate(F.col("sessions"), of_day, 4).alias("share"), F.col("path").isin(*straight).cast("int").alias("in_order")
    )


def campaign_reconciliation(marketing_performance: DataFrame, campaign: DataFrame, orders: DataFrame) -> DataFrame:
    """Each campaign's attributed revenue beside the booked revenue of the orders that name it."""
    credited = marketing_performance.groupBy("campaign_id").agg(
        F.sum("spend").alias("spend"), money_sum("attributed_revenue").alias("attributed_revenue")
    )
    booked = (
        orders.where("attributed_campaign_id_clean IS NOT NULL")
        .groupBy(F.col("attributed_campaign_id_clean").alias("campaign_id"))
        .agg(F.count_distinct("order_id_clean").alias("booked_orders"), money_sum(order_revenue()).alias("booked_revenue"))
    )
    names = campaign.select("campaign_id", "campaign_name")
    ratio = lambda a, b: F.round(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), 4).try_cast("decimal(18,4)")
    zero = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    both = credited.join(booked, "campaign_id", "full").join(names, "campaign_id", "left").select(
        "campaign_id", "campaign_name", zero("spend", "decimal(18,4)"), zero("attributed_revenue", "double"),
        zero("booked_orders", "long"), zero("booked_revenue", "double"),
    )
    return both.withColumns({"credit_ratio": ratio("attributed_revenue", "booked_revenue"), "booked_roas": ratio("booked_revenue", "spend")})


def calendar_month(text: Column) -> Column:
    """First day of a month written ``yyyy-MM`` or ``yyyy/MM``; NULL for other text."""
    month = F.regexp_replace(strip_edges(text), "/", "-")
    return F.when(month.rlike(r"^\d{4}-(0[1-9]|1[0-2])$"), F.concat(month, F.lit("-01")).try_cast("date"))


def forecast_version_accuracy(forecast: DataFrame) -> DataFrame:
    """Error and bias of each forecast version by month, region and product type.

    A bias above 0 means that forecasts were too high.
    """
    known = (F.col("actual_units") > 0) & F.col("forecast_units").isNotNull()
    actual, planned = F.when(known, F.col("actual_units")), F.when(known, F.col("forecast_units"))
    error = (F.abs(actual - planned) / actual).cast("decimal(30,15)")
    return forecast.groupBy(
        calendar_month(F.col("month")).alias("month"), "region",
        F.lower(strip_edges("product_type")).alias("product_type"), "forecast_version",
    ).agg(
        F.count(actual).alias("forecasts"),
        rounded(F.avg(error), 4).alias("mape"),
        rate(F.sum(planned) - F.sum(actual), F.sum(actual), 4).alias("bias"),
    )


def _recovered(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Rows whose repaired ID is known and whose faulty one is not.

    The known IDs are stored first, so that adaptive execution can split a hot ID. A stored
    table keeps the planner's first guess of its size, often far too low to send it to all tasks.
    """
    ids = cut_lineage(known.where("id IS NOT NULL").distinct()).hint("merge")
    return rows.join(ids, rows["repaired_id"] == ids["id"], "left_semi").join(ids, rows["faulty_id"] == ids["id"], "left_anti")


def broken_link_repair(
    shipments: DataFrame, warranty: DataFrame, events: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rows that miss their order or customer only through a known fault in the ID.

    Shipments lack the hyphen after ``ORD``, claims start with ``OR-`` and events with ``CST-``.
    """

    def faulty(df: DataFrame, source: str, record: str, column: str, pattern: str, prefix: str) -> DataFrame:
        return df.where(F.col(column).rlike(pattern)).select(
            F.lit(source).alias("source"), F.col(record).cast("string").alias("record_id"), F.col(column).alias("faulty_id"),
            F.regexp_replace(column, pattern, prefix).alias("repaired_id"),
        )

    children = faulty(shipments, "fact_shipments", "shipment_id", "order_id_clean", r"^ORD(?=[^-]*\z)", "ORD-").union(
        faulty(warranty, "fact_warranty_claims", "claim_id", "order_id_clean", r"^OR-", "ORD-")
    )
    visits = faulty(events, "fact_web_events", "event_id", "customer_id_clean", r"^CST-", "CUS-")
    return _recovered(children, orders.select(F.col("order_id_clean").alias("id"))).union(
        _recovered(visits, customers.select(F.col("customer_id_clean").alias("id")))
    )


def stockout_risk(snapshots: DataFrame, orders: DataFrame, product: DataFrame, supplier: DataFrame) -> DataFrame:
    """Days of stock left of each product at its latest count, against its supplier's delivery time.

    ``snapshots`` and ``supplier`` are raw tables. Snapshots with one ID are copies.
    """
    units = F.coalesce("on_hand_units", F.lit(0)) - F.coalesce("reserved_units", F.lit(0))
    counted = (
        snapshots.dropDuplicates(["snapshot_id"])
        .select(clean_id("product_id").alias("product_id"), F.to_date(parse_timestamp("snapshot_date")).alias("snapshot_day"), units.alias("units"))
        .where("product_id IS NOT NULL AND snapshot_day IS NOT NULL")
        .groupBy("product_id", "snapshot_day").agg(F.sum("units").alias("available_units"))
        .groupBy("product_id").agg(F.max(F.struct("snapshot_day", "available_units")).alias("latest"))
        .select("product_id", "latest.*")
    )
    sold = orders.groupBy(F.col("product_id_clean").alias("product"), F.to_date("order_dt").alias("day")).agg(money_sum("units_sold_num").alias("units"))
    age = F.datediff("snapshot_day", "day")
    demand = (
        counted.join(sold, (F.col("product_id") == F.col("product")) & (age >= 0) & (age < DEMAND_DAYS))
        .groupBy("product_id").agg((F.sum("units") / DEMAND_DAYS).alias("daily_demand"))
    )
    sources = product.select("product_id", "product_type", F.col("primary_supplier_id_clean").alias("supplier_id")).join(
        supplier.select("supplier_id", "sla_days"), "supplier_id", "left"
    )
    cover, sla = F.col("days_of_cover"), F.col("sla_days")
    return (
        counted.join(demand, "product_id", "left").join(sources, "product_id", "left")
        .withColumn("daily_demand", F.coalesce("daily_demand", F.lit(0.0)))
        .withColumn("days_of_cover", F.try_divide(F.col("available_units").cast("double"), F.col("daily_demand")))
        .select(
            "product_id", "product_type", "snapshot_day", "available_units", "daily_demand", "days_of_cover", "sla_days",
            F.when(cover < sla, 1).when(cover >= sla, 0).alias("at_risk"),
        )
    )


def late_delivery_impact(
    order_fulfillment: DataFrame, support: DataFrame, product: DataFrame, sales_channel: DataFrame
) -> DataFrame:
    """Whether late deliveries are returned, or raise tickets, more often than those on time.

    The adjusted effect compares within each product type and sales channel and weighs
    these segments by their late orders. ``support`` and the dimensions are raw tables.
    """
    delivered = order_fulfillment.where("days_late IS NOT NULL").groupBy(
        "order_id_clean", "product_id_clean", "sales_channel_id_clean", "is_late"
    ).agg(F.count("*").alias("n"), count_where(F.col("return_flag") == 1).alias("returned"))
    tickets = support.select(clean_id("order_id").alias("ticket_order")).where("ticket_order IS NOT NULL").distinct()
    types = product.select(F.col("product_id").alias("product_id_clean"), "product_type")
    channels = sales_channel.select(F.col("sales_channel_id").alias("sales_channel_id_clean"), "channel_name")
    rows = (
        delivered.join(tickets, delivered["order_id_clean"] == tickets["ticket_order"], "left")
        .join(types, "product_id_clean", "left").join(channels, "sales_channel_id_clean", "left")
        .withColumn("supported", F.when(F.col("ticket_order").isNotNull(), F.col("n")).otherwise(0))
    )
    sides = {"late": 1, "on_time": 0}
    of = lambda value, side: F.coalesce(F.sum(F.when(F.col("is_late") == sides[side], F.col(value))), F.lit(0)).alias(f"{value}_{side}")
    segments = rows.groupBy("product_type", "channel_name").agg(*[of(v, s) for v in ("n", "returned", "supported") for s in sides])

    def effects(outcome: str, name: str) -> Column:
        share = lambda side: F.try_divide(F.sum(f"{outcome}_{side}"), F.sum(f"n_{side}"))
        within = F.try_divide(F.col(f"{outcome}_late"), F.col("n_late")) - F.try_divide(F.col(f"{outcome}_on_time"), F.col("n_on_time"))
        weight = F.when(within.isNotNull(), F.col("n_late"))
        return F.struct(
            F.lit(name).alias("outcome"),
            *[F.coalesce(F.sum(f"n_{s}"), F.lit(0)).alias(f"{s}_orders") for s in sides],
            *[rounded(share(s), 4).alias(f"{s}_share") for s in sides],
            rounded(share("late") - share("on_time"), 4).alias("raw_effect"),
            rounded(F.try_divide(F.sum(within * weight), F.sum(weight)), 4).alias("adjusted_effect"),
        )

    both = F.array(effects("returned", "return"), effects("supported", "support"))
    return segments.agg(both.alias("effects")).select(F.inline("effects"))


def customer_cohorts(book: DataFrame) -> DataFrame:
    """How many customers of each first-order month buy again in later months, and what they spend.

    ``book`` holds each order once.
    """
    monthly = (
        book.where("customer_id_clean IS NOT NULL AND order_dt IS NOT NULL")
        .groupBy("customer_id_clean", F.trunc("order_dt", "month").alias("month")).agg(money_sum("revenue").alias("revenue"))
    )
    first = F.min("month").over(Window.partitionBy("customer_id_clean"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    months = monthly.withColumn("cohort", first).groupBy("cohort", since).agg(
        F.count("*").alias("active_customers"), money_sum("revenue").alias("revenue")
    )
    # Every customer is active in the month of the first order.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return months.withColumn("customers", size).select(
        "cohort", "months_since", "customers", "active_customers", rate(F.col("active_customers"), F.col("customers"), 4).alias("retention"), "revenue"
    )


def carrier_rebalancing(order_fulfillment: DataFrame) -> DataFrame:
    """Shipments each carrier should get at a warehouse so that the fewest arrive late.

    No carrier gets more than a fifth on top of its shipments. The most punctual
    ones are filled up in turn, which is the best plan under such limits.
    """
    lanes = order_fulfillment.where("carrier IS NOT NULL AND warehouse_id IS NOT NULL").groupBy("warehouse_id", "carrier").agg(
        F.count("*").alias("shipments"), F.avg("is_late").alias("late_rate")
    )
    warehouse = Window.partitionBy("warehouse_id")
    most = F.floor(F.col("shipments") * 6 / 5)
    filled = F.sum("most").over(warehouse.orderBy(F.coalesce("late_rate", F.lit(0.0)), "carrier")) - F.col("most")
    left = F.sum("shipments").over(warehouse) - F.col("filled")
    planned = F.greatest(F.least("most", left), F.lit(0)).cast("long")
    return lanes.withColumn("most", most).withColumn("filled", filled).withColumn("planned_shipments", planned).select(
        "warehouse_id", "carrier", "shipments", "late_rate", "planned_shipments", (F.col("planned_shipments") * F.col("late_rate")).alias("expected_late")
    )
