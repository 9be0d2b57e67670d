"""The segments behind a change in revenue."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.rates import money_sum
from ledgerloom.operators.fulfillment import stored_order

ATTRIBUTES = ("product_type", "product_line", "channel_name", "country", "segment")
#: Length of each of the two periods, attributes of a slice at most, slices returned.
PERIOD_DAYS = 90
MOST_ATTRIBUTES = 3
SLICES = 20


def revenue_change_drivers(book: DataFrame, product: DataFrame, sales_channel: DataFrame, customer: DataFrame) -> DataFrame:
    """Slices of customers, products and channels whose revenue moved most beyond the overall trend.

    Compares the latest 90 days of orders with the 90 before. ``book`` holds each
    order once and ``customer`` is the silver table, read from files. Revenue is summed
    by all attributes first, so slices are built from a few thousand sums.
    """
    dated = book.where("order_dt IS NOT NULL").withColumn("day", F.to_date("order_dt"))
    age = F.datediff(dated.agg(F.max("day")).scalar(), F.col("day"))
    orders = dated.withColumn("age", age).where(F.col("age") < 2 * PERIOD_DAYS).groupBy(
        "customer_id_clean", "product_id_clean", "sales_channel_id_clean", (F.col("age") < PERIOD_DAYS).alias("now")
    ).agg(money_sum("revenue").alias("revenue"))
    products = product.select(F.col("product_id").alias("product_id_clean"), "product_type", "product_line")
    channels = sales_channel.select(F.col("sales_channel_id").alias("sales_channel_id_clean"), "channel_name")
    customers = customer.where("customer_id_clean IS NOT NULL").groupBy("customer_id_clean").agg(
        F.max_by(F.struct("country", "segment"), stored_order()).alias("latest")
    ).select("customer_id_clean", "latest.*")
    rows = orders.join(products, "product_id_clean", "left").join(channels, "sales_channel_id_clean", "left").join(customers, "customer_id_clean", "left")
    of = lambda period: F.coalesce(money_sum(F.when(F.col("now") == period, F.col("revenue"))), F.lit(0.0))
    sums = rows.groupBy(*[F.coalesce(a, F.lit("UNKNOWN")).alias(a) for a in ATTRIBUTES]).agg(
        of(False).alias("before"), of(True).alias("after")
    )
    sets = [[F.col(a) for a in chosen] for size in range(MOST_ATTRIBUTES + 1) for chosen in combinations(ATTRIBUTES, size)]
    slices = sums.groupingSets(sets, *ATTRIBUTES).agg(money_sum("before").alias("revenue_before"), money_sum("after").alias("revenue_now"))
    fixed = sum((F.col(a).isNotNull().cast("int") for a in ATTRIBUTES[1:]), F.col(ATTRIBUTES[0]).isNotNull().cast("int"))
    slices = slices.withColumn("fixed", fixed)
    total = slices.where("fixed = 0").select(F.try_divide("revenue_now", "revenue_before")).scalar()
    excess = F.round(F.col("revenue_now") - F.col("revenue_before") * total, 2)
    return (
        slices.withColumn("excess", excess).where("fixed > 0 AND excess IS NOT NULL")
        .orderBy(F.desc(F.abs("excess")), "fixed", *ATTRIBUTES).limit(SLICES)
        .select(*ATTRIBUTES, "revenue_before", "revenue_now", "excess")
    )
