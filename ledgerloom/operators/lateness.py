"""Late-delivery prediction: score shipped orders by their risk of arriving late.

A logistic regression (Spark MLlib, trained with distributed gradient
aggregation) over what is known once an order has shipped: carrier,
warehouse, product type, sales channel, the promised lead time, how long
the order waited before shipping, and the order's size, price, discount,
weekday and month. Training uses delivered orders before a cut-off date;
everything from the cut-off on is scored, so the reported accuracy is on
later, unseen orders, the way the model would be used.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root, cut_lineage

CATEGORICAL = ["carrier", "warehouse_id", "product_type", "channel_name"]
NUMERIC = [
    "lead_days",
    "ship_wait_days",
    "units",
    "net_price",
    "discount",
    "order_weekday",
    "order_month",
]
_SECONDS_PER_DAY = 86_400.0


def _days(start: str, end: str):
    return F.timestamp_diff("SECOND", F.col(start), F.col(end)) / F.lit(_SECONDS_PER_DAY)


def lateness_features(
    order_fulfillment: DataFrame, sales_channel: DataFrame, product: DataFrame
) -> DataFrame:
    """Shipped orders with model features and, where delivered, the label."""
    channels = sales_channel.select(F.col("sales_channel_id").alias("_ck"), "channel_name")
    products = product.select(F.col("product_id").alias("_pk"), "product_type")
    of = order_fulfillment.where(F.col("ship_dt").isNotNull())
    of = of.join(channels, of["sales_channel_id_clean"] == channels["_ck"], "left").join(
        products, F.col("product_id_clean") == products["_pk"], "left"
    )
    delivered = F.col("actual_dt").isNotNull() & F.col("promised_dt").isNotNull()
    return of.select(
        "order_id_clean",
        "order_dt",
        *[F.coalesce(F.col(c), F.lit("UNKNOWN")).alias(c) for c in CATEGORICAL],
        F.coalesce(_days("ship_dt", "promised_dt"), F.lit(0.0)).alias("lead_days"),
        F.coalesce(_days("order_dt", "ship_dt"), F.lit(0.0)).alias("ship_wait_days"),
        F.coalesce(F.col("units_sold_num"), F.lit(0.0)).alias("units"),
        F.coalesce(F.col("net_unit_price_num"), F.lit(0.0)).alias("net_price"),
        F.coalesce(F.col("discount_pct_num"), F.lit(0.0)).alias("discount"),
        F.coalesce(F.dayofweek("order_dt"), F.lit(0)).cast("double").alias("order_weekday"),
        F.coalesce(F.month("order_dt"), F.lit(0)).cast("double").alias("order_month"),
        F.when(delivered, F.col("is_late").cast("double")).alias("label"),
    )


def lateness_pipeline() -> Pipeline:
    """Index and one-hot encode categoricals, assemble, fit a logistic regression."""
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + NUMERIC, outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01, labelCol="label"),
        ]
    )


def split_by_time(features: DataFrame, holdout_fraction: float = 0.2) -> tuple[float, DataFrame, DataFrame]:
    """Cut-off (epoch seconds) at the (1 - holdout) quantile of order time; train, scoring sets."""
    with_time = features.withColumn("_t", F.unix_micros(F.col("order_dt").cast("timestamp")) / 1e6)
    cutoff = with_time.where(F.col("_t").isNotNull()).approxQuantile(
        "_t", [1.0 - holdout_fraction], 0.001
    )[0]
    train = with_time.where((F.col("_t") < cutoff) & F.col("label").isNotNull())
    # An order still on its way is scored whatever its age, dated or not.
    score = with_time.where((F.col("_t") >= cutoff) | F.col("label").isNull())
    return cutoff, train.drop("_t"), score.drop("_t")


def fit_lateness_model(train: DataFrame) -> PipelineModel:
    """Fit the pipeline, save it to the shared checkpoint folder and load it back.

    The reloaded model carries no training summary; the in-memory one keeps a
    reference to the session, which stops its scoring closure from being
    shipped to executors once the session has used observed metrics.
    """
    fitted = lateness_pipeline().fit(train)
    path = f"{checkpoint_root(train.sparkSession)}/models/lateness-{uuid.uuid4().hex}"
    fitted.write().save(path)
    return PipelineModel.load(path)


def risk_threshold(model: PipelineModel, train: DataFrame) -> float:
    """The probability that as large a share of past orders exceeds as came late."""
    share = train.agg(F.avg("label")).first()[0]
    scored = model.transform(train).select(vector_to_array(F.col("probability"))[1].alias("p"))
    return scored.approxQuantile("p", [1.0 - share], 0.001)[0]


def score_orders(model: PipelineModel, orders: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Late probability per shipped order; ``is_late`` is NULL while undelivered."""
    scored = model.transform(orders)
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "order_id_clean",
        "order_dt",
        "carrier",
        "warehouse_id",
        "product_type",
        "channel_name",
        probability.alias("late_probability"),
        (probability >= threshold).cast("int").alias("predicted_late"),
        F.col("label").cast("int").alias("is_late"),
    )


def holdout_auc(model: PipelineModel, holdout: DataFrame) -> float:
    """Area under the ROC curve on delivered orders of the scoring period."""
    labelled = holdout.where(F.col("label").isNotNull())
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(model.transform(labelled))


def late_delivery_model(
    order_fulfillment: DataFrame,
    sales_channel: DataFrame,
    product: DataFrame,
    holdout_fraction: float = 0.2,
) -> DataFrame:
    """Train on earlier delivered orders; score later ones and every undelivered order.

    ``predicted_late`` marks the riskiest orders, as many as are late on average.
    """
    features = cut_lineage(lateness_features(order_fulfillment, sales_channel, product))
    _, train, score = split_by_time(features, holdout_fraction)
    model = fit_lateness_model(train)
    return score_orders(model, score, risk_threshold(model, train))
