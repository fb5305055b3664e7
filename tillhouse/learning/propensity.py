"""Logistic regression models for repeat-purchase propensity and refund risk."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName
from tillhouse.functions.money import null_to_zero
from tillhouse.functions.text import label
from tillhouse.models.orders import filter_customer_orders, standing_orders
from tillhouse.models.warehouse import Warehouse
from tillhouse.registry import job
from tillhouse.sources.scratch import materialize

REPEAT_CUTOFF = date(2025, 7, 1)
REPEAT_MONTHS = 6
REFUND_CUTOFF = date(2025, 1, 1)

_CHECKOUT_CATEGORIES = (
    "order_source",
    "payment_method",
    "risk_level",
    "shipping_country",
)
_HASHED_FEATURES = 4096
# Precision of the Gaussian prior (L2 penalty) on each standardised weight. Its effect shrinks with more training data.
_PRIOR_PRECISION = 50.0


def predict_repeat_purchases(
    orders: DataFrame, cutoff: date = REPEAT_CUTOFF, months: int = REPEAT_MONTHS
) -> DataFrame:
    """Return each customer's probability of ordering within `months` of the cutoff, and the actual outcome.

    The model is trained on a snapshot from one period earlier, so no data after the cutoff leaks into it.
    """
    cutoff_date = F.lit(cutoff)
    snapshot_dates = F.explode(F.array(F.add_months(cutoff_date, -months), cutoff_date))
    order_date = F.col("order_date")
    snapshot_date = F.col("moment")
    is_prior_order = order_date < snapshot_date
    order_age_days = F.when(is_prior_order, F.datediff(snapshot_date, order_date))
    snapshots = materialize(
        filter_customer_orders(orders)
        .withColumn("moment", snapshot_dates)
        .groupBy("customer_email", "moment")
        .agg(
            F.count_if(is_prior_order).alias("prior_orders"),
            F.count_if(
                is_prior_order & (order_date >= F.add_months(snapshot_date, -months))
            ).alias("recent_orders"),
            F.min(order_age_days).alias("recency"),
            F.max(order_age_days).alias("tenure"),
            F.sum(F.when(is_prior_order, F.col("order_total"))).alias("spend"),
            F.bool_or(
                ~is_prior_order & (order_date < F.add_months(snapshot_date, months))
            ).alias("ordered_again"),
        )
        .filter(F.col("prior_orders") > 0)
    )
    log_features = map(
        _safe_log1p, ("prior_orders", "recent_orders", "recency", "tenure", "spend")
    )
    examples = snapshots.withColumn("features", array_to_vector(F.array(*log_features)))
    scored = _fit_and_score(
        examples, is_training=snapshot_date < cutoff_date, outcome="ordered_again"
    )
    return scored.select("customer_email", "prior_orders", "ordered_again", "score")


def predict_refunds(orders: DataFrame, cutoff: date = REFUND_CUTOFF) -> DataFrame:
    """Predict the refund probability of each order on or after the cutoff, using features known at checkout."""
    checkout_features = {
        "value": _safe_log1p("order_total"),
        "lines": _safe_log1p("line_item_count"),
        **{name: label(name) for name in _CHECKOUT_CATEGORIES},
    }
    examples = materialize(
        standing_orders(orders)
        .filter(F.isnotnull("order_date"))
        .withColumns(
            {**checkout_features, "refunded": null_to_zero("refunded_amount") > 0}
        )
        .select("order_number", "order_date", "refunded", *checkout_features)
    )
    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES,
        inputCols=[*checkout_features],
        outputCol="features",
    )
    is_before_cutoff = F.col("order_date") < cutoff
    scored = _fit_and_score(
        hasher.transform(examples), is_training=is_before_cutoff, outcome="refunded"
    )
    return scored.select("order_number", "refunded", "score")


def _fit_and_score(examples: DataFrame, is_training: Column, outcome: str) -> DataFrame:
    """Fit on the training rows and score the rest. Fall back to the smoothed base rate if either class is missing."""
    train_df = examples.filter(is_training).select(
        "features", F.col(outcome).cast("int").alias("label")
    )
    scoring_df = examples.filter(~is_training)
    num_examples, num_positives = train_df.agg(
        F.count("*"), null_to_zero(F.sum("label"))
    ).first()
    if num_positives in (0, num_examples):
        return scoring_df.withColumn(
            "score", F.lit((num_positives + 1) / (num_examples + 2))
        )
    model = LogisticRegression(regParam=_PRIOR_PRECISION / num_examples, tol=1e-4).fit(
        train_df
    )
    return model.transform(scoring_df).withColumn(
        "score", vector_to_array("probability")[1]
    )


def _safe_log1p(value: ColumnOrName) -> Column:
    """Return ln(1 + value), treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)).cast("double"))


@job
def repeat_purchase_scores(spark: SparkSession, location: str) -> DataFrame:
    """Predict from order history how likely each customer is to order again within six months."""
    return predict_repeat_purchases(Warehouse.open(spark, location)["fct_orders"])


@job
def refund_risk_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score orders for refund risk using features known at checkout."""
    return predict_refunds(Warehouse.open(spark, location)["fct_orders"])
