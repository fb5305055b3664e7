"""Customer segmentation with k-means, since fixed score bands would split natural clusters."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.warehouse import Warehouse
from tillhouse.registry import job
from tillhouse.reports.customers import compute_rfm_metrics
from tillhouse.sources.scratch import materialize

_RFM_COLUMNS = ("recency_days", "order_count", "spend")


def assign_behavior_clusters(
    customers: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers by recency, frequency and spend, adding a `cluster_id` column.

    All three metrics are long-tailed, so they are log-transformed and standardised first.
    """
    customers = materialize(customers)
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_COLUMNS
    ]
    num_customers, *feature_stats = customers.agg(
        F.count("*"),
        *(
            F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x))
            for x in log_features
        )
    ).first()
    if num_customers == 0:
        return customers.withColumn("cluster_id", F.lit(0))
    scaled_features = (
        (x - mean) / stddev if has_variance else F.lit(0.0)
        for x, (mean, stddev, has_variance) in zip(log_features, feature_stats)
    )
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=40, tol=0.01, predictionCol="cluster_id"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


@job
def customer_behavior_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    orders = Warehouse.open(spark, location)["fct_orders"]
    return assign_behavior_clusters(compute_rfm_metrics(orders))
