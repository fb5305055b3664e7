"""Recommend product families to each customer based on purchase history and recent popularity.

Implicit-feedback latent factors are learned from all purchased (customer, family) pairs (Hu,
Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets", 2008). To avoid scoring
every customer against every family, customers are clustered by their factors and families are ranked
once per cluster. The top candidates are then re-ranked using each customer's own factors.
"""

from datetime import date
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero, safe_divide
from tillhouse.models.families import with_family_key
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import semi_join, anti_join, lookup_join
from tillhouse.operators.ordering import (
    dense_rank_globally,
    number_rows_per_key,
    top_per_key,
)
from tillhouse.operators.shuffles import estimate_partition_count
from tillhouse.registry import job
from tillhouse.sources.scratch import materialize

HISTORY_END = date(2025, 7, 1)
NUM_RECOMMENDATIONS = 5
NUM_LATENT_FACTORS = 16
NUM_PREFERENCE_CLUSTERS = 32
# Half-life of a purchase's contribution to a family's popularity.
HALF_LIFE_DAYS = 60
# ALS confidence in observed purchases (alpha), and the weight of customer affinity relative to popularity.
CONFIDENCE = 5.0
AFFINITY_WEIGHT = 0.3
# Maximum purchased families to collect into a per-customer array. Heavier buyers use an anti join instead.
LISTED_FAMILIES = 200

_BLOCK_PURCHASES = 4_000_000
_CUSTOMER = "customer_email"
_FAMILY = "product_family_key"


def recommend_families(
    sales: DataFrame,
    products: DataFrame,
    before: date = HISTORY_END,
    count: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return each customer's top `count` unpurchased families, using sales dated earlier than `before`."""
    valid_sales = with_family_key(
        sales.filter(F.col("order_date") < before), products
    ).dropna(subset=[_CUSTOMER, _FAMILY])
    age = F.datediff(F.lit(before), F.max("order_date")).alias("age")
    history = dense_rank_globally(valid_sales, [_CUSTOMER, _FAMILY], "user", age)
    if history.isEmpty():
        candidate_dfs = [history.withColumn("score", _recency_weight())]
    else:
        candidate_dfs = _generate_candidates(history, 3 * count)
    top_dfs = (
        top_per_key(
            scored, ["user"], [F.desc("score"), _FAMILY], count, "list_position"
        )
        for scored in candidate_dfs
    )
    return reduce(
        DataFrame.union,
        (df.select(_CUSTOMER, "list_position", _FAMILY, "score") for df in top_dfs),
    )


def _generate_candidates(history: DataFrame, count: int) -> list[DataFrame]:
    """Return at least `count` unpurchased families per customer, where available, with their `score`.

    Regular and heavy buyers are returned separately so that regular buyers' candidates are never shuffled.
    """
    purchases, user_factors, families = _fit_latent_factors(history)
    user_factors = materialize(_assign_preference_clusters(user_factors))
    buyers = materialize(
        history.groupBy("user", _CUSTOMER).agg(F.count("*").alias("owned"))
    )

    # For a customer who bought n families, the top n + count ranks contain enough unpurchased ones.
    depth = F.col("owned") + count
    is_regular_buyer = F.col("owned") <= LISTED_FAMILIES
    ranks = F.explode(F.sequence(F.lit(1), depth)).alias("rank")
    mean_factors = F.array(
        *(F.avg(F.col("likes")[factor]) for factor in range(NUM_LATENT_FACTORS))
    )
    cluster_depths = (
        buyers.join(user_factors, "user")
        .groupBy("taste")
        .agg(F.max(depth).alias("depth"))
    )
    clusters = materialize(
        user_factors.groupBy("taste")
        .agg(mean_factors.alias("likes"))
        .join(cluster_depths, "taste")
    )
    rankings = _rank_families_by_cluster(families, clusters)

    heavy_buyers = materialize(buyers.filter(~is_regular_buyer))
    num_partitions = estimate_partition_count(buyers, fan_out=count)
    regular_buyers, partitioned_factors, regular_purchases = (
        df.repartition(num_partitions, "user")
        for df in (
            buyers.filter(is_regular_buyer),
            user_factors,
            anti_join(purchases, heavy_buyers, ["user"]),
        )
    )
    purchased_items = regular_purchases.groupBy("user").agg(
        F.collect_list("item").alias("items")
    )
    top_rankings = F.broadcast(
        rankings.filter(F.col("rank") <= LISTED_FAMILIES + count)
    )
    customers = regular_buyers.join(partitioned_factors.hint("merge"), "user").join(
        purchased_items.hint("merge"), "user"
    )
    regular_candidates = customers.select("*", ranks).join(
        top_rankings, ["taste", "rank"]
    )
    heavy_candidates = lookup_join(
        heavy_buyers.join(user_factors, "user").select("*", ranks),
        rankings,
        "taste",
        "rank",
        how="inner",
    )
    return [
        regular_candidates.filter(~F.array_contains("items", F.col("item"))).withColumn(
            "score", _score()
        ),
        anti_join(
            heavy_candidates.withColumn("score", _score()),
            semi_join(purchases, heavy_buyers, ["user"]),
            ["user", "item"],
        ),
    ]


def _rank_families_by_cluster(families: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the top `depth` families for each preference cluster, with their `rank`.

    Scores are first counted in a few hundred histogram buckets. Only buckets overlapping the top `depth` are sorted.
    """
    # Keep the bucket non-nullable, or Spark would recompute every score in a null filter.
    score_bucket = null_to_zero(
        (F.signum("score") * 16 * F.log1p(F.abs("score") * 1e9)).cast("int")
    )
    scored = (
        families.crossJoin(F.broadcast(clusters))
        .withColumn("score", _score())
        .withColumn("band", score_bucket)
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("taste").orderBy(F.desc("band"))
    ) - F.col("count")
    histogram = (
        scored.groupBy("taste", "depth", "band")
        .count()
        .withColumn("above", preceding_count)
    )
    top_buckets = F.broadcast(histogram.filter("above < depth").select("taste", "band"))
    candidates = materialize(
        scored.join(top_buckets, ["taste", "band"]).drop("likes", "band")
    )
    ranked = number_rows_per_key(
        candidates, ["taste"], [F.desc("score"), _FAMILY], "rank"
    )
    return materialize(ranked.filter("rank <= depth").drop("depth", "score"))


def _fit_latent_factors(history: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit ALS and return (user, item) pairs, user factors (`likes`), and item factors (`traits`) with popularity."""
    indexed = dense_rank_globally(
        history.drop(_CUSTOMER), [_FAMILY, "user"], "item"
    ).withColumn("warmth", _recency_weight())
    popularity = indexed.groupBy("item", _FAMILY).agg(
        F.sum("warmth").alias("heat"), F.avg("warmth").alias("freshness")
    )
    popularity = popularity.withColumn(
        "heat_share",
        null_to_zero(safe_divide("heat", indexed.agg(F.sum("warmth")).scalar())),
    )

    purchases = indexed.select("user", "item")
    als = ALS(
        rank=NUM_LATENT_FACTORS, maxIter=6, implicitPrefs=True, alpha=CONFIDENCE, seed=1
    )
    # Factors are sent to every block that needs them, so more blocks than cores and memory require only add shuffle I/O.
    spark = history.sparkSession
    target_parallelism = max(
        spark.sparkContext.defaultParallelism, als.getNumUserBlocks()
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = max(
        min(shuffle_partitions, target_parallelism),
        purchases.count() // _BLOCK_PURCHASES,
    )
    model = als.setNumBlocks(num_blocks).fit(purchases.withColumn("rating", F.lit(1.0)))
    return (
        purchases,
        model.userFactors.selectExpr("bigint(id) AS user", "features AS likes"),
        materialize(
            popularity.join(
                model.itemFactors.toDF("item", "traits"), "item"
            ).repartition(num_blocks, "item")
        ),
    )


def _assign_preference_clusters(customers: DataFrame) -> DataFrame:
    vectors = customers.withColumn("vector", array_to_vector(F.col("likes")))
    normalized = Normalizer(inputCol="vector", outputCol="features").transform(vectors)
    # The block solver fails when there are fewer distinct customers than clusters.
    model = KMeans(
        k=NUM_PREFERENCE_CLUSTERS,
        maxIter=8,
        solver="row",
        seed=1,
        predictionCol="taste",
    ).fit(normalized)
    return model.transform(normalized).drop("vector", "features")


def _recency_weight() -> Column:
    return F.pow(0.5, F.col("age") / HALF_LIFE_DAYS)


def _score() -> Column:
    affinity = sum(
        F.col("likes")[factor] * F.col("traits")[factor]
        for factor in range(NUM_LATENT_FACTORS)
    )
    return F.round(
        F.col("heat_share") + AFFINITY_WEIGHT * F.col("freshness") * affinity, 9
    )


@job
def family_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """Train on purchase history and recommend five product families per customer."""
    warehouse = Warehouse.open(spark, location)
    return recommend_families(
        warehouse["sold_lines"], warehouse["dim_products_historical"]
    )
