"""Match products that appear under multiple keys because they were renamed or sold by name only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.products import get_generic_skus
from tillhouse.functions.text import normalized, slugify
from tillhouse.models.families import assign_families
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.components import cluster_members
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.similarity import similarity_join
from tillhouse.registry import job
from tillhouse.sources.scratch import materialize


def suggest_catalog_matches(
    products: DataFrame, catalog: DataFrame, min_similarity: float = 0.75
) -> DataFrame:
    """Fuzzy-match the family of each name-only product against catalog titles."""
    name_only_products = assign_families(
        products.filter(F.col("source_type") == "order_only_name")
    )
    titles = materialize(
        catalog.groupBy(slugify("title").alias("text")).agg(
            F.min("sku").alias("example_sku")
        )
    )
    family_keys = name_only_products.select(F.col("product_family_key").alias("text"))
    pairs = similarity_join(family_keys, titles, min_similarity).toDF(
        "name_family", "text", "similarity"
    )
    return lookup_join(pairs, titles, "text").select(
        "name_family", F.col("text").alias("catalog_slug"), "example_sku", "similarity"
    )


def cluster_products(lines: DataFrame) -> DataFrame:
    """Cluster product keys that are transitively linked by a shared name slug on their priced lines.

    Generic names, and names without a Latin letter or digit, are not used as match keys.
    """
    name_slug = slugify("product_name")
    is_matchable = ~name_slug.isin("", "_") & ~normalized("product_name").isin(
        *get_generic_skus(lines)
    )
    name_counts = materialize(
        lines.groupBy(F.col("product_key").alias("member"), "product_name")
        .count()
        .select("member", F.when(is_matchable, name_slug).alias("trait"), "count")
    ).filter(F.isnotnull("member"))
    return cluster_members(
        name_counts.groupBy("member").agg(F.sum("count").alias("lines")),
        name_counts.select("member", "trait").dropna(),
        F.min("member").alias("cluster_key"),
        F.count("*").alias("cluster_size"),
        F.sum("lines").alias("cluster_lines"),
    ).withColumnRenamed("member", "product_key")


@job
def name_only_product_matches(spark: SparkSession, location: str) -> DataFrame:
    """Suggest catalog products for the items that were sold by name only."""
    warehouse = Warehouse.open(spark, location)
    return suggest_catalog_matches(
        warehouse["dim_products_historical"], warehouse["dim_products"]
    )


@job
def product_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Group product keys that refer to the same product across SKU and name changes."""
    return cluster_products(Warehouse.open(spark, location)["priced_lines"])
