"""Audits of product keys and family assignments for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.products import size_suffix_pattern
from tillhouse.functions.text import empty_as_null, is_not_blank, normalized, slugify
from tillhouse.functions.vocabulary import (
    GENERIC_SKUS,
    RESIDUAL_SIZES,
    SMALL_GOODS_PHRASES,
)
from tillhouse.models.definitions import FAMILY_VIEW
from tillhouse.models.families import FAMILY_COLUMNS
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import anti_join
from tillhouse.registry import job


def count_by_source(products: DataFrame) -> DataFrame:
    """Count historical products per source type, sorted by count descending."""
    counts = products.groupBy("source_type").agg(F.count("*").alias("row_count"))
    return counts.orderBy(F.desc("row_count"), "source_type")


def find_generic_products(
    products: DataFrame, generic_skus: Sequence[str] = GENERIC_SKUS
) -> DataFrame:
    """Find products with a generic SKU or a name that suggests one, sorted by key and name."""
    has_generic_name = F.lower("product_name").rlike("|".join(SMALL_GOODS_PHRASES))
    return (
        products.filter(normalized("sku").isin(*generic_skus) | has_generic_name)
        .select("product_key", "sku", "product_name", "source_type")
        .orderBy("product_key", "product_name")
    )


def find_families_with_size_suffix(report: DataFrame) -> DataFrame:
    """Find family report rows whose key still has a size suffix, sorted by units sold descending."""
    return (
        report.filter(
            F.col("product_family_key").rlike(size_suffix_pattern("_", RESIDUAL_SIZES))
        )
        .select(*FAMILY_COLUMNS, "units_sold", "gross_family_revenue")
        .orderBy(F.desc("units_sold"), F.desc("gross_family_revenue"), *FAMILY_COLUMNS)
    )


def get_best_sellers(report: DataFrame, count: int = 50) -> DataFrame:
    """Return the top `count` rows of the family report by units sold."""
    return report.orderBy(F.desc("units_sold"), *FAMILY_COLUMNS).limit(count)


def find_skus_with_multiple_names(
    lines: DataFrame, generic_skus: Sequence[str] = GENERIC_SKUS
) -> DataFrame:
    """Find SKUs sold under two or more name slugs, along with the most frequent slug by line count."""
    name_counts = (
        lines.filter(is_not_blank("sku"))
        .select(
            normalized("sku").alias("normalized_sku"),
            empty_as_null(slugify("product_name")).alias("name"),
            "quantity",
        )
        .groupBy("normalized_sku", "name")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    frequency_sort_key = F.when(F.isnotnull("name"), F.struct(-F.col("lines"), "name"))
    return (
        name_counts.groupBy("normalized_sku")
        .agg(
            F.count("name").alias("distinct_names"),
            F.sum("lines").alias("line_count"),
            F.sum("units").alias("units"),
            F.min(frequency_sort_key)["name"].alias("top_name"),
        )
        .filter(F.col("distinct_names") >= 2)
        .withColumn("is_generic", F.col("normalized_sku").isin(*generic_skus))
    )


def find_orphan_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Find fact lines whose product key is null or missing from the historical dimension."""
    return anti_join(
        lines, products.filter(F.isnotnull("product_key")), ["product_key"]
    ).select(
        "order_number",
        "order_item_number",
        "product_key",
        "sku",
        "product_name",
        "quantity",
        "gross_item_revenue",
    )


@job
def product_source_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Count products by source: the catalog, sold SKUs only, or sold names only."""
    return count_by_source(Warehouse.open(spark, location)["dim_products_historical"])


@job
def generic_sku_review(spark: SparkSession, location: str) -> DataFrame:
    """List stickers, cards and other goods with generic SKUs to confirm they remain distinct products."""
    warehouse = Warehouse.open(spark, location)
    return find_generic_products(
        warehouse["dim_products_historical"], warehouse.generic_skus
    )


@job
def residual_size_families(spark: SparkSession, location: str) -> DataFrame:
    """List family report rows that were not rolled up across sizes."""
    return find_families_with_size_suffix(Warehouse.open(spark, location)[FAMILY_VIEW])


@job
def top_families_by_units(spark: SparkSession, location: str) -> DataFrame:
    """Show the top 50 family report rows by units sold, to help spot false best sellers."""
    return get_best_sellers(Warehouse.open(spark, location)[FAMILY_VIEW])


@job
def sku_name_collisions(spark: SparkSession, location: str) -> DataFrame:
    """Find SKUs sold under several names, which can merge unrelated products into one."""
    warehouse = Warehouse.open(spark, location)
    return find_skus_with_multiple_names(
        warehouse["stg_order_items"], warehouse.generic_skus
    )


@job
def unmatched_product_lines(spark: SparkSession, location: str) -> DataFrame:
    """List fact lines with no matching product so they can be corrected in the shop."""
    warehouse = Warehouse.open(spark, location)
    return find_orphan_lines(
        warehouse["fct_order_items"], warehouse["dim_products_historical"]
    )
