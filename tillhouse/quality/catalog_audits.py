"""Audits of the catalog export: duplicate SKUs, title repairs and sales coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import safe_divide
from tillhouse.functions.text import is_not_blank, normalized, trimmed
from tillhouse.functions.vocabulary import GENERIC_SKUS
from tillhouse.models.catalog import deduplicate_variants, repair_titles
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import lookup_join
from tillhouse.registry import job


def find_duplicate_skus(variants: DataFrame) -> DataFrame:
    """Find duplicate staged SKUs (case-insensitive) and summarize how their rows differ."""
    return (
        variants.groupBy(F.lower("sku").alias("normalized_sku"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("sku").alias("spelling_count"),
            F.count_distinct("handle").alias("handle_count"),
            F.count_if(F.lower("status") == "active").alias("active_rows"),
            F.count_if(is_not_blank("title")).alias("titled_rows"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .filter(F.col("row_count") >= 2)
    )


def classify_title_repairs(variants: DataFrame) -> DataFrame:
    """Return SKUs whose title is 'missing', was 'inherited' from a smaller size, or was 'cleaned'."""
    outcome = (
        F.when(F.isnull("title"), "missing")
        .when(~is_not_blank("source_title"), "inherited")
        .when(F.col("title") != trimmed("source_title"), "cleaned")
    )
    return (
        repair_titles(deduplicate_variants(variants))
        .select("sku", "source_title", "title", outcome.alias("outcome"))
        .filter(F.isnotnull("outcome"))
    )


def measure_catalog_coverage(
    lines: DataFrame, variants: DataFrame, generic_skus: Sequence[str] = GENERIC_SKUS
) -> DataFrame:
    """Count staged lines per year by whether and how their SKU matches the catalog."""
    sku_sales = lines.groupBy(
        F.year(utc_date("created_at_ts")).alias("order_year"), "sku"
    ).agg(F.count("*").alias("line_count"), F.sum("quantity").alias("units"))
    exact_skus = variants.select("sku", F.lit("exact").alias("exact")).distinct()
    normalized_skus = variants.select(
        F.lower("sku").alias("code"), F.lit("normalized").alias("normalized")
    ).distinct()
    joined = lookup_join(
        lookup_join(sku_sales, exact_skus, "sku").withColumn("code", normalized("sku")),
        normalized_skus,
        "code",
    )
    match_class = (
        F.when(~is_not_blank("code"), "blank_sku")
        .when(F.col("code").isin(*generic_skus), "generic_sku")
        .otherwise(F.coalesce("exact", "normalized", F.lit("not_in_catalog")))
    )
    yearly_line_count = F.sum("line_count").over(Window.partitionBy("order_year"))
    return (
        joined.groupBy("order_year", match_class.alias("match_class"))
        .agg(F.sum("line_count").alias("line_count"), F.sum("units").alias("units"))
        .withColumn("line_share", safe_divide("line_count", yearly_line_count))
    )


@job
def catalog_duplicate_skus(spark: SparkSession, location: str) -> DataFrame:
    """Profile duplicate catalog SKUs to distinguish harmless duplicates from conflicts."""
    return find_duplicate_skus(Warehouse.open(spark, location)["stg_products"])


@job
def catalog_title_fill_audit(spark: SparkSession, location: str) -> DataFrame:
    """Show which catalog titles were cleaned or inherited, and which are still missing."""
    return classify_title_repairs(Warehouse.open(spark, location)["stg_products"])


@job
def current_catalog_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Report by year how many order lines match the current catalog, and why the rest do not."""
    warehouse = Warehouse.open(spark, location)
    lines = warehouse["stg_order_items"]
    variants = warehouse["stg_products"]
    return measure_catalog_coverage(lines, variants, warehouse.generic_skus)
