"""Job entry points, one per model.

A job with a `target` overwrites the model's table in the target warehouse and returns the stored
rows. It reads upstream tables from the warehouse where they exist, and derives the rest from the
raw tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.catalog_history import detect_catalog_changes
from tillhouse.models.definitions import FAMILY_VIEW, FAMILY_VIEW_MARTS
from tillhouse.models.families import (
    FAMILY_COLUMNS,
    assign_families,
    build_family_lines,
)
from tillhouse.models.orders import sold_lines
from tillhouse.models.products import map_product_keys
from tillhouse.models.warehouse import Warehouse
from tillhouse.registry import job


@job
def stg_order_items(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Stage the order export as typed lines, and publish them only if the row count matches the source."""
    return Warehouse.create(spark, location, target).rebuild("stg_order_items")


@job
def stg_orders(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Stage one row per order, aggregating order-level fields across its lines."""
    return Warehouse.create(spark, location, target).rebuild("stg_orders")


@job
def stg_products(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Stage the catalog rows that describe a variant with a SKU."""
    return Warehouse.create(spark, location, target).rebuild("stg_products")


@job
def stg_customers(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Stage all customer accounts, including those without an email."""
    return Warehouse.create(spark, location, target).rebuild("stg_customers")


@job
def dim_products(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Build the current catalog dimension, deduplicated by SKU and with repaired titles."""
    return Warehouse.create(spark, location, target).rebuild("dim_products")


@job
def dim_products_historical(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Build the dimension of all products: current, deleted, and sold without a usable SKU."""
    return Warehouse.create(spark, location, target).rebuild("dim_products_historical")


@job
def dim_product_families(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Build the family dimension, with exactly one name and product type per family."""
    return Warehouse.create(spark, location, target).rebuild("dim_product_families")


@job
def dim_customers(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Build the customer dimension: accounts keyed by email, with their order history."""
    return Warehouse.create(spark, location, target).rebuild("dim_customers")


@job
def fct_order_items(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Build the order line fact table, with a line key, the product key, and gross and net revenue."""
    return Warehouse.create(spark, location, target).rebuild("fct_order_items")


@job
def fct_orders(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Build the order fact table used by the order value, refund and customer reports."""
    return Warehouse.create(spark, location, target).rebuild("fct_orders")


@job
def catalog_version_history(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Build the version history of each SKU's price, cost and status from successive catalog exports."""
    return Warehouse.create(spark, location, target).rebuild("catalog_version_history")


@job
def catalog_export_diff(spark: SparkSession, location: str) -> DataFrame:
    """List the SKUs added, deleted or repriced since the previous catalog export."""
    warehouse = Warehouse.open(spark, location)
    return detect_catalog_changes(
        warehouse["shopify_products"], warehouse["catalog_snapshots"]
    )


@job
def product_key_map(spark: SparkSession, location: str) -> DataFrame:
    """Map every SKU and product name found on order lines to its product key."""
    warehouse = Warehouse.open(spark, location)
    return map_product_keys(warehouse["stg_order_items"], warehouse.generic_skus)


@job
def product_family_map(spark: SparkSession, location: str) -> DataFrame:
    """Map every historical product to its family across sizes."""
    products = Warehouse.open(spark, location)["dim_products_historical"]
    return assign_families(products).select("product_key", *FAMILY_COLUMNS)


@job
def family_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Join the lines of non-cancelled orders to their order and family, for use in dashboards."""
    warehouse = Warehouse.open(spark, location)
    sales = sold_lines(warehouse["fct_order_items"], warehouse["fct_orders"])
    return build_family_lines(sales, warehouse["dim_products_historical"])


@job
def product_performance_by_family(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Report orders, units and gross revenue per family, and publish the report as a view over the marts."""
    warehouse = Warehouse.create(spark, location, target)
    warehouse.store_missing(*FAMILY_VIEW_MARTS)
    warehouse.follow_changes(*FAMILY_VIEW_MARTS)
    return warehouse[FAMILY_VIEW]
