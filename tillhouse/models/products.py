"""The historical product dimension: every product that is in the catalog or was ever sold.

The catalog alone leaves too many order lines unmatched, because products get deleted from it and many
items are sold without a usable SKU. These products take their attributes from their latest order line.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName
from tillhouse.functions.products import NAME_PREFIX, SKU_PREFIX, key_text, product_key
from tillhouse.functions.text import is_not_blank
from tillhouse.functions.vocabulary import GENERIC_SKUS
from tillhouse.models.catalog import ATTRIBUTE_COLUMNS
from tillhouse.operators.ordering import first_per_key
from tillhouse.operators.shuffles import gathered

# Product attributes available on an order line.
LINE_ATTRIBUTES = ("sku", "product_name", "vendor", "tags")

_DESCRIPTIVE_COLUMNS = (
    "sku",
    "product_name",
    *(name for name in ATTRIBUTE_COLUMNS if name != "title"),
)


def historical_products(
    catalog: DataFrame,
    lines: DataFrame,
    generic_skus: Sequence[str] = GENERIC_SKUS,
    wide: bool = False,
) -> DataFrame:
    """Build one row per product key from the catalog dimension and the staged order lines.

    Products missing from the catalog keep `last_sold_at` for comparison with lines from later exports.
    """
    listings = catalog.withColumnRenamed("title", "product_name").withColumn(
        "product_key", product_key(generic_skus)
    )
    return resolve_products(
        listings, extract_product_observations(lines, generic_skus), wide
    )


def extract_product_observations(
    lines: DataFrame, generic_skus: Sequence[str] = GENERIC_SKUS
) -> DataFrame:
    """Extract product attributes and sale time from lines with a SKU or name, including cancelled lines."""
    return lines.filter(is_not_blank("sku") | is_not_blank("product_name")).select(
        product_key(generic_skus).alias("product_key"),
        F.col("created_at_ts").alias("last_sold_at"),
        *LINE_ATTRIBUTES,
    )


def resolve_products(
    listings: DataFrame, observations: DataFrame, wide: bool = False
) -> DataFrame:
    """Select the top-ranked catalog listing for each product key, falling back to its latest observation.

    Observations are aggregated map-side to avoid skew from best sellers. For each key, the window sees
    only the latest observation and one listing per SKU spelling. Set `wide` when every column will be
    read, so that string columns can be packed together for the shuffle.
    """
    newest_first = F.isnull("last_sold_at"), -F.unix_micros("last_sold_at")
    sold_products = (
        observations.groupBy("product_key")
        .agg(
            F.min(F.struct(*newest_first, *LINE_ATTRIBUTES, "last_sold_at")).alias(
                "latest"
            )
        )
        .select(
            "product_key",
            *(f"latest.{name}" for name in (*LINE_ATTRIBUTES, "last_sold_at")),
        )
        .withColumn("in_catalog_export", F.lit(False))
    )
    catalog_products = listings.select(
        "product_key", *_DESCRIPTIVE_COLUMNS, F.lit(True).alias("in_catalog_export")
    )

    in_catalog = F.col("in_catalog_export")
    product_window = Window.partitionBy("product_key")
    all_products = catalog_products.unionByName(sold_products, allowMissingColumns=True)
    candidates = (
        gathered(all_products, ["product_key"]) if wide else all_products
    ).withColumn("seen_in_orders", F.bool_or(~in_catalog).over(product_window))
    sort_columns = [
        ~in_catalog,
        ~is_not_blank("product_name"),
        ~is_not_blank("vendor"),
        "sku",
    ]
    source_type = (
        F.when(in_catalog, "catalog")
        .when(F.isnotnull(key_text(SKU_PREFIX)), "order_only_sku")
        .otherwise("order_only_name")
    )
    return first_per_key(candidates, ["product_key"], sort_columns).select(
        *_key_columns(),
        *_DESCRIPTIVE_COLUMNS,
        "in_catalog_export",
        "seen_in_orders",
        source_type.alias("source_type"),
        "last_sold_at",
    )


def map_product_keys(
    lines: DataFrame, generic_skus: Sequence[str] = GENERIC_SKUS
) -> DataFrame:
    """Return each distinct raw SKU and name pair on order lines, with its product key and line count."""
    line_counts = lines.groupBy("sku", "product_name").agg(
        F.count("*").alias("line_count")
    )
    key_mapping = line_counts.withColumn("product_key", product_key(generic_skus))
    return key_mapping.select("sku", "product_name", *_key_columns(), "line_count")


def _key_columns() -> tuple[ColumnOrName, ...]:
    return (
        "product_key",
        key_text(SKU_PREFIX).alias("normalized_sku"),
        key_text(NAME_PREFIX).alias("normalized_product_name"),
    )
