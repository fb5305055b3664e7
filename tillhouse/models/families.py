"""Product families: all sizes of one style, which is the reporting grain for apparel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import mean_in_cents, round_to_cents
from tillhouse.functions.products import (
    family_in_key,
    family_key,
    family_name,
    is_vague_key,
    get_generic_skus,
)
from tillhouse.functions.text import empty_as_null, normalized
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.views import render_select_list

FAMILY_COLUMNS = ("product_family_key", "product_family_name")


def assign_families(products: DataFrame) -> DataFrame:
    """Add the family key and name to each historical product."""
    return products.withColumns(_build_family_columns(products))


def find_ambiguous_products(products: DataFrame) -> DataFrame:
    """Return the key, SKU and name of the few products whose family cannot be derived from the key alone."""
    return products.filter(is_vague_key(get_generic_skus(products))).select(
        "product_key", "sku", "product_name"
    )


def _build_family_columns(products: DataFrame) -> dict[str, Column]:
    return dict(
        zip(FAMILY_COLUMNS, (family_key(get_generic_skus(products)), family_name()))
    )


def with_product_columns(
    df: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Join the given product or family columns onto `df`. They are null for a null or unmatched product key."""
    product_lookup = assign_families(products.filter(F.isnotnull("product_key")))
    return lookup_join(
        df, product_lookup.select("product_key", *columns), "product_key"
    )


def with_family_key(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the `product_family_key` for each row's product key without a shuffle.

    The family can be parsed from nearly every key. Only ambiguous keys need a lookup, and the
    vocabulary lists bound their number, so they are safe to broadcast.
    """
    family_lookup = assign_families(find_ambiguous_products(products)).select(
        "product_key", "product_family_key"
    )
    is_ambiguous = is_vague_key(get_generic_skus(products))
    family_expr = F.when(is_ambiguous, F.col("product_family_key")).otherwise(
        family_in_key()
    )
    return df.join(F.broadcast(family_lookup), "product_key", "left").withColumn(
        "product_family_key", family_expr
    )


def family_dimension(products: DataFrame) -> DataFrame:
    """Build one row per family, preferring the family name of a product in the catalog.

    The export usually sets the product type on only one size, so that value applies to the whole family.
    """
    catalog_family_name = F.when(
        F.col("in_catalog_export"), F.col("product_family_name")
    )
    return (
        assign_families(products.filter(F.isnotnull("product_key")))
        .groupBy("product_family_key")
        .agg(
            F.coalesce(F.min(catalog_family_name), F.min("product_family_name")).alias(
                "family_name"
            ),
            F.min(empty_as_null(normalized("type"))).alias("product_type"),
            F.count("*").alias("product_count"),
            F.count_if("in_catalog_export").alias("catalog_product_count"),
        )
    )


def build_family_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return numbered sales lines with their order date, customer and product family."""
    return with_product_columns(sales, products, *FAMILY_COLUMNS).select(
        "order_number",
        "order_item_number",
        "order_date",
        "customer_email",
        "product_key",
        *FAMILY_COLUMNS,
        "quantity",
        "lineitem_price",
        "compare_at_price",
        "lineitem_discount",
        "gross_item_revenue",
        "net_item_revenue_before_refunds",
    )


def family_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate order count, units and gross revenue by family key and name.

    A family whose sizes are named differently has one row per name, so order counts are not additive
    across its rows. Lines with no matching product are grouped into one row with a null key.
    """
    return (
        with_product_columns(sales, products, *FAMILY_COLUMNS)
        .groupBy(*FAMILY_COLUMNS)
        .agg(*performance_aggregates())
    )


def family_performance_sql(sales: DataFrame, products: DataFrame) -> str:
    """Render `family_performance` as SQL over the mart views, reusing the same column expressions."""
    family_exprs = (
        column.alias(name) for name, column in _build_family_columns(products).items()
    )
    return f"""
        WITH orders AS (
            SELECT order_number AS sold_in, {render_select_list(sales, utc_date("created_at_ts").alias("order_date"))}
            FROM fct_orders WHERE cancelled_at_ts IS NULL
        ), families AS (
            SELECT product_key, {render_select_list(products, *family_exprs)} FROM dim_products_historical
        )
        SELECT /*+ MERGE(orders) */ {", ".join(FAMILY_COLUMNS)}, {render_select_list(sales, *performance_aggregates())}
        FROM fct_order_items JOIN orders ON order_number <=> sold_in LEFT JOIN families USING (product_key)
        GROUP BY ALL
    """


def performance_aggregates() -> list[Column]:
    """Return sales aggregates: order count, units, gross revenue, mean revenue per line and order date range."""
    revenue = F.sum("gross_item_revenue")
    return [
        F.count_distinct("order_number").alias("orders_containing_family"),
        F.sum("quantity").alias("units_sold"),
        round_to_cents(revenue).alias("gross_family_revenue"),
        mean_in_cents(revenue, F.count("gross_item_revenue")).alias(
            "avg_revenue_per_order_line"
        ),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]
