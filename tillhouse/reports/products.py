"""Sales reports for products and families: rankings, monthly metrics and product mix."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import (
    null_to_zero,
    safe_divide,
    round_to_cents,
    total_in_cents,
)
from tillhouse.models.families import (
    performance_aggregates,
    with_family_key,
    with_product_columns,
)
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import compute_cumulative_counts, number_rows_globally
from tillhouse.registry import job
from tillhouse.sources.scratch import materialize

# Cumulative revenue cutoffs for classes A and B, as percentages of total revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def rank_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by product key and rank by revenue and units. Ties share a rank; nulls rank last."""
    totals = sales.groupBy("product_key").agg(
        F.count_distinct("order_number").alias("order_count"),
        F.sum("quantity").alias("units_sold"),
        round_to_cents(F.sum("gross_item_revenue")).alias("gross_revenue"),
        round_to_cents(F.sum("net_item_revenue_before_refunds")).alias("net_revenue"),
    )
    ranked = materialize(
        with_product_columns(totals, products, "product_name", "source_type")
    )
    sort_keys = {
        "revenue_rank": -F.col("gross_revenue"),
        "units_rank": -round_to_cents("units_sold"),
    }
    cumulative_counts = compute_cumulative_counts(ranked, sort_keys)
    for rank_name, sort_key in sort_keys.items():
        ranks = cumulative_counts.filter(F.col("measure") == rank_name).select(
            "value", (F.col("rows_below") + 1).alias(rank_name)
        )
        ranked = lookup_join(ranked.withColumn("value", sort_key), ranks, "value")
    return ranked.select(
        "product_key", "product_name", "source_type", *totals.columns[1:], *sort_keys
    )


def compute_performance_by_family_key(
    sales: DataFrame, products: DataFrame, families: DataFrame
) -> DataFrame:
    """Compute family performance metrics with exactly one row per family key, using its canonical name."""
    totals = (
        with_family_key(sales, products)
        .groupBy("product_family_key")
        .agg(*performance_aggregates())
    )
    family_columns = ("product_family_key", "family_name", "product_type")
    enriched = lookup_join(
        totals, families.select(*family_columns), "product_family_key"
    )
    return enriched.select(*family_columns, *totals.columns[1:])


def compute_monthly_family_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate orders, units and gross revenue by month and family, with the previous month's revenue."""
    return with_previous_month(
        with_family_key(sales, products)
        .groupBy(
            truncate_to_month("order_date").alias("order_month"), "product_family_key"
        )
        .agg(
            F.count_distinct("order_number").alias("order_count"),
            F.sum("quantity").alias("units_sold"),
            round_to_cents(F.sum("gross_item_revenue")).alias("gross_revenue"),
        )
    )


def with_previous_month(monthly_totals: DataFrame) -> DataFrame:
    """Set each family's `previous_month_revenue`, or null if it has no row for that calendar month."""
    family_window = Window.partitionBy("product_family_key").orderBy("order_month")
    is_consecutive = F.lag("order_month").over(family_window) == F.add_months(
        "order_month", -1
    )
    previous_revenue = F.when(
        is_consecutive, F.lag("gross_revenue").over(family_window)
    )
    return monthly_totals.withColumn("previous_month_revenue", previous_revenue)


def compute_variant_shares(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each sold product's unit share and rank within its family.

    Products in a family differ only by a size token, so the size vocabulary bounds each window partition.
    """
    variants = sales.groupBy("product_key").agg(*_units_and_revenue())
    family_window = Window.partitionBy("product_family_key")
    rank = F.row_number().over(
        family_window.orderBy(F.desc("units_sold"), "product_key")
    )
    return (
        with_product_columns(
            variants, products, "product_family_key", "sku", "product_name"
        )
        .filter(F.isnotnull("product_family_key"))
        .select(
            "product_family_key",
            "product_key",
            "sku",
            "product_name",
            "units_sold",
            "gross_revenue",
            safe_divide("units_sold", F.sum("units_sold").over(family_window)).alias(
                "unit_share"
            ),
            rank.cast("bigint").alias("variant_rank"),
        )
    )


def compute_monthly_type_mix(
    sales: DataFrame, products: DataFrame, families: DataFrame
) -> DataFrame:
    """Aggregate units and revenue by month and product type, with their shares of the monthly totals."""
    family_month_totals = (
        with_family_key(sales, products)
        .groupBy(
            truncate_to_month("order_date").alias("order_month"), "product_family_key"
        )
        .agg(*(F.sum(name).alias(name) for name in ("quantity", "gross_item_revenue")))
    )
    product_types = families.select("product_family_key", "product_type")
    month_window = Window.partitionBy("order_month")
    return (
        lookup_join(family_month_totals, product_types, "product_family_key")
        .fillna({"product_type": "unknown"})
        .groupBy("order_month", "product_type")
        .agg(
            F.count("product_family_key").alias("family_count"),
            *_units_and_revenue(),
        )
        .withColumns(
            {
                "unit_share": safe_divide(
                    "units_sold", F.sum("units_sold").over(month_window)
                ),
                "revenue_share": safe_divide(
                    "gross_revenue", F.sum("gross_revenue").over(month_window)
                ),
            }
        )
    )


def assign_abc_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Assign ABC classes to families with positive revenue, by the revenue share of higher-ranked ones."""
    revenue = F.col("gross_revenue")
    preceding_revenue = null_to_zero("revenue_ahead")
    families = materialize(
        with_family_key(sales, products)
        .filter(F.isnotnull("product_family_key"))
        .groupBy("product_family_key")
        .agg(round_to_cents(F.sum("gross_item_revenue")).alias("gross_revenue"))
        .filter(revenue > 0)
    )
    total_revenue = families.agg(F.sum(revenue)).scalar()
    abc_class = (
        F.when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    sort_keys = [revenue.desc(), "product_family_key"]
    return number_rows_globally(
        families, sort_keys, "revenue_position", {"revenue_ahead": (F.sum, revenue)}
    ).select(
        "product_family_key",
        "gross_revenue",
        "revenue_position",
        safe_divide(preceding_revenue + revenue, total_revenue).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def _units_and_revenue() -> tuple[Column, Column]:
    return (
        null_to_zero(F.sum("quantity")).alias("units_sold"),
        total_in_cents("gross_item_revenue").alias("gross_revenue"),
    )


@job
def product_revenue_and_units(spark: SparkSession, location: str) -> DataFrame:
    """Rank all products ever sold, including deleted ones, by revenue and by units."""
    warehouse = Warehouse.open(spark, location)
    return rank_products(warehouse["sold_lines"], warehouse["dim_products_historical"])


@job
def family_totals(spark: SparkSession, location: str) -> DataFrame:
    """Report one row per family, even when its size variants have different names."""
    warehouse = Warehouse.open(spark, location)
    products = warehouse["dim_products_historical"]
    families = warehouse["dim_product_families"]
    return compute_performance_by_family_key(
        warehouse["sold_lines"], products, families
    )


@job
def product_revenue_monthly_by_family(spark: SparkSession, location: str) -> DataFrame:
    """Report each family's monthly orders, units and gross revenue, with the previous month's revenue."""
    warehouse = Warehouse.open(spark, location)
    return compute_monthly_family_revenue(
        warehouse["sold_lines"], warehouse["dim_products_historical"]
    )


@job
def family_variant_drilldown(spark: SparkSession, location: str) -> DataFrame:
    """Break down each family by size variant to show which variants drive its sales."""
    warehouse = Warehouse.open(spark, location)
    return compute_variant_shares(
        warehouse["sold_lines"], warehouse["dim_products_historical"]
    )


@job
def product_mix_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Report each product type's share of monthly units and revenue."""
    warehouse = Warehouse.open(spark, location)
    products = warehouse["dim_products_historical"]
    families = warehouse["dim_product_families"]
    return compute_monthly_type_mix(warehouse["sold_lines"], products, families)


@job
def family_revenue_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Classify families as A, B or C by cumulative revenue share to identify the top contributors."""
    warehouse = Warehouse.open(spark, location)
    return assign_abc_classes(
        warehouse["sold_lines"], warehouse["dim_products_historical"]
    )
