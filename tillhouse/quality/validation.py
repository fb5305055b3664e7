"""Validation of the marts: grain, row preservation, join coverage and revenue reconciliation.

Each validation measures the current tables and returns one row of metrics. `EXPECTATIONS` defines
the expected values of those metrics. An error indicates a broken build; a warning indicates a data
quality issue in the exports that a correct build propagates.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import CENTS, times, round_to_cents
from tillhouse.functions.products import NAME_PREFIX
from tillhouse.functions.text import is_not_blank
from tillhouse.models.definitions import FAMILY_VIEW, FAMILY_VIEW_MARTS
from tillhouse.models.warehouse import Warehouse
from tillhouse.quality.measures import (
    count_rows,
    measure_join_coverage,
    measure_grain,
    count_rows_per_key,
    combine_metrics,
)
from tillhouse.registry import job
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import materialize

MART_KEYS = {
    "dim_customers": "customer_email",
    "dim_products": "sku",
    "dim_products_historical": "product_key",
    "fct_order_items": "order_item_key",
    "fct_orders": "order_number",
}

# Non-key columns that the validations read from each mart.
_MEASURED_COLUMNS = {
    "dim_customers": (),
    "dim_products_historical": ("sku", "product_name", "source_type"),
    "fct_order_items": (
        "order_number",
        "customer_email",
        "product_key",
        "quantity",
        "lineitem_price",
        "gross_item_revenue",
    ),
    "fct_orders": (
        "customer_email",
        "created_at_ts",
        "cancelled_at_ts",
        "refunded_amount",
    ),
}

# Metrics used only by expectations and summaries, and dropped from the validation jobs' output.
SUPPORTING_METRICS = (
    "lines_with_lost_product",
    "rounding_allowance",
    "report_rows",
    "report_families",
)


def measure_customers(warehouse: Warehouse) -> DataFrame:
    """Measure the customer dimension's grain and count staged orders whose email matches no customer."""
    customers = warehouse["dim_customers"]
    return combine_metrics(
        measure_grain(customers, "customer_email").toDF(
            "row_count", "distinct_emails", "duplicate_emails"
        ),
        measure_join_coverage(
            warehouse["stg_orders"], customers, "customer_email"
        ).selectExpr(
            "joined_rows AS total_orders",
            "unmatched_rows_with_key AS unmatched_orders_with_email",
        ),
    )


def measure_catalog(warehouse: Warehouse) -> DataFrame:
    """Measure the catalog dimension's grain and count titles that could not be filled from another size."""
    return measure_grain(
        warehouse["dim_products"], "sku", untitled=F.isnull("title")
    ).toDF("row_count", "distinct_skus", "duplicate_skus", "null_title_rows")


def measure_products(warehouse: Warehouse) -> DataFrame:
    """Measure the historical dimension's grain and count catalog products with a null name."""
    is_missing_catalog_name = (F.col("source_type") == "catalog") & F.isnull(
        "product_name"
    )
    return measure_grain(
        warehouse["dim_products_historical"],
        "product_key",
        nameless=is_missing_catalog_name,
    ).toDF(
        "row_count",
        "distinct_product_keys",
        "duplicate_product_keys",
        "null_catalog_product_name_rows",
    )


def measure_lines(warehouse: Warehouse) -> DataFrame:
    """Measure the line fact's row count against staging, key uniqueness, and product and customer coverage."""
    lines = warehouse["fct_order_items"]
    return combine_metrics(
        count_rows(warehouse["stg_order_items"], "staging_rows"),
        measure_grain(lines, "order_item_key").selectExpr(
            "row_count AS fact_rows", "duplicate_keys AS duplicate_order_item_keys"
        ),
        _measure_product_coverage(lines, warehouse["dim_products_historical"]),
        _measure_customer_coverage(lines, warehouse["dim_customers"]),
    )


def measure_orders(warehouse: Warehouse) -> DataFrame:
    """Measure the order fact's row count against staging, key uniqueness, customer coverage and refunds."""
    orders = warehouse["fct_orders"]
    return combine_metrics(
        count_rows(warehouse["stg_orders"], "staging_rows"),
        measure_grain(orders, "order_number").selectExpr(
            "row_count AS fact_rows", "duplicate_keys AS duplicate_order_numbers"
        ),
        _measure_customer_coverage(orders, warehouse["dim_customers"]),
        orders.agg(
            F.count_if(~is_not_blank("customer_email")).alias("null_email_orders"),
            F.count_if(F.col("refunded_amount") > 0).alias("refunded_orders"),
        ),
    )


def measure_family_report(warehouse: Warehouse) -> DataFrame:
    """Compare family report revenue with the facts, and measure the grain and join coverage of its inputs."""
    products = warehouse["dim_products_historical"]
    lines = warehouse["fct_order_items"]
    revenue = times("quantity", "lineitem_price")
    metrics = combine_metrics(
        measure_grain(products, "product_key").selectExpr(
            "row_count AS product_rows", "distinct_keys AS distinct_product_keys"
        ),
        count_rows(warehouse["stg_order_items"], "staging_rows"),
        measure_grain(lines, "order_item_key").selectExpr(
            "row_count AS fact_rows", "distinct_keys AS distinct_order_item_keys"
        ),
        _measure_product_coverage(lines, products),
        warehouse["sold_lines"].agg(
            round_to_cents(F.sum(revenue)).alias("expected_gross_revenue"),
            F.count_if(revenue % F.lit("0.01").cast("decimal(2,2)") != 0).alias(
                "unround_lines"
            ),
        ),
        warehouse[FAMILY_VIEW].agg(
            F.sum("gross_family_revenue").alias("actual_gross_revenue"),
            F.count("*").alias("report_rows"),
            F.count_distinct("product_family_key").alias("report_families"),
        ),
    )
    # Allow half a cent of rounding error for the total and for each report row that may have fractional cents.
    rounding_allowance = (F.least("unround_lines", "report_rows") + 1) / 200
    difference = metrics.expected_gross_revenue - metrics.actual_gross_revenue
    comparison = metrics.withColumns(
        {"difference": difference, "rounding_allowance": rounding_allowance}
    )
    return comparison.drop("unround_lines")


VALIDATIONS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "validate_dim_customers": measure_customers,
    "validate_dim_products": measure_catalog,
    "validate_dim_products_historical": measure_products,
    "validate_fct_order_items": measure_lines,
    "validate_fct_orders": measure_orders,
    "validate_family_performance": measure_family_report,
}


@dataclass(frozen=True)
class Expectation:
    """A check that a metric is within `tolerance` of `target`. Each is a number or another metric's name."""

    severity: str
    target: str | int = 0
    tolerance: str | int = 0


EXPECTATIONS = {
    # Accounts may share an email.
    "validate_dim_customers": {
        "distinct_emails": Expectation("warning", "row_count"),
        "duplicate_emails": Expectation("warning"),
    },
    "validate_dim_products": {
        "distinct_skus": Expectation("error", "row_count"),
        "duplicate_skus": Expectation("error"),
        "null_title_rows": Expectation("warning"),
    },
    # One product may have a null key.
    "validate_dim_products_historical": {
        "distinct_product_keys": Expectation("error", "row_count", tolerance=1),
        "duplicate_product_keys": Expectation("error"),
        "null_catalog_product_name_rows": Expectation("warning"),
    },
    # Line keys collide from an order's 1,000th line onward, and a line may have no product identifier.
    "validate_fct_order_items": {
        "fact_rows": Expectation("error", "staging_rows"),
        "duplicate_order_item_keys": Expectation("warning"),
        "unmatched_fact_rows": Expectation("warning"),
        "lines_with_lost_product": Expectation("error"),
    },
    "validate_fct_orders": {
        "fact_rows": Expectation("error", "staging_rows"),
        "duplicate_order_numbers": Expectation("error"),
    },
    "validate_family_performance": {
        "distinct_order_item_keys": Expectation("warning", "fact_rows"),
        "actual_gross_revenue": Expectation(
            "error", "expected_gross_revenue", "rounding_allowance"
        ),
    },
}


def compare_with_expectations(results: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate validation results, returning one row per expectation with its `severity` and `is_met` flag."""

    def to_column(name_or_value: str | int) -> Column:
        return (
            F.col(name_or_value)
            if isinstance(name_or_value, str)
            else F.lit(name_or_value)
        )

    def evaluate_expectation(metric: str, expectation: Expectation) -> Column:
        observed = to_column(metric).cast(CENTS)
        expected = to_column(expectation.target).cast(CENTS)
        is_within_tolerance = F.abs(observed - expected) <= to_column(
            expectation.tolerance
        )
        return F.struct(
            F.lit(metric).alias("figure"),
            observed.alias("observed"),
            expected.alias("expected"),
            F.lit(expectation.severity).alias("severity"),
            F.coalesce(is_within_tolerance, F.equal_null(observed, expected)).alias(
                "is_met"
            ),
        )

    outcomes = (
        result.select(
            F.lit(name).alias("validation"),
            F.inline(
                F.array(
                    *(
                        evaluate_expectation(*pair)
                        for pair in EXPECTATIONS[name].items()
                    )
                )
            ),
        )
        for name, result in results.items()
    )
    return reduce(DataFrame.union, outcomes)


def duplicate_keys(warehouse: Warehouse) -> DataFrame:
    """Return the duplicate key values in each mart, most frequent first.

    Each mart is built and counted in separate Spark jobs. In a single plan, each task would hold its
    partition of all five marts.
    """

    def find_duplicates(model: str) -> DataFrame:
        keys = warehouse[model].select(MART_KEYS[model])
        key_counts = count_rows_per_key(
            keys if warehouse.holds(model) else materialize(keys), MART_KEYS[model]
        )
        return materialize(key_counts.filter(F.col("row_count") > 1)).select(
            F.lit(model).alias("model"), "*"
        )

    duplicates = reduce(
        DataFrame.union,
        run_in_parallel(warehouse.spark, find_duplicates, MART_KEYS).values(),
    )
    return duplicates.orderBy("model", F.desc("row_count"), "key_value")


def _open_warehouse_with_marts(
    spark: SparkSession, location: str, *marts: str
) -> Warehouse:
    """Open the warehouse at `location`, materializing once any of the given marts that are not stored."""
    warehouse = Warehouse.open(spark, location)

    def materialize_mart(name: str) -> DataFrame:
        return materialize(
            warehouse[name].select(MART_KEYS[name], *_MEASURED_COLUMNS[name])
        )

    return warehouse.standing_in(
        run_in_parallel(
            spark,
            materialize_mart,
            [name for name in marts if not warehouse.holds(name)],
        )
    )


def _measure_product_coverage(lines: DataFrame, products: DataFrame) -> DataFrame:
    return measure_join_coverage(
        lines, products, "product_key", blank=NAME_PREFIX
    ).selectExpr(
        "unmatched_rows AS unmatched_fact_rows",
        "unmatched_rows_with_key AS lines_with_lost_product",
    )


def _measure_customer_coverage(facts: DataFrame, customers: DataFrame) -> DataFrame:
    return measure_join_coverage(facts, customers, "customer_email").selectExpr(
        "joined_rows AS customer_join_rows",
        "unmatched_rows_with_key AS unmatched_fact_rows_with_email",
    )


@job
def validate_dim_customers(spark: SparkSession, location: str) -> DataFrame:
    """Check the customer dimension's grain, and count orders whose email matches no customer."""
    return measure_customers(Warehouse.open(spark, location))


@job
def validate_dim_products(spark: SparkSession, location: str) -> DataFrame:
    """Check that the catalog dimension has one row per SKU, and count its missing titles."""
    return measure_catalog(Warehouse.open(spark, location))


@job
def validate_dim_products_historical(spark: SparkSession, location: str) -> DataFrame:
    """Check that the historical dimension has one row per key, and that its catalog products have names."""
    return measure_products(Warehouse.open(spark, location))


@job
def validate_fct_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Check that the line fact preserves every row, has unique keys, and joins to products and customers."""
    warehouse = _open_warehouse_with_marts(
        spark, location, "fct_order_items", "dim_products_historical"
    )
    return measure_lines(warehouse).drop(*SUPPORTING_METRICS)


@job
def validate_fct_orders(spark: SparkSession, location: str) -> DataFrame:
    """Check the order fact's row count, key uniqueness and customer coverage, and profile emails and refunds."""
    return measure_orders(_open_warehouse_with_marts(spark, location, "fct_orders"))


@job
def validate_family_performance(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile the family report's revenue with the facts. Only rounding differences are allowed."""
    return measure_family_report(
        _open_warehouse_with_marts(spark, location, *FAMILY_VIEW_MARTS)
    ).drop(*SUPPORTING_METRICS)


@job
def duplicate_key_report(spark: SparkSession, location: str) -> DataFrame:
    """List every key value that violates the declared grain of a mart."""
    return duplicate_keys(Warehouse.open(spark, location))


@job
def warehouse_expectations(spark: SparkSession, location: str) -> DataFrame:
    """Run all validations and report whether the warehouse meets each expectation."""
    warehouse = _open_warehouse_with_marts(spark, location, *_MEASURED_COLUMNS)
    return compare_with_expectations(
        {name: validate(warehouse) for name, validate in VALIDATIONS.items()}
    )
