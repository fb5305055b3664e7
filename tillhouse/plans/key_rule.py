"""Product key migration: change which SKUs are generic and re-key the affected products and order lines."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.products import product_key
from tillhouse.functions.vocabulary import GENERIC_SKUS
from tillhouse.models.products import historical_products
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans.refresh import build_models
from tillhouse.quality.measures import (
    measure_join_coverage,
    measure_grain,
    combine_metrics,
)
from tillhouse.registry import job

log = logging.getLogger(__name__)

_PRODUCTS = "dim_products_historical"
_LINES = "fct_order_items"


def change_key_rule(warehouse: Warehouse, generic_skus: Sequence[str]) -> DataFrame:
    """Rebuild the product dimension and line fact under a new key rule, and return before/after counts.

    Stored lines only get a new product key, so they are neither shuffled nor renumbered. The rule
    is recorded after both tables are replaced; if the run is interrupted, rerun it.
    """
    old_products = warehouse[_PRODUCTS]
    old_lines = warehouse[_LINES]
    warehouse.table(_PRODUCTS).replace(
        historical_products(warehouse["dim_products"], old_lines, generic_skus)
    )
    warehouse.table(_LINES).replace(
        old_lines.withColumn("product_key", product_key(generic_skus)),
        expected_rows=old_lines.count(),
    )
    warehouse.record_settings(generic_skus)
    warehouse.follow_changes(_PRODUCTS, _LINES)
    if warehouse.holds("dim_product_families"):
        warehouse.store("dim_product_families")

    products = warehouse[_PRODUCTS]
    lines = warehouse[_LINES]
    metrics = combine_metrics(
        measure_grain(products, "product_key"),
        measure_join_coverage(lines, products, "product_key"),
    )
    check_result = warehouse.keep_check("key_rule_change", metrics).first()
    if check_result.duplicate_keys or check_result.unmatched_rows:
        log.warning(
            "product keys repeat or lines find no product under the new rule: %s",
            check_result,
        )

    return (
        _count_products_and_lines(old_products, old_lines, "before")
        .join(
            _count_products_and_lines(products, lines, "after"), "source_type", "full"
        )
        .select(
            "source_type",
            "products_before",
            "products_after",
            "lines_before",
            "lines_after",
        )
        .fillna(0)
    )


def _count_products_and_lines(
    products: DataFrame, lines: DataFrame, suffix: str
) -> DataFrame:
    """Count products and their order lines per source type."""
    lines_per_key = lines.groupBy("product_key").count()
    return (
        products.join(lines_per_key, "product_key", "left")
        .groupBy("source_type")
        .agg(
            F.count("*").alias(f"products_{suffix}"),
            F.sum("count").alias(f"lines_{suffix}"),
        )
    )


@job
def product_key_rule_rebuild(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    generic_skus: Sequence[str] = GENERIC_SKUS,
) -> DataFrame:
    """Rebuild products and order lines with `generic_skus` as the key rule, and report the impact.

    If either table is missing, both are first built under the baseline rule that no SKU is generic.
    """
    warehouse = Warehouse.create(spark, location, target)
    if not all(map(warehouse.holds, (_PRODUCTS, _LINES))):
        warehouse.record_settings(generic_skus=())
        build_models(warehouse, ("dim_products", _PRODUCTS, _LINES))
    return change_key_rule(warehouse, generic_skus)
