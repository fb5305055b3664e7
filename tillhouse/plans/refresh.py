"""Full refresh: build staging, marts and the family view from the raw tables, then validate them."""

import hashlib
import json
import logging
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import __version__
from tillhouse.models.definitions import FAMILY_VIEW, MODELS
from tillhouse.models.warehouse import Warehouse
from tillhouse.quality.measures import count_rows, measure_grain, combine_metrics
from tillhouse.quality.validation import (
    MART_KEYS,
    SUPPORTING_METRICS,
    VALIDATIONS,
    compare_with_expectations,
)
from tillhouse.registry import job
from tillhouse.session import run_in_parallel
from tillhouse.sources import files
from tillhouse.sources.raw import raw_path

log = logging.getLogger(__name__)

# Models are listed in dependency order.
STAGING_MODELS = ("stg_order_items", "stg_orders", "stg_products", "stg_customers")
MARTS = (
    "dim_products",
    "dim_products_historical",
    "dim_customers",
    "fct_order_items",
    "fct_orders",
)
# Stored only on request, but then kept up to date, since reports read them if they exist.
OPTIONAL_MARTS = ("dim_product_families", "catalog_version_history")

_SUMMARY_KEYS = {
    "stg_order_items": "order_number",
    "stg_orders": "order_number",
    "stg_products": "sku",
    "stg_customers": "customer_email",
    **MART_KEYS,
    FAMILY_VIEW: "product_family_key",
}
_REPORT_SIZE_METRICS = ("family_report_size", "report_rows", "report_families")
# Model -> (stored check name, row count metric, distinct key count metric).
_VALIDATION_COUNT_SOURCES = {
    "dim_customers": ("validate_dim_customers", "row_count", "distinct_emails"),
    "dim_products": ("validate_dim_products", "row_count", "distinct_skus"),
    "dim_products_historical": (
        "validate_dim_products_historical",
        "row_count",
        "distinct_product_keys",
    ),
    "fct_order_items": (
        "validate_family_performance",
        "fact_rows",
        "distinct_order_item_keys",
    ),
    FAMILY_VIEW: _REPORT_SIZE_METRICS,
}


def refresh(warehouse: Warehouse, resume: bool = False) -> dict[str, str]:
    """Build and validate the warehouse, and return whether each model was 'built' or 'kept'."""
    actions = build_models(
        warehouse,
        (*STAGING_MODELS, *MARTS, *filter(warehouse.holds, OPTIONAL_MARTS)),
        resume,
    )
    validate(warehouse)
    return {**actions, FAMILY_VIEW: "built"}


def build_models(
    warehouse: Warehouse, model_names: Sequence[str], resume: bool = False
) -> dict[str, str]:
    """Rebuild the named tables concurrently, starting each once its upstream tables are written.

    With `resume`, skip complete tables that were built from the same raw files and key rule.
    """
    fingerprints = compute_input_fingerprints(warehouse, model_names)

    @inheritable_thread_target(warehouse.spark)
    def build_model(name: str, upstream: list[Future]) -> str:
        for future in upstream:
            future.result()
        if resume and warehouse.table(name).stamp() == fingerprints[name]:
            return "kept"
        warehouse.store(name, fingerprints[name])
        log.info("built %s", name)
        return "built"

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max(len(model_names), 1)) as pool:
        for name in model_names:
            upstream = [
                futures[table] for table in MODELS[name].inputs if table in futures
            ]
            futures[name] = pool.submit(build_model, name, upstream)
    actions = {name: future.result() for name, future in futures.items()}
    warehouse.follow_changes(*model_names)
    return actions


def compute_input_fingerprints(
    warehouse: Warehouse, model_names: Sequence[str]
) -> dict[str, str]:
    """Return a hash of each model's build inputs: raw files, key rule and package version."""

    @cache
    def compute_fingerprint(name: str) -> str:
        if model := MODELS.get(name):
            inputs = [
                *map(compute_fingerprint, model.inputs),
                model.uses_key_rule and warehouse.generic_skus,
            ]
        elif warehouse.source:
            inputs = files.fingerprint(
                warehouse.spark, raw_path(warehouse.source, name)
            )
        else:
            inputs = warehouse.table(name).published().base
        return hashlib.sha256(
            json.dumps([__version__, name, inputs]).encode()
        ).hexdigest()

    return {name: compute_fingerprint(name) for name in model_names}


def validate(warehouse: Warehouse) -> DataFrame:
    """Run all validations, store their results, and return the comparison with expectations.

    A failed expectation is logged at its severity level and does not raise. The validations run as
    a single query, so Spark can reuse the shuffles they have in common.
    """
    metric_dfs = (
        validation_fn(warehouse).select(F.struct("*").alias(name))
        for name, validation_fn in VALIDATIONS.items()
    )
    combined_df = warehouse.spark.createDataFrame(
        combine_metrics(*metric_dfs).toArrow()
    )
    results = {name: combined_df.select(f"{name}.*") for name in VALIDATIONS}

    size_check, *size_cols = _REPORT_SIZE_METRICS
    checks_to_store = {
        name: metrics.drop(*SUPPORTING_METRICS) for name, metrics in results.items()
    }
    checks_to_store[size_check] = results["validate_family_performance"].select(
        *size_cols
    )
    run_in_parallel(
        warehouse.spark,
        lambda name: warehouse.keep_check(name, checks_to_store[name]),
        checks_to_store,
    )
    outcomes = warehouse.keep_check("expectations", compare_with_expectations(results))
    for *failure_details, severity in (
        outcomes.filter(~outcomes.is_met).drop("is_met").collect()
    ):
        (log.error if severity == "error" else log.warning)(
            "%s: %s is %s, expected %s", *failure_details
        )
    return outcomes


def summarize(
    warehouse: Warehouse,
    model_names: Sequence[str] = (*STAGING_MODELS, *MARTS, FAMILY_VIEW),
    validated: bool = False,
) -> DataFrame:
    """Return the layer, row count and distinct key count of the named models, read from storage.

    Set `validated` if validation has just run, to reuse its counts instead of recomputing them.
    """

    def get_counts(name: str) -> DataFrame:
        if validated and name in _VALIDATION_COUNT_SOURCES:
            check_name, *metric_cols = _VALIDATION_COUNT_SOURCES[name]
            return warehouse.table(check_name, "validation").read().select(*metric_cols)
        return measure_grain(warehouse[name], _SUMMARY_KEYS[name]).select(
            "row_count", "distinct_keys"
        )

    summaries = (
        get_counts(name).select(F.lit(name), F.lit(MODELS[name].layer), "*")
        for name in model_names
    )
    return reduce(DataFrame.union, summaries).toDF(
        "model", "layer", "row_count", "distinct_keys"
    )


@job
def warehouse_full_refresh(
    spark: SparkSession, location: str, target: str | None = None, resume: bool = False
) -> DataFrame:
    """Rebuild and validate the whole warehouse from the three raw tables, and summarize it."""
    warehouse = Warehouse.create(spark, location, target)
    refresh(warehouse, resume)
    return summarize(warehouse, validated=True)


@job
def warehouse_refresh_restart(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Simulate failure recovery: stop a refresh after staging, resume it, and report which models were built."""
    interrupted_warehouse = Warehouse.create(spark, location, target)
    build_models(interrupted_warehouse, STAGING_MODELS)

    warehouse = Warehouse.open(spark, interrupted_warehouse.root)

    def get_row_count(name: str) -> DataFrame:
        # Tables are counted from metadata. For the view, reuse the validation count to avoid recomputing it.
        if name == FAMILY_VIEW:
            return summarize(warehouse, [name], validated=True)
        return count_rows(warehouse[name], "row_count")

    summaries = (
        get_row_count(name).select(
            F.lit(name).alias("model"), F.lit(action).alias("action"), "row_count"
        )
        for name, action in refresh(warehouse, resume=True).items()
    )
    return reduce(DataFrame.union, summaries)
