"""Tests for data quality checks on corrupted tables and for the sort order of audit reports."""

import pytest
from pyspark.sql import functions as F

from tests.support.tables import create_df, make_order_line, shop, values
from tests.support.twins import run_reference_query
from tillhouse.models.definitions import FAMILY_VIEW
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans.refresh import MARTS, STAGING_MODELS
from tillhouse.quality import measures, product_audits, validation
from tillhouse.quality.profiling import profile_columns

DATA_LOSS_METRICS = {
    "null_title_rows",
    "null_catalog_product_name_rows",
    "unmatched_fact_rows",
    "lines_with_lost_product",
}


@pytest.fixture(scope="module")
def clean(spark) -> dict:
    """Return model DataFrames, keyed by name, built from a small valid dataset."""
    warehouse = shop(
        spark,
        shopify_orders=[
            make_order_line("#1", email="a@x.example"),
            make_order_line("#1", "CAP"),
            make_order_line("#2"),
        ],
        shopify_products=[{"handle": "tee", "variant_sku": "TEE-M", "title": "Tee"}],
        shopify_customers=[{"customer_id": "1", "email": "a@x.example"}],
    )
    model_names = (*STAGING_MODELS, *MARTS, FAMILY_VIEW)
    return {
        name: spark.createDataFrame(warehouse[name].toArrow()) for name in model_names
    }


def get_failed_checks(tables: dict) -> set[str]:
    warehouse = Warehouse.of(tables)
    metrics = {
        name: measure(warehouse) for name, measure in validation.VALIDATIONS.items()
    }
    check_results = validation.compare_with_expectations(metrics).collect()
    return {result.figure for result in check_results if not result.is_met}


def test_clean_warehouse_passes_all_checks(clean):
    assert get_failed_checks(clean) == set()


def test_detects_duplicates_in_every_mart(clean):
    duplicated_tables = clean | {name: clean[name].union(clean[name]) for name in MARTS}
    all_metrics = {
        metric for metrics in validation.EXPECTATIONS.values() for metric in metrics
    }
    assert get_failed_checks(duplicated_tables) == all_metrics - DATA_LOSS_METRICS
    assert {
        row.model
        for row in validation.duplicate_keys(Warehouse.of(duplicated_tables)).collect()
    } == set(MARTS)


def test_detects_missing_products_and_null_titles(clean):
    null_string = F.lit(None).cast("string")
    catalog_df = clean["dim_products_historical"].filter("in_catalog_export")
    corrupted_tables = {
        "dim_products": clean["dim_products"].withColumn("title", null_string),
        "dim_products_historical": catalog_df.withColumn("product_name", null_string),
    }
    assert get_failed_checks(clean | corrupted_tables) == DATA_LOSS_METRICS


def test_family_validation_tolerates_rounding_but_fails_on_missing_family(spark):
    def get_errors(warehouse: Warehouse) -> list:
        metrics = {
            "validate_family_performance": validation.measure_family_report(warehouse)
        }
        results_df = validation.compare_with_expectations(metrics)
        return values(results_df.filter("severity = 'error' AND NOT is_met"), "figure")

    lines = [make_order_line("#1", sku, lineitem_price="0.005") for sku in "abcd"] + [
        make_order_line("#1", lineitem_price="0.06")
    ]
    warehouse = shop(spark, shopify_orders=lines)
    incomplete_df = warehouse[FAMILY_VIEW].filter("product_family_key != 'tee'")

    assert get_errors(warehouse) == []
    assert get_errors(warehouse.standing_in({FAMILY_VIEW: incomplete_df})) == [
        ("actual_gross_revenue",)
    ]


def test_join_coverage_uses_left_join_and_does_not_match_null_keys(spark):
    fact_df = create_df(
        spark, "key string", [("a",), ("a",), ("a",), ("b",), ("",), (None,)]
    )
    dim_df = create_df(spark, "key string", [("a",), ("a",), ("c",), (None,)])
    assert values(measures.measure_join_coverage(fact_df, dim_df, "key")) == [(9, 3, 2)]


def test_profile_distinguishes_null_blank_and_padded_values(spark):
    strings = [None, "", "\xa0", " a", "a", "a", "\U0001f9e6\U0001f9e6\U0001f9e6"]
    df = create_df(
        spark, "x string, unused string", [(value, None) for value in strings]
    )
    assert values(profile_columns(df)) == [
        ("unused", 7, 7, 0, 0, 0, None),
        ("x", 7, 1, 2, 1, 5, 3),
    ]


@pytest.mark.parametrize(
    "name", ["generic_sku_review", "residual_size_families", "top_families_by_units"]
)
def test_audit_reports_match_reference_sort_order(spark, sample_source, name):
    audit_df = getattr(product_audits, name)(spark, sample_source)
    assert (
        audit_df.toArrow().to_pylist()
        == run_reference_query(sample_source, name).to_pylist()
    )
