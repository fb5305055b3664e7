"""Tests for the full refresh: persisted output, reruns, failure recovery and product key rebuilds."""

import pytest

from tests.support.costs import costs
from tests.support.tables import make_order_line, values, write_source
from tests.support.twins import assert_same_rows, run_reference_query
from tillhouse.models import jobs
from tillhouse.models.definitions import FAMILY_VIEW
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans.key_rule import product_key_rule_rebuild
from tillhouse.plans.refresh import (
    MARTS,
    STAGING_MODELS,
    build_models,
    summarize,
    validate,
    warehouse_full_refresh,
    warehouse_refresh_restart,
)
from tillhouse.quality.validation import VALIDATIONS
from tillhouse.reports.profitability import family_discounts
from tillhouse.sources.tables import Table

ALL_TABLES = STAGING_MODELS + MARTS


@pytest.fixture(scope="module")
def restarted(spark, awkward_source, tmp_path_factory):
    """Stop a refresh after staging, resume it, and return the warehouse and the run's result rows."""
    target = str(tmp_path_factory.mktemp("warehouse"))
    run_results = warehouse_refresh_restart(spark, awkward_source, target).collect()
    return Warehouse.open(spark, target), run_results


def test_restart_reuses_staging_and_builds_remaining_models(restarted):
    warehouse, run_results = restarted
    actions = {row.model: row.action for row in run_results}
    assert actions == dict.fromkeys(STAGING_MODELS, "kept") | dict.fromkeys(
        (*MARTS, FAMILY_VIEW), "built"
    )
    assert {warehouse.table(name).version().number for name in ALL_TABLES} == {1}


@pytest.mark.parametrize("name", [*ALL_TABLES, FAMILY_VIEW])
def test_persisted_models_match_reference_queries(restarted, awkward_source, name):
    warehouse, run_results = restarted
    expected = run_reference_query(awkward_source, name)
    assert_same_rows(warehouse[name], expected)
    assert all(warehouse.root in file for file in warehouse[name].inputFiles())
    assert {row.model: row.row_count for row in run_results}[name] == expected.num_rows


@pytest.mark.parametrize("name", VALIDATIONS)
def test_validation_results_are_persisted(spark, restarted, awkward_source, name):
    stored_df = Table(spark, f"{restarted[0].root}/validation/{name}").read()
    assert_same_rows(stored_df, run_reference_query(awkward_source, name))


def test_build_from_dirty_exports_fails_only_warning_checks(restarted):
    results_df = restarted[0].table("expectations", "validation").read()
    assert set(values(results_df.filter("NOT is_met"), "severity")) == {("warning",)}


@pytest.mark.parametrize("validated", [False, True])
def test_summary_counts_rows_and_distinct_non_null_keys(
    restarted, awkward_source, validated
):
    summary = {
        row.model: tuple(row)[1:]
        for row in summarize(restarted[0], validated=validated).collect()
    }
    for name, layer, key in [
        ("stg_customers", "staging", "customer_email"),
        ("dim_products_historical", "marts", "product_key"),
        (FAMILY_VIEW, "analysis", "product_family_key"),
    ]:
        keys = run_reference_query(awkward_source, name)[key].to_pylist()
        assert summary[name] == (layer, len(keys), len(set(keys) - {None}))


def test_validations_share_shuffles_and_summary_reuses_their_counts(spark, restarted):
    warehouse = restarted[0]
    with costs(spark) as separate_metrics:
        for measure in VALIDATIONS.values():
            measure(warehouse).collect()
    with costs(spark) as combined_metrics:
        validate(warehouse)
    line_key_count = (
        warehouse["fct_order_items"].select("order_item_key").distinct().count()
    )
    assert (
        0
        < combined_metrics["shuffled_rows"]
        <= separate_metrics["shuffled_rows"] - line_key_count
    )
    assert all(
        "/validation/" in file
        for file in summarize(warehouse, [FAMILY_VIEW], validated=True).inputFiles()
    )


def test_restart_counts_rows_without_rejoining_fact_table(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        shopify_orders=[make_order_line(f"#{number}") for number in range(500)],
    )
    results_df = warehouse_refresh_restart(spark, source, str(tmp_path / "warehouse"))
    with costs(spark) as metrics:
        counts = dict(values(results_df, "model", "row_count"))
    assert (counts["fct_order_items"], counts[FAMILY_VIEW]) == (500, 1)
    assert metrics["shuffled_rows"] < 100


def test_reports_on_built_warehouse_read_only_marts(spark, restarted, awkward_source):
    report_df = family_discounts(spark, restarted[0].root)
    assert all("/marts/" in file for file in report_df.inputFiles())
    assert_same_rows(report_df, run_reference_query(awkward_source, "family_discounts"))


def test_build_resumes_from_failed_model(spark, tmp_path, monkeypatch):
    source = write_source(
        tmp_path / "source",
        shopify_orders=[make_order_line("#1"), make_order_line("#2")],
    )
    warehouse = Warehouse.create(spark, source, str(tmp_path / "warehouse"))
    original_publish = Table._publish

    def fail_after_writing_orders(table, version):
        if table.path.endswith("stg_orders"):
            raise ConnectionError("storage went away")
        original_publish(table, version)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_publish", fail_after_writing_orders)
        build_models(warehouse, ALL_TABLES)
    assert not warehouse.holds("stg_orders")

    actions = build_models(warehouse, ALL_TABLES, resume=True)
    built_models = {name for name, action in actions.items() if action == "built"}
    assert built_models == {"stg_orders", "fct_orders", "dim_customers"}
    assert values(warehouse["fct_orders"], "order_number") == [("#1",), ("#2",)]


def test_resume_rebuilds_stale_models_and_updates_view(spark, tmp_path):
    source = tmp_path / "source"
    target = str(tmp_path / "warehouse")
    warehouse = Warehouse.create(
        spark, write_source(source, shopify_orders=[make_order_line("#1")]), target
    )
    build_models(warehouse, ALL_TABLES)
    assert values(spark.table(FAMILY_VIEW), "product_family_key") == [("tee",)]

    write_source(
        tmp_path / "next",
        shopify_orders=[make_order_line("#2", "CAP"), make_order_line("#3", "CAP")],
    )
    new_export_bytes = (tmp_path / "next" / "shopify_orders.parquet").read_bytes()
    (source / "shopify_orders.parquet").write_bytes(new_export_bytes)
    actions = build_models(warehouse, ALL_TABLES, resume=True)

    reused_models = {name for name, action in actions.items() if action == "kept"}
    assert reused_models == {"stg_products", "stg_customers", "dim_products"}
    assert values(spark.table(FAMILY_VIEW), "product_family_key", "units_sold") == [
        ("cap", 2)
    ]


def test_view_reflects_rebuild_across_sessions(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    old_source = write_source(tmp_path / "old", shopify_orders=[make_order_line("#1")])
    new_source = write_source(
        tmp_path / "new", shopify_orders=[make_order_line("#1", "CAP")]
    )
    report_df = jobs.product_performance_by_family(spark, old_source, target)
    assert all("/marts/" in file for file in report_df.inputFiles())
    assert_same_rows(spark.table(FAMILY_VIEW), report_df)

    for rebuild in (jobs.dim_products_historical, jobs.fct_order_items):
        rebuild(spark.newSession(), new_source, target)

    for session in (spark, spark.newSession()):
        assert values(session.table(FAMILY_VIEW), "product_family_key") == [("cap",)]


def test_key_rule_change_splits_products_and_preserves_order_item_keys(spark, tmp_path):
    lines = [
        make_order_line("#1", "Misc", "Cat"),
        make_order_line("#1", "misc", "Dog"),
        make_order_line("#2", "misc", None),
        make_order_line("#2"),
    ]
    source = write_source(tmp_path / "source", shopify_orders=lines)
    target = str(tmp_path / "warehouse")

    impact_df = product_key_rule_rebuild(spark, source, target, generic_skus=[" MISC"])

    assert values(impact_df) == [
        ("order_only_name", 0, 3, 0, 2),
        ("order_only_sku", 2, 1, 4, 1),
    ]
    expected = [
        ("#1-001", "NAME|cat"),
        ("#1-002", "NAME|dog"),
        ("#2-001", "SKU|tee-m"),
        ("#2-002", None),
    ]
    stored_df = Warehouse.open(spark, target)["fct_order_items"]
    assert values(stored_df, "order_item_key", "product_key") == expected
    assert_same_rows(jobs.fct_order_items(spark, target), stored_df)
    families_df = jobs.dim_product_families(spark, target)
    assert values(families_df, "product_family_key") == [("cat",), ("dog",), ("tee",)]

    rollback_impact_df = product_key_rule_rebuild(spark, target)

    assert values(rollback_impact_df) == [
        ("order_only_name", 3, 0, 2, 0),
        ("order_only_sku", 1, 2, 1, 4),
    ]
    families_df = Warehouse.open(spark, target)["dim_product_families"]
    assert values(families_df, "product_family_key") == [("misc",), ("tee",)]


def test_full_refresh_overwrites_previous_build(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    for name in ("fct_orders", "dim_product_families"):
        getattr(jobs, name)(
            spark,
            write_source(tmp_path / "old", shopify_orders=[make_order_line("#1")]),
            target,
        )

    warehouse_full_refresh(
        spark,
        write_source(tmp_path / "new", shopify_orders=[make_order_line("#2", "CAP")]),
        target,
    )

    warehouse = Warehouse.open(spark, target)
    assert values(warehouse["fct_orders"], "order_number") == [("#2",)]
    assert values(warehouse["dim_product_families"], "product_family_key") == [("cap",)]
