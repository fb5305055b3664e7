"""Tests that incremental merges match a full rebuild, even with out-of-order or repeated exports."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.awkward_shop import EXPORT_TIMES
from tests.support.tables import make_order_line, create_raw_df, values, write_source
from tests.support.twins import assert_same_rows, run_reference_query
from tillhouse.models.definitions import FAMILY_VIEW
from tillhouse.models.jobs import family_order_lines
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import anti_join
from tillhouse.plans import merges
from tillhouse.plans.restatement import monthly_family_restatement
from tillhouse.quality.validation import warehouse_expectations
from tillhouse.sources.raw import CUSTOMER_FIELDS, ORDER_FIELDS
from tillhouse.sources.tables import Table

FIRST, SECOND, THIRD = EXPORT_TIMES


@pytest.fixture
def warehouse(spark, awkward_source, tmp_path) -> Warehouse:
    return Warehouse.create(spark, awkward_source, str(tmp_path))


def replay_out_of_order(exports_df):
    """Return the export batches out of order, with one batch duplicated."""
    return [
        exports_df.filter(F.col("exported_at") == export_time)
        for export_time in (SECOND, THIRD, FIRST, SECOND)
    ]


def test_customer_merge_handles_out_of_order_exports(warehouse):
    for export_df in replay_out_of_order(warehouse["customer_reexports"]):
        merges.merge_customers(warehouse, export_df, warehouse["stg_orders"])
    expected = run_reference_query(warehouse.source, "dim_customers_upsert")
    assert_same_rows(
        warehouse.with_hidden("dim_customers").drop("exported_at"), expected
    )


def test_stale_export_does_not_restore_deleted_account(spark, tmp_path):
    account = {"customer_id": "1", "email": "a@x.example"}
    source = write_source(tmp_path / "source", shopify_customers=[account])
    warehouse = Warehouse.create(spark, source, str(tmp_path / "warehouse"))
    for row in (
        {**account, "email": " ", "exported_at": THIRD},
        {**account, "exported_at": FIRST},
    ):
        merges.merge_customers(
            warehouse,
            create_raw_df(spark, "customer_reexports", [row]),
            warehouse["stg_orders"],
        )
    assert warehouse["dim_customers"].isEmpty()


def test_product_merge_handles_out_of_order_exports_without_source_lines(
    spark, warehouse
):
    warehouse.store("dim_products_historical")
    warehouse_without_source = Warehouse(spark, None, warehouse.root)
    for export_df in replay_out_of_order(warehouse["order_reexports"]):
        merges.merge_products(warehouse_without_source, export_df)
    expected = run_reference_query(warehouse.source, "dim_products_historical_merge")
    assert_same_rows(
        warehouse["dim_products_historical"].select(*expected.column_names), expected
    )


def write_inbox(inbox_dir, **exports) -> str:
    for export_type, rows in exports.items():
        fields = {"orders": ORDER_FIELDS, "customers": CUSTOMER_FIELDS}[export_type]
        (inbox_dir / export_type).mkdir(parents=True)
        records = [
            fields,
            *([row.get(field) or "" for field in fields] for row in rows),
        ]
        (inbox_dir / export_type / "export.csv").write_text(
            "\n".join(map(",".join, records))
        )
    return str(inbox_dir)


def test_incremental_refresh_matches_full_rebuild(spark, sample_source, tmp_path):
    warehouse = Warehouse.create(spark, sample_source, str(tmp_path))
    warehouse.store("dim_product_families")

    merges.warehouse_incremental_refresh(spark, warehouse.root)

    def upsert(table: str, updates_df, key: str):
        return anti_join(warehouse[table], updates_df, [key]).unionByName(
            updates_df.drop("exported_at")
        )

    orders_df = merges.get_latest_export_rows(warehouse["order_reexports"], "name")
    accounts_df = merges.get_latest_export_rows(
        warehouse["customer_reexports"], "customer_id"
    ).distinct()
    rebuilt = Warehouse.of(
        {
            "shopify_orders": upsert("shopify_orders", orders_df, "name"),
            "shopify_customers": upsert(
                "shopify_customers", accounts_df, "customer_id"
            ),
            "dim_products_historical": warehouse["dim_products_historical"],
        }
    )
    staging_models = ("stg_order_items", "stg_orders", "stg_customers")
    for name in (
        *staging_models,
        "fct_order_items",
        "fct_orders",
        "dim_customers",
        "dim_product_families",
    ):
        assert_same_rows(warehouse[name], rebuilt[name])
    assert_same_rows(spark.newSession().table(FAMILY_VIEW), rebuilt[FAMILY_VIEW])
    assert (
        warehouse_expectations(spark, warehouse.root)
        .filter("severity = 'error' AND NOT is_met")
        .isEmpty()
    )


def test_orders_only_inbox_reassigns_order_to_new_customer_and_month(spark, tmp_path):
    emails = {"1": "a@x.example", "2": "b@x.example"}
    source = write_source(
        tmp_path / "source",
        shopify_orders=[make_order_line("#1", email=emails["1"])],
        shopify_customers=[
            {"customer_id": customer_id, "email": email}
            for customer_id, email in emails.items()
        ],
    )
    updated_line = make_order_line(
        "#1", email=emails["2"], created_at="2024-03-05 12:00:00 +0000"
    )
    target = str(tmp_path / "warehouse")

    merges.warehouse_incremental_refresh(
        spark, source, target, write_inbox(tmp_path, orders=[updated_line]), FIRST
    )

    customers_df = Warehouse.open(spark, target)["dim_customers"]
    assert values(
        customers_df, "shopify_customer_id", "lifetime_order_count_from_orders"
    ) == [(1, None), (2, 1)]
    changes = values(
        monthly_family_restatement(spark, target), "order_month", "revenue_change"
    )
    assert changes == [(date(2024, 1, 1), -10), (date(2024, 3, 1), 10)]


def test_upserted_lines_join_to_stored_product_dimension(spark, tmp_path):
    new_lines = [make_order_line("#2", "CAP-XL", exported_at=FIRST)]
    source = write_source(
        tmp_path / "source",
        shopify_orders=[make_order_line("#1")],
        order_reexports=new_lines,
    )
    warehouse = Warehouse.create(spark, source, str(tmp_path / "warehouse"))
    warehouse.store("dim_products_historical")

    merges.fct_order_items_upsert(spark, warehouse.root)

    families = values(
        family_order_lines(spark, warehouse.root), "order_number", "product_family_key"
    )
    assert families == [("#1", "tee"), ("#2", "cap")]


def test_new_csv_export_updates_all_marts_and_family_view(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        shopify_orders=[make_order_line("#1"), make_order_line("#2")],
    )
    orders, customers = [make_order_line("#2", "CAP"), make_order_line("#3", "CAP")], [
        {"customer_id": "1", "email": "a@x.example"}
    ]

    target = str(tmp_path / "warehouse")
    inbox = write_inbox(tmp_path, orders=orders, customers=customers)
    summary_df = merges.warehouse_incremental_refresh(
        spark, source, target, inbox, FIRST
    )

    expected = {
        "dim_customers": 1,
        "dim_products_historical": 2,
        "fct_order_items": 3,
        "fct_orders": 3,
    }
    assert dict(values(summary_df, "model", "row_count")) == expected
    assert values(spark.table(FAMILY_VIEW), "product_family_key", "units_sold") == [
        ("cap", 2),
        ("tee", 1),
    ]


def test_renaming_generic_sku_product_restates_prior_months(spark, tmp_path):
    renamed_line = make_order_line(
        "#2",
        "pin-xl",
        "Star",
        created_at="2024-08-01 12:00:00 +0000",
        exported_at=FIRST,
    )
    source = write_source(
        tmp_path,
        shopify_orders=[make_order_line("#1", "pin-xl", "Moon")],
        order_reexports=[renamed_line],
    )

    restatement_df = monthly_family_restatement(spark, source)

    revenue_changes_df = restatement_df.select(
        F.month("order_month"), "product_family_key", "revenue_change"
    )
    assert values(revenue_changes_df) == [
        (1, "moon", -10),
        (1, "star", 10),
        (8, "star", 10),
    ]


def test_incremental_refresh_stages_latest_lines_once_and_writes_zstd(
    spark, tmp_path, monkeypatch
):
    exports = [
        make_order_line("#1", "CAP", exported_at=FIRST),
        make_order_line("#1", "HAT", exported_at=SECOND),
    ]
    source = write_source(
        tmp_path / "source",
        shopify_orders=[make_order_line("#1")],
        order_reexports=exports,
    )
    target = str(tmp_path / "warehouse")
    original_fn = merges.type_order_lines
    calls = []
    monkeypatch.setattr(
        merges,
        "type_order_lines",
        lambda df, *extra_columns: calls.append(extra_columns)
        or original_fn(df, *extra_columns),
    )

    merges.warehouse_incremental_refresh(spark, source, target)

    lines_df = Warehouse.open(spark, target)["fct_order_items"]
    assert values(lines_df, "order_item_key", "sku") == [("#1-001", "HAT")]
    assert calls.count(("exported_at",)) == 1
    assert all(file.endswith(".zstd.parquet") for file in lines_df.inputFiles())
