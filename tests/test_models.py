"""Tests for warehouse model business rules against hand-computed expected results."""

from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.support.awkward_shop import generate_edge_case_tables
from tests.support.tables import make_order_line, shop, values
from tests.support.twins import assert_same_rows
from tillhouse.functions.vocabulary import GENERIC_NAMES, GENERIC_SKUS
from tillhouse.models.catalog_history import detect_catalog_changes
from tillhouse.models.families import with_family_key, with_product_columns

LATER = "2024-06-01 12:00:00 +0000"


def make_variant(sku, title=None, **fields) -> dict:
    return {"handle": "h", "variant_sku": sku, "title": title, **fields}


def make_snapshot(year: int, sku: str, price: str) -> dict:
    return make_variant(
        sku, variant_price=price, exported_at=datetime(year, 6, 1, tzinfo=timezone.utc)
    )


def test_order_rollup_takes_max_of_each_field_across_lines(spark):
    lines = [
        make_order_line(
            "#1", "A", id="9", financial_status="pending", total="9.50", email=" "
        ),
        make_order_line(
            "#1",
            "a",
            id="10",
            financial_status="paid",
            total="10.00",
            lineitem_quantity="n/a",
        ),
        make_order_line("#1", "", cancelled_at="soon"),
        make_order_line("#1", None),
        make_order_line("#1 ", None, lineitem_quantity=None),
    ]
    orders_df = shop(spark, shopify_orders=lines)["fct_orders"]
    headers = values(
        orders_df, "order_number", "shopify_order_id", "financial_status", "order_total"
    )
    counts = values(
        orders_df,
        "order_number",
        "total_items",
        "line_item_count",
        "distinct_sku_count",
    )
    assert headers == [("#1", 10, "pending", Decimal(10)), ("#1 ", None, None, None)]
    assert counts == [("#1", 3, 4, 3), ("#1 ", None, 1, 0)]
    assert values(orders_df, "customer_email", "cancelled_at_ts") == [
        (None, None),
        ("", None),
    ]


def test_lines_are_numbered_by_content_and_duplicates_are_preserved(spark):
    lines = [
        make_order_line("#1", "B", lineitem_quantity="10"),
        make_order_line("#1", "B", lineitem_quantity="9", lineitem_discount="5"),
        make_order_line("#1", "B", lineitem_quantity="-1"),
        make_order_line("#1", "B", lineitem_quantity="?"),
        *[make_order_line("#1", None)] * 2,
    ]
    order_items_df = shop(spark, shopify_orders=lines)["fct_order_items"]
    assert values(
        order_items_df,
        "order_item_key",
        "product_key",
        "net_item_revenue_before_refunds",
    ) == [
        ("#1-001", "NAME|tee_m", 10),
        ("#1-002", "NAME|tee_m", 10),
        ("#1-003", "SKU|b", -10),
        ("#1-004", "SKU|b", None),
        ("#1-005", "SKU|b", 85),
        ("#1-006", "SKU|b", 100),
    ]


def test_order_item_keys_collide_from_line_1000(spark):
    order_items_df = shop(spark, shopify_orders=[make_order_line("#1")] * 1001)[
        "fct_order_items"
    ]
    collisions_df = order_items_df.filter(F.col("order_item_key") == "#1-100")
    assert values(collisions_df, "order_item_number") == [(100,), (1000,), (1001,)]


def test_catalog_deduplication_prefers_active_then_complete_rows(spark):
    complete_fields = {
        "title": "T",
        "variant_price": "1",
        "cost_per_item": "1",
        "image_position": "1",
    }
    variants = [
        make_variant("A", handle="active", status="ACTIVE"),
        {
            **make_variant(" A ", handle="a-padded-status", status=" active"),
            **complete_fields,
        },
        make_variant("B", "T", handle="titled"),
        make_variant("B", " ", handle="priced", variant_price="1"),
        make_variant("C", handle="second-image", image_position="2"),
        make_variant("C", handle="a-tenth-image", image_position="10"),
        make_variant("C", handle="a-missing-image"),
        make_variant("c", handle="other-case"),
        make_variant("\xa0", handle="image-row"),
    ]
    catalog_df = shop(spark, shopify_products=variants)["dim_products"]
    expected = [
        ("A", "active"),
        ("B", "titled"),
        ("C", "second-image"),
        ("c", "other-case"),
    ]
    assert values(catalog_df, "sku", "handle") == expected


def test_titles_are_cleaned_and_forward_filled_to_larger_sizes_only(spark):
    raw_titles = {
        "a-xs": None,
        "a-s": "Z",
        "A-S": "SIZE 2xl-  B",
        "a-m": " ",
        "a": None,
        "g": None,
    }
    warehouse = shop(
        spark, shopify_products=[make_variant(*pair) for pair in raw_titles.items()]
    )
    titles = dict(values(warehouse["dim_products"], "sku", "title"))
    assert titles == {
        "a-xs": None,
        "a-s": "Z",
        "A-S": "B",
        "a-m": "B",
        "a": "B",
        "g": None,
    }


def test_historical_products_come_from_catalog_or_latest_order_line(spark):
    lines = [
        make_order_line("#1", " listed", "Sold name", vendor="Sold vendor"),
        make_order_line("#2", "GONE", "Old name"),
        make_order_line("#3", "gone", "New name", created_at=LATER, cancelled_at=LATER),
        make_order_line("#4", "gone", "A name without a time", created_at=None),
        make_order_line("#5", "Sticker", "Cat"),
        make_order_line("#6", "pin", None),
        make_order_line("#7", " ", ""),
    ]
    warehouse = shop(
        spark,
        shopify_orders=lines,
        shopify_products=[make_variant("LISTED"), make_variant("NEW", "N")],
    )
    products_df = warehouse["dim_products_historical"]
    assert values(
        products_df,
        "product_key",
        "product_name",
        "vendor",
        "seen_in_orders",
        "source_type",
    ) == [
        (None, None, None, True, "order_only_name"),
        ("NAME|cat", "Cat", None, True, "order_only_name"),
        ("SKU|gone", "New name", None, True, "order_only_sku"),
        ("SKU|listed", None, None, True, "catalog"),
        ("SKU|new", "N", None, False, "catalog"),
    ]


def test_accounts_with_same_email_share_orders(spark):
    emails = {
        "1": "A@x.example",
        "2": " a@x.example",
        "3": "b@x.example",
        "4": " ",
        "5": None,
    }
    warehouse = shop(
        spark,
        shopify_customers=[
            {"customer_id": customer_id, "email": email}
            for customer_id, email in emails.items()
        ],
        shopify_orders=[
            *[make_order_line("#1", email="a@X.example\t")] * 2,
            make_order_line("#2", email="a@x.example", cancelled_at=LATER),
            make_order_line("#3", email="guest@x.example"),
        ],
    )
    counts = values(
        warehouse["dim_customers"],
        "shopify_customer_id",
        "lifetime_order_count_from_orders",
    )
    assert counts == [(1, 2), (2, 2), (3, None)]


def test_family_report_aggregates_sizes_and_excludes_all_lines_of_cancelled_orders(
    spark,
):
    lines = [
        make_order_line("#1", "TEE-S", lineitem_quantity="2", lineitem_price="0.06"),
        make_order_line(
            "#1", "TEE-M", lineitem_price="0.13", created_at="2024-01-05 21:30:00 -0500"
        ),
        make_order_line("#2", "TEE-M", lineitem_price="TBD", created_at=LATER),
        make_order_line("#3", "TEE-M"),
        make_order_line("#3", "CAP", cancelled_at=LATER),
        make_order_line("#4", None, None, created_at=None),
    ]
    catalog = [make_variant("TEE-S", "Moon Tee"), make_variant("TEE-M")]
    report_df = shop(spark, shopify_orders=lines, shopify_products=catalog)[
        "product_performance_by_family"
    ]
    assert values(report_df) == [
        (None, None, 1, 1, 10, 10, None, None),
        (
            "tee",
            "Moon Tee",
            2,
            4,
            Decimal("0.25"),
            Decimal("0.13"),
            date(2024, 1, 6),
            date(2024, 6, 1),
        ),
    ]


@pytest.mark.parametrize("separator", [" ", "-", "  "])
def test_family_derived_from_product_key_matches_dimension_lookup(spark, separator):
    words = [
        word.replace(" ", separator) for word in ("", "moon tee", "!", *GENERIC_NAMES)
    ]
    names = [word + size for word in words for size in ("", " XL", "s")]
    skus = [
        word + size
        for word in ("", "tee", *GENERIC_SKUS)
        for size in ("", "-3xk", "-s-m", "-7xl")
    ]
    lines = [make_order_line("#1", None, name) for name in names]
    lines += [make_order_line("#1", sku, name) for sku, name in zip(skus, cycle(names))]
    warehouse = shop(spark, shopify_orders=lines)
    keys_df = warehouse["priced_lines"].select("product_key")
    products_df = warehouse["dim_products_historical"]
    assert_same_rows(
        with_family_key(keys_df, products_df),
        with_product_columns(keys_df, products_df, "product_family_key"),
    )


def test_catalog_version_closes_when_sku_changes_or_is_missing(spark):
    history = [
        (2021, "A", "5"),
        (2022, "A", "5.00"),
        (2023, "A", "6"),
        (2024, " ", "1"),
        (2025, "A", "6"),
    ]
    warehouse = shop(
        spark,
        catalog_snapshots=[make_snapshot(*row) for row in history],
        shopify_products=[make_variant("A", variant_price="6")],
    )
    versions_df = warehouse["catalog_version_history"].select(
        F.year("valid_from"), F.year("valid_to"), "price"
    )
    assert values(versions_df) == [(2021, 2023, 5), (2023, 2024, 6), (2025, None, 6)]


def test_catalog_change_detection_uses_latest_snapshot_only(spark):
    history = [
        (2024, "BACK", "1"),
        (2025, "GONE", "1"),
        (2025, "SAME", "2"),
        (2025, "UP", "n/a"),
    ]
    current = [
        make_variant(sku, variant_price="2.00") for sku in ("BACK", "SAME", "UP")
    ]
    warehouse = shop(
        spark,
        catalog_snapshots=[make_snapshot(*row) for row in history],
        shopify_products=current,
    )
    changes_df = detect_catalog_changes(
        warehouse["shopify_products"], warehouse["catalog_snapshots"]
    )
    expected = [("BACK", "added"), ("GONE", "deleted"), ("UP", "repriced")]
    assert values(changes_df, "sku", "change_type") == expected


def test_tie_breaking_is_independent_of_row_order(spark):
    tables = generate_edge_case_tables(seed=2)
    warehouse = shop(spark, **tables)
    reversed_warehouse = shop(
        spark, **{name: rows[::-1] for name, rows in tables.items()}
    )
    for model in ("dim_products_historical", "fct_order_items"):
        assert_same_rows(warehouse[model], reversed_warehouse[model])
