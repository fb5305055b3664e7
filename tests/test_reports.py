"""Edge case tests for the reports, with manually calculated expected results."""

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support.tables import make_order_line, shop, values
from tillhouse.reports import baskets, customers, orders, products, profitability


def noon_timestamp(day: str) -> str:
    return f"{day} 12:00:00 +0000"


def build_sales_and_products(spark, lines, **tables):
    warehouse = shop(spark, shopify_orders=lines, **tables)
    return warehouse["sold_lines"], warehouse["dim_products_historical"]


def test_product_rank_ties_on_rounded_revenue_with_nulls_last(spark):
    prices = {"a": "5.001", "b": "4.999", "c": "-1", "d": "TBD"}
    lines = [
        make_order_line("#1", sku, lineitem_price=price)
        for sku, price in prices.items()
    ]
    ranked_df = products.rank_products(*build_sales_and_products(spark, lines))
    assert [rank for _, rank in values(ranked_df, "product_key", "revenue_rank")] == [
        1,
        1,
        3,
        4,
    ]


def test_abc_class_ends_at_exact_cumulative_share_threshold(spark):
    prices = {"a": "80", "b": "7.50", "c": "7.50", "d": "5", "free": "0"}
    lines = [
        make_order_line("#1", sku, lineitem_price=price)
        for sku, price in prices.items()
    ]
    classes_df = products.assign_abc_classes(*build_sales_and_products(spark, lines))
    assert values(
        classes_df, "product_family_key", "cumulative_share", "abc_class"
    ) == [
        ("a", 0.8, "A"),
        ("b", 0.875, "B"),
        ("c", 0.95, "B"),
        ("d", 1.0, "C"),
    ]


def test_refund_is_allocated_to_lines_with_positive_revenue(spark):
    lines = [
        make_order_line("#1", "TEE-S", refunded_amount="80"),
        make_order_line("#1", "TEE-M", lineitem_quantity="2"),
        make_order_line("#1", "CAP"),
        make_order_line("#1", "SOCK", lineitem_quantity="-1"),
        make_order_line("#2", "CAP", refunded_amount="-5"),
    ]
    warehouse = shop(spark, shopify_orders=lines)
    marts = (
        warehouse[name]
        for name in ("priced_lines", "fct_orders", "dim_products_historical")
    )
    expected = [("cap", 2, 1, 20, 20.0, 1.0), ("tee", 1, 1, 30, 60.0, 2.0)]
    assert values(profitability.allocate_refunds_by_family(*marts)) == expected


def test_unit_cost_is_effective_from_its_snapshot_until_the_next(spark):
    def make_snapshot_row(sku: str, cost: str, year: int) -> dict:
        exported_at = datetime(year, 1, 1, tzinfo=timezone.utc)
        return {
            "handle": "h",
            "variant_sku": sku,
            "cost_per_item": cost,
            "exported_at": exported_at,
        }

    timestamps = [
        "2023-12-31 23:59:0",
        "2024-1-1 0:0:0",
        "2024-12-31 23:59:0",
        "2025-1-1 0:0:0",
        "2026-1-1 0:0:0",
    ]
    warehouse = shop(
        spark,
        shopify_orders=[
            make_order_line(f"#{n}", "CAP", created_at=f"{ts} +0000")
            for n, ts in enumerate(timestamps)
        ],
        catalog_snapshots=[
            make_snapshot_row("CAP", "3", 2024),
            make_snapshot_row("cap", "99", 2024),
            make_snapshot_row("cap", "4", 2025),
        ],
    )
    line_costs_df = profitability.with_unit_cost(
        warehouse["sold_lines"], warehouse["catalog_version_history"]
    )
    assert [cost for _, cost in values(line_costs_df, "order_number", "unit_cost")] == [
        None,
        3,
        3,
        4,
        None,
    ]


def test_stock_cover_uses_exact_90_day_window(spark):
    days = ["2025-10-02", "2025-10-03", "2025-12-31", "2026-01-01"]
    lines = [
        make_order_line(day, "CAP", created_at=noon_timestamp(day)) for day in days
    ]
    catalog = [
        {
            "handle": "h",
            "variant_sku": sku,
            "variant_inventory_qty": stock,
            "cost_per_item": "1.005",
        }
        for sku, stock in (("CAP", "3"), ("OVERSOLD", "-4"))
    ]
    stock_cover_df = profitability.compute_stock_cover(
        *build_sales_and_products(spark, lines, shopify_products=catalog)
    )
    assert values(
        stock_cover_df, "sku", "recent_units", "days_of_cover", "stock_value"
    ) == [
        ("CAP", 2, 135.0, Decimal("3.02")),
        ("OVERSOLD", 0, None, 0),
    ]


def test_basket_items_are_deduplicated_by_family(spark):
    basket_skus = [
        ["TEE-S", "TEE-M", "CAP"],
        ["TEE-S", "CAP", "CAP"],
        ["TEE", "CAP"],
        ["CAP"],
        ["SOCK"],
    ]
    lines = [
        make_order_line(f"#{n}", sku)
        for n, skus in enumerate(basket_skus)
        for sku in skus
    ] + [make_order_line("#9", None, None)]
    pairs_df = baskets.find_family_pairs(
        baskets.build_basket_items(*build_sales_and_products(spark, lines))
    )
    assert values(pairs_df) == [("cap", "tee", 3, 4, 3, 0.75, 1.0, 1.25)]


def test_daily_trend_fills_missing_dates(spark):
    totals = {"2024-01-01": "1", "2024-01-08": "20", "2024-12-31": "300"}
    lines = [
        make_order_line(day, created_at=noon_timestamp(day), total=total)
        for day, total in totals.items()
    ]
    trend_df = orders.compute_daily_trend(
        shop(spark, shopify_orders=lines)["fct_orders"]
    )
    metrics_by_date = {day: metrics for day, *metrics in values(trend_df)}
    assert len(metrics_by_date) == 366
    assert metrics_by_date[date(2024, 1, 7)] == [0, 0, 1, 1, None]
    assert metrics_by_date[date(2024, 1, 8)] == [1, 20, 20, 21, None]
    assert metrics_by_date[date(2024, 1, 29)] == [0, 0, 0, 20, None]
    assert metrics_by_date[date(2024, 12, 30)] == [0, 0, 0, 0, 1]
    assert metrics_by_date[date(2024, 12, 31)] == [1, 300, 300, 300, 0]


def test_equal_spend_gets_equal_rfm_score(spark):
    totals = ["1", "1", "1", "1", "1", "2", "3", "3", "3", "9"]
    lines = [
        make_order_line(f"#{n}", email=f"{n}@x.example", total=total)
        for n, total in enumerate(totals)
    ]
    scores_df = customers.compute_rfm_scores(
        shop(spark, shopify_orders=lines)["fct_orders"]
    )
    segments = [
        segment for _, segment in values(scores_df, "customer_email", "segment")
    ]
    assert segments == ["111"] * 5 + ["113"] + ["114"] * 3 + ["115"]


def test_order_sequences_are_exact_with_skewed_customer_key(spark):
    orders_df = spark.range(0, 600_000, numPartitions=8).selectExpr(
        "format_string('#%06d', id) AS order_number",
        "if(id % 3 = 0, 'till', string(id)) AS customer_email",
        "timestamp_seconds(id DIV 30 * 60) AS created_at_ts",
        "timestamp(NULL) AS cancelled_at_ts",
        "CAST(0.000000001 AS decimal(38,9)) AS order_total",
    )
    expected = F.when(
        F.col("customer_email") == "till",
        F.expr("int(substr(order_number, 2)) DIV 3 + 1"),
    )
    is_correct = (F.col("order_sequence") == expected.otherwise(1)) & F.expr(
        "running_spend * 1000000000 = order_sequence AND isnull(days_since_previous) = (order_sequence = 1)"
    )
    assert values(
        customers.compute_order_sequences(orders_df).groupBy(is_correct).count()
    ) == [(True, 600_000)]
