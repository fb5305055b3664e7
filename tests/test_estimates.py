"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.support.tables import make_order_line, shop, values
from tests.support.twins import run_reference_query
from tillhouse.reports import estimates

SOURCES = ["awkward_source", "sample_source"]


def query_grouped_rows(
    source: str, query_name: str, group_key: str
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in run_reference_query(source, query_name).to_pylist():
        groups[row[group_key]].append(row)
    return groups


def close_to(count: int):
    return pytest.approx(count, rel=0.03, abs=1)


@pytest.fixture(params=SOURCES)
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_family_order_and_buyer_estimates_are_within_tolerance(spark, source):
    lines_by_family = query_grouped_rows(
        source, "family_order_lines", "product_family_key"
    )
    actual = {
        key: metrics
        for key, *metrics in values(estimates.approx_family_buyers(spark, source))
    }
    assert actual == {
        key: [
            len(lines),
            close_to(len({line["order_number"] for line in lines})),
            close_to(len({line["customer_email"] for line in lines} - {None})),
        ]
        for key, lines in lines_by_family.items()
    }


def test_rolling_buyer_estimates_are_within_tolerance(spark, source):
    orders_by_day = query_grouped_rows(source, "standing_orders", "order_date")
    emails = {
        day: [order["customer_email"] for order in orders if order["customer_email"]]
        for day, orders in orders_by_day.items()
        if day
    }

    def count_buyers(end_date, window_days: int):
        window_emails = (
            buyers
            for day, buyers in emails.items()
            if 0 <= (end_date - day).days < window_days
        )
        return close_to(len(set().union(*window_emails)))

    assert values(estimates.approx_rolling_buyers(spark, source)) == [
        (day, len(emails[day]), count_buyers(day, 30), count_buyers(day, 365))
        for day in sorted(emails)
        if emails[day]
    ]


def test_rolling_window_boundaries_are_exact(spark):
    days = [1, 2, 3, 4, 5, 8, 10, 11]
    lines = [
        make_order_line(
            f"#{n}", email=f"{n}@x.example", created_at=f"2024-1-{n} 0:0:0 +0000"
        )
        for n in days
    ]
    rolling_df = estimates.estimate_rolling_buyers(
        shop(spark, shopify_orders=lines)["fct_orders"], windows=[3]
    )
    assert [buyer_count for _, _, buyer_count in values(rolling_df)] == [
        1,
        2,
        3,
        3,
        3,
        1,
        2,
        2,
    ]


def test_quantiles_are_observed_totals_at_expected_rank(spark, source):
    totals_by_month = {
        month: sorted(
            order["order_total"] for order in orders if order["order_total"] is not None
        )
        for month, orders in query_grouped_rows(
            source, "standing_orders", "order_month"
        ).items()
    }
    rows = estimates.approx_order_value_quantiles(spark, source).collect()
    assert {row.order_month: row.order_count for row in rows} == {
        m: len(t) for m, t in totals_by_month.items() if t
    }
    for row in rows:
        totals = totals_by_month[row.order_month]
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in totals
            assert (
                bisect_left(totals, row[name])
                <= quantile * len(totals)
                <= bisect_right(totals, row[name])
            )


def test_quantiles_preserve_decimal_precision(spark):
    total = "123456789012.123456789"
    orders_df = shop(spark, shopify_orders=[make_order_line("#1", total=total)])[
        "fct_orders"
    ]
    assert estimates.estimate_order_value_quantiles(orders_df).first().p50 == Decimal(
        total
    )


def test_finds_frequent_skus_when_cardinality_exceeds_sketch_capacity(spark):
    expected_counts = Counter({"best": 100_000, "sticker": 3_000, "just-enough": 1_500})
    lines_df = spark.range(0, 310_000, numPartitions=7).selectExpr(
        """CASE WHEN id % 3100 < 1000 THEN if(id % 2 = 0, ' BEST', 'best')
                WHEN id % 3100 < 1030 THEN 'Sticker'
                WHEN id % 3100 < 1045 THEN 'just-enough'
                WHEN id % 3100 < 1056 THEN 'too-few'
                WHEN id % 3100 < 3000 THEN string(id)
                WHEN id % 3100 < 3050 THEN ' ' END AS sku"""
    )
    assert values(estimates.estimate_frequent_skus(lines_df)) == [
        (sku, pytest.approx(count, abs=300), 300_000, sku == "sticker")
        for sku, count in sorted(expected_counts.items())
    ]
