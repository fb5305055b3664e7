"""Roll order lines up to order grain, and build the order and order line fact tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import subtract_amounts, null_to_zero, times
from tillhouse.functions.products import product_key
from tillhouse.functions.text import empty_as_null
from tillhouse.functions.vocabulary import GENERIC_SKUS
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import number_rows_per_key
from tillhouse.operators.shuffles import repartition_and_split_hot_keys

_TIMESTAMP_COLUMNS = (
    "created_at_ts",
    "paid_at_ts",
    "fulfilled_at_ts",
    "cancelled_at_ts",
)
_STATUS_COLUMNS = ("financial_status", "fulfillment_status")
_CHECKOUT_COLUMNS = ("currency", "order_source", "risk_level")
_ORDER_AMOUNT_COLUMNS = (
    "order_subtotal",
    "order_shipping",
    "order_taxes",
    "order_total",
    "order_discount_amount",
    "refunded_amount",
)
_BILLING_SHIPPING_COLUMNS = (
    "billing_city",
    "billing_province",
    "billing_country",
    "shipping_city",
    "shipping_province",
    "shipping_country",
    "payment_method",
    "shipping_method",
    "tags",
)

_ORDER_HEADER_COLUMNS = (
    "customer_email",
    *_TIMESTAMP_COLUMNS,
    *_STATUS_COLUMNS,
    *_CHECKOUT_COLUMNS,
    *_ORDER_AMOUNT_COLUMNS,
)
_ORDER_FACT_COLUMNS = (
    *_ORDER_HEADER_COLUMNS,
    "total_items",
    "line_item_count",
    "distinct_sku_count",
    *_BILLING_SHIPPING_COLUMNS,
)

# Order-level fields, which the export populates on some or all of an order's lines.
ORDER_LEVEL_FIELDS = (
    "shopify_order_id",
    *_ORDER_HEADER_COLUMNS,
    *_BILLING_SHIPPING_COLUMNS,
)

# The line fact table excludes order-level amounts, which would otherwise be counted once per line.
_LINE_LEADING_COLUMNS = (
    "sku",
    "product_name",
    "customer_email",
    *_TIMESTAMP_COLUMNS,
    *_STATUS_COLUMNS,
    "lineitem_fulfillment_status",
    *_CHECKOUT_COLUMNS,
    "quantity",
    "lineitem_price",
    "compare_at_price",
    "lineitem_discount",
)
_LINE_REVENUE_COLUMNS = ("gross_item_revenue", "net_item_revenue_before_refunds")
_LINE_TRAILING_COLUMNS = ("vendor", *_BILLING_SHIPPING_COLUMNS)
_LINE_FACT_COLUMNS = (
    "product_key",
    *_LINE_LEADING_COLUMNS,
    *_LINE_REVENUE_COLUMNS,
    *_LINE_TRAILING_COLUMNS,
)


def order_aggregates(fields: Iterable[str]) -> list[Column]:
    """Return the aggregate expressions that roll lines up to an order.

    Most order fields are populated on only one line, so each takes its maximum non-null value.
    Fields are aggregated independently, and the result does not depend on row order.
    """
    return [
        *(F.max(field).alias(field) for field in fields),
        F.sum("quantity").alias("total_items"),
        F.count("*").alias("line_item_count"),
    ]


def roll_up_orders(lines: DataFrame, *kept: str, wide: bool = False) -> DataFrame:
    """Aggregate to one row per order number, even if its lines have different Shopify order IDs.

    Set `wide` when every column will be read. Lines are then repartitioned first, because map-side
    aggregation would sort each input split, which is many times larger in memory than on disk.
    """
    fields = (*ORDER_LEVEL_FIELDS, *kept)
    if wide:
        regular_df, *hot_dfs = repartition_and_split_hot_keys(
            lines.select("order_number", "sku", "quantity", *fields), ["order_number"]
        )
        order_dfs = [
            _aggregate_prepartitioned(regular_df, fields),
            *(_aggregate_in_stages(df, fields) for df in hot_dfs),
        ]
    else:
        order_dfs = [_aggregate_in_stages(lines, fields)]
    return reduce(DataFrame.unionByName, order_dfs).select(
        "shopify_order_id", "order_number", *_ORDER_FACT_COLUMNS, *kept
    )


def _aggregate_prepartitioned(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Aggregate lines already partitioned by order number, using one sort and no shuffle."""
    sku_rank = F.dense_rank().over(
        Window.partitionBy("order_number").orderBy(F.asc_nulls_last("sku"))
    )
    sku_count = null_to_zero(
        F.max(F.when(F.isnotnull("sku"), F.col("_sku_rank")))
    ).cast("bigint")
    return (
        lines.withColumn("_sku_rank", sku_rank)
        .groupBy("order_number")
        .agg(
            *order_aggregates(fields),
            F.when(F.isnotnull("order_number"), sku_count).alias("distinct_sku_count"),
        )
    )


def _aggregate_in_stages(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Roll up lines using map-side partial aggregation, which scales to orders of any size.

    Distinct SKUs are counted in a separate aggregation. Counting them in the main aggregation
    would send all order fields through a second shuffle.
    """
    by_order = lines.groupBy("order_number")
    orders = by_order.agg(*order_aggregates(fields))
    sku_counts = by_order.agg(F.count_distinct("sku").alias("distinct_sku_count"))
    return orders.join(sku_counts, "order_number", "left")


def order_fact(staged_orders: DataFrame, *kept: str) -> DataFrame:
    """Build the order fact table from staged orders, with the key first. Includes cancelled orders."""
    return staged_orders.select(
        "order_number", "shopify_order_id", *_ORDER_FACT_COLUMNS, *kept
    )


def price_lines(
    lines: DataFrame, generic_skus: Sequence[str] = GENERIC_SKUS
) -> DataFrame:
    """Add the product key and the revenue before and after the line discount to staged lines."""
    keyed_lines = lines.withColumns(
        {
            "product_key": product_key(generic_skus),
            "gross_item_revenue": times("quantity", "lineitem_price"),
        }
    )
    net_revenue = subtract_amounts(
        "gross_item_revenue", null_to_zero("lineitem_discount")
    )
    return keyed_lines.withColumn("net_item_revenue_before_refunds", net_revenue)


def line_fact(
    lines: DataFrame, *kept: str, generic_skus: Sequence[str] = GENERIC_SKUS
) -> DataFrame:
    """Build the order line fact table, adding a line number, keys and revenue to every staged line.

    The export has no line ID, so an order's lines are numbered by sorting on their values. `order_item_key`
    truncates that number to three digits and collides from an order's 1,000th line; the composite key
    of `order_number` and `order_item_number` is always unique.
    """
    sort_columns = (
        *(F.coalesce(column, F.lit("")) for column in ("sku", "product_name")),
        *(null_to_zero(column) for column in ("quantity", "lineitem_price")),
        "shopify_order_id",
        *_LINE_LEADING_COLUMNS,
        *_LINE_TRAILING_COLUMNS,
    )
    numbered_lines = number_rows_per_key(
        lines.drop(*_ORDER_AMOUNT_COLUMNS),
        ["order_number"],
        sort_columns,
        "order_item_number",
        wide=True,
    )
    padded_line_number = F.lpad(F.col("order_item_number").cast("string"), 3, "0")
    return price_lines(numbered_lines, generic_skus).select(
        F.concat("order_number", F.lit("-"), padded_line_number).alias(
            "order_item_key"
        ),
        "shopify_order_id",
        "order_number",
        "order_item_number",
        *_LINE_FACT_COLUMNS,
        *kept,
    )


def standing_orders(orders: DataFrame) -> DataFrame:
    """Filter out cancelled orders, add `order_date` and convert blank emails to null."""
    return orders.filter(F.isnull("cancelled_at_ts")).withColumns(
        {
            "order_date": utc_date("created_at_ts"),
            "customer_email": empty_as_null("customer_email"),
        }
    )


def filter_customer_orders(orders: DataFrame) -> DataFrame:
    """Return non-cancelled orders that have the email and creation timestamp needed for customer history."""
    return standing_orders(orders).dropna(subset=["customer_email", "created_at_ts"])


def sold_lines(lines: DataFrame, orders: DataFrame, *kept: str) -> DataFrame:
    """Return the lines of non-cancelled orders, taking the timestamp, date and customer from the order.

    `kept` lists additional order columns to include. Both sides are fact tables that compress so well
    that Spark can mistake either for a small table, so a sort-merge join hint prevents a broadcast.
    """
    header_columns = ("created_at_ts", "customer_email")
    order_headers = standing_orders(orders).select(
        "order_number", "order_date", *header_columns, *kept
    )
    line_details = lines.drop(*header_columns, *_ORDER_AMOUNT_COLUMNS)
    return lookup_join(
        line_details, order_headers.hint("merge"), "order_number", how="inner"
    )
