"""Order reports: trends over time, channel and region rollups, and refund breakdowns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import (
    mean_in_cents,
    null_to_zero,
    safe_divide,
    total_in_cents,
)
from tillhouse.functions.text import label
from tillhouse.models.orders import standing_orders
from tillhouse.models.warehouse import Warehouse
from tillhouse.registry import job
from tillhouse.sources.scratch import materialize

REFUND_BREAKDOWNS = ("order_source", "payment_method", "risk_level", "shipping_country")

# 52 weeks, so that a day is compared with the same weekday.
YEAR_OVER_YEAR_LAG_DAYS = 364


def average_order_value() -> Column:
    """Return an aggregate expression for the mean of non-null order totals, before refunds."""
    return mean_in_cents(F.sum("order_total"), F.count("order_total")).alias(
        "average_order_value"
    )


def compute_monthly_order_metrics(orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers, amounts and basket size by UTC month; undated orders form one row."""
    return (
        standing_orders(orders)
        .groupBy(truncate_to_month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_email").alias("customer_count"),
            total_in_cents("order_total").alias("revenue"),
            total_in_cents("order_discount_amount").alias("discounts"),
            total_in_cents("refunded_amount").alias("refunds"),
            average_order_value(),
            F.avg("total_items").alias("items_per_order"),
        )
    )


def compute_refund_breakdowns(orders: DataFrame) -> DataFrame:
    """Compute refund metrics overall, by month and by each of `REFUND_BREAKDOWNS` in one aggregation."""
    segments = {
        "all": F.lit("all"),
        "order_month": label(F.substring(F.col("order_date").cast("string"), 1, 7)),
        **{name: label(name) for name in REFUND_BREAKDOWNS},
    }
    refund = F.when(F.col("refunded_amount") > 0, F.col("refunded_amount"))
    return (
        standing_orders(orders)
        .withColumns({**segments, "refund": refund})
        .unpivot(["refund", "order_total"], list(segments), "breakdown", "segment")
        .groupBy("breakdown", "segment")
        .agg(
            F.count("*").alias("order_count"),
            F.count("refund").alias("refunded_orders"),
            F.count_if(F.col("refund") >= F.col("order_total")).alias(
                "fully_refunded_orders"
            ),
            total_in_cents("refund").alias("refunded_value"),
        )
        .withColumn("refund_rate", safe_divide("refunded_orders", "order_count"))
    )


def compute_daily_trend(orders: DataFrame) -> DataFrame:
    """Build a daily series from the first order to the last, with trailing sums and prior-year revenue.

    Each daily total is exploded to the later dates that depend on it, which avoids a
    single-partition window over the whole series.
    """
    order_date = F.col("order_date")
    lag = F.col("lag")
    revenue = F.col("revenue")
    daily_totals = materialize(
        standing_orders(orders)
        .filter(order_date.isNotNull())
        .groupBy(order_date)
        .agg(
            F.count("*").alias("order_count"),
            total_in_cents("order_total").alias("revenue"),
        )
    )
    date_spine = daily_totals.agg(
        F.min(order_date).alias("first_day"), F.max(order_date).alias("last_day")
    ).select(
        F.explode(F.sequence(F.unix_date("first_day"), F.unix_date("last_day"))).alias(
            "day_number"
        ),
        (F.unix_date("first_day") + YEAR_OVER_YEAR_LAG_DAYS).alias("second_year_start"),
    )
    lagged_totals = daily_totals.withColumn(
        "lag", F.explode(F.lit([*range(28), YEAR_OVER_YEAR_LAG_DAYS]))
    )
    prior_year_revenue = total_in_cents(F.when(lag == YEAR_OVER_YEAR_LAG_DAYS, revenue))
    has_prior_year = F.col("day_number") >= F.min("second_year_start")
    return (
        date_spine.join(
            lagged_totals.withColumn("day_number", F.unix_date(order_date) + lag),
            "day_number",
            "left",
        )
        .groupBy("day_number")
        .agg(
            F.date_from_unix_date("day_number").alias("order_date"),
            null_to_zero(F.sum(F.when(lag == 0, F.col("order_count")))).alias(
                "order_count"
            ),
            total_in_cents(F.when(lag == 0, revenue)).alias("revenue"),
            total_in_cents(F.when(lag < 7, revenue)).alias("revenue_7d"),
            total_in_cents(F.when(lag < 28, revenue)).alias("revenue_28d"),
            F.when(has_prior_year, prior_year_revenue).alias("revenue_year_before"),
        )
        .drop("day_number")
    )


def roll_up_by_channel_and_region(orders: DataFrame) -> DataFrame:
    """Roll up orders, customers and revenue by channel, country and province, with totals per level."""
    detail_level = (
        F.when(F.isnotnull("province"), "province")
        .when(F.isnotnull("country"), "country")
        .when(F.isnotnull("channel"), "channel")
        .otherwise("total")
    )
    dimensions = {
        "channel": label("order_source"),
        "country": label("shipping_country"),
        "province": label("shipping_province"),
    }
    return (
        standing_orders(orders)
        .withColumns(dimensions)
        .rollup(*dimensions)
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_email").alias("customer_count"),
            total_in_cents("order_total").alias("revenue"),
        )
        .select(detail_level.alias("detail_level"), "*")
    )


@job
def average_order_value_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Report orders, customers, revenue, discounts, refunds and average order value by month."""
    return compute_monthly_order_metrics(Warehouse.open(spark, location)["fct_orders"])


@job
def refund_patterns(spark: SparkSession, location: str) -> DataFrame:
    """Report refund frequency and value by month, channel, payment method, risk and destination."""
    return compute_refund_breakdowns(Warehouse.open(spark, location)["fct_orders"])


@job
def daily_revenue_trend(spark: SparkSession, location: str) -> DataFrame:
    """Report a gap-filled daily series of orders and revenue with trailing sums, for dashboards."""
    return compute_daily_trend(Warehouse.open(spark, location)["fct_orders"])


@job
def revenue_by_channel_and_region(spark: SparkSession, location: str) -> DataFrame:
    """Report orders, customers and revenue by channel, country and province, with subtotals."""
    return roll_up_by_channel_and_region(Warehouse.open(spark, location)["fct_orders"])
