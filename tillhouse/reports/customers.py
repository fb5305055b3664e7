"""Customer reports: repeat purchases, lifetime value, segments and cohorts. Customers are keyed by email."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number, truncate_to_month
from tillhouse.functions.money import (
    mean_in_cents,
    subtract_amounts,
    null_to_zero,
    add_amounts,
    safe_divide,
    round_to_cents,
    total_in_cents,
)
from tillhouse.models.orders import filter_customer_orders, standing_orders
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.ordering import compute_cumulative_counts, number_rows_per_key
from tillhouse.registry import job
from tillhouse.reports.orders import average_order_value
from tillhouse.sources.scratch import materialize

# Date of the order export, used as the reference date for recency.
SCORING_DATE = date(2026, 1, 1)
SCORE_LEVELS = 5


def aggregate_by_customer_type(orders: DataFrame) -> DataFrame:
    """Aggregate customers, orders and revenue by type: 'repeat', 'one_time' or 'anonymous'."""
    customer_totals = (
        standing_orders(orders)
        .groupBy("customer_email")
        .agg(
            F.count("*").alias("orders"),
            F.count("order_total").alias("priced_orders"),
            F.sum("order_total").alias("spend"),
        )
    )
    customer_type = (
        F.when(F.isnull("customer_email"), "anonymous")
        .when(F.col("orders") >= 2, "repeat")
        .otherwise("one_time")
    )
    all_types_window = Window.partitionBy()
    return (
        customer_totals.groupBy(customer_type.alias("customer_type"))
        .agg(
            F.count("customer_email").alias("customer_count"),
            F.sum("orders").alias("order_count"),
            total_in_cents("spend").alias("revenue"),
            mean_in_cents(F.sum("spend"), F.sum("priced_orders")).alias(
                "average_order_value"
            ),
        )
        .withColumn(
            "revenue_share",
            safe_divide("revenue", F.sum("revenue").over(all_types_window)),
        )
    )


def compute_lifetime_values(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute revenue after refunds, order count and order date range per customer, including guests."""
    net_revenue = subtract_amounts(
        null_to_zero(F.sum("order_total")), null_to_zero(F.sum("refunded_amount"))
    )
    buyers = (
        standing_orders(orders)
        .filter(F.isnotnull("customer_email"))
        .groupBy("customer_email")
        .agg(
            F.count("*").alias("order_count"),
            total_in_cents("order_total").alias("revenue"),
            total_in_cents("refunded_amount").alias("refunds"),
            round_to_cents(net_revenue).alias("lifetime_value"),
            average_order_value(),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    accounts = customers.select(
        "customer_email", F.lit(True).alias("has_account")
    ).distinct()
    return buyers.join(accounts, "customer_email", "left").select(
        "customer_email",
        F.isnotnull("has_account").alias("has_account"),
        *buyers.columns[1:],
    )


def compute_rfm_metrics(orders: DataFrame, as_of: date = SCORING_DATE) -> DataFrame:
    """Compute each customer's recency in days, order count and spend from orders before `as_of`."""
    return (
        filter_customer_orders(orders)
        .filter(F.col("order_date") < as_of)
        .groupBy("customer_email")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            total_in_cents("order_total").alias("spend"),
        )
    )


def compute_rfm_scores(orders: DataFrame, as_of: date = SCORING_DATE) -> DataFrame:
    """Assign RFM scores from 1 to 5 by the exact share of customers who rank strictly lower.

    Ties get equal scores. Only the lower bound of each score, at most 15 rows, is collected.
    """
    customers = materialize(compute_rfm_metrics(orders, as_of))
    measures = {
        "r_score": round_to_cents(-F.col("recency_days")),
        "f_score": round_to_cents("order_count"),
        "m_score": F.col("spend"),
    }
    customer_count = max(customers.count(), 1)
    thresholds = (
        compute_cumulative_counts(customers, measures)
        .groupBy(
            "measure",
            F.expr(f"1 + {SCORE_LEVELS} * rows_below DIV {customer_count} AS score"),
        )
        .agg(F.min("value").alias("value"))
        .collect()
    )
    scores: dict[str, Column] = dict.fromkeys(measures, F.lit(1))
    for name, score, threshold in sorted(thresholds):
        scores[name] = F.when(measures[name] >= threshold, score).otherwise(
            scores[name]
        )
    digits = (F.col(name).cast("string") for name in scores)
    return customers.withColumns(scores).withColumn("segment", F.concat(*digits))


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers and revenue by cohort (month of first order) and month offset.

    Orders are pre-aggregated, so partitions of both windows have at most one row per month.
    """
    active_months = (
        filter_customer_orders(orders)
        .groupBy("customer_email", truncate_to_month("order_date").alias("month"))
        .agg(F.sum("order_total").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_email"))
        )
    )
    offset = month_number("month") - month_number("cohort_month")
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    cohort_size = F.first("active_customers").over(cohort_window)
    return (
        active_months.groupBy("cohort_month", offset.alias("month_offset"))
        .agg(
            F.count("*").alias("active_customers"),
            total_in_cents("spend").alias("revenue"),
        )
        .select(
            "cohort_month",
            "month_offset",
            cohort_size.alias("cohort_size"),
            "active_customers",
            safe_divide("active_customers", cohort_size).alias("retention_rate"),
            "revenue",
            safe_divide(F.sum("revenue").over(cohort_window), cohort_size).alias(
                "cumulative_revenue_per_customer"
            ),
        )
    )


def compute_order_sequences(orders: DataFrame) -> DataFrame:
    """Number each customer's orders by time, with days since the previous order and running spend.

    Skewed keys, such as a point-of-sale email with a large share of all orders, are split up.
    """
    customer_orders = materialize(
        filter_customer_orders(orders).select(
            "order_number",
            "customer_email",
            "created_at_ts",
            "order_date",
            "order_total",
        )
    )
    preceding_aggs = {
        "previous_date": (F.max, F.col("order_date")),
        "earlier_spend": (F.sum, F.col("order_total")),
    }
    return number_rows_per_key(
        customer_orders,
        ["customer_email"],
        ["created_at_ts", "order_number"],
        "order_sequence",
        preceding_aggs,
    ).select(
        "order_number",
        "customer_email",
        "created_at_ts",
        "order_sequence",
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
        add_amounts(null_to_zero("earlier_spend"), null_to_zero("order_total")).alias(
            "running_spend"
        ),
    )


@job
def repeat_vs_one_time_customers(spark: SparkSession, location: str) -> DataFrame:
    """Compare repeat customers, one-time customers and anonymous orders."""
    return aggregate_by_customer_type(Warehouse.open(spark, location)["fct_orders"])


@job
def customer_lifetime_value(spark: SparkSession, location: str) -> DataFrame:
    """Report each customer's lifetime revenue after refunds."""
    warehouse = Warehouse.open(spark, location)
    return compute_lifetime_values(warehouse["fct_orders"], warehouse["dim_customers"])


@job
def customer_rfm_segments(spark: SparkSession, location: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend, for marketing segments."""
    return compute_rfm_scores(Warehouse.open(spark, location)["fct_orders"])


@job
def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Report retention and revenue for each monthly cohort of first-time customers."""
    return compute_cohort_retention(Warehouse.open(spark, location)["fct_orders"])


@job
def customer_order_sequence(spark: SparkSession, location: str) -> DataFrame:
    """Number each customer's orders to distinguish first purchases from repeat purchases."""
    return compute_order_sequences(Warehouse.open(spark, location)["fct_orders"])
