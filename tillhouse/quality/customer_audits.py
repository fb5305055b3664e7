"""Consistency audits between the customer export and the order export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero
from tillhouse.models.warehouse import Warehouse
from tillhouse.registry import job


def find_buyers_without_account(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize orders, including cancelled ones, for each email with no matching account."""
    buyers = (
        orders.filter(F.col("customer_email") != "")
        .groupBy("customer_email")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("order_total").alias("total_order_value"),
            F.min("created_at_ts").alias("first_order_at"),
            F.max("created_at_ts").alias("last_order_at"),
        )
    )
    return buyers.join(
        customers.select("customer_email").distinct(), "customer_email", "left_anti"
    )


def reconcile_order_counts(customers: DataFrame) -> DataFrame:
    """Group accounts by how the platform's reported order count compares with the order export."""
    reported_count = F.col("total_orders")
    observed_count = null_to_zero("lifetime_order_count_from_orders")
    outcome = (
        F.when(reported_count.isNull(), "unreadable")
        .when(reported_count == observed_count, "equal")
        .when(reported_count > observed_count, "export_higher")
        .otherwise("orders_higher")
    )
    return customers.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("account_count"),
        F.sum(reported_count).alias("stated_orders"),
        F.sum(observed_count).alias("found_orders"),
        F.max(F.abs(reported_count - observed_count)).alias("max_gap"),
    )


@job
def unmatched_order_emails(spark: SparkSession, location: str) -> DataFrame:
    """List buyers who have orders but no account, with their order totals."""
    warehouse = Warehouse.open(spark, location)
    return find_buyers_without_account(
        warehouse["fct_orders"], warehouse["dim_customers"]
    )


@job
def customer_totals_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each account's reported order count with the orders in the export."""
    return reconcile_order_counts(Warehouse.open(spark, location)["dim_customers"])
