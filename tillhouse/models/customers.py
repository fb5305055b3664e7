"""The customer dimension. Email is the customer key because orders have no account ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import is_not_blank
from tillhouse.operators.joins import lookup_join

_ACCOUNT_ATTRIBUTES = (
    "customer_email",
    "shopify_customer_id",
    "first_name",
    "last_name",
    "accepts_email_marketing",
    "accepts_sms_marketing",
    "total_orders",
    "total_spent",
    "tax_exempt",
    "default_address_city",
    "default_address_province_code",
    "default_address_country_code",
    "default_address_zip",
)


def customer_dimension(accounts: DataFrame, orders: DataFrame, *kept: str) -> DataFrame:
    """Return one row per staged account that has an email. Accounts sharing an email are not deduplicated."""
    return build_customer_dimension(
        accounts.filter(is_not_blank("customer_email")),
        aggregate_order_history(orders),
        *kept
    )


def aggregate_order_history(orders: DataFrame) -> DataFrame:
    """Compute the first and last order times and the order count per email, including cancelled orders."""
    return orders.groupBy("customer_email").agg(
        F.min("created_at_ts").alias("first_order_at"),
        F.max("created_at_ts").alias("last_order_at"),
        F.count("*").alias("lifetime_order_count_from_orders"),
    )


def build_customer_dimension(
    accounts: DataFrame, order_history: DataFrame, *kept: str
) -> DataFrame:
    """Join staged account attributes to their order history. Order metrics are null for accounts with no orders."""
    return lookup_join(
        accounts.select(*kept, *_ACCOUNT_ATTRIBUTES), order_history, "customer_email"
    )
