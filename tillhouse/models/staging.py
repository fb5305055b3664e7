"""The staging layer: rename, clean and cast the string columns of the raw exports.

These are row-level projections with no shuffle, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_integer, parse_money, parse_time
from tillhouse.functions.text import is_not_blank, normalized, trimmed


class Field(NamedTuple):
    """A staged column's name, its parser, and its raw column name if different."""

    name: str
    read: Callable[[str], Column] = F.col
    renamed_from: str | None = None

    @property
    def raw_name(self) -> str:
        return self.renamed_from or self.name

    @property
    def is_typed(self) -> bool:
        return self.read in (parse_integer, parse_money, parse_time)


ORDER_LINE_FIELDS = (
    Field("shopify_order_id", parse_integer, "id"),
    Field("order_number", renamed_from="name"),
    Field("sku", renamed_from="lineitem_sku"),
    Field("product_name", renamed_from="lineitem_name"),
    Field("customer_email", normalized, "email"),
    Field("created_at_ts", parse_time, "created_at"),
    Field("paid_at_ts", parse_time, "paid_at"),
    Field("fulfilled_at_ts", parse_time, "fulfilled_at"),
    Field("cancelled_at_ts", parse_time, "cancelled_at"),
    Field("financial_status"),
    Field("fulfillment_status"),
    Field("lineitem_fulfillment_status"),
    Field("currency"),
    Field("order_source", renamed_from="source"),
    Field("risk_level"),
    Field("quantity", parse_integer, "lineitem_quantity"),
    Field("lineitem_price", parse_money),
    Field("compare_at_price", parse_money, "lineitem_compare_at_price"),
    Field("lineitem_discount", parse_money),
    Field("order_subtotal", parse_money, "subtotal"),
    Field("order_shipping", parse_money, "shipping"),
    Field("order_taxes", parse_money, "taxes"),
    Field("order_total", parse_money, "total"),
    Field("order_discount_amount", parse_money, "discount_amount"),
    Field("refunded_amount", parse_money),
    Field("vendor"),
    Field("billing_city"),
    Field("billing_province"),
    Field("billing_country"),
    Field("shipping_city"),
    Field("shipping_province"),
    Field("shipping_country"),
    Field("payment_method"),
    Field("shipping_method"),
    Field("tags"),
)

VARIANT_FIELDS = (
    Field("handle"),
    Field("title"),
    Field("body_html"),
    Field("vendor"),
    Field("product_category"),
    Field("type"),
    Field("tags"),
    Field("published"),
    Field("option1_name"),
    Field("option1_value"),
    Field("option2_name"),
    Field("option2_value"),
    Field("option3_name"),
    Field("option3_value"),
    Field("sku", trimmed, "variant_sku"),
    Field("price", parse_money, "variant_price"),
    Field("compare_at_price", parse_money, "variant_compare_at_price"),
    Field("inventory_quantity", parse_integer, "variant_inventory_qty"),
    Field("weight_grams", parse_integer, "variant_grams"),
    Field("variant_inventory_tracker"),
    Field("variant_inventory_policy"),
    Field("variant_fulfillment_service"),
    Field("variant_requires_shipping"),
    Field("variant_taxable"),
    Field("image_src"),
    Field("image_position", parse_integer),
    Field("image_alt_text"),
    Field("variant_barcode"),
    Field("variant_image"),
    Field("variant_weight_unit"),
    Field("cost_per_item", parse_money),
    Field("status"),
)

ACCOUNT_FIELDS = (
    Field("shopify_customer_id", parse_integer, "customer_id"),
    Field("customer_email", normalized, "email"),
    Field("first_name", trimmed),
    Field("last_name", trimmed),
    Field("accepts_email_marketing"),
    Field("accepts_sms_marketing"),
    Field("default_address_company", trimmed),
    Field("default_address_address1", trimmed),
    Field("default_address_address2", trimmed),
    Field("default_address_city", trimmed),
    Field("default_address_province_code", trimmed),
    Field("default_address_country_code", trimmed),
    Field("default_address_zip", trimmed),
    Field("default_address_phone", trimmed),
    Field("phone", trimmed),
    Field("total_spent", parse_money),
    Field("total_orders", parse_integer),
    Field("note", trimmed),
    Field("tax_exempt"),
    Field("tags"),
)


def type_order_lines(raw_orders: DataFrame, *kept: str) -> DataFrame:
    """Parse raw rows into typed order lines, keeping duplicates and passing through the `kept` columns."""
    return raw_orders.select(*_build_projection(ORDER_LINE_FIELDS), *kept)


def type_variants(raw_products: DataFrame, *kept: str) -> DataFrame:
    """Parse the catalog rows that have a SKU. Rows without one only contain additional images."""
    return raw_products.filter(is_not_blank("variant_sku")).select(
        *_build_projection(VARIANT_FIELDS), *kept
    )


def type_accounts(raw_customers: DataFrame, *kept: str) -> DataFrame:
    """Return one cleaned row per exported account, including those with a blank or duplicate email."""
    return raw_customers.select(*_build_projection(ACCOUNT_FIELDS), *kept)


@cache
def _build_projection(fields: tuple[Field, ...]) -> tuple[Column, ...]:
    """Build the staged column expressions. Cached because this takes hundreds of JVM calls."""
    return tuple(field.read(field.raw_name).alias(field.name) for field in fields)
