"""The raw layer: Shopify exports stored as Parquet tables, with every exported field as a string."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

# The fields of each export, in file order.
ORDER_FIELDS = tuple("""
    name email financial_status paid_at fulfillment_status fulfilled_at currency subtotal shipping
    taxes total discount_amount shipping_method created_at lineitem_quantity lineitem_name
    lineitem_price lineitem_compare_at_price lineitem_sku lineitem_fulfillment_status billing_city
    billing_province billing_country shipping_city shipping_province shipping_country cancelled_at
    payment_method refunded_amount vendor id tags risk_level source lineitem_discount
    """.split())
PRODUCT_FIELDS = tuple("""
    handle title body_html vendor product_category type tags published option1_name option1_value
    option2_name option2_value option3_name option3_value variant_sku variant_price
    variant_compare_at_price variant_inventory_qty variant_grams variant_inventory_tracker
    variant_inventory_policy variant_fulfillment_service variant_requires_shipping variant_taxable
    image_src image_position image_alt_text variant_barcode variant_image variant_weight_unit
    cost_per_item status
    """.split())
CUSTOMER_FIELDS = tuple("""
    customer_id first_name last_name email accepts_email_marketing default_address_company
    default_address_address1 default_address_address2 default_address_city
    default_address_province_code default_address_country_code default_address_zip
    default_address_phone phone accepts_sms_marketing total_spent total_orders note tax_exempt tags
    """.split())
SNAPSHOT_FIELDS = tuple("""
    handle title variant_sku variant_price variant_compare_at_price variant_inventory_qty
    image_position cost_per_item status
    """.split())


def text_schema(fields: Sequence[str]) -> StructType:
    """Build a schema with a string column for each field."""
    return StructType([StructField(name, StringType()) for name in fields])


def _timestamped_schema(fields: Sequence[str]) -> StructType:
    return text_schema(fields).add("exported_at", TimestampType())


SCHEMAS = {
    "shopify_orders": text_schema(ORDER_FIELDS),
    "shopify_products": text_schema(PRODUCT_FIELDS),
    "shopify_customers": text_schema(CUSTOMER_FIELDS),
    "order_reexports": _timestamped_schema(ORDER_FIELDS),
    "customer_reexports": _timestamped_schema(CUSTOMER_FIELDS),
    "catalog_snapshots": _timestamped_schema(SNAPSHOT_FIELDS),
    "export_files": text_schema(("file_name", "export_kind", "content")),
}


def raw_path(source: str, table: str) -> str:
    """Return a raw table's path under `source`, which may be a single Parquet file or a folder."""
    return f"{source}/{table}.parquet"


def read_raw(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(raw_path(source, table))
