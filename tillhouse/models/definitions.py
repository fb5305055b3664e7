"""Model definitions and their upstream dependencies."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.models.catalog import current_catalog
from tillhouse.models.catalog_history import catalog_versions
from tillhouse.models.customers import customer_dimension
from tillhouse.models.families import family_dimension, family_performance
from tillhouse.models.orders import (
    line_fact,
    order_fact,
    price_lines,
    roll_up_orders,
    sold_lines,
)
from tillhouse.models.products import historical_products
from tillhouse.models.staging import type_accounts, type_order_lines, type_variants


@dataclass(frozen=True)
class Model:
    """A model's layer and the function that builds it from the raw tables or models in `inputs`.

    `keeps_rows`: the model is published only if its row count matches that of its first input.
    `uses_key_rule`: `build` takes the list of generic SKUs.
    `stored_wide`: `build` takes `wide`, which is true when the model is stored and so needs all its columns.
    `served_by`: a stored table that contains all of the model's rows and is read instead.
    `hidden`: merge metadata columns hidden from readers. `build` passes through those in its first input.
    """

    layer: str
    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    keeps_rows: bool = False
    uses_key_rule: bool = False
    stored_wide: bool = False
    served_by: str | None = None
    hidden: Sequence[str] = ()


FAMILY_VIEW = "product_performance_by_family"
FAMILY_VIEW_MARTS = ("fct_order_items", "fct_orders", "dim_products_historical")

_ORDER_METADATA_COLUMNS = ("exported_at",)
_ACCOUNT_METADATA_COLUMNS = ("customer_id", "exported_at")

MODELS = {
    "stg_order_items": Model(
        "staging",
        type_order_lines,
        ["shopify_orders"],
        keeps_rows=True,
        hidden=_ORDER_METADATA_COLUMNS,
    ),
    "stg_orders": Model(
        "staging",
        roll_up_orders,
        ["stg_order_items"],
        stored_wide=True,
        hidden=_ORDER_METADATA_COLUMNS,
    ),
    "stg_products": Model("staging", type_variants, ["shopify_products"]),
    "stg_customers": Model(
        "staging",
        type_accounts,
        ["shopify_customers"],
        hidden=_ACCOUNT_METADATA_COLUMNS,
    ),
    "dim_products": Model("marts", current_catalog, ["stg_products"], stored_wide=True),
    "dim_products_historical": Model(
        "marts",
        historical_products,
        ["dim_products", "stg_order_items"],
        uses_key_rule=True,
        stored_wide=True,
        hidden=["last_sold_at"],
    ),
    "dim_product_families": Model(
        "marts", family_dimension, ["dim_products_historical"]
    ),
    "dim_customers": Model(
        "marts",
        customer_dimension,
        ["stg_customers", "stg_orders"],
        hidden=_ACCOUNT_METADATA_COLUMNS,
    ),
    "fct_order_items": Model(
        "marts",
        line_fact,
        ["stg_order_items"],
        uses_key_rule=True,
        hidden=_ORDER_METADATA_COLUMNS,
    ),
    "fct_orders": Model(
        "marts", order_fact, ["stg_orders"], hidden=_ORDER_METADATA_COLUMNS
    ),
    "catalog_version_history": Model(
        "marts", catalog_versions, ["shopify_products", "catalog_snapshots"]
    ),
    # Views, never stored. Reports don't need line numbers, so they skip that sort when run on raw tables.
    "priced_lines": Model(
        "analysis",
        price_lines,
        ["stg_order_items"],
        uses_key_rule=True,
        served_by="fct_order_items",
    ),
    "sold_lines": Model("analysis", sold_lines, ["priced_lines", "fct_orders"]),
    FAMILY_VIEW: Model(
        "analysis", family_performance, ["sold_lines", "dim_products_historical"]
    ),
}
