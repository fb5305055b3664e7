"""Tests for physical plan properties that matter only at scale and are not visible in query results."""

import re

import pytest

from tests.support.plans import get_plan_text
from tillhouse.models.definitions import FAMILY_VIEW, MODELS
from tillhouse.models.families import with_family_key
from tillhouse.models.warehouse import Warehouse
from tillhouse.quality.validation import VALIDATIONS
from tillhouse.sources.scratch import materialize


@pytest.fixture(scope="module")
def warehouse(spark, awkward_source) -> Warehouse:
    """Return a warehouse with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Warehouse.open(session, awkward_source)


@pytest.mark.parametrize("name", [*MODELS, *VALIDATIONS])
def test_plan_has_no_broadcast_cross_join_or_python_udf(warehouse, name):
    plan = get_plan_text(
        warehouse[name] if name in MODELS else VALIDATIONS[name](warehouse)
    )
    assert not re.search("Broadcast|CartesianProduct|Python|Pandas", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stg_order_items", 0),
        ("stg_products", 0),
        ("stg_customers", 0),
        ("fct_order_items", 1),
    ],
)
def test_wide_tables_avoid_unnecessary_shuffles(warehouse, name, shuffles):
    assert get_plan_text(warehouse[name]).count("Exchange") == shuffles


def test_staging_codegen_stays_below_jit_method_size_limit(warehouse):
    code = get_plan_text(warehouse["stg_order_items"], "codegen")
    assert 0 < int(re.search(r"maxMethodCodeSize:(\d+)", code)[1]) < 8000


def test_rows_are_partially_deduplicated_before_each_shuffle(warehouse):
    plan = get_plan_text(warehouse["dim_products_historical"])
    assert re.search(r"WindowGroupLimit \[sku.* 1, Partial", plan)
    assert re.search(r"SortAggregate\(key=\[product_key.*partial_min", plan)


def test_family_key_lookup_avoids_shuffle(warehouse):
    products_df = materialize(warehouse["dim_products_historical"])
    assert "hashpartitioning" not in get_plan_text(
        with_family_key(warehouse["priced_lines"], products_df)
    )


def test_family_report_prunes_unused_order_columns(warehouse):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>", get_plan_text(warehouse[FAMILY_VIEW], "formatted")
    )
    column_counts = sorted(
        scan.count(":") for scan in scans if "variant_sku" not in scan
    )
    assert column_counts == [3, 5, 5]
