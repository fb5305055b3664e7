"""Tests that stored orders are aggregated in bounded-size tasks and match the orders derived for reports."""

import pyarrow.parquet as pq

from tests.support.costs import costs
from tests.support.tables import make_order_line, values, write_source
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators import shuffles


def test_order_rollup_shuffles_once_into_small_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shuffles, "TASK_ROWS", 500)
    lines = [make_order_line(f"#{i // 2}", f"K{i}") for i in range(4000)]
    warehouse = Warehouse.create(spark, write_source(tmp_path, shopify_orders=lines))

    with costs(spark) as metrics:
        orders_df = warehouse.rebuild("stg_orders")

    assert values(orders_df, "line_item_count", "distinct_sku_count") == [(2, 2)] * 2000
    assert 4000 <= metrics["shuffled_rows"] < 5000
    assert (
        max(
            pq.read_metadata(file.removeprefix("file:")).num_rows
            for file in orders_df.inputFiles()
        )
        < 400
    )


def test_stored_orders_match_derived_orders_for_any_order_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shuffles, "TASK_ROWS", 50)
    lines = [
        *(make_order_line("#1", f"K{i % 7}", total=str(i)) for i in range(200)),
        *(make_order_line("#2", sku) for sku in (None, "", "a", "A", "a")),
        make_order_line("#3", None, lineitem_quantity=None),
        make_order_line(None),
    ]
    source = write_source(tmp_path, shopify_orders=lines)

    stored_df = Warehouse.create(spark, source).rebuild("stg_orders")
    derived_df = Warehouse.open(spark, source)["stg_orders"]

    assert values(stored_df, "order_number", "distinct_sku_count") == [
        (None, None),
        ("#1", 7),
        ("#2", 3),
        ("#3", 0),
    ]
    assert (stored_df.dtypes, values(stored_df)) == (
        derived_df.dtypes,
        values(derived_df),
    )
