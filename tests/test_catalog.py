"""Test that the materialized product dimension needs one shuffle and matches the one reports derive."""

from tests.support.costs import costs
from tests.support.tables import values, write_source
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators import shuffles


def style(name: str) -> list[dict]:
    return [
        {"handle": name, "variant_sku": f"{name}-S", "title": name},
        {"handle": name, "variant_sku": f"{name}-M"},
    ]


def test_catalog_rebuild_shuffles_once(spark, tmp_path):
    variants = [row for i in range(500) for row in style(f"K{i}")]
    warehouse = Warehouse.create(
        spark, write_source(tmp_path, shopify_products=variants)
    )

    with costs(spark) as metrics:
        catalog_df = warehouse.rebuild("dim_products")

    assert catalog_df.filter("title = handle").count() == 1000
    assert 1000 <= metrics["shuffled_rows"] < 1100


def test_materialized_catalog_matches_derived_when_style_exceeds_task_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shuffles, "TASK_ROWS", 50)
    source = write_source(
        tmp_path, shopify_products=style("TEE") * 100 + style("CAP") * 2 + style("cap")
    )

    catalog_df = Warehouse.create(spark, source).rebuild("dim_products")

    assert values(catalog_df, "sku") == [
        ("CAP-M",),
        ("CAP-S",),
        ("TEE-M",),
        ("TEE-S",),
        ("cap-M",),
        ("cap-S",),
    ]
    assert values(catalog_df) == values(Warehouse.open(spark, source)["dim_products"])
