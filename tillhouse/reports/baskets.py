"""Market basket analysis of product families. A basket is the set of families in one order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.models.families import with_family_key
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.registry import job
from tillhouse.sources.scratch import materialize


def build_basket_items(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per order (`basket`) and family (`item`), materialized for later passes."""
    basket_items = with_family_key(sales, products).select(
        "order_number", "product_family_key"
    )
    return materialize(basket_items.toDF("basket", "item").dropna().distinct())


def find_family_pairs(basket_items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the family pairs found in at least `min_orders` baskets, with confidence and lift."""
    (pairs,) = find_frequent_itemsets(basket_items, min_orders, max_size=2)
    first_item, second_item = (
        F.struct(
            F.col(f"item_{n}").alias("family"), F.col(f"support_{n}").alias("orders")
        )
        for n in (1, 2)
    )
    item_a = F.least(first_item, second_item)
    item_b = F.greatest(first_item, second_item)
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    return pairs.select(
        item_a.family.alias("family_a"),
        item_b.family.alias("family_b"),
        F.col("baskets").alias("pair_orders"),
        item_a.orders.alias("orders_a"),
        item_b.orders.alias("orders_b"),
        safe_divide("baskets", item_a.orders).alias("confidence_a_to_b"),
        safe_divide("baskets", item_b.orders).alias("confidence_b_to_a"),
        (
            safe_divide("baskets", "support_1") * safe_divide(basket_count, "support_2")
        ).alias("lift"),
    )


def find_family_bundles(basket_items: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return the itemsets of three or four families found in at least `min_orders` baskets."""

    def format_bundles(itemsets: DataFrame, size: int) -> DataFrame:
        families = F.sort_array(F.array(*(f"item_{n + 1}" for n in range(size))))
        return itemsets.select(
            *(F.get(families, n).alias(f"family_{n + 1}") for n in range(4)),
            F.lit(size).alias("bundle_size"),
            F.col("baskets").alias("order_count"),
        )

    _, triples, quadruples = find_frequent_itemsets(
        basket_items, min_orders, max_size=4
    )
    return format_bundles(triples, 3).union(format_bundles(quadruples, 4))


@job
def families_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Find pairs of families bought in the same order, for bundles and cross-selling."""
    warehouse = Warehouse.open(spark, location)
    sales = warehouse["sold_lines"]
    products = warehouse["dim_products_historical"]
    return find_family_pairs(build_basket_items(sales, products))


@job
def frequent_family_bundles(spark: SparkSession, location: str) -> DataFrame:
    """Find sets of three or four families frequently bought together, as outfit candidates."""
    warehouse = Warehouse.open(spark, location)
    sales = warehouse["sold_lines"]
    products = warehouse["dim_products_historical"]
    return find_family_bundles(build_basket_items(sales, products))
