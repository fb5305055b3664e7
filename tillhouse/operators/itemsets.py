"""Frequent itemset mining with exact support counts.

Only frequent itemsets are extended, one item at a time in ascending order of support. Large
baskets count fully towards support, but are not expanded into all of their pairs.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import semi_join, anti_join, lookup_join
from tillhouse.operators.ordering import top_per_key
from tillhouse.operators.skew import find_hot_keys, salted_join
from tillhouse.sources.scratch import materialize

LARGE_BASKET_THRESHOLD = 256


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> Iterator[DataFrame]:
    """Yield the itemsets of size 2, 3, ... `max_size` that occur in at least `min_baskets` baskets.

    `basket_items` has one row per `basket` and `item`. The result for size n has `item_1` to `item_n`,
    each item's support count in `support_1` to `support_n`, and the itemset's support count in `baskets`.
    """
    singletons = basket_items.withColumnRenamed("item", "item_1")
    item_supports = singletons.groupBy("item_1").agg(F.count("*").alias("support_1"))
    frequent_basket_items = materialize(
        lookup_join(
            singletons,
            item_supports.filter(F.col("support_1") >= min_baskets),
            "item_1",
            how="inner",
        )
    )
    occurrences = _generate_candidate_pairs(
        frequent_basket_items, min_baskets, large_basket_threshold
    )
    for size in range(2, max_size):
        frequent_itemsets = materialize(
            _count_frequent_itemsets(occurrences, size, min_baskets)
        )
        yield frequent_itemsets
        occurrences = _extend_itemsets(
            materialize(semi_join(occurrences, frequent_itemsets, _item_columns(size))),
            size,
        )
    yield _count_frequent_itemsets(occurrences, max_size, min_baskets)


def _generate_candidate_pairs(
    basket_items: DataFrame, min_baskets: int, large_basket_threshold: int
) -> DataFrame:
    """Return all (basket, pair) occurrences of every potentially frequent pair.

    Each item is first excluded from its `min_baskets - 1` largest baskets among those classed as large.
    A frequent pair still co-occurs in its smallest shared basket, so none is lost, while a few huge baskets
    generate no pairs. The excluded baskets are then checked only for pairs that could reach `min_baskets`.
    """
    large_baskets = find_hot_keys(basket_items, ["basket"], large_basket_threshold)
    if large_baskets is None:
        return _extend_itemsets(basket_items, 1)
    large_basket_items = lookup_join(basket_items, large_baskets, "basket", how="inner")
    largest_first = [F.desc("estimated_rows"), "basket"]
    excluded_items = top_per_key(
        large_basket_items, ["item_1"], largest_first, min_baskets - 1, "_position"
    )
    occurrences = _extend_itemsets(
        materialize(anti_join(basket_items, excluded_items, ["basket", "item_1"])), 1
    )

    excluded_baskets = excluded_items.groupBy("item_1").agg(F.collect_list("basket"))
    pair_counts = occurrences.groupBy(*occurrences.drop("basket").columns).count()
    for column in _item_columns(2):
        pair_counts = lookup_join(
            pair_counts,
            excluded_baskets.toDF(column, f"{column}_absences"),
            column,
            how="inner",
        )
    first_excluded, second_excluded = (
        F.col(f"{column}_absences") for column in _item_columns(2)
    )
    candidates = pair_counts.filter(
        F.col("count") + F.least(F.size(first_excluded), F.size(second_excluded))
        >= min_baskets
    )
    recovered = candidates.withColumn(
        "basket", F.explode(F.array_union(first_excluded, second_excluded))
    )
    for column in _item_columns(2):
        recovered = semi_join(
            recovered,
            large_basket_items.withColumnRenamed("item_1", column),
            ["basket", column],
        )
    return occurrences.union(recovered.select(*occurrences.columns))


def _extend_itemsets(occurrences: DataFrame, size: int) -> DataFrame:
    """Extend itemsets by self-joining those in the same basket that differ only in their last item."""
    join_keys = ["basket", *_item_columns(size - 1)]
    last_columns, next_columns = (
        [f"support_{n}", f"item_{n}"] for n in (size, size + 1)
    )
    extensions = occurrences.select(*join_keys, *last_columns).toDF(
        *join_keys, *next_columns
    )
    return salted_join(occurrences, extensions, join_keys).filter(
        F.struct(*last_columns) < F.struct(*next_columns)
    )


def _count_frequent_itemsets(
    occurrences: DataFrame, size: int, min_baskets: int
) -> DataFrame:
    support_columns = (f"support_{n}" for n in range(1, size + 1))
    itemset_counts = occurrences.groupBy(*_item_columns(size), *support_columns).agg(
        F.count("*").alias("baskets")
    )
    return itemset_counts.filter(F.col("baskets") >= min_baskets)


def _item_columns(size: int) -> list[str]:
    return [f"item_{n}" for n in range(1, size + 1)]
