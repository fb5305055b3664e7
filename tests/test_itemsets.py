"""Test frequent itemset mining against brute-force counts of every combination."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support.tables import create_df
from tillhouse.operators.itemsets import find_frequent_itemsets


def reference_itemset_counts(itemsets_df, size: int) -> dict:
    rows = itemsets_df.collect()
    support_counts = {
        tuple(sorted(row[f"item_{n + 1}"] for n in range(size))): row.baskets
        for row in rows
    }
    assert len(support_counts) == len(rows)
    return support_counts


@pytest.mark.parametrize(
    ("min_baskets", "large_basket"), [(3, 1000), (3, 6), (4, 1), (1, 6)]
)
def test_support_counts_are_exact_for_any_large_basket_threshold(
    spark, min_baskets, large_basket
):
    rng = random.Random(min_baskets)
    sizes = [1, 2, 3, 4] * 10 + [8, 9, 12, 12, 14, 18, 24]
    baskets = [sorted(rng.sample(range(24), size)) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]

    itemset_dfs = find_frequent_itemsets(
        create_df(spark, "basket int, item int", rows), min_baskets, 4, large_basket
    )

    for size, itemsets_df in zip((2, 3, 4), itemset_dfs, strict=True):
        counts = Counter(
            itemset for items in baskets for itemset in combinations(items, size)
        )
        assert reference_itemset_counts(itemsets_df, size) == {
            items: n for items, n in counts.items() if n >= min_baskets
        }


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    # Two baskets contain all 50,000 items, which would expand to 2.5 billion pairs. Each item is also
    # in one two-item basket, so every item is frequent but only those pairs reach minimum support.
    items_df = spark.range(50_000)
    basket_items_df = items_df.selectExpr(
        "explode(array(-1, -2, id DIV 2)) AS basket", "id AS item"
    )

    (pairs_df,) = find_frequent_itemsets(basket_items_df, min_baskets=3, max_size=2)

    assert reference_itemset_counts(pairs_df, 2) == {
        (item, item + 1): 3 for item in range(0, 50_000, 2)
    }
