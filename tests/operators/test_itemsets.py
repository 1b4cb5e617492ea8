"""Tests for frequent itemset mining, checked against brute-force counts."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from quireflow.operators.itemsets import frequent_sets


def mine(spark, baskets: list[list], *args) -> dict:
    df = spark.createDataFrame(
        list(enumerate(baskets)), "basket int, items array<string>"
    )
    return {
        tuple(items): support for items, support in frequent_sets(df, *args).collect()
    }


@pytest.mark.parametrize(("min_support", "block_size"), [(3, 128), (3, 3), (2, 5)])
def test_frequent_sets_match_brute_force_counts(spark, min_support, block_size):
    rng = Random(5)
    items = [None, "", "é", "📚", "￮", *"abcdefghijklmnop"]
    baskets = [rng.choices(items, k=rng.choice([0, 1, 3, 5, 14])) for _ in range(40)]
    baskets += [items, baskets[0]]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 5)
        for itemset in combinations(sorted(set(basket) - {None}), size)
    )
    expected = {
        itemset: count for itemset, count in counts.items() if count >= min_support
    }
    assert mine(spark, baskets, min_support, 4, block_size) == expected


def test_counts_large_basket_without_enumerating_all_pairs(spark):
    all_items = [f"{i:05}" for i in range(50_000)]
    pairs = [all_items[start : start + 2] for start in range(0, len(all_items), 2)]
    supports = mine(spark, [all_items, *pairs], 2, 2)
    assert {
        items: n for items, n in supports.items() if len(items) == 2
    } == dict.fromkeys(map(tuple, pairs), 2)


def test_duplicate_baskets_are_expanded_only_once(spark):
    common_items = list("abcdefghijklmnopqrstuvwxyz")
    supports = mine(spark, [[*common_items, f"own{i}"] for i in range(30_000)], 3, 4)
    subsets = [
        itemset for size in range(1, 5) for itemset in combinations(common_items, size)
    ]
    assert supports == dict.fromkeys(subsets, 30_000)
