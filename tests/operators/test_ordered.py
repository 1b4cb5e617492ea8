"""Tests for sliced scans, checked against a Python loop over each key's sorted rows."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from quireflow.operators import ordered
from quireflow.operators.ordered import KeyedOrder
from quireflow.operators.skew import MIN_HOT_ROWS_SETTING
from tests.compare import to_multiset
from tests.plans import get_plan_text

SCHEMA = "key string, tick int, log_offset bigint, value int"


def sample_rows(hot_key: str | None, num_ticks: int) -> list[tuple]:
    rng = Random(7)
    return [
        (
            rng.choice([hot_key, f"k{rng.randrange(200)}", f"k{rng.randrange(200)}"]),
            rng.choice([None, *range(-1, num_ticks - 1)]) if num_ticks else 0,
            (i - 100) * 300,
            rng.randrange(-9, 10) if rng.random() < 0.05 else None,
        )
        for i in range(3000)
    ]


def measures() -> dict:
    value = F.col("value")
    return {
        "total": ordered.running_sum(value),
        "number": ordered.running_count(),
        "highest": ordered.preceding_max(value),
        "newest": ordered.latest(value),
        "before": ordered.previous_value(value),
        "after": ordered.next_value(value),
        "gaps": ordered.total_count(value.isNull()),
    }


def reference_measures(rows: list[tuple], group_key, sort_key) -> Counter:
    expected = Counter()
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (group_key(row), sort_key(row))), group_key
    ):
        group_rows, non_nulls = list(group_rows), []
        values = [None, *[row[3] for row in group_rows], None]
        for row_number, row in enumerate(group_rows, 1):
            preceding_max = max(non_nulls, default=None)
            non_nulls += [] if row[3] is None else [row[3]]
            total, latest = (
                (sum(non_nulls), non_nulls[-1]) if non_nulls else (None, None)
            )
            lag_lead = values[row_number - 1], values[row_number + 1]
            null_count = values.count(None) - 2
            expected[
                (*row, total, row_number, preceding_max, latest, *lag_lead, null_count)
            ] += 1
    return expected


def by_tick(row: tuple) -> tuple:
    return row[1] is not None, row[1], row[2]


@pytest.mark.parametrize(("hot_key", "ticks"), [("hot", 50), (None, 50), ("hot", 0)])
def test_hot_key_is_split_into_small_slices_without_changing_results(
    spark, slicing, hot_key, ticks
):
    rows = sample_rows(hot_key, ticks)
    df = spark.createDataFrame(rows, SCHEMA)
    order = KeyedOrder.sampled(df, ["key"], ["tick", "log_offset"])

    slice_sizes_df = order.with_slice(df).groupBy("key", "_slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < len(rows) / 16
    assert to_multiset(order.scan(df, **measures())) == reference_measures(
        rows, lambda row: str(row[0]), by_tick
    )


def test_keys_below_hot_threshold_are_not_sliced(spark):
    rows = sample_rows("hot", 50)
    df = spark.createDataFrame(rows, SCHEMA)
    order = KeyedOrder.sampled(df, ["key"], ["tick", "log_offset"])
    assert order.is_hot is None
    assert to_multiset(order.scan(df, **measures())) == reference_measures(
        rows, lambda row: str(row[0]), by_tick
    )


def test_scan_without_keys_slices_all_rows_as_one_group(spark):
    rows = sample_rows("hot", 50)
    df = spark.createDataFrame(rows, SCHEMA)
    order = KeyedOrder.sampled(df, [], ["tick", "log_offset"])
    assert order.is_hot is not None
    assert to_multiset(order.scan(df, **measures())) == reference_measures(
        rows, lambda row: 0, by_tick
    )


def test_scan_sliced_by_offset_range_matches_reference(spark):
    rows = sample_rows("hot", 50)
    result_df = KeyedOrder.by_offset(["key"]).scan(
        spark.createDataFrame(rows, SCHEMA), **measures()
    )
    assert to_multiset(result_df) == reference_measures(
        rows, lambda row: str(row[0]), lambda row: row[2]
    )


def test_scan_resets_per_tick_with_slices_sampled_from_other_data(spark, slicing):
    rows = sample_rows("hot", 5)
    other_df = spark.createDataFrame(sample_rows("hot", 3), SCHEMA)
    order = KeyedOrder.sampled(other_df, ["key"], ["tick", "log_offset"])
    result_df = order.scan(spark.createDataFrame(rows, SCHEMA), "tick", **measures())
    assert to_multiset(result_df) == reference_measures(
        rows, lambda row: str(row[:2]), by_tick
    )


@pytest.mark.parametrize("min_rows", [0, 10_000])
def test_global_measures_follow_string_sort_order(spark, configure, min_rows):
    configure(MIN_HOT_ROWS_SETTING, min_rows)
    names = [None, *sorted(f"{letter}{i}" for letter in "aBé😀" for i in range(200))]
    df = spark.createDataFrame(zip(Random(1).sample(names, len(names))), "name string")
    result_df = ordered.with_global_measures(
        df,
        ["name"],
        number=ordered.running_count(),
        after=ordered.next_value(F.col("name")),
    )
    assert sorted(map(tuple, result_df.collect()), key=lambda row: row[1]) == list(
        zip(names, range(1, len(names) + 1), [*names[1:], None])
    )
    assert ("_slice" in get_plan_text(result_df)) == (not min_rows)
