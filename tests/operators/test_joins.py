"""Tests for lookups, as-of joins and band joins."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from quireflow.operators.bands import Band, band_join, band_sums
from quireflow.operators.joins import as_of_join, lookup, repeated_lookups
from quireflow.operators.ranking import last_per_key, top_per_key
from quireflow.operators.skew import salt_hot_keys
from quireflow.sources.schemas import LOG_SCHEMA
from tests.compare import to_multiset
from tests.plans import get_plan_text
from tests.shops import at

BANDS = [
    Band.around(timedelta(seconds=3)),
    Band.trailing(timedelta(seconds=5)),
    Band(timedelta(seconds=1), timedelta(seconds=7)),
    Band.around(timedelta(0)),
]


def records(seed: int) -> list[tuple]:
    rng = Random(seed)
    keys = ["hot"] * 20 + [f"k{i}" for i in range(40)]
    times_ms = [
        second * 1000 + jitter_ms
        for second in range(-20, 20)
        for jitter_ms in (0, 0, 1)
    ]
    return [
        (rng.choice(keys), rng.randrange(-5, 6), at(rng.choice(times_ms)), 0, offset)
        for offset in range(600)
    ]


def make_log_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, f"key string, value int, {LOG_SCHEMA}")


def reference_band_matches(
    row: tuple, candidates: list[tuple], band: Band
) -> list[tuple]:
    return [
        c
        for c in candidates
        if c[0] == row[0] and -band.before <= c[2] - row[2] <= band.after
    ]


@pytest.fixture(params=["whole keys", "hot keys split"])
def either_way(request):
    if request.param == "hot keys split":
        request.getfixturevalue("slicing")


@pytest.mark.parametrize("band", BANDS)
def test_left_band_join_matches_nested_loop_reference(spark, either_way, band):
    left, right = records(1), records(2)
    joined_df = band_join(
        make_log_df(spark, left),
        make_log_df(spark, right),
        "key",
        band,
        "other",
        "left",
    )
    expected = [
        (*row, other)
        for row in left
        for other in reference_band_matches(row, right, band) or [None]
    ]
    assert to_multiset(joined_df) == Counter(expected)


@pytest.mark.parametrize("with_itself", [False, True])
def test_band_sums_match_nested_loop_reference(spark, either_way, with_itself):
    left = records(1)
    right = records(1 if with_itself else 2)
    sums = {f"sum_{i}": (F.col("value"), band) for i, band in enumerate(BANDS)}
    expected = [
        (
            *row,
            *[
                sum(other[1] for other in reference_band_matches(row, right, band))
                for band in BANDS
            ],
        )
        for row in left
    ]
    left_df = make_log_df(spark, left)
    sums_df = band_sums(
        left_df, left_df if with_itself else make_log_df(spark, right), ["key"], **sums
    )
    assert to_multiset(sums_df) == Counter(expected)


def test_band_sums_count_ten_billion_pairs_without_materializing_them(spark):
    events_df = spark.range(100_000).select(
        F.lit("one").alias("key"),
        F.lit(at(0)).alias("record_time"),
        F.lit(0).alias("log_partition"),
        F.col("id").alias("log_offset"),
    )
    counts_df = band_sums(events_df, events_df, ["key"], pairs=(F.lit(1), BANDS[0]))
    assert counts_df.agg(F.sum("pairs")).first()[0] == 10**10


def test_as_of_join_returns_version_valid_at_event_time(spark):
    versions_df = spark.createDataFrame(
        [
            ("a", ("snapshot",), None, None, None),
            ("a", ("overwritten",), at(10), 0, 9),
            ("a", ("moved",), at(10), 1, 0),
            ("a", None, at(20), 0, 1),
            ("a", ("back",), at(30), 0, 2),
            ("b", ("created",), at(15), 0, 3),
        ],
        f"key string, after_row struct<city string>, {LOG_SCHEMA}",
    )
    expected = {
        ("a", 9): "snapshot",
        ("a", 10): "moved",
        ("a", 20): None,
        ("a", 31): "back",
        ("b", 14): None,
        ("b", 15): "created",
        ("c", 99): None,
        (None, 99): None,
    }
    events_df = make_log_df(spark, [(key, ms, at(ms), 0, 0) for key, ms in expected])
    assert {
        (r.key, r.value): r.city
        for r in as_of_join(events_df, versions_df, "key").collect()
    } == expected


def test_salting_splits_hot_keys_and_replicates_only_matching_lookup_rows(spark):
    df = spark.range(90_000).selectExpr(
        "id", "CASE WHEN id < 30000 THEN 0 WHEN id >= 60000 THEN id END AS key"
    )
    lookup_df = spark.range(0, 90_000, 2).selectExpr("id AS key", "-id AS value")
    salted_df, replicated_df, join_keys = salt_hot_keys(df, lookup_df, ["key"], ["id"])

    assert salted_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] < 3000
    assert replicated_df.filter("key <> 0").count() == lookup_df.count() - 1
    joined_df = lookup(df, lookup_df, ["key"], salt_by=["id"])
    assert to_multiset(joined_df) == to_multiset(
        df.join(lookup_df, "key", "left").select("id", "key", "value")
    )


def test_aqe_skew_join_applies_to_lookup_on_aggregated_table(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    ids_df = spark.range(0, 60_000, numPartitions=8)
    df = ids_df.selectExpr("if(id < 20000, 0, id) AS key", "sha1(string(id)) AS load")
    lookup_df = last_per_key(
        ids_df.selectExpr("id AS key", "id AS version"), ["key"], ["version"]
    )

    joined_df = lookup(df, lookup_df, ["key"]).agg(F.count("version"), F.max("load"))
    assert joined_df.collect()[0][0] == 60_000
    assert "skew=true" in get_plan_text(joined_df)


def test_top_per_key_limits_groups_before_shuffle(spark):
    df = spark.range(100).selectExpr("id > 50 AS key", "id")
    top_df = top_per_key(df, ["key"], ["id"], 2, "place")
    assert to_multiset(top_df) == Counter(
        [(False, 0, 1), (False, 1, 2), (True, 51, 1), (True, 52, 2)]
    )
    assert "row_number(), 2, Partial" in get_plan_text(top_df)
    with pytest.raises(ValueError, match="at most"):
        top_per_key(df, ["key"], ["id"], 5000, "place")


def test_repeated_lookups_split_hot_key_and_shuffle_only_lookup_table(spark, slicing):
    keys = [None if i % 3 == 0 else i % 50 for i in range(3000)]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key int")
    with repeated_lookups(df, "key", ["id"]) as look_up:
        for values in ({None: 1, 2: 5, 99: 0}, {None: 7, 4: 8}):
            joined_df = look_up(
                spark.createDataFrame(list(values.items()), "key int, value int")
            )
            joined_df = joined_df.withColumn("task", F.spark_partition_id())
            joined_rows = joined_df.collect()
            assert {row.id: row.value for row in joined_rows} == {
                i: values[key] for i, key in enumerate(keys) if key in values
            }
            assert len(joined_rows) == sum(key in values for key in keys)
            assert (
                max(
                    Counter(row.task for row in joined_rows if row.key is None).values()
                )
                < 500
            )
            assert (
                get_plan_text(joined_df.drop("task")).count("ENSURE_REQUIREMENTS") == 1
            )
