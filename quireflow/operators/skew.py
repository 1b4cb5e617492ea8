"""Hot key detection and salting for skewed joins.

A key is *hot* when it alone would fill half a shuffle partition. Hot keys are detected from a
sample whose size scales with the number of shuffle partitions rather than the row count. Sampling
affects only load balancing, never the results.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config for the minimum row count at which a key is worth splitting.
MIN_HOT_ROWS_SETTING = "spark.quireflow.minHotKeyRows"
MIN_HOT_ROWS = 20_000

SAMPLES_PER_PARTITION = 32
SAMPLES_PER_PART = 4
MIN_SAMPLES, MAX_SAMPLES = 256, 262_144


@dataclass(frozen=True)
class HotKeys:
    """Hot keys and the sorted range boundaries (``cuts``) that split them evenly.

    Each boundary is a key hash followed by the values of a sampled row.
    """

    key_hash: Column
    cuts: list[tuple[int, ...]]

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return self.key_hash.isin(sorted({boundary[0] for boundary in self.cuts}))

    def parts(self) -> Column:
        """Return the number of splits for each row's key."""
        counts = Counter(boundary[0] for boundary in self.cuts)
        splits_by_hash = F.map_from_arrays(
            array_literal(list(counts), "array<bigint>"),
            array_literal(list(counts.values()), "array<int>"),
        )
        return F.when(self.is_hot(), splits_by_hash[self.key_hash]).otherwise(1)


def array_literal(values: list, data_type: str) -> Column:
    """Build a single literal from a large list, avoiding one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def min_hot_rows(df: DataFrame) -> int:
    """Return the session's minimum row count for splitting work across tasks."""
    return int(df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))


def compute_task_count(df: DataFrame, row_count: int, rows_per_task: int) -> int:
    """Return the number of tasks needed to process at most ``rows_per_task`` rows each.

    The count is raised to up to one task per core if there are enough rows to justify it.
    """
    max_useful_tasks = row_count // max(min_hot_rows(df), 1)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, max_useful_tasks), math.ceil(row_count / rows_per_task))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[Column],
    ignore_min_rows: bool = False,
) -> HotKeys | None:
    """Detect hot keys in a single pass. ``values`` are numeric columns that distinguish rows.

    With no keys, all rows are treated as one hot key. With ``ignore_min_rows``, only a key's share
    of the rows is considered.
    """
    key_hash = F.xxhash64(*keys) if keys else F.lit(0).cast("long")
    sample_size = min(
        max(SAMPLES_PER_PARTITION * shuffle_partitions(df), MIN_SAMPLES), MAX_SAMPLES
    )
    sample, row_count = _sample(df, [key_hash, *values], sample_size)

    min_rows = min_hot_rows(df) if keys and not ignore_min_rows else 0
    hot_hashes = {
        key
        for key, count in Counter(row[0] for row in sample).items()
        if count >= SAMPLES_PER_PARTITION / 2
        and count / len(sample) * row_count >= min_rows
    }
    boundaries = sorted(row for row in sample if row[0] in hot_hashes)[
        ::SAMPLES_PER_PART
    ]
    return HotKeys(key_hash, boundaries) if boundaries else None


def salt_hot_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    max_copies: int = MAX_SAMPLES,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``left_df`` and return both join inputs and the new join keys.

    Each left row with a hot key is salted by the hash of ``salt_by``, and matching right rows are
    replicated for every salt value. Other keys are not split. The join keys must have the same
    types on both sides.
    """
    row_hash = F.xxhash64(*salt_by)
    hot_keys = find_hot_keys(left_df, join_keys, [row_hash])
    if hot_keys is None:
        return left_df, right_df, list(join_keys)
    num_salts = F.least(hot_keys.parts(), F.lit(max_copies))
    return (
        left_df.withColumn("_salt", F.pmod(row_hash, num_salts).cast("int")),
        right_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*join_keys, "_salt"],
    )


def _sample(df: DataFrame, columns: list[Column], size: int) -> tuple[list[tuple], int]:
    """Return up to ``size`` uniformly sampled rows, one per hash bucket, and the total count."""
    names = [f"value_{index}" for index in range(len(columns))]
    buckets = (
        df.select(*columns)
        .toDF(*names)
        .withColumn("draw", F.xxhash64(*names))
        .groupBy(F.pmod("draw", F.lit(size)))
        .agg(
            F.count("*").alias("rows"),
            *[F.min_by(name, "draw").alias(name) for name in names],
        )
        .select("rows", *names)
        .collect()
    )
    return [tuple(bucket[1:]) for bucket in buckets], sum(
        bucket.rows for bucket in buckets
    )
