"""Band joins: range joins of two logs on a key and a relative time interval.

``band_join`` returns the matching pairs. ``band_sums`` aggregates each record's matches without
materializing the pairs, and is preferred when only totals are needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quireflow.functions.numbers import total
from quireflow.functions.times import SECOND, to_micros, shift_timestamp, window_index
from quireflow.operators.ordered import KeyedOrder, running_sum
from quireflow.operators.skew import salt_hot_keys, shuffle_partitions
from quireflow.sources.schemas import POSITION_COLUMNS, TIME_ORDER

# Maximum number of tasks that share the pairs of one hot key in one time bucket.
MAX_CELL_COPIES = 32


@dataclass(frozen=True)
class Band:
    """The time range before and after a record in which others match. Both bounds are inclusive."""

    before: timedelta
    after: timedelta

    @classmethod
    def around(cls, span: timedelta) -> Self:
        """Create a symmetric band that extends ``span`` in both directions."""
        return cls(span, span)

    @classmethod
    def trailing(cls, span: timedelta) -> Self:
        """Create a band from ``span`` before the record up to the record itself."""
        return cls(span, timedelta(0))

    @property
    def edges(self) -> tuple[int, int]:
        """The exclusive lower and inclusive upper bounds, as microsecond offsets from a record."""
        return -to_micros(self.before) - 1, to_micros(self.after)


def band_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    band: Band,
    match_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each left record to the right records with the same key and a time within its band.

    The right record is added as the struct column ``match_col``, which is null for unmatched rows
    of a left join. Joining on the key and a time bucket avoids comparing distant records; a right
    record is replicated to at most two buckets. Hot keys are also salted, because the number of
    pairs grows quadratically with the records in a bucket.
    """
    bucket_size = max(2 * (band.before + band.after), SECOND)
    buckets = F.sequence(
        window_index(shift_timestamp("record_time", -band.after), bucket_size),
        window_index(shift_timestamp("record_time", band.before), bucket_size),
    )
    candidates = right.select(
        key,
        F.col("record_time").alias("_time"),
        F.struct("*").alias(match_col),
        F.explode(buckets).alias("_cell"),
    )
    left, candidates, keys = salt_hot_keys(
        left, candidates, [key], POSITION_COLUMNS, MAX_CELL_COPIES
    )
    if keys != [key]:
        # Spark sizes tasks by their input, which is a poor estimate of this join's output.
        partition_cols = [*keys, window_index("record_time", bucket_size)]
        left = left.repartition(shuffle_partitions(left), *partition_cols).hint("merge")

    aliases = {name: f"_right_{name}" for name in keys}
    earliest = shift_timestamp("record_time", -band.before)
    latest = shift_timestamp("record_time", band.after)
    join_conditions = [
        *[F.col(name) == F.col(alias) for name, alias in aliases.items()],
        window_index("record_time", bucket_size) == F.col("_cell"),
        F.col("_time").between(earliest, latest),
    ]
    pairs = left.join(candidates.withColumnsRenamed(aliases), join_conditions, how)
    return pairs.drop("_time", "_cell", "_salt", *aliases.values())


def band_sums(
    left: DataFrame, right: DataFrame, keys: Sequence[str], **sums: tuple[Column, Band]
) -> DataFrame:
    """For each left record, sum over the right records with the same key within a time band.

    Each keyword maps an output column to an expression over ``right`` and a band. A sum is the
    difference of two running totals (0 if nothing matches), so each key costs one sort regardless
    of its number of pairs. Left records must be distinct, which their log positions ensure. If both
    sides are the same DataFrame, it is read and sorted only once.
    """
    values = [value.alias(name) for name, (value, _) in sums.items()]
    bands = {name: band for name, (_, band) in sums.items()}
    timeline = left.withColumn("_is_left", F.lit(True))
    if right is left:
        timeline = timeline.select("*", *values)
    else:
        right_values = right.select(
            *keys, *TIME_ORDER, *values, F.lit(False).alias("_is_left")
        )
        timeline = timeline.unionByName(right_values, allowMissingColumns=True)
    timeline = timeline.withColumn("_at", F.unix_micros("record_time"))

    def compute_sums(df: DataFrame, order: KeyedOrder) -> DataFrame:
        strategy = _sums_by_window if order.is_hot is None else _sums_by_slices
        return strategy(df, order, left.columns, bands)

    order = KeyedOrder.sampled(timeline, keys, ["_at", "_is_left", *POSITION_COLUMNS])
    return order.apart(timeline, compute_sums)


def _sums_by_window(
    timeline: DataFrame, order: KeyedOrder, kept: list[str], bands: dict[str, Band]
) -> DataFrame:
    window = Window.partitionBy(*order.keys).orderBy("_at")

    def sum_between(name: str, bounds: tuple[int, int]) -> Column:
        frames = [
            window.rangeBetween(Window.unboundedPreceding, bound) for bound in bounds
        ]
        lower, upper = [
            F.coalesce(F.sum(name).over(frame), F.lit(0)) for frame in frames
        ]
        return (upper - lower).alias(name)

    sum_cols = [sum_between(name, band.edges) for name, band in bands.items()]
    return (
        timeline.select(*kept, "_is_left", *sum_cols)
        .filter("_is_left")
        .drop("_is_left")
    )


def _sums_by_slices(
    timeline: DataFrame, order: KeyedOrder, kept: list[str], bands: dict[str, Band]
) -> DataFrame:
    """Compute band sums for hot keys that are split into slices.

    A band may span slices, so a probe copy of each record reads the running totals at each bound.
    """
    all_bounds = sorted({bound for band in bands.values() for bound in band.edges})
    shifts = F.when(F.col("_is_left"), F.lit([None, *all_bounds]))
    is_probe = F.col("_shift").isNotNull()
    exploded = timeline.withColumn("_shift", F.explode_outer(shifts)).withColumns(
        {"_at": F.col("_at") + F.coalesce("_shift", F.lit(0)), "_is_left": is_probe}
    )
    totals = {name: running_sum(F.when(~is_probe, F.col(name))) for name in bands}
    with_totals = order.scan(exploded, **totals)

    def sum_between(name: str, bounds: tuple[int, int]) -> Column:
        lower, upper = [
            total(F.when(F.col("_shift") == bound, F.col(name))) for bound in bounds
        ]
        return (upper - lower).alias(name)

    sum_cols = [sum_between(name, band.edges) for name, band in bands.items()]
    return with_totals.filter("_is_left").groupBy(*kept).agg(*sum_cols)
