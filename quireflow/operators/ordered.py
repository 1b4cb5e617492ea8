"""Skew-aware window functions over ordered rows per key.

A window partitioned by key sorts all of a key's rows in one task. ``KeyedOrder`` instead splits hot
keys into contiguous range slices. It aggregates each slice, uses these partial aggregates to
compute the state carried over from other slices, and inserts that state as boundary rows. A regular
window per slice then produces exactly the same result as a single window over the whole key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quireflow.functions.numbers import floor_divide
from quireflow.operators.skew import (
    array_literal,
    find_hot_keys,
    min_hot_rows,
    shuffle_partitions,
)
from quireflow.storage import materialize

OFFSETS_PER_SLICE = 16_384

_MIN_LONG = -(2**63)
_HEAD, _BODY, _TAIL = -1, 0, 1


@dataclass(frozen=True)
class Measure:
    """A window calculation that can be evaluated in slices.

    ``summary`` aggregates a slice, given the sort columns as a struct. ``inherited`` runs over a
    key's partial aggregates and returns the value for the slice's boundary row at ``edge``.
    ``result`` is the window expression evaluated within each slice.
    """

    value: Column
    summary: Callable[[Column, Column], Column]
    inherited: Callable[[Column, WindowSpec], Column]
    result: Callable[[Column, WindowSpec], Column]
    edge: int = _HEAD


def _cumulative(aggregate: Callable[[Column], Column], frame_end: int):
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def running_sum(value: Column) -> Measure:
    """Return a measure for the cumulative sum, including the current row."""
    return Measure(
        value, lambda v, _: F.sum(v), _cumulative(F.sum, -1), _cumulative(F.sum, 0)
    )


def running_count(condition: Column | None = None) -> Measure:
    """Return a measure for the cumulative count of rows matching ``condition``.

    The count includes the current row. Without a condition, it equals the row number.
    """
    return running_sum((F.lit(True) if condition is None else condition).cast("long"))


def total_count(condition: Column) -> Measure:
    """Return a measure for the total number of rows per key matching ``condition``."""

    def sum_all(values: Column, window: WindowSpec) -> Column:
        frame_bounds = Window.unboundedPreceding, Window.unboundedFollowing
        return F.sum(values).over(window.rowsBetween(*frame_bounds))

    def sum_other_slices(values: Column, window: WindowSpec) -> Column:
        return sum_all(values, window) - F.coalesce(values, F.lit(0))

    return Measure(
        condition.cast("long"), lambda v, _: F.sum(v), sum_other_slices, sum_all
    )


def preceding_max(value: Column) -> Measure:
    """Return a measure for the running maximum, excluding the current row."""
    return Measure(
        value, lambda v, _: F.max(v), _cumulative(F.max, -1), _cumulative(F.max, -1)
    )


def latest(value: Column) -> Measure:
    """Return a measure for the last non-null value, including the current row (forward fill)."""

    def last_non_null(values: Column) -> Column:
        return F.last(values, ignorenulls=True)

    def summarize(values: Column, order: Column) -> Column:
        return F.max_by(values, F.when(values.isNotNull(), order))

    return Measure(
        value, summarize, _cumulative(last_non_null, -1), _cumulative(last_non_null, 0)
    )


def preceding_first(value: Column) -> Measure:
    """Return a measure for the first non-null value among the preceding rows."""

    def first_valid(values: Column) -> Column:
        return F.first(values, ignorenulls=True)

    def summarize(values: Column, order: Column) -> Column:
        return F.min_by(values, F.when(values.isNotNull(), order))

    return Measure(
        value, summarize, _cumulative(first_valid, -1), _cumulative(first_valid, -1)
    )


def previous_value(value: Column) -> Measure:
    """Return a measure for the previous row's value (lag), or null for a key's first row."""

    def lag(values: Column, window: WindowSpec) -> Column:
        return F.lag(values).over(window)

    return Measure(value, F.max_by, lag, lag)


def next_value(value: Column) -> Measure:
    """Return a measure for the next row's value (lead), or null for a key's last row."""

    def lead(values: Column, window: WindowSpec) -> Column:
        return F.lead(values).over(window)

    return Measure(value, F.min_by, lead, lead, _TAIL)


@dataclass(frozen=True)
class KeyedOrder:
    """A window's partition keys and sort order, with a strategy for slicing hot keys.

    With no keys, the ordering is global. Slicing affects only load balancing, never the result, so
    an instance can be reused for any DataFrame with these columns.
    """

    keys: Sequence[str]
    order: Sequence[str]
    is_hot: Column | None = None
    with_slice: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def by_offset(cls, keys: Sequence[str]) -> Self:
        """Order by offset within log partitions. Offsets are unique, so slice size is bounded."""
        slice_id = floor_divide(F.col("log_offset"), OFFSETS_PER_SLICE)
        return cls(
            keys,
            ["log_offset"],
            F.lit(True),
            lambda df: df.withColumn("_slice", slice_id),
        )

    @classmethod
    def sampled(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        any_size: bool = False,
    ) -> Self:
        """Slice hot keys at boundaries sampled from ``rows``, splitting even timestamp ties.

        ``order`` supports integer, boolean and timestamp columns. With ``any_size``, a key with a
        large share of the rows is split regardless of its row count.
        """
        dtypes = dict(rows.dtypes)
        sort_values = [_as_long(name, dtypes[name]) for name in order]
        hot_keys = find_hot_keys(rows, keys, sort_values, any_size)
        if hot_keys is None:
            return cls(keys, order)
        sort_key = F.when(hot_keys.is_hot(), F.array(hot_keys.key_hash, *sort_values))
        return cls(
            keys,
            order,
            hot_keys.is_hot(),
            partial(_with_slice, hot_keys.cuts, sort_key),
        )

    def apart(
        self, rows: DataFrame, compute: Callable[[DataFrame, Self], DataFrame]
    ) -> DataFrame:
        """Apply ``compute`` to regular and hot keys separately, then union the results.

        Each subset gets its own ``KeyedOrder``, so regular keys are shuffled only once, regardless
        of how many scans and aggregations by key follow.
        """
        if self.is_hot is None:
            return compute(rows, self)
        regular_df = compute(
            rows.filter(~self.is_hot), KeyedOrder(self.keys, self.order)
        )
        return regular_df.unionByName(compute(rows.filter(self.is_hot), self))

    def scan(self, rows: DataFrame, *within: str, **measures: Measure) -> DataFrame:
        """Add one column per measure. ``within`` lists additional window partition columns."""
        keys = [*self.keys, *within]
        inputs = rows.withColumns({name: m.value for name, m in measures.items()})
        if self.is_hot is None:
            return _evaluate(
                inputs, Window.partitionBy(*keys).orderBy(*self.order), measures
            )

        inputs = self.with_slice(inputs)
        order = F.struct(*self.order)
        window = Window.partitionBy(*keys).orderBy("_slice")
        boundary_rows = (
            inputs.filter(self.is_hot)
            .groupBy(*keys, "_slice")
            .agg(
                *[
                    m.summary(F.col(name), order).alias(name)
                    for name, m in measures.items()
                ]
            )
            .withColumns(
                {name: m.inherited(F.col(name), window) for name, m in measures.items()}
            )
            .withColumn(
                "_edge", F.explode(F.lit(sorted({m.edge for m in measures.values()})))
            )
            .withColumns(
                {
                    n: F.when(F.col("_edge") == m.edge, F.col(n))
                    for n, m in measures.items()
                }
            )
        )
        padded = inputs.withColumn("_edge", F.lit(_BODY)).unionByName(
            boundary_rows, allowMissingColumns=True
        )
        slice_window = Window.partitionBy(*keys, "_slice").orderBy("_edge", *self.order)
        result = _evaluate(padded, slice_window, measures)
        return result.filter(F.col("_edge") == _BODY).drop("_slice", "_edge")


def scan(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add one column per measure, partitioning by ``keys`` and sorting by ``order``."""
    return KeyedOrder.sampled(rows, keys, order).scan(rows, **measures)


def with_global_measures(
    rows: DataFrame, order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add one column per measure over a global window. ``order`` columns can be of any type.

    Large inputs are range-partitioned and then materialized, because Spark may choose different
    range boundaries on recomputation.
    """
    if rows.count() < min_hot_rows(rows):
        return KeyedOrder([], order).scan(rows, **measures)
    partitioned = rows.repartitionByRange(shuffle_partitions(rows), *order)
    sliced = materialize(
        partitioned.withColumn("_slice", F.spark_partition_id()), "ranges"
    )
    return KeyedOrder([], order, F.lit(True), lambda df: df).scan(sliced, **measures)


def _evaluate(
    rows: DataFrame, window: WindowSpec, measures: dict[str, Measure]
) -> DataFrame:
    return rows.withColumns(
        {name: m.result(F.col(name), window) for name, m in measures.items()}
    )


def _as_long(name: str, type_name: str) -> Column:
    value = (
        F.unix_micros(name) if type_name == "timestamp" else F.col(name).cast("long")
    )
    return F.coalesce(value, F.lit(_MIN_LONG))


def _with_slice(cuts: list[tuple], point: Column, rows: DataFrame) -> DataFrame:
    """Add ``_slice``: the number of sorted ``cuts`` at or below ``point``, or 0 if it is null.

    Uses an unrolled binary search with one column per step, which Spark can compile with codegen.
    """
    steps, index = {"_point": point}, F.lit(0)
    for power in reversed(range(len(cuts).bit_length())):
        pivots = array_literal(
            cuts[2**power - 1 :: 2 ** (power + 1)], "array<array<bigint>>"
        )
        pivot = F.get(pivots, index)
        steps[f"_passed_{power}"] = 2 * index + F.when(
            pivot <= F.col("_point"), 1
        ).otherwise(0)
        index = F.col(f"_passed_{power}")
    search_df = rows.select("*", *[step.alias(name) for name, step in steps.items()])
    return search_df.select(*rows.columns, index.alias("_slice"))
