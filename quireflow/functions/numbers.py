"""Integer arithmetic for counts, cents and durations."""

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

MAX_PUSHED_RANGES = 128


def total(values: Column | str) -> Column:
    """Sum a group's values, returning 0 instead of null when there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide, rounding toward negative infinity. Exact for all 64-bit values."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def truncated_mean(sum_col: str, count_col: str) -> Column:
    """Return ``sum_col / count_col`` truncated toward zero, or null when the count is 0."""
    return F.call_function("div", F.col(sum_col), F.nullif(F.col(count_col), F.lit(0)))


def to_cents(amount: Column) -> Column:
    """Convert a currency amount to cents, matching the shop's catalogue pricing.

    Multiplies in 32-bit floats and rounds half up, so 1.005 gives 101 where doubles would give 100.
    Results are clamped to the 32-bit integer range.
    """
    cents = (amount.cast("float") * F.lit(100).cast("float")).cast("double")
    clamped = F.greatest(F.least(cents + 0.5, F.lit(INT_MAX)), F.lit(INT_MIN))
    return F.when(amount.isNotNull(), F.floor(clamped).cast("int"))


def isin_with_pushdown(column: str, numbers: Iterable[int]) -> Column:
    """Build a ``column IN numbers`` filter that lets Parquet skip pages via predicate pushdown.

    Only the min and max of a long IN list are pushed down, so the filter adds range predicates,
    split at the largest gaps. It is built as one SQL string to avoid a JVM call per value.
    """
    values = sorted(numbers)
    if not values:
        return F.lit(False)
    largest_gap_indices = sorted(
        range(1, len(values)), key=lambda i: values[i - 1] - values[i]
    )
    bounds = [0, *sorted(largest_gap_indices[: MAX_PUSHED_RANGES - 1]), len(values)]
    ranges = [
        f"{column} >= {values[a]} AND {column} <= {values[b - 1]}"
        for a, b in pairwise(bounds)
    ]
    return F.expr(
        f"{column} IN ({','.join(map(str, values))}) AND ({' OR '.join(ranges)})"
    )
