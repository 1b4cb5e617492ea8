"""Select the first, last or top N rows per key.

Spark optimizes a filter on ``row_number`` into a window group limit, applied before and after the
shuffle. Each map task therefore emits at most ``limit`` rows per key, regardless of skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Above this threshold, Spark no longer applies the group limit before the shuffle.
MAX_COUNT = 1000


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``rank_col``."""
    if limit > MAX_COUNT:
        raise ValueError(
            f"at most {MAX_COUNT} rows per key; number longer lists with KeyedOrder"
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``, treating null as the lowest value."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``, treating null as the lowest value."""
    return first_per_key(df, keys, [F.desc(name) for name in order])
