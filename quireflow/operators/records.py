"""Generic operators on log record keys, topics and positions."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quireflow.operators.ordered import KeyedOrder, preceding_max, running_count, scan
from quireflow.sources.schemas import POSITION_COLUMNS, TIME_ORDER

MAX_LOG_PARTITIONS = 100_000


class Route(NamedTuple):
    """Renames topics that fully match ``pattern``; ``$1`` refers to the first capture group."""

    pattern: str
    replacement: str


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def select_position_first(records: DataFrame) -> DataFrame:
    """Move the log position and record time columns to the front."""
    leading_cols = [*POSITION_COLUMNS, "record_time"]
    return records.select(*leading_cols, *records.drop(*leading_cols).columns)


def rekey(records: DataFrame, key_col: str) -> DataFrame:
    """Set ``record_key`` to ``key_col`` cast to string. Spark shuffles later if needed."""
    return records.withColumn("record_key", F.col(key_col).cast("string"))


def apply_routes(topic: Column, routes: Sequence[Route]) -> Column:
    """Rewrite the topic name by applying each route to the previous route's output."""
    for pattern, replacement in routes:
        topic = F.regexp_replace(topic, rf"\A(?:{pattern})\z", replacement)
    return topic


def head(records: DataFrame, limit: int) -> DataFrame:
    """Return the earliest ``limit`` records. A per-task top N avoids a global sort."""
    return records.orderBy(*TIME_ORDER).limit(limit)


def offsets_at(records: DataFrame, timestamp: datetime) -> dict[int, int]:
    """Return each log partition's lowest offset with a record time at or after ``timestamp``."""
    start_offsets = (
        records.filter(F.col("record_time") >= F.lit(timestamp))
        .groupBy("log_partition")
        .agg(F.min("log_offset"))
        .take(MAX_LOG_PARTITIONS + 1)
    )
    if len(start_offsets) > MAX_LOG_PARTITIONS:
        raise ValueError(f"a log may have at most {MAX_LOG_PARTITIONS} partitions")
    return dict(start_offsets)


def from_offsets(records: DataFrame, start_offsets: Mapping[int, int]) -> DataFrame:
    """Return records at or after their partition's start offset, omitting unlisted partitions."""
    if len(start_offsets) > MAX_LOG_PARTITIONS:
        raise ValueError(f"a log may have at most {MAX_LOG_PARTITIONS} partitions")
    columns = {
        "log_partition": pa.array(list(start_offsets), pa.int32()),
        "_start": pa.array(list(start_offsets.values()), pa.int64()),
    }
    offsets_df = F.broadcast(records.sparkSession.createDataFrame(pa.table(columns)))
    # The first filter is implied by the second, but predicate pushdown requires a constant bound.
    return (
        records.filter(F.col("log_offset") >= min(start_offsets.values(), default=0))
        .join(offsets_df, "log_partition")
        .filter(F.col("log_offset") >= F.col("_start"))
        .select(*records.columns)
    )


def with_log_clock(records: DataFrame, *log_id_cols: str) -> DataFrame:
    """Add ``log_clock``: the maximum record time at earlier offsets in the same partition.

    ``log_id_cols`` identify the source log when ``records`` is a union of several logs.
    """
    arrival_order = KeyedOrder.by_offset([*log_id_cols, "log_partition"])
    return arrival_order.scan(records, log_clock=preceding_max(F.col("record_time")))


def with_new_positions(records: DataFrame, num_partitions: int) -> DataFrame:
    """Assign ``new_partition`` by key hash and a zero-based ``new_offset`` in time order."""
    partition = F.pmod(F.xxhash64("record_key"), F.lit(num_partitions)).cast("int")
    partitioned = records.withColumn("new_partition", partition)
    numbered = scan(
        partitioned, ["new_partition"], TIME_ORDER, new_offset=running_count()
    )
    return numbered.withColumn("new_offset", F.col("new_offset") - 1)
