"""Skew-aware lookup joins and point-in-time (as-of) joins of events to tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quireflow.operators.ordered import latest, scan
from quireflow.operators.skew import find_hot_keys, salt_hot_keys, shuffle_partitions
from quireflow.session import apply_recommended_setting
from quireflow.sources.schemas import POSITION_COLUMNS


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to ``table`` using null-safe equality.

    No broadcast hint is added: Spark decides from the measured size. If ``salt_by`` gives columns
    that identify a row, hot keys are detected in an extra pass over ``rows`` and salted, unless the
    table is small enough to broadcast, in which case ``rows`` is not shuffled.

    Otherwise adaptive query execution splits skewed partitions, but only if both sides come
    directly from a shuffle. For a table just grouped by the same key, that holds with the null-safe
    comparison but not with plain equality.
    """
    apply_recommended_setting(
        rows.sparkSession, "spark.sql.adaptive.forceOptimizeSkewedJoin"
    )
    if salt_by and not _will_be_broadcast(table):
        rows, table, keys = salt_hot_keys(rows, table, keys, salt_by)
    aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    joined = rows.join(table.withColumnsRenamed(aliases), join_conditions, how)
    return joined.drop("_salt", *aliases.values())


@contextmanager
def repeated_lookups(
    rows: DataFrame, key: str, salt_by: Sequence[str], partitions: int | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs an inner ``lookup`` of the same ``rows`` against any table.

    The rows are salted, shuffled, sorted and cached once, so each join shuffles only its table.
    Partitions lost with an executor are recomputed. This setup is skipped if ``rows`` is small
    enough to broadcast and multiple ``partitions`` are not requested. The join key must have the
    same type in all inputs.
    """
    if partitions in (None, 1) and _will_be_broadcast(rows):
        yield lambda table: lookup(rows, table, [key], "inner")
        return
    row_hash = F.xxhash64(*salt_by)
    hot_keys = find_hot_keys(rows, [key], [row_hash])
    salt_count = hot_keys.parts() if hot_keys else F.lit(1)
    cached = (
        rows.withColumn(
            "_place",
            F.struct(key, F.pmod(row_hash, salt_count).cast("int").alias("_salt")),
        )
        .repartition(partitions or shuffle_partitions(rows), "_place")
        .sortWithinPartitions("_place")
        .persist()
    )

    def join_table(table: DataFrame) -> DataFrame:
        replicated = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        salted = replicated.withColumn("_place", F.struct(key, "_salt")).drop(
            key, "_salt"
        )
        return cached.join(salted.hint("merge"), "_place").drop("_place")

    try:
        # The planner only uses a cache's partitioning once the cache is materialized.
        cached.count()
        yield join_table
    finally:
        cached.unpersist()


def _will_be_broadcast(table: DataFrame) -> bool:
    execution = table._jdf.queryExecution()
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    is_hinted = execution.analyzed().nodeName() == "ResolvedHint"
    return (
        not is_hinted and execution.optimizedPlan().stats().sizeInBytes() <= threshold
    )


def as_of_join(events: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Enrich each event with its key's ``after_row`` fields as of the event's ``record_time``.

    A version at exactly that time is included, and one with a null time precedes all others. The
    fields are null before a key's first version and after a delete. Events and versions are sorted
    together, so the cost is the sum of their sizes even when a key is hot on both sides.
    """
    changes = versions.withColumn("_version", F.struct("after_row")).drop("after_row")
    timeline = events.unionByName(changes, allowMissingColumns=True).withColumn(
        "_is_event", F.col("_version").isNull()
    )
    order_by = ["record_time", "_is_event", *POSITION_COLUMNS]
    forward_filled = scan(timeline, [key], order_by, _version=latest(F.col("_version")))
    return forward_filled.filter("_is_event").select(
        *events.columns, "_version.after_row.*"
    )
