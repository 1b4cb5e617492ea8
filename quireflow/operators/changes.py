"""Change data capture (CDC) operators.

A change envelope holds the row's key, ``op``, the images ``before_row`` and ``after_row``, and the
log columns. A null ``after_row`` marks a delete. A snapshot row is an envelope with no timestamp or
log position, so it sorts before every change in both event-time and arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quireflow.operators.ordered import (
    KeyedOrder,
    next_value,
    previous_value,
    running_count,
    scan,
)
from quireflow.sources.schemas import ARRIVAL_ORDER, TIME_ORDER

SNAPSHOT_OP = "r"


def snapshot_envelopes(snapshot: DataFrame, key: str, schema: StructType) -> DataFrame:
    """Wrap each snapshot row in a change envelope with the given schema."""
    values = {
        key: F.col(key),
        "op": F.lit(SNAPSHOT_OP),
        "after_row": F.struct(*schema["after_row"].dataType.names),
    }
    return snapshot.select(
        *[
            values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )


def narrow_images(envelopes: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Select the key, the log columns and ``after_row`` pruned to ``fields``."""
    image = F.struct(*[F.col("after_row")[field].alias(field) for field in fields])
    return envelopes.select(
        key,
        F.when(F.col("after_row").isNotNull(), image).alias("after_row"),
        *TIME_ORDER
    )


def unwrap(
    envelopes: DataFrame, *keep_cols: str, mark_deletes: bool = False
) -> DataFrame:
    """Flatten envelopes to ``keep_cols`` and the fields of their after image.

    Deletes and tombstones are dropped, or flagged in column ``deleted`` if ``mark_deletes`` is set.
    """
    is_deleted = F.col("after_row").isNull()
    if mark_deletes:
        return envelopes.select(*keep_cols, "after_row.*", is_deleted.alias("deleted"))
    return envelopes.filter(~is_deleted).select(*keep_cols, "after_row.*")


def validity_periods(
    versions: DataFrame, key: str, state_col: str, period_col: str
) -> DataFrame:
    """Build the SCD Type 2 periods in which each key held one non-null value of ``state_col``.

    Only the last change at each timestamp applies, and an unchanged state starts no new period.
    ``valid_from`` is null for the snapshot. ``valid_to`` is exclusive and null for an open period.
    ``period_col`` numbers each key's periods from 1.
    """
    time = F.col("record_time")
    value = F.col(state_col)

    def build_periods(df: DataFrame, order: KeyedOrder) -> DataFrame:
        deduped = order.scan(df, _next=next_value(time)).filter(
            time.isNull() | ~time.eqNullSafe(F.col("_next"))
        )
        changes = order.scan(deduped, _was=previous_value(value)).filter(
            ~value.eqNullSafe(F.col("_was"))
        )
        counter = {period_col: running_count(value.isNotNull())}
        return order.scan(changes, valid_to=next_value(time), **counter).filter(
            value.isNotNull()
        )

    periods = KeyedOrder.sampled(versions, [key], TIME_ORDER).apart(
        versions, build_periods
    )
    return periods.select(
        key, period_col, time.alias("valid_from"), "valid_to", state_col
    )


def field_changes(envelopes: DataFrame) -> DataFrame:
    """Return one row per update and changed field, with its name and old and new values as text."""
    comparisons = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.col("before_row")[field].cast("string").alias("old_value"),
            F.col("after_row")[field].cast("string").alias("new_value"),
        )
        for field in envelopes.schema["after_row"].dataType.names
    ]
    return (
        envelopes.filter(
            F.col("before_row").isNotNull() & F.col("after_row").isNotNull()
        )
        .select("*", F.inline(F.array(*comparisons)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def chain_problems(envelopes: DataFrame, key: str) -> DataFrame:
    """Return changes that are inconsistent with the key's previous change in arrival order.

    The ``problem`` column gives the reason. ``envelopes`` should include the snapshot, which
    provides each key's initial state.
    """
    change = F.struct("op", "before_row", "after_row", "origin", "_is_logged")
    changes = envelopes.filter(F.col("op").isNotNull()).withColumn(
        "_is_logged", F.col("log_offset").isNotNull()
    )
    expected = F.col("_previous.after_row")
    before = F.col("before_row")
    problem = (
        F.when(change.eqNullSafe(F.col("_previous")), "replay")
        .when(before.eqNullSafe(expected), None)
        .when(expected.isNull(), "unknown_row")
        .when(before.isNull(), "already_exists")
        .otherwise("stale_before")
    )
    return (
        scan(changes, [key], ARRIVAL_ORDER, _previous=previous_value(change))
        .withColumn("problem", problem)
        .filter(F.col("_is_logged") & F.col("problem").isNotNull())
        .drop("_previous", "_is_logged")
    )
