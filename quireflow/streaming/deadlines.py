"""Timers that expire as incoming records advance a stream's event time."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.sinks.logs import RunningAggregateLog
from quireflow.sinks.tables import KeyedTable, keep_all


class EventTimeTimers:
    """Tracks a stream's event time (the maximum ``record_time`` so far) and its pending timers.

    Timers are keyed by deadline, so each batch reads only those still pending when it started.
    ``key_schema`` declares the columns that identify the entity each timer belongs to.
    """

    def __init__(self, spark: SparkSession, home: str, key_schema: str):
        self._times = RunningAggregateLog(
            spark, f"{home}/clock", "record_time timestamp", F.max
        )
        schema = f"deadline timestamp, {key_schema}"
        self._pending = KeyedTable(
            spark, f"{home}/deadlines", schema, ["deadline"], keep_all()
        )
        self._time_after = lru_cache(2)(self._read_time)

    def advance(self, batch_df: DataFrame, timers_df: DataFrame, batch_id: int) -> None:
        """Advance event time with a batch and store the timers whose ``deadline`` is not past."""
        self._times.add(batch_df, batch_id)
        is_pending = F.col("deadline") >= self._time_after(batch_id)
        self._pending.write(timers_df.filter(is_pending), batch_id)

    def has_passed(self, deadline: Column, batch_id: int) -> Column:
        """Return a boolean column: whether event time is past ``deadline`` after the batch."""
        return F.coalesce(self._time_after(batch_id) > deadline, F.lit(False))

    def due(self, batch_id: int) -> DataFrame:
        """Return the timers registered by earlier batches that expired in the given batch."""
        pending_df = self._pending.since(self._time_after(batch_id - 1), batch_id - 1)
        return pending_df.filter(self.has_passed(F.col("deadline"), batch_id))

    def _read_time(self, batch_id: int) -> Column:
        (micros,) = (
            self._times.read(batch_id).select(F.unix_micros("record_time")).first()
        )
        return F.timestamp_micros(F.lit(micros).cast("long"))
