"""Streaming interval joins between two record types, with unbounded lateness.

Spark's built-in stream-stream join needs a watermark to bound its state, which drops late records
and delays unmatched ones. This module stores records in a history table instead, and matches each
batch against the stored records that share a join key with it and fall within its time range.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quireflow.functions.times import to_micros
from quireflow.operators.bands import Band
from quireflow.sinks.tables import KeyedTable, keep_all
from quireflow.storage import staged
from quireflow.streaming.jobs import MicroBatchJob


class MatchingJob(MicroBatchJob):
    """Calls ``settle`` with each batch and its candidate matches from earlier batches.

    Subclasses that also need the candidates' own matches should set ``hops`` to 2.
    """

    hops = 1

    def __init__(
        self, stream_df: DataFrame, home: str | None, key: str, within: timedelta
    ):
        super().__init__(stream_df, home)
        self.depending_on(within=within)
        self.band = Band.around(within)
        self.history = KeyedTable(
            self.spark, f"{self.home}/history", stream_df.schema, [key], keep_all()
        )

    @abstractmethod
    def settle(self, candidates_df: DataFrame, batch_id: int) -> None:
        """Write the results for matched pairs in which at least one record has ``is_new`` set."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.write(batch_df, batch_id)
        new_df = self.history.written(batch_id).withColumn("is_new", F.lit(True))
        if self.history.starts_at(batch_id) or new_df.isEmpty():
            self.settle(new_df, batch_id)
            return
        history_df = self._within_reach(new_df, batch_id).withColumn(
            "is_new", F.lit(False)
        )
        with staged(new_df.unionByName(history_df)) as candidates_df:
            self.settle(candidates_df, batch_id)

    def _within_reach(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        time_micros = F.unix_micros("record_time")
        margin_micros = self.hops * to_micros(self.band.before)
        lower, upper = new_df.agg(
            F.min(time_micros) - margin_micros, F.max(time_micros) + margin_micros
        ).first()
        same_key_df = self.history.matching(
            new_df.select(*self.history.keys), batch_id - 1
        )
        bounds = [F.timestamp_micros(F.lit(bound)) for bound in (lower, upper)]
        return same_key_df.filter(F.col("record_time").between(*bounds))
