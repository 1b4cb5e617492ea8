"""Base classes and common job types for long-running streaming queries.

Each job stores its checkpoint and all its outputs in one directory, its *home*. Restarting with the
same home resumes the job; a new home replays the input from the beginning. A home records the
parameters it was created with, and starting with different ones raises an error.

With unbounded lateness, state can never be evicted, so it is stored in Parquet tables, which can
also be queried and repartitioned freely. Spark's state store is used where a watermark bounds the
state, and for aggregations in user-supplied statements.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import timedelta
from threading import Event
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quireflow import storage
from quireflow.functions.times import to_interval_string, format_utc, window_start
from quireflow.operators.records import union_all
from quireflow.sinks.logs import SEED_BATCH, GLOBAL_KEY, BatchLog
from quireflow.sinks.tables import (
    KeyedTable,
    MergeFunction,
    ResultTable,
    aggregate_by_key,
)

POLL_SECONDS = 0.5


class StreamJob(ABC):
    """A streaming query and its stored outputs. ``home`` defaults to a scratch directory."""

    def __init__(self, stream_df: DataFrame, home: str | None):
        self.spark = stream_df.sparkSession
        self.records = stream_df
        self.home = home or storage.create_scratch_folder(self.spark, "job")
        self.parameters: dict[str, object] = {}

    def depending_on(self, **parameters: object) -> Self:
        """Register parameters that affect the job's stored data and must not change on resume."""
        self.parameters |= parameters
        return self

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the writer for the query's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far. Safe to read while the job is running."""

    def start(self, trigger_interval: timedelta | None = None) -> StreamingQuery:
        """Start or resume the query. Without ``trigger_interval``, it stops once caught up."""
        if self.parameters:
            init_or_validate_job_dir(self.spark, self.home, self.parameters)
        writer = self.writer().option("checkpointLocation", f"{self.home}/checkpoint")
        if trigger_interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=to_interval_string(trigger_interval)
        ).start()

    def catch_up(self) -> Self:
        """Process all available data, then stop."""
        catch_up(self)
        return self


def init_or_validate_job_dir(
    spark: SparkSession, home: str, parameters: Mapping[str, object]
) -> None:
    """Save the parameters in a new home directory, or validate them against those already saved."""
    text = json.dumps(parameters, default=str, indent=2)
    path = f"{home}/parameters.json"
    storage.write_text_if_absent(spark, path, text)
    requested = json.loads(text)
    stored = json.loads(storage.read_text(spark, path))
    for name in stored | requested:
        if requested.get(name) != stored.get(name):
            raise ValueError(
                f"{home} was built with {name}={stored.get(name)}, not {requested.get(name)}; "
                "replay into a new home to change it"
            )


def catch_up(*jobs: StreamJob, stop: Event | None = None) -> None:
    """Run independent jobs concurrently on all available data, ending early if ``stop`` is set."""
    queries = []
    try:
        for job in jobs:
            queries.append(job.start())
        for query in queries:
            while not query.awaitTermination(POLL_SECONDS):
                if stop and stop.is_set():
                    return
    finally:
        for query in queries:
            query.stop()


class AppendJob(StreamJob):
    """Appends a stream to a Parquet log exactly once, partitioned by ``partition_cols``."""

    def __init__(
        self, stream_df: DataFrame, home: str | None, partition_cols: Sequence[str] = ()
    ):
        super().__init__(stream_df, home)
        self.path = f"{self.home}/log"
        self.folders = partition_cols

    def writer(self) -> DataStreamWriter:
        writer = self.records.writeStream.format("parquet").option("path", self.path)
        writer = writer.option("compression", storage.parquet_codec(self.spark))
        return writer.partitionBy(*self.folders)

    def result(self) -> DataFrame:
        paths = [self.path] if storage.exists(self.spark, self.path) else []
        return storage.read_folders(self.spark, self.records.schema, paths)

    def stream(self) -> DataFrame:
        """Return the log as a stream for downstream jobs. This job must be started first."""
        return self.spark.readStream.schema(self.records.schema).parquet(self.path)


class MicroBatchJob(StreamJob):
    """Runs batch code on each micro-batch. ``seed`` is applied once, before the stream starts."""

    def __init__(
        self, stream_df: DataFrame, home: str | None, seed: DataFrame | None = None
    ):
        super().__init__(stream_df, home)
        self.seed = seed

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one batch's results. Must be idempotent, as Spark retries a batch after failure."""

    def writer(self) -> DataStreamWriter:
        return self.records.writeStream.foreachBatch(self.apply)

    def start(self, trigger_interval: timedelta | None = None) -> StreamingQuery:
        if self.seed is not None:
            self.apply(self.seed, SEED_BATCH)
        return super().start(trigger_interval)


class LogJob(MicroBatchJob):
    """Publishes seed data and then a stream, exactly once, to the log named ``topic``."""

    def __init__(
        self,
        stream_df: DataFrame,
        home: str | None,
        topic: str,
        seed: DataFrame | None = None,
    ):
        super().__init__(stream_df, home, seed)
        self.log = BatchLog(self.spark, f"{self.home}/{topic}", stream_df.schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.log.read()


class ValidatedLogJob(MicroBatchJob):
    """Publishes valid records (null ``reason``) and quarantines the rest with their ``reason``.

    ``output_cols`` and ``quarantine_cols`` select the columns written to each log.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        home: str | None,
        topic: str,
        output_cols: Sequence[str],
        quarantine_cols: Sequence[str],
    ):
        super().__init__(stream_df, home)
        output_df = stream_df.select(*output_cols)
        quarantine_df = stream_df.select(*quarantine_cols, "reason")
        self.log = BatchLog(self.spark, f"{self.home}/{topic}", output_df.schema)
        self.quarantine = BatchLog(
            self.spark, f"{self.home}/quarantine", quarantine_df.schema
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with storage.staged(batch_df) as staged_df:
            self.log.append(staged_df.filter(F.col("reason").isNull()), batch_id)
            self.quarantine.append(
                staged_df.filter(F.col("reason").isNotNull()), batch_id
            )

    def result(self) -> DataFrame:
        return self.log.read()


class TableJob(MicroBatchJob):
    """Materializes a stream as a table, merging its records into one row per key."""

    def __init__(
        self,
        stream_df: DataFrame,
        home: str | None,
        keys: Sequence[str],
        merge_fn: MergeFunction,
        seed: DataFrame | None = None,
    ):
        super().__init__(stream_df, home, seed)
        self.table = KeyedTable(
            self.spark, f"{self.home}/table", stream_df.schema, keys, merge_fn
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class AggregateJob(MicroBatchJob):
    """Upserts the latest row for each group of a streaming aggregation into a table.

    ``keys`` are the columns that uniquely identify a row. Leave it empty for a global aggregate.
    """

    def __init__(self, agg_df: DataFrame, home: str | None, keys: Sequence[str]):
        if not keys:
            agg_df = agg_df.withColumn("record_key", F.lit(GLOBAL_KEY))
        keys = agg_df.select(*keys or ["record_key"]).columns
        super().__init__(agg_df, home)
        self.depending_on(keys=keys, schema=agg_df.schema.toNullable().jsonValue())
        self.table = ResultTable(self.spark, f"{self.home}/table", agg_df.schema, keys)

    @staticmethod
    def stored_in(spark: SparkSession, home: str) -> DataFrame:
        """Read the result table from a job's home directory without needing the job's query."""
        parameters = json.loads(storage.read_text(spark, f"{home}/parameters.json"))
        schema = StructType.fromJson(parameters["schema"])
        return ResultTable(spark, f"{home}/table", schema, parameters["keys"]).read()

    def writer(self) -> DataStreamWriter:
        return super().writer().outputMode("update")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(batch_df, batch_id):
            # A retried batch is already written, but must be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.table.read()


def build_window_totals_job(
    stream_df: DataFrame,
    home: str | None,
    window_duration: timedelta,
    group_cols: Sequence[str],
    allowed_lateness: timedelta | None,
    **metrics: Column,
) -> StreamJob:
    """Build a job that maintains the sum of each of ``metrics`` per tumbling window and group.

    By default, a record updates its window no matter how late it arrives. Sums are additive, so
    each batch merges its partial sums into the table and no other state is needed. With
    ``allowed_lateness``, Spark keeps state for recent windows and drops records for windows behind
    the watermark.
    """
    keys = ["window_start", *group_cols]
    metric_exprs = [expr.cast("long").alias(name) for name, expr in metrics.items()]
    if allowed_lateness is None:
        start_expr = format_utc(window_start("record_time", window_duration)).alias(
            "window_start"
        )
        merge_fn = aggregate_by_key(**dict.fromkeys(metrics, F.sum))
        job = TableJob(
            stream_df.select(start_expr, *group_cols, *metric_exprs),
            home,
            keys,
            merge_fn,
        )
    else:
        totals_df = (
            stream_df.select("record_time", *group_cols, *metric_exprs)
            .withWatermark("record_time", to_interval_string(allowed_lateness))
            .groupBy(
                F.window("record_time", to_interval_string(window_duration)),
                *group_cols,
            )
            .agg(*[F.sum(name).alias(name) for name in metrics])
            .select(
                format_utc("window.start").alias("window_start"), *group_cols, *metrics
            )
        )
        job = AggregateJob(totals_df, home, keys)
    return job.depending_on(width=window_duration, lateness=allowed_lateness)


class PrintJob(MicroBatchJob):
    """Prints the first new or updated rows of each batch to inspect a query. Stores no output."""

    def writer(self) -> DataStreamWriter:
        return super().writer().outputMode("update")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # show() evaluates only part of a batch, but updating the state store requires all of it.
        with storage.staged(batch_df) as updates_df:
            updates_df.show(truncate=40)

    def result(self) -> DataFrame:
        return storage.empty_dataframe(self.spark, self.records.schema)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams so they share a single checkpoint. See ``demultiplex_batch``."""
    return union_all(
        df.select(F.struct("*").alias(name)) for name, df in streams.items()
    )


def demultiplex_batch(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Extract the records of ``stream_name`` from a multiplexed batch."""
    return batch_df.filter(F.col(stream_name).isNotNull()).select(f"{stream_name}.*")
