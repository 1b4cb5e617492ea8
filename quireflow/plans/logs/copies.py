"""Jobs that read logs and copy their records to other logs."""

import hashlib
import logging
from collections.abc import Mapping
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.numbers import total
from quireflow.functions.times import utc_date
from quireflow.operators.records import (
    from_offsets,
    head,
    offsets_at,
    select_position_first,
    rekey,
    with_new_positions,
)
from quireflow.plans.catalog import job
from quireflow.plans.terms import DEFAULT_AS_OF_TIME
from quireflow.sinks.logs import BatchLog, write_versioned_snapshot
from quireflow.sources.schemas import POSITION_COLUMNS
from quireflow.sources.shop import Shop
from quireflow.storage import create_scratch_folder
from quireflow.streaming.jobs import AppendJob, LogJob, init_or_validate_job_dir

logger = logging.getLogger(__name__)

PAYMENT_VALUE = (
    "transactionId string, referenceNumber string, timestamp bigint, amount int"
)


@job
def stream_head(
    spark: SparkSession, data_dir: str, log: str = "interactions", count: int = 5
) -> DataFrame:
    """Return the earliest ``count`` records of a log."""
    return select_position_first(head(Shop(spark, data_dir).read(log), count))


@job
def replay_from_offset(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    log: str = "interactions",
    start: datetime | Mapping[int, int] | Literal["latest"] | None = DEFAULT_AS_OF_TIME,
) -> DataFrame:
    """Replay a log from a timestamp, per-partition offsets, ``latest``, or the beginning.

    A timestamp only determines each partition's starting offset. Late records after that offset are
    also replayed, as they would be after a consumer seek. If newly arrived data changes the offsets,
    previously skipped records may now be in range, so the replay restarts in a separate directory.
    """
    shop = Shop(spark, data_dir)
    home = home or create_scratch_folder(spark, "job")
    init_or_validate_job_dir(spark, home, {"log": log, "start": start})
    if start == "latest":
        shop = shop.from_current_end(home, [log])
        start = None
    elif isinstance(start, datetime):
        start = offsets_at(shop.read(log), start)
        home += f"/from-{hashlib.sha256(repr(sorted(start.items())).encode()).hexdigest()[:16]}"
    records = (
        shop.stream(log) if start is None else from_offsets(shop.stream(log), start)
    )
    return AppendJob(select_position_first(records), home).catch_up().result()


@job
def payments_rekey_publish(
    spark: SparkSession, data_dir: str, home: str | None = None, partitions: int = 16
) -> DataFrame:
    """Republish payments as JSON keyed by the purchase they refer to, and read the new log back.

    Records with the same key share a partition and are ordered by event time.
    """
    payments = rekey(Shop(spark, data_dir).read("payments"), "reference_number")
    value = F.struct("transaction_id", "reference_number", "paid_ms", "amount")
    messages = with_new_positions(payments, partitions).select(
        *POSITION_COLUMNS,
        "record_key",
        "new_partition",
        "new_offset",
        F.to_json(value.cast(f"struct<{PAYMENT_VALUE}>")).alias("payload"),
        F.unix_millis("record_time").alias("record_ms"),
    )
    log = write_versioned_snapshot(
        messages, f"{home or create_scratch_folder(spark, 'job')}/payment-rekeyed"
    )
    return log.withColumn("value", F.from_json("payload", PAYMENT_VALUE)).select(
        *POSITION_COLUMNS,
        "record_key",
        "new_partition",
        "new_offset",
        F.col("value.transactionId").alias("transaction_id"),
        F.col("value.timestamp").alias("paid_ms"),
        "value.amount",
        "record_ms",
    )


def daily_archive(records: DataFrame, home: str | None = None) -> AppendJob:
    """Build a job that archives full records, including late ones, partitioned by UTC event date."""
    with_record_day = records.withColumn("record_day", utc_date("record_time"))
    return AppendJob(with_record_day, home, ["record_day"])


def archive_summary(archive: DataFrame) -> DataFrame:
    """Summarize archived interactions by day and partition for reconciliation with the log."""
    return archive.groupBy("record_day", "log_partition").agg(
        F.count("*").alias("record_count"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.sum("price").alias("price_sum"),
    )


@job
def interaction_archive(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Incrementally archive interactions and return a summary by day and partition.

    The job can be stopped at any point. Restarting with the same ``home`` resumes with exactly-once
    semantics; a new ``home`` builds a new archive from the beginning of the log.
    """
    interactions = Shop(spark, data_dir).stream("interactions")
    return archive_summary(daily_archive(interactions, home).catch_up().result())


class ObservedPurchases(LogJob):
    """Forwards purchases unchanged and collects metrics for each batch as it is written."""

    def __init__(self, purchases: DataFrame, home: str | None = None):
        super().__init__(purchases, home, "purchase")
        self._measures = [
            F.count("*").alias("record_count"),
            F.count_if(F.col("packet").isNull()).alias("unshipped_count"),
            total("total_amount").alias("amount_sum"),
            F.min(F.unix_micros("record_time")).alias("first_micros"),
            F.max(F.unix_micros("record_time")).alias("last_micros"),
        ]
        metrics_schema = purchases.agg(*self._measures).schema
        self.figures = BatchLog(self.spark, f"{self.home}/figures", metrics_schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        observation = Observation()
        if self.log.append(batch.observe(observation, *self._measures), batch_id):
            metrics = observation.get
        else:
            # A previous attempt wrote the records but failed before saving their metrics.
            metrics = self.log.read([batch_id]).agg(*self._measures).first().asDict()
        logger.info("purchases in batch %d: %s", batch_id, metrics)
        metric_columns = [
            F.lit(value).cast("long").alias(name) for name, value in metrics.items()
        ]
        self.figures.append(
            self.spark.range(1, numPartitions=1).select(*metric_columns), batch_id
        )

    def result(self) -> DataFrame:
        sum_columns = ["record_count", "unshipped_count", "amount_sum"]
        return self.figures.read().agg(
            *[total(name).alias(name) for name in sum_columns],
            F.timestamp_micros(F.min("first_micros")).alias("first_time"),
            F.timestamp_micros(F.max("last_micros")).alias("last_time"),
        )


@job
def stream_observe(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Collect metrics on the purchase stream and aggregate them across all batches."""
    return (
        ObservedPurchases(Shop(spark, data_dir).stream("purchases"), home)
        .catch_up()
        .result()
    )
