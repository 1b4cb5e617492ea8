"""Delivery time metrics.

A *pair* is a delivery event and a dispatch event for the same packet whose record times fall within
the match window, in either order. Its duration is computed from the carrier's timestamps and may be
negative. Duplicate events produce additional pairs.
"""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.numbers import total, truncated_mean
from quireflow.functions.times import utc_date
from quireflow.operators.bands import Band, band_join, band_sums
from quireflow.operators.joins import as_of_join
from quireflow.operators.ordered import running_count, running_sum, scan
from quireflow.operators.records import union_all
from quireflow.plans.catalog import job
from quireflow.plans.terms import (
    CUSTOMERS,
    DELIVERED,
    MATCH_WINDOW,
    UNDERWAY,
    has_status,
    get_packed_orders,
)
from quireflow.sinks.logs import BatchLog, RunningAggregateLog
from quireflow.sources.schemas import TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.storage import materialize
from quireflow.streaming.matching import MatchingJob

logger = logging.getLogger(__name__)

PAIR_KEY_COLUMNS = (
    "delivered_partition",
    "delivered_offset",
    "underway_partition",
    "underway_offset",
)
QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# The rank error of each quantile is at most 1 / QUANTILE_ACCURACY of the day's packet count.
QUANTILE_ACCURACY = 1000

PairingFunction = Callable[[DataFrame, DataFrame, Band], DataFrame]


def _split_reports_by_status(shipments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split shipment events into delivery events and dispatch events."""
    delivered, underway = (
        shipments.filter(has_status(status)) for status in (DELIVERED, UNDERWAY)
    )
    return delivered.drop("status"), underway.drop("status")


def _average_delivery_time() -> Column:
    return truncated_mean("time_to_deliver", "pair_count").alias("average_ms")


def delivery_pairs(delivered: DataFrame, underway: DataFrame, band: Band) -> DataFrame:
    """Return every pair with its duration and ``changed_at``, the later of its two record times."""
    return band_join(delivered, underway, "packet", band, "dispatch").selectExpr(
        "log_partition AS delivered_partition",
        "log_offset AS delivered_offset",
        "dispatch.log_partition AS underway_partition",
        "dispatch.log_offset AS underway_offset",
        "packet",
        "status_ms - dispatch.status_ms AS time_to_deliver",
        "greatest(record_time, dispatch.record_time) AS changed_at",
    )


def pair_totals(delivered: DataFrame, underway: DataFrame, band: Band) -> DataFrame:
    """Compute the pair count and total duration per delivery event without materializing pairs."""
    # Use decimals: sums of epoch timestamps overflow 64 bits long before sums of durations do.
    status_ms = F.col("status_ms").cast("decimal(19, 0)")
    sums = band_sums(
        delivered,
        underway,
        ["packet"],
        pair_count=(F.lit(1), band),
        dispatched=(status_ms, band),
    )
    duration = (status_ms * F.col("pair_count") - F.col("dispatched")).cast("long")
    matched = sums.filter(F.col("pair_count") > 0)
    return matched.select("packet", "pair_count", duration.alias("time_to_deliver"))


class PairingJob(MatchingJob):
    """Pairs shipment events, emitting each pair in the batch in which its second event arrives."""

    def __init__(self, shipments: DataFrame, home: str | None, within: timedelta):
        super().__init__(
            shipments.filter(has_status(UNDERWAY, DELIVERED)), home, "packet", within
        )

    def of_new_pairs(
        self, pair_fn: PairingFunction, records: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the result of ``pair_fn`` for pairs that contain at least one new event."""
        delivered, underway = _split_reports_by_status(records)
        join_inputs = [(delivered.filter("is_new"), underway)]
        if not self.history.starts_at(batch_id):
            join_inputs.append(
                (delivered.filter(~F.col("is_new")), underway.filter("is_new"))
            )
        return union_all(pair_fn(*sides, self.band) for sides in join_inputs)


class ShippingTimes(PairingJob):
    """Maintains the total duration and pair count, and logs them after each batch."""

    def __init__(
        self,
        shipments: DataFrame,
        home: str | None = None,
        within: timedelta = MATCH_WINDOW,
    ):
        super().__init__(shipments, home, within)
        schema = "time_to_deliver bigint, pair_count bigint"
        self.totals = RunningAggregateLog(
            self.spark, f"{self.home}/shipping-times", schema, total
        )

    def settle(self, records: DataFrame, batch_id: int) -> None:
        self.totals.add(self.of_new_pairs(pair_totals, records, batch_id), batch_id)
        if logger.isEnabledFor(logging.INFO):
            (average_ms,) = (
                self.totals.read(batch_id).select(_average_delivery_time()).first()
            )
            logger.info("average delivery time: %s ms", average_ms)

    def result(self) -> DataFrame:
        return self.totals.read().select("*", _average_delivery_time())


@job
def shipping_time_stream(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    within: timedelta = MATCH_WINDOW,
) -> DataFrame:
    """Maintain a running average of the carrier's delivery time, in whole milliseconds."""
    shipments = Shop(spark, data_dir).stream("shipments")
    return ShippingTimes(shipments, home, within).catch_up().result()


@job
def delivery_times(
    spark: SparkSession, data_dir: str, within: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Return every matching pair of dispatch and delivery events with its duration."""
    shipments = Shop(spark, data_dir).read("shipments")
    return delivery_pairs(
        *_split_reports_by_status(shipments), Band.around(within)
    ).drop("changed_at")


class DeliveryLog(PairingJob):
    """Appends each pair to a log once both of its events have arrived, with no lateness limit."""

    def __init__(
        self,
        shipments: DataFrame,
        home: str | None = None,
        within: timedelta = MATCH_WINDOW,
    ):
        super().__init__(shipments, home, within)
        self.log = BatchLog(
            self.spark,
            f"{self.home}/delivery-times",
            "delivered_partition int, delivered_offset bigint, underway_partition int, "
            "underway_offset bigint, packet string, time_to_deliver bigint, changed_at timestamp",
        )

    def settle(self, records: DataFrame, batch_id: int) -> None:
        self.log.append(self.of_new_pairs(delivery_pairs, records, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.log.read()


@job
def delivery_times_stream(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    within: timedelta = MATCH_WINDOW,
) -> DataFrame:
    """Stream per-packet delivery times for consumers that need more than the average."""
    shipments = Shop(spark, data_dir).stream("shipments")
    return DeliveryLog(shipments, home, within).catch_up().result()


@job
def shipping_time_changelog(
    spark: SparkSession, data_dir: str, within: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Rebuild the changelog of the running delivery-time sum, count and average."""
    pairs = delivery_pairs(
        *_split_reports_by_status(Shop(spark, data_dir).read("shipments")),
        Band.around(within),
    )
    running_totals = scan(
        materialize(pairs.drop("packet"), "pairs"),
        [],
        ["changed_at", *PAIR_KEY_COLUMNS],
        pair_count=running_count(),
        time_to_deliver=running_sum(F.col("time_to_deliver")),
    )
    return running_totals.select(
        *PAIR_KEY_COLUMNS,
        "changed_at",
        "pair_count",
        "time_to_deliver",
        _average_delivery_time(),
    )


@job
def delivery_by_country(
    spark: SparkSession, data_dir: str, within: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Aggregate delivery times by the customer's country as of the time the order was packed."""
    shop = Shop(spark, data_dir)
    delivered, underway = _split_reports_by_status(shop.read("shipments"))
    sums = [F.sum(name).alias(name) for name in ("pair_count", "time_to_deliver")]
    per_packet = (
        pair_totals(delivered, underway, Band.around(within))
        .groupBy("packet")
        .agg(*sums)
    )

    orders = get_packed_orders(shop.read("purchases")).select(
        "packet", "customer_id", *TIME_ORDER
    )
    destinations = as_of_join(
        orders, CUSTOMERS.versions(shop, "country"), "customer_id"
    )
    per_country = (
        per_packet.join(destinations, "packet", "left").groupBy("country").agg(*sums)
    )
    return per_country.select("*", _average_delivery_time())


def compute_transit_times(shipments: DataFrame) -> DataFrame:
    """Compute each packet's ``duration`` from its earliest ``underway_ms`` and ``delivered_ms``."""
    underway_ms, delivered_ms = [
        F.min(F.when(has_status(status), F.col("status_ms")))
        for status in (UNDERWAY, DELIVERED)
    ]
    return (
        shipments.filter(has_status(UNDERWAY, DELIVERED))
        .groupBy("packet")
        .agg(underway_ms.alias("underway_ms"), delivered_ms.alias("delivered_ms"))
        .withColumn("duration", F.col("delivered_ms") - F.col("underway_ms"))
    )


@job
def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily delivery-time percentiles, including deliveries outside the match window."""
    transit_times = compute_transit_times(
        Shop(spark, data_dir).read("shipments")
    ).dropna(subset="duration")
    quantiles = F.percentile_approx(
        "duration", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return transit_times.groupBy(
        utc_date(F.timestamp_millis("delivered_ms")).alias("delivery_day")
    ).agg(
        F.count("*").alias("packet_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )
