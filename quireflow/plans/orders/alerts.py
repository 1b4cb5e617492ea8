"""Alerts for orders that need review before shipping."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.times import shift_timestamp
from quireflow.operators.bands import Band, band_sums
from quireflow.operators.records import select_position_first
from quireflow.plans.catalog import job
from quireflow.sources.shop import Shop
from quireflow.streaming.jobs import AppendJob
from quireflow.streaming.regroup import TimelineJob

BIG_PURCHASE_CENTS = 30_000
BURST_ORDERS = 3
BURST_SPAN = timedelta(minutes=5)


def big_purchases(
    purchases: DataFrame, home: str | None = None, threshold: int = BIG_PURCHASE_CENTS
) -> AppendJob:
    """Build a job that logs purchase records whose total is strictly above ``threshold`` cents."""
    alerts = select_position_first(purchases.filter(F.col("total_amount") > threshold))
    return AppendJob(alerts, home).depending_on(threshold=threshold)


@job
def big_purchase_alerts(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    threshold: int = BIG_PURCHASE_CENTS,
) -> DataFrame:
    """Emit an event for every version of a purchase above the threshold, to drive order holds."""
    purchases = Shop(spark, data_dir).stream("purchases")
    return big_purchases(purchases, home, threshold).catch_up().result()


class OrderBursts(TimelineJob):
    """Flags an order when its customer has at least ``orders`` orders in the trailing ``span``."""

    group = "customer_id"
    result_keys = ("customer_id", "placed_at", "purchase_id")
    result_time = "placed_at"
    result_schema = (
        "purchase_id string, customer_id bigint, placed_at timestamp, recent_count bigint, "
        "recent_amount bigint"
    )

    def __init__(
        self,
        purchases: DataFrame,
        home: str | None = None,
        orders: int = BURST_ORDERS,
        span: timedelta = BURST_SPAN,
    ):
        versions = purchases.drop("book_ids", "packet")
        super().__init__(versions, home, "purchase_id")
        self.depending_on(orders=orders, span=span)
        self.orders = orders
        self.band = Band.trailing(span)

    def derive(self, facts: DataFrame, batch_id: int) -> DataFrame:
        rolling_totals = band_sums(
            facts,
            facts,
            ["customer_id"],
            recent_count=(F.lit(1), self.band),
            recent_amount=(F.col("total_amount"), self.band),
        )
        bursts = rolling_totals.filter(F.col("recent_count") >= self.orders)
        return bursts.withColumnRenamed("record_time", "placed_at")

    def restarts(self, changes: DataFrame, batch_id: int) -> DataFrame:
        lookback_start = shift_timestamp("changed_at", -self.band.before)
        return changes.withColumns(
            {"facts_from": lookback_start, "results_from": F.col("changed_at")}
        )


@job
def purchase_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    orders: int = BURST_ORDERS,
    span: timedelta = BURST_SPAN,
) -> DataFrame:
    """Flag orders for a fraud check when a customer places at least ``orders`` within ``span``."""
    purchases = Shop(spark, data_dir).stream("purchases")
    return OrderBursts(purchases, home, orders, span).catch_up().result()
