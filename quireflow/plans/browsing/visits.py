"""Deduplication and sessionization of the interaction stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quireflow.functions.times import shift_timestamp, window_index
from quireflow.plans.catalog import job
from quireflow.plans.terms import CART, CHECKOUT, VIEW, is_event, is_logged_in
from quireflow.sinks.tables import aggregate_by_key, keep_first
from quireflow.sources.schemas import POSITION_COLUMNS, TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.streaming.jobs import TableJob
from quireflow.streaming.originals import DeduplicationJob
from quireflow.streaming.regroup import GroupRecomputeJob

SESSION_GAP = timedelta(minutes=30)

_merge_sessions = aggregate_by_key(
    started_at=F.min,
    ended_at=F.max,
    record_count=F.sum,
    view_count=F.sum,
    cart_count=F.sum,
    order_count=F.sum,
)


def deduplicate_interactions(
    interactions: DataFrame, home: str | None = None
) -> TableJob:
    """Build a job that keeps the earliest record of each event, regardless of arrival order."""
    return TableJob(interactions, home, ["record_key"], keep_first(TIME_ORDER))


def marked_interactions(
    interactions: DataFrame, home: str | None = None
) -> DeduplicationJob:
    """Build a deduplication job that logs each record with a duplicate flag for downstream jobs."""
    return DeduplicationJob(interactions, home, "record_key")


@job
def interaction_dedup_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Deduplicate and store the interaction stream, no matter how late duplicates arrive."""
    interactions = Shop(spark, data_dir).stream("interactions")
    return (
        deduplicate_interactions(interactions, home)
        .catch_up()
        .result()
        .drop(*POSITION_COLUMNS)
    )


class BrowseSessions(GroupRecomputeJob):
    """Groups each logged-in visitor's records into sessions that end after ``gap`` of inactivity.

    Time is split into buckets of length ``gap`` (the ``cell`` column). A visitor's records in one
    bucket always share a session, so they are pre-aggregated into a partial session. This limits
    state to one row per visitor and bucket, even for crawlers. Consecutive partial sessions at
    most ``gap`` apart are then merged.
    """

    group = "customer_email"
    result_keys = ("customer_email", "started_at")
    result_schema = (
        "customer_email string, started_at timestamp, ended_at timestamp, record_count bigint, "
        "view_count bigint, cart_count bigint, order_count bigint"
    )

    def __init__(
        self,
        interactions: DataFrame,
        home: str | None = None,
        gap: timedelta = SESSION_GAP,
    ):
        records = interactions.filter(is_logged_in()).select(
            "customer_email",
            window_index("record_time", gap).alias("cell"),
            F.col("record_time").alias("started_at"),
            F.col("record_time").alias("ended_at"),
            F.lit(1).cast("long").alias("record_count"),
            is_event(VIEW).cast("long").alias("view_count"),
            is_event(CART).cast("long").alias("cart_count"),
            is_event(CHECKOUT).cast("long").alias("order_count"),
        )
        super().__init__(records, home, ["customer_email", "cell"], _merge_sessions)
        self.depending_on(gap=gap)
        self.gap = gap

    def derive(self, facts: DataFrame, batch_id: int) -> DataFrame:
        window = Window.partitionBy("customer_email").orderBy("cell")
        exceeds_gap = F.col("started_at") > F.lag(
            shift_timestamp("ended_at", self.gap)
        ).over(window)
        sessionized = facts.withColumn("after_pause", exceeds_gap).withColumn(
            "session_no", F.count_if("after_pause").over(window)
        )
        return _merge_sessions(sessionized, ["customer_email", "session_no"])


@job
def browse_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Maintain each visitor's sessions. A late record can extend a session or merge two."""
    interactions = Shop(spark, data_dir).stream("interactions")
    return BrowseSessions(interactions, home, gap).catch_up().result()
