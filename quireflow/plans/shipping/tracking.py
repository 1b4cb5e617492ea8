"""Packet tracking states, stuck packet alerts and lost packet claims."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.times import shift_timestamp
from quireflow.operators.folds import fold_transitions
from quireflow.operators.joins import lookup
from quireflow.operators.ranking import last_per_key
from quireflow.operators.records import union_all
from quireflow.plans.catalog import job
from quireflow.plans.terms import CARRIER_ORDER, DELIVERED, LOST, UNDERWAY, has_status
from quireflow.sinks.tables import aggregate_by_key, keep_all
from quireflow.sources.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from quireflow.sources.shop import Shop
from quireflow.streaming.deadlines import EventTimeTimers
from quireflow.streaming.regroup import GroupRecomputeJob

EXPECTED_TRANSIT_TIME = timedelta(minutes=5)

NEW = "new"
PACKET_TRANSITIONS = {NEW: [UNDERWAY], UNDERWAY: [DELIVERED, LOST]}


def compute_tracking_states(events: DataFrame) -> DataFrame:
    """Run each packet's events through the tracking state machine in carrier timestamp order."""
    return fold_transitions(
        events, "packet", CARRIER_ORDER, "status", NEW, PACKET_TRANSITIONS
    ).select(
        "packet",
        F.coalesce("last_move.status", F.lit(NEW)).alias("packet_state"),
        F.col("last_move.status_ms").alias("since_ms"),
        "accepted_count",
        "rejected_count",
    )


class PacketTracking(GroupRecomputeJob):
    """Maintains each packet's state. A late-arriving dispatch can make a rejected event valid."""

    group = "packet"
    result_keys = ("packet",)
    result_schema = (
        "packet string, packet_state string, since_ms bigint, accepted_count bigint, "
        "rejected_count bigint"
    )

    def __init__(self, shipments: DataFrame, home: str | None = None):
        super().__init__(shipments.drop("record_time"), home, ["packet"], keep_all())

    def derive(self, facts: DataFrame, batch_id: int) -> DataFrame:
        return compute_tracking_states(facts)


@job
def packet_status_fold(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain the tracking state of each packet, rejecting invalid transitions."""
    return (
        PacketTracking(Shop(spark, data_dir).stream("shipments"), home)
        .catch_up()
        .result()
    )


class StuckPacketAlerts(GroupRecomputeJob):
    """Alerts on packets with no terminal status within ``patience`` of their first dispatch."""

    group = "packet"
    result_keys = ("packet",)
    result_schema = "packet string, underway_at timestamp, resolved_at timestamp"

    def __init__(
        self,
        shipments: DataFrame,
        home: str | None = None,
        patience: timedelta = EXPECTED_TRANSIT_TIME,
    ):
        record_time = F.col("record_time")
        events = shipments.select(
            "packet",
            record_time,
            F.when(has_status(UNDERWAY), record_time).alias("underway_at"),
            F.when(has_status(DELIVERED, LOST), record_time).alias("resolved_at"),
        )
        merge_timestamps = aggregate_by_key(
            record_time=F.max, underway_at=F.min, resolved_at=F.min
        )
        super().__init__(events, home, ["packet"], merge_timestamps)
        self.depending_on(patience=patience)
        self.deadlines = EventTimeTimers(self.spark, self.home, "packet string")
        self.deadline = shift_timestamp("underway_at", patience)

    def store_facts(self, batch: DataFrame, batch_id: int) -> None:
        super().store_facts(batch, batch_id)
        packets = self.facts.written(batch_id)
        self.deadlines.advance(
            packets, packets.withColumn("deadline", self.deadline), batch_id
        )

    def touched(self, batch_id: int) -> DataFrame:
        return union_all([super().touched(batch_id), self.deadlines.due(batch_id)])

    def derive(self, facts: DataFrame, batch_id: int) -> DataFrame:
        unresolved = F.col("resolved_at").isNull() | (
            F.col("resolved_at") > self.deadline
        )
        return facts.filter(
            unresolved & self.deadlines.has_passed(self.deadline, batch_id)
        )


@job
def stuck_packet_alerts(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    patience: timedelta = EXPECTED_TRANSIT_TIME,
) -> DataFrame:
    """Maintain alerts for packets not delivered or reported lost within the timeout."""
    shipments = Shop(spark, data_dir).stream("shipments")
    return StuckPacketAlerts(shipments, home, patience).catch_up().result()


@job
def lost_packet_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """List packets whose latest terminal status is lost, with their orders and order amounts."""
    shop = Shop(spark, data_dir)
    terminal_events = shop.read("shipments").filter(has_status(DELIVERED, LOST))
    lost = (
        last_per_key(terminal_events, ["packet"], CARRIER_ORDER)
        .filter(has_status(LOST))
        .select("packet", F.col("status_ms").alias("lost_ms"))
    )
    packed = shop.read("purchases").filter(F.col("packet").isNotNull())
    order_versions = lookup(packed, lost, ["packet"], "inner", salt_by=POSITION_COLUMNS)
    claims = last_per_key(order_versions, ["packet", "purchase_id"], ARRIVAL_ORDER)
    unmatched_packets = lost.join(
        packed.select("packet").distinct(), "packet", "left_anti"
    )
    return claims.unionByName(unmatched_packets, allowMissingColumns=True).select(
        "packet", "purchase_id", "lost_ms", "customer_id", "total_amount"
    )
