"""Latest version and lifecycle stage of each order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.operators.joins import lookup
from quireflow.plans.catalog import job
from quireflow.plans.terms import DELIVERED, LOST, UNDERWAY, has_status
from quireflow.sinks.tables import KeyedTable, ResultTable, aggregate_by_key, keep_last
from quireflow.sources.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.storage import staged
from quireflow.streaming.jobs import (
    MicroBatchJob,
    TableJob,
    multiplex_streams,
    demultiplex_batch,
)
from quireflow.streaming.referrers import SecondaryIndex

# Listed by precedence: an order's stage is the first one with a non-null timestamp.
STAGES = (DELIVERED, LOST, UNDERWAY, "packed", "paid", "placed")


def purchase_table(purchases: DataFrame, home: str | None = None) -> TableJob:
    """Build a job that keeps each order's latest record by arrival order."""
    return TableJob(purchases, home, ["purchase_id"], keep_last(ARRIVAL_ORDER))


@job
def purchase_table_latest(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Materialize the purchase log as a table of each order's latest version."""
    purchases = Shop(spark, data_dir).stream("purchases")
    return purchase_table(purchases, home).catch_up().result().drop(*POSITION_COLUMNS)


class OrderLifecycle(MicroBatchJob):
    """Tracks orders through payment, packing and shipping, handling out-of-order events.

    Milestones are min/max aggregates, so the state needs only one row per order and one per
    packet. Each batch rejoins the orders whose order row or packet row it updated.
    """

    def __init__(
        self,
        purchases: DataFrame,
        payments: DataFrame,
        shipments: DataFrame,
        home: str | None = None,
    ):
        record_time = F.col("record_time")
        statuses = (UNDERWAY, DELIVERED, LOST)
        packing = F.when(F.col("packet").isNotNull(), F.struct(*TIME_ORDER)).alias(
            "packing"
        )
        placed = purchases.select(
            "purchase_id", record_time.alias("placed_at"), "packet", packing
        )
        paid = payments.selectExpr(
            "reference_number AS purchase_id", "record_time AS paid_at"
        )
        orders = placed.unionByName(paid, allowMissingColumns=True)
        packets = shipments.filter(has_status(*statuses)).select(
            "packet",
            *[F.when(has_status(s), record_time).alias(f"{s}_at") for s in statuses],
        )
        super().__init__(multiplex_streams(order=orders, report=packets), home)

        order_milestones = aggregate_by_key(
            placed_at=F.min,
            paid_at=F.min,
            packing=F.max,
            packet=lambda packet: F.max_by(packet, "packing"),
        )
        packet_milestones = aggregate_by_key(
            underway_at=F.min, delivered_at=F.min, lost_at=F.min
        )
        self.orders = KeyedTable(
            self.spark,
            f"{self.home}/orders",
            orders.schema,
            ["purchase_id"],
            order_milestones,
        )
        self.orders_by_packet = SecondaryIndex(self.orders, "packet")
        self.packets = KeyedTable(
            self.spark,
            f"{self.home}/packets",
            packets.schema,
            ["packet"],
            packet_milestones,
        )
        self.table = ResultTable(
            self.spark,
            f"{self.home}/table",
            "purchase_id string, stage string, packet string, placed_at timestamp, "
            "paid_at timestamp, packed_at timestamp, underway_at timestamp, "
            "delivered_at timestamp, lost_at timestamp",
            ["purchase_id"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.orders.write(demultiplex_batch(batch, "order"), batch_id)
        self.orders_by_packet.note(batch_id)
        self.packets.write(demultiplex_batch(batch, "report"), batch_id)
        changed_packets = self.packets.written(batch_id)
        if self.orders.starts_at(batch_id):
            self._revise(self.orders.written(batch_id), changed_packets, batch_id)
            return
        with staged(
            self.orders_by_packet.affected(changed_packets, batch_id)
        ) as orders:
            self._revise(
                orders,
                self.packets.matching(orders.select("packet"), batch_id),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.table.read()

    def _revise(self, orders: DataFrame, packets: DataFrame, batch_id: int) -> None:
        stage = F.coalesce(
            *[F.when(F.col(f"{name}_at").isNotNull(), name) for name in STAGES]
        )
        placed_orders = orders.filter(F.col("placed_at").isNotNull())
        updates = (
            lookup(placed_orders, packets, ["packet"], salt_by=["purchase_id"])
            .withColumn("packed_at", F.col("packing.record_time"))
            .withColumn("stage", stage)
        )
        self.table.upsert(updates, batch_id)


@job
def order_lifecycle(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain one row per order with its current stage and milestone timestamps."""
    shop = Shop(spark, data_dir)
    streams = [shop.stream(log) for log in ("purchases", "payments", "shipments")]
    return OrderLifecycle(*streams, home).catch_up().result()
