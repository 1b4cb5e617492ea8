"""Packet ID assignment for paid orders."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quireflow.functions.text import alphanumeric_code
from quireflow.operators.records import rekey, union_all
from quireflow.plans.catalog import job
from quireflow.sinks.logs import BatchLog, next_batch
from quireflow.sources.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, PURCHASE_SCHEMA
from quireflow.sources.shop import Shop
from quireflow.storage import materialize, create_scratch_folder

PACKET_ID_LENGTH = 10


def get_orders_to_pack(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the latest version of each order that has a payment and has never had a packet."""
    order_details = F.struct("customer_id", "book_ids", "total_amount")
    paid_ids = payments.select(
        F.col("reference_number").alias("purchase_id")
    ).distinct()
    return (
        purchases.groupBy("purchase_id")
        .agg(
            F.max_by(order_details, F.struct(*ARRIVAL_ORDER)).alias("latest"),
            F.count("packet").alias("packets"),
        )
        .filter(F.col("packets") == 0)
        .join(paid_ids, "purchase_id", "left_semi")
        .select("purchase_id", "latest.*")
    )


def assign_packet_ids(
    orders: DataFrame, used_ids: DataFrame, length: int = PACKET_ID_LENGTH
) -> DataFrame:
    """Assign each order a unique ``packet`` ID that is not in ``used_ids``.

    The ID is a hash of the order ID, so it is deterministic. Collisions are expected among billions
    of packets; orders that lose the tie-break retry with a new salt until all have an ID.
    """
    used_ids = used_ids.select("packet").dropna().distinct()
    assigned = []
    packet_window = Window.partitionBy("packet").orderBy(
        F.asc_nulls_first("purchase_id")
    )
    for attempt in count():
        packet_id = alphanumeric_code(length, F.col("purchase_id"), F.lit(attempt))
        candidates = (
            union_all([orders.withColumn("packet", packet_id), used_ids])
            .withColumn("won", F.row_number().over(packet_window) == 1)
            .filter(F.col("purchase_id").isNotNull())
        )
        candidates = materialize(candidates, "packets")
        assigned.append(candidates.filter("won").drop("won"))
        orders = candidates.filter(~F.col("won")).drop("won")
        if orders.isEmpty():
            return union_all(assigned)
        used_ids = used_ids.unionByName(assigned[-1].select("packet"))


@job
def purchase_shipped_versions(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Append a new version of each paid, unshipped order with the same key and a new packet ID.

    Orders already in the job's log are not shipped again. Returns the union of the purchase log
    and the new versions that it does not contain yet.
    """
    shop = Shop(spark, data_dir)
    path = f"{home or create_scratch_folder(spark, 'job')}/purchase"
    log = BatchLog(spark, path, f"record_key string, {PURCHASE_SCHEMA}")
    purchases = shop.read("purchases")
    already_shipped = log.read()
    known_versions = union_all([purchases, already_shipped])

    batch_id = next_batch(spark, path)
    shipped = assign_packet_ids(
        get_orders_to_pack(known_versions, shop.read("payments")), known_versions
    )
    log.append(rekey(shipped, "purchase_id"), batch_id)

    new_versions = log.read([batch_id])
    if batch_id:
        new_versions = new_versions.unionByName(
            already_shipped.join(purchases, ["purchase_id", "packet"], "left_anti")
        )
    return union_all([purchases, new_versions]).select(
        "purchase_id",
        *POSITION_COLUMNS,
        F.col("log_offset").isNull().alias("is_new"),
        "customer_id",
        "book_ids",
        "packet",
        "total_amount",
    )
