"""CDC feeds that publish each database table as a log: the initial snapshot, then its changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.operators.changes import unwrap
from quireflow.operators.records import rekey, union_all
from quireflow.plans.catalog import job
from quireflow.plans.terms import BOOKS, CUSTOMERS, CdcTable
from quireflow.sources.schemas import POSITION_COLUMNS, TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.storage import create_scratch_folder
from quireflow.streaming.jobs import LogJob, catch_up

# Downstream consumers depend on these topic names and on the source tag of flattened records.
FLAT_TOPIC = "asgard.inventory.{table}"
RAW_TOPIC = "asgard.inventory.{table}-raw"
SOURCE_TAG = "Debezium CDC from MySQL on asgard"


def flat_feed(shop: Shop, table: CdcTable, home: str | None = None) -> LogJob:
    """Build a job that publishes flattened rows tagged with topic and source, dropping deletes."""
    topic = FLAT_TOPIC.format(table=table.name)

    def flatten(envelopes: DataFrame) -> DataFrame:
        rows = unwrap(rekey(envelopes, table.key), "record_key", *TIME_ORDER, table.key)
        return rows.withColumns(
            {"messagetopic": F.lit(topic), "messagesource": F.lit(SOURCE_TAG)}
        )

    return LogJob(
        flatten(shop.stream(table.changes)), home, topic, flatten(table.seed(shop))
    )


def raw_feed(shop: Shop, table: CdcTable, home: str | None = None) -> LogJob:
    """Build a job that publishes a table's full CDC envelopes, including deletes and tombstones."""
    topic = RAW_TOPIC.format(table=table.name)

    def add_routing(envelopes: DataFrame) -> DataFrame:
        return rekey(envelopes, table.key).withColumn("topic", F.lit(topic))

    return LogJob(
        add_routing(shop.stream(table.changes)),
        home,
        topic,
        add_routing(table.seed(shop)),
    )


def _publish_both(
    build_feed: Callable[..., LogJob], shop: Shop, home: str | None
) -> list[DataFrame]:
    home = home or create_scratch_folder(shop.spark, "job")
    feeds = [
        build_feed(shop, table, f"{home}/{table.name}") for table in (BOOKS, CUSTOMERS)
    ]
    catch_up(*feeds)
    return [feed.result() for feed in feeds]


@job
def cdc_flat_feed(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Publish books and customers as flattened rows tagged with their topic and source."""
    combined = union_all(_publish_both(flat_feed, Shop(spark, data_dir), home))
    metadata_cols = ["messagetopic", "record_key", *POSITION_COLUMNS, "messagesource"]
    payload_cols = combined.drop(
        *metadata_cols, "record_time", BOOKS.key, CUSTOMERS.key
    ).columns
    return combined.select(*metadata_cols, *payload_cols)


@job
def cdc_raw_feed(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Publish books and customers as full CDC envelopes and return each envelope's metadata."""
    return union_all(
        envelopes.select(
            "topic",
            "record_key",
            *POSITION_COLUMNS,
            "op",
            F.col("before_row").isNotNull().alias("has_before"),
            F.col("after_row").isNotNull().alias("has_after"),
            "origin.binlog_file",
            "origin.binlog_pos",
            "ts_ms",
        )
        for envelopes in _publish_both(raw_feed, Shop(spark, data_dir), home)
    )
