"""Queryable replicas of the database tables, synced from their CDC streams.

A deleted row is stored as a tombstone with its key and position, so an older change that arrives
out of order cannot reinsert it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.operators.changes import narrow_images, unwrap
from quireflow.operators.records import rekey
from quireflow.plans.catalog import job
from quireflow.plans.terms import BOOKS, CUSTOMERS, CdcTable
from quireflow.sinks.logs import SEED_BATCH, BatchLog
from quireflow.sinks.tables import KeyedTable, aggregate_by_key, keep_last
from quireflow.sources.schemas import TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.streaming.jobs import TableJob


class TableSync(TableJob):
    """Merges CDC envelopes into a table. Omit ``snapshot`` if the stream already includes it."""

    def __init__(
        self,
        source: CdcTable,
        changes: DataFrame,
        snapshot: DataFrame | None = None,
        home: str | None = None,
    ):
        versions = changes.select(source.key, "after_row", *TIME_ORDER)
        super().__init__(
            versions, home, [source.key], keep_last(source.order), snapshot
        )

    def result(self) -> DataFrame:
        return unwrap(self.table.read(), *self.table.keys)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for ``keys`` without merging the rest of the table."""
        return unwrap(self.table.matching(keys), *self.table.keys)


class CustomerSync(TableSync):
    """Syncs the customer table and republishes its changes keyed by customer id."""

    def __init__(
        self,
        changes: DataFrame,
        snapshot: DataFrame | None = None,
        home: str | None = None,
    ):
        super().__init__(CUSTOMERS, changes, snapshot, home)
        schema = rekey(self.records, CUSTOMERS.key).schema
        self.rekeyed = BatchLog(self.spark, f"{self.home}/customer-rekeyed", schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id != SEED_BATCH:
            self.rekeyed.append(rekey(batch, CUSTOMERS.key), batch_id)
            batch = self.rekeyed.read([batch_id])
        super().apply(batch, batch_id)

    def result(self) -> DataFrame:
        return unwrap(
            rekey(self.table.read(), CUSTOMERS.key), CUSTOMERS.key, "record_key"
        )


class CustomersPerCity(TableJob):
    """Counts customers per city, decrementing the old city when a customer moves or is deleted.

    The old city is read from the job's state table rather than the change's before image, so
    replayed or missed changes cannot corrupt the counts.
    """

    PLACE = ("country", "city")

    def __init__(
        self,
        changes: DataFrame,
        snapshot: DataFrame | None = None,
        home: str | None = None,
    ):
        locations = narrow_images(changes, CUSTOMERS.key, self.PLACE)
        seed = (
            None
            if snapshot is None
            else narrow_images(snapshot, CUSTOMERS.key, self.PLACE)
        )
        super().__init__(
            locations, home, [CUSTOMERS.key], keep_last(CUSTOMERS.order), seed
        )
        self.counts = KeyedTable(
            self.spark,
            f"{self.home}/counts",
            "country string, city string, customer_count bigint",
            self.PLACE,
            aggregate_by_key(customer_count=F.sum),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        before, after = self.table.before_and_after(batch_id)
        decrements = unwrap(before).withColumn("customer_count", F.lit(-1))
        increments = unwrap(after).withColumn("customer_count", F.lit(1))
        self.counts.write(decrements.unionByName(increments), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().filter(F.col("customer_count") > 0)


@job
def book_table_sync(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain a table of current books by merging the CDC stream into the snapshot."""
    shop = Shop(spark, data_dir)
    return (
        TableSync(BOOKS, shop.stream(BOOKS.changes), BOOKS.seed(shop), home)
        .catch_up()
        .result()
    )


@job
def customer_table_sync(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Rekey the customer changes by id and merge them into a table of current customers."""
    shop = Shop(spark, data_dir)
    sync_job = CustomerSync(shop.stream(CUSTOMERS.changes), CUSTOMERS.seed(shop), home)
    return sync_job.catch_up().result()


@job
def customers_per_city_live(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain a running count of current customers by country and city."""
    shop = Shop(spark, data_dir)
    count_job = CustomersPerCity(
        shop.stream(CUSTOMERS.changes), CUSTOMERS.seed(shop), home
    )
    return count_job.catch_up().result()
