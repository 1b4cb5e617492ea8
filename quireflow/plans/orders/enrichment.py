"""Purchases enriched with customer details, which are null for unknown or deleted customers."""

from pyspark.sql import DataFrame, SparkSession

from quireflow.functions.text import full_name
from quireflow.operators.changes import narrow_images, unwrap
from quireflow.operators.joins import as_of_join, lookup
from quireflow.plans.catalog import job
from quireflow.plans.terms import CUSTOMERS, TableReader
from quireflow.sinks.logs import SEED_BATCH, BatchLog
from quireflow.sinks.tables import KeyedTable, ResultTable, keep_all, keep_last
from quireflow.sources.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.storage import staged
from quireflow.streaming.jobs import MicroBatchJob, multiplex_streams, demultiplex_batch
from quireflow.streaming.referrers import SecondaryIndex

CUSTOMER_FIELDS = ("first_name", "last_name", "email", "city", "country")
CUSTOMER_DETAILS = "full_name string, email string, city string, country string"
ENRICHED_FIELDS = f"purchase_id string, total_amount int, {CUSTOMER_DETAILS}"

_ENRICHED_RECORD_SCHEMA = (
    f"log_partition int, log_offset bigint, record_time timestamp, {ENRICHED_FIELDS}"
)
_PURCHASE_FIELDS = ("purchase_id", "customer_id", "total_amount", *TIME_ORDER)


def _customer_versions(envelopes: DataFrame) -> DataFrame:
    return narrow_images(envelopes, "customer_id", CUSTOMER_FIELDS)


def _select_enriched_columns(joined: DataFrame) -> DataFrame:
    customer_columns = [full_name().alias("full_name"), "email", "city", "country"]
    return joined.select(
        *POSITION_COLUMNS,
        "record_time",
        "purchase_id",
        "total_amount",
        *customer_columns,
    )


def enrich_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the name, email and location from ``customers`` to each purchase record."""
    details = customers.select("customer_id", *CUSTOMER_FIELDS)
    return _select_enriched_columns(
        lookup(purchases, details, ["customer_id"], salt_by=POSITION_COLUMNS)
    )


class PurchaseEnrichment(MicroBatchJob):
    """Appends purchase records enriched with customer details to a log for downstream jobs.

    ``read_customers`` is called for every batch. A plain stream-static join would never refresh
    the table's initial file listing, and could not split a skewed customer key.
    """

    def __init__(
        self, purchases: DataFrame, read_customers: TableReader, home: str | None = None
    ):
        super().__init__(purchases.select(*_PURCHASE_FIELDS), home)
        self.customers = read_customers
        self.log = BatchLog(
            self.spark, f"{self.home}/purchase-enriched", _ENRICHED_RECORD_SCHEMA
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(
            enrich_purchases(batch, self.customers(batch.select("customer_id"))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.log.read()


def update_enriched_log(shop: Shop, home: str | None) -> BatchLog:
    """Update the enriched purchase log using the current customer table."""
    enrichment = PurchaseEnrichment(
        shop.stream("purchases"),
        lambda _: CUSTOMERS.current(shop, *CUSTOMER_FIELDS),
        home,
    )
    return enrichment.catch_up().log


@job
def purchase_enriched(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Enrich each purchase record with current customer details and append the result to a log."""
    return update_enriched_log(Shop(spark, data_dir), home).read()


@job
def purchase_enriched_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase record with customer details as of its record time."""
    shop = Shop(spark, data_dir)
    purchases = shop.read("purchases").select(*_PURCHASE_FIELDS)
    return _select_enriched_columns(
        as_of_join(purchases, CUSTOMERS.versions(shop, *CUSTOMER_FIELDS), "customer_id")
    )


class PointInTimeEnrichment(MicroBatchJob):
    """Joins each purchase to its customer as of the record time, regardless of arrival order.

    A late-arriving change updates that customer's stored records from the change time onward.
    """

    def __init__(
        self,
        purchases: DataFrame,
        changes: DataFrame,
        snapshot: DataFrame | None = None,
        home: str | None = None,
    ):
        records = purchases.select(*_PURCHASE_FIELDS)
        versions = _customer_versions(changes)
        super().__init__(
            multiplex_streams(purchase=records, version=versions), home, snapshot
        )
        self.purchases, self.versions = [
            KeyedTable(
                self.spark,
                f"{self.home}/{name}",
                df.schema,
                ["customer_id"],
                keep_all(),
            )
            for name, df in (("purchases", records), ("versions", versions))
        ]
        self.table = ResultTable(
            self.spark, f"{self.home}/table", _ENRICHED_RECORD_SCHEMA, ARRIVAL_ORDER
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id == SEED_BATCH:
            self.versions.write(_customer_versions(batch), batch_id)
            return
        self.purchases.write(demultiplex_batch(batch, "purchase"), batch_id)
        self.versions.write(demultiplex_batch(batch, "version"), batch_id)
        new_purchases = self.purchases.written(batch_id)
        if self.purchases.starts_at(batch_id):
            self._revise(new_purchases, self.versions.read(batch_id), batch_id)
            return
        changes = self.versions.written(batch_id).select("customer_id", "record_time")
        stale_purchases = self.purchases.matching(
            changes, batch_id - 1, at_least="record_time"
        )
        with staged(new_purchases.unionByName(stale_purchases)) as to_enrich:
            self._revise(
                to_enrich,
                self.versions.matching(to_enrich.select("customer_id"), batch_id),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.table.read()

    def _revise(self, purchases: DataFrame, versions: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            _select_enriched_columns(as_of_join(purchases, versions, "customer_id")),
            batch_id,
        )


@job
def purchase_enriched_asof_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain a point-in-time join of the purchase and customer change streams."""
    shop = Shop(spark, data_dir)
    streams = shop.stream("purchases"), shop.stream(CUSTOMERS.changes)
    return (
        PointInTimeEnrichment(*streams, CUSTOMERS.seed(shop), home).catch_up().result()
    )


class EnrichedOrders(MicroBatchJob):
    """Incrementally joins orders to customers, updating a row when either side changes."""

    def __init__(
        self,
        purchases: DataFrame,
        changes: DataFrame,
        snapshot: DataFrame | None = None,
        home: str | None = None,
    ):
        orders = purchases.drop("book_ids", "record_time")
        customers = _customer_versions(changes)
        super().__init__(
            multiplex_streams(order=orders, customer=customers), home, snapshot
        )
        self.orders = KeyedTable(
            self.spark,
            f"{self.home}/orders",
            orders.schema,
            ["purchase_id"],
            keep_last(ARRIVAL_ORDER),
        )
        self.orders_by_customer = SecondaryIndex(self.orders, "customer_id")
        self.customers = KeyedTable(
            self.spark,
            f"{self.home}/customers",
            customers.schema,
            ["customer_id"],
            keep_last(CUSTOMERS.order),
        )
        self.table = ResultTable(
            self.spark,
            f"{self.home}/table",
            "purchase_id string, customer_id bigint, packet string, total_amount int, "
            f"{CUSTOMER_DETAILS}",
            ["purchase_id"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id == SEED_BATCH:
            self.customers.write(_customer_versions(batch), batch_id)
            return
        self.orders.write(demultiplex_batch(batch, "order"), batch_id)
        self.orders_by_customer.note(batch_id)
        self.customers.write(demultiplex_batch(batch, "customer"), batch_id)
        if self.orders.starts_at(batch_id):
            self._revise(
                self.orders.written(batch_id), self.customers.read(batch_id), batch_id
            )
            return
        changed_customers = self.customers.written(batch_id)
        with staged(
            self.orders_by_customer.affected(changed_customers, batch_id)
        ) as orders:
            customers = self.customers.matching(orders.select("customer_id"), batch_id)
            self._revise(orders, customers, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def _revise(self, orders: DataFrame, customers: DataFrame, batch_id: int) -> None:
        joined = lookup(
            orders,
            unwrap(customers, "customer_id"),
            ["customer_id"],
            salt_by=POSITION_COLUMNS,
        )
        self.table.upsert(joined.withColumn("full_name", full_name()), batch_id)


@job
def enriched_orders_refresh(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain a table of each order's latest version with its customer's current details."""
    shop = Shop(spark, data_dir)
    streams = shop.stream("purchases"), shop.stream(CUSTOMERS.changes)
    return EnrichedOrders(*streams, CUSTOMERS.seed(shop), home).catch_up().result()
