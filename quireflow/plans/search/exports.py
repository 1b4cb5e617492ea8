"""Export purchases and books as search-index documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.operators.changes import unwrap
from quireflow.plans.catalog import job
from quireflow.plans.orders.enrichment import ENRICHED_FIELDS, update_enriched_log
from quireflow.plans.terms import BOOKS
from quireflow.sinks.search import BulkExport, position_id
from quireflow.sinks.tables import keep_last
from quireflow.sources.schemas import BOOK_SCHEMA, POSITION_COLUMNS, TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.storage import create_scratch_folder
from quireflow.streaming.jobs import MicroBatchJob, TableJob

# The dashboards depend on these names: the topic in purchase document IDs and the three indexes.
ENRICHED_TOPIC = "PURCHASE_ENRICHED"
PURCHASE_INDEX = "purchase_enriched"
BALANCE_INDEX = "outstanding-amount"
BOOK_INDEX = "book"


class LogExport(MicroBatchJob):
    """Exports each log record as a separate document."""

    def __init__(
        self,
        records: DataFrame,
        home: str | None,
        index: str,
        fields: str,
        doc_id: Column,
    ):
        super().__init__(records, home)
        self.export = BulkExport(self.spark, f"{self.home}/bulk", index, fields)
        self.doc_id = doc_id

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.export.write(batch, batch_id, self.doc_id)

    def result(self) -> DataFrame:
        return self.export.read().drop("doc_action", "doc_version")


def build_purchase_export(enriched: DataFrame, home: str | None = None) -> LogExport:
    """Build a job that exports the enriched purchase log."""
    return LogExport(
        enriched, home, PURCHASE_INDEX, ENRICHED_FIELDS, position_id(ENRICHED_TOPIC)
    )


@job
def search_export_purchases(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Enrich purchases, export one document per record, and read the documents back."""
    home = home or create_scratch_folder(spark, "job")
    enriched_log = update_enriched_log(Shop(spark, data_dir), f"{home}/enrichment")
    return (
        build_purchase_export(enriched_log.stream(), f"{home}/export")
        .catch_up()
        .result()
    )


class BookIndexSync(TableJob):
    """Exports an index or delete action for each book's latest change, skipping stale changes."""

    def __init__(self, changes: DataFrame, home: str | None = None):
        versions = changes.select("book_id", "after_row", *TIME_ORDER)
        super().__init__(versions, home, ["book_id"], keep_last(BOOKS.order))
        self.export = BulkExport(
            self.spark, f"{self.home}/bulk", BOOK_INDEX, BOOK_SCHEMA
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        before, after = self.table.before_and_after(batch_id)
        updates = after.join(
            before.select(*POSITION_COLUMNS), list(POSITION_COLUMNS), "left_anti"
        )
        books = unwrap(updates, "book_id", *TIME_ORDER, mark_deletes=True)
        self.export.write(
            books, batch_id, F.col("book_id"), F.col("log_offset"), F.col("deleted")
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            F.lit(BOOK_INDEX).alias("index_name"),
            F.col("book_id").alias("doc_id"),
            F.when(F.col("after_row").isNull(), "delete")
            .otherwise("index")
            .alias("doc_action"),
            F.col("log_offset").alias("doc_version"),
            "after_row.*",
            F.col("record_time").alias("extract_ts"),
        )


@job
def search_upsert_by_key(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Sync the book index with the CDC stream and return the latest action for each book."""
    return (
        BookIndexSync(Shop(spark, data_dir).stream(BOOKS.changes), home)
        .catch_up()
        .result()
    )
