"""Ingestion of catalogue and customer files, delivered as JSON arrays by external systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.numbers import to_cents
from quireflow.functions.text import first_utf16_unit
from quireflow.operators.ranking import last_per_key
from quireflow.operators.records import rekey
from quireflow.plans.catalog import job
from quireflow.sinks.logs import SEED_BATCH
from quireflow.sinks.tables import KeyedTable, keep_last
from quireflow.sources.json_records import JsonField, parse_json_arrays
from quireflow.sources.schemas import BOOK_SCHEMA
from quireflow.sources.shop import Shop
from quireflow.storage import create_scratch_folder
from quireflow.streaming.jobs import ValidatedLogJob

BOOK_ENTRY = (
    JsonField("book_id", "id"),
    JsonField("title", "volumeInfo.title"),
    JsonField("authors", "volumeInfo.authors", "array<string>", required=False),
    JsonField("categories", "volumeInfo.categories", "array<string>", required=False),
    JsonField("amount", "saleInfo.listPrice.amount", "float", required=False),
)
OFFER_ENTRY = (
    JsonField("book_id", "id"),
    JsonField("title", "volumeInfo.title"),
    JsonField("amount", "saleInfo.listPrice.amount", "float"),
)
CUSTOMER_ENTRY = (
    JsonField("customer_id", "id", "bigint"),
    JsonField("firstname", "first_name"),
    JsonField("lastname", "last_name"),
    JsonField("email", "email"),
    JsonField("street", "street"),
    JsonField("house_number", "number"),
    JsonField("zip", "zip"),
    JsonField("city", "city"),
    JsonField("country", "country"),
)

# Catalogue conventions: the delimiter for author and category lists, and the fallback price. A
# book with no list price costs FALLBACK_CENTS times the first UTF-16 code unit of its title.
NAME_SEPARATOR = ", "
FALLBACK_CENTS = 50


def book_entries(files: DataFrame) -> DataFrame:
    """Parse catalogue entries into flat book records, setting ``reason`` on invalid entries."""
    entries = parse_json_arrays(files.repartition("file_name"), "body", BOOK_ENTRY)
    fallback_price = FALLBACK_CENTS * first_utf16_unit(F.col("title"))
    flattened_cols = {
        "authors": F.array_join("authors", NAME_SEPARATOR),
        "categories": F.array_join("categories", NAME_SEPARATOR),
        "price": F.coalesce(to_cents(F.col("amount")), fallback_price),
    }
    return rekey(entries.withColumns(flattened_cols).drop("amount"), "book_id")


def customer_entries(files: DataFrame) -> DataFrame:
    """Parse export entries into customer events, setting ``reason`` on invalid entries."""
    return rekey(
        parse_json_arrays(files.repartition("file_name"), "body", CUSTOMER_ENTRY),
        "customer_id",
    )


def _build_import_job(
    entries: DataFrame, home: str | None, topic: str
) -> ValidatedLogJob:
    output_cols = entries.drop("payload", "reason").columns
    return ValidatedLogJob(
        entries, home, topic, output_cols, ["file_name", "entry_no", "payload"]
    )


def book_import(files: DataFrame, home: str | None = None) -> ValidatedLogJob:
    """Build a job that publishes each catalogue file exactly once to the ``book`` log."""
    return _build_import_job(book_entries(files), home, "book")


def customer_import(files: DataFrame, home: str | None = None) -> ValidatedLogJob:
    """Build a job that publishes each customer file exactly once to the ``customer`` log."""
    return _build_import_job(customer_entries(files), home, "customer")


@job
def book_catalog_import(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Flatten catalogue files into books priced in cents and publish them to the ``book`` log.

    Malformed files and invalid entries go to the ``quarantine`` log with a rejection reason.
    """
    files = Shop(spark, data_dir).stream("catalog_files")
    return book_import(files, home).catch_up().result().drop("record_key")


@job
def customer_file_import(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Map exported customers to the event schema and publish them to the ``customer`` log.

    Types are not coerced: an entry with a quoted id or numeric zip goes to the ``quarantine`` log.
    """
    files = Shop(spark, data_dir).stream("customer_files")
    published = customer_import(files, home).catch_up().result()
    customer_cols = [field.column for field in CUSTOMER_ENTRY]
    return published.select("file_name", "entry_no", "record_key", *customer_cols)


def latest_offers(files: DataFrame) -> DataFrame:
    """Return each book's title and price from its last priced entry, in file then entry order."""
    entries = parse_json_arrays(files.repartition("file_name"), "body", OFFER_ENTRY)
    valid_offers = entries.filter(F.col("reason").isNull())
    return last_per_key(valid_offers, ["book_id"], ["file_name", "entry_no"]).select(
        "book_id", "title", to_cents(F.col("amount")).alias("price")
    )


@job
def catalog_inventory_merge(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert the catalogue's titles and list prices into a stored copy of the book table.

    Returns every book with its merge action for this run: ``insert``, ``update`` or ``keep``. Only
    inserted and updated books are written, so the merge is idempotent.
    """
    shop = Shop(spark, data_dir)
    books = KeyedTable(
        spark,
        f"{home or create_scratch_folder(spark, 'job')}/table",
        f"book_id string, {BOOK_SCHEMA}, merge_action string, merge_no bigint",
        ["book_id"],
        keep_last(["merge_no"]),
    )
    seed_metadata = {"merge_action": F.lit("keep"), "merge_no": F.lit(SEED_BATCH)}
    books.write(shop.read("inventory_books").withColumns(seed_metadata), SEED_BATCH)

    merge_no = books.next_batch()
    existing = books.read().select("book_id", F.struct("*").alias("old"))
    upserts = (
        latest_offers(shop.read("catalog_files"))
        .join(existing, "book_id", "left")
        .filter(
            ~F.struct("title", "price").eqNullSafe(F.struct("old.title", "old.price"))
        )
        .select(
            "book_id",
            "title",
            "old.authors",
            "old.categories",
            "price",
            F.when(F.col("old").isNull(), "insert")
            .otherwise("update")
            .alias("merge_action"),
            F.lit(merge_no).alias("merge_no"),
        )
    )
    books.write(upserts, merge_no)
    action = F.when(F.col("merge_no") == merge_no, F.col("merge_action")).otherwise(
        "keep"
    )
    return books.read().withColumn("merge_action", action).drop("merge_no")
