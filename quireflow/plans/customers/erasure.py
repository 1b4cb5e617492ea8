"""Erasure of deleted customers' personal data from the stored logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow import storage
from quireflow.functions.text import normalize_text
from quireflow.operators.joins import lookup
from quireflow.operators.ranking import last_per_key
from quireflow.operators.records import select_position_first
from quireflow.plans.catalog import job
from quireflow.plans.terms import CUSTOMERS
from quireflow.sources.schemas import POSITION_COLUMNS, TABLE_SCHEMAS
from quireflow.sources.shop import Shop

_CLEANED_TABLES = ("interactions", CUSTOMERS.snapshot, CUSTOMERS.changes)
_IMAGES = ("before_row", "after_row")


def write_cleaned_copy(shop: Shop, output_dir: str) -> None:
    """Write redacted interactions, customers and customer changes to a new data directory.

    For deleted customers, the snapshot row is dropped and the before and after images are nulled.
    Any email they ever used is nulled in the interactions, unless it now belongs to a current
    customer, and the affected rows are flagged as ``erased``. Log positions are preserved, and
    redacting an already redacted copy changes no values.
    """
    with storage.workspace() as stage:
        latest = last_per_key(
            CUSTOMERS.versions(shop, "email"), [CUSTOMERS.key], CUSTOMERS.order
        )
        is_deleted = F.col("after_row").isNull().alias("is_deleted")
        customers = stage(latest.select(CUSTOMERS.key, is_deleted, "after_row.email"))
        deleted = customers.filter("is_deleted").drop("email")

        deleted_history = lookup(
            CUSTOMERS.envelopes(shop),
            deleted,
            [CUSTOMERS.key],
            "inner",
            POSITION_COLUMNS,
        )
        emails = F.array(*[normalize_text(f"{image}.email") for image in _IMAGES])
        historical_emails = deleted_history.select(
            F.explode(emails).alias("address")
        ).dropna()
        to_erase = historical_emails.subtract(
            customers.select(normalize_text("email")).distinct()
        )
        to_erase = stage(to_erase.withColumn("erased", F.lit(True)))

        normalized = shop.read("interactions").withColumn(
            "address", normalize_text("customer_email")
        )
        interactions = (
            lookup(normalized, to_erase, ["address"], salt_by=POSITION_COLUMNS)
            .drop("address")
            .fillna(False, "erased")
            .withColumn(
                "customer_email", F.when(~F.col("erased"), F.col("customer_email"))
            )
        )
        snapshot = shop.read(CUSTOMERS.snapshot).join(
            deleted, CUSTOMERS.key, "left_anti"
        )
        is_active = F.col("is_deleted").isNull()
        changes = (
            lookup(
                shop.read(CUSTOMERS.changes),
                deleted,
                [CUSTOMERS.key],
                salt_by=POSITION_COLUMNS,
            )
            .withColumns({image: F.when(is_active, F.col(image)) for image in _IMAGES})
            .drop("is_deleted")
        )
        for table, df in zip(_CLEANED_TABLES, (interactions, snapshot, changes)):
            df.write.parquet(f"{output_dir}/{table}.parquet")


@job
def deleted_customer_erasure(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Copy the logs without deleted customers' personal data and return the redacted interactions.

    Logs are append-only, so the output directory is named after their row counts, and a rerun on
    the same logs writes nothing. The data owner must delete the originals and older copies.
    """
    shop = Shop(spark, data_dir)
    row_counts = "-".join(
        f"{shop.read(table).count():012d}" for table in _CLEANED_TABLES
    )
    output_dir = (
        f"{home or storage.create_scratch_folder(spark, 'job')}/cleaned-{row_counts}"
    )
    storage.publish(
        spark, output_dir, lambda staging_dir: write_cleaned_copy(shop, staging_dir)
    )
    reader = spark.read.schema(f"{TABLE_SCHEMAS['interactions']}, erased boolean")
    return select_position_first(reader.parquet(f"{output_dir}/interactions.parquet"))
