"""Table history, point-in-time queries and CDC log integrity checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.operators.changes import (
    chain_problems,
    field_changes,
    unwrap,
    validity_periods,
)
from quireflow.operators.joins import as_of_join
from quireflow.operators.ranking import last_per_key
from quireflow.plans.catalog import job
from quireflow.plans.terms import (
    BOOKS,
    CART,
    CUSTOMERS,
    DEFAULT_AS_OF_TIME,
    VIEW,
    is_event,
)
from quireflow.sinks.logs import write_versioned_snapshot
from quireflow.sources.schemas import POSITION_COLUMNS, TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.storage import materialize, create_scratch_folder


@job
def customer_history(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write every version of each customer with its validity interval (SCD Type 2)."""
    versions = CUSTOMERS.versions(Shop(spark, data_dir))
    periods = validity_periods(versions, "customer_id", "after_row", "version_no")
    history = unwrap(periods, "customer_id", "version_no", "valid_from", "valid_to")
    return write_versioned_snapshot(
        history, f"{home or create_scratch_folder(spark, 'job')}/history"
    )


@job
def customers_at_time(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Reconstruct the customer table as of ``moment`` (inclusive)."""
    time = F.col("record_time")
    versions = CUSTOMERS.versions(Shop(spark, data_dir)).filter(
        time.isNull() | (time <= moment)
    )
    return unwrap(last_per_key(versions, ["customer_id"], TIME_ORDER), "customer_id")


@job
def book_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's constant-price periods with their view and add-to-cart counts."""
    shop = Shop(spark, data_dir)
    prices = BOOKS.versions(shop, "price").select(
        "book_id", "after_row.price", *TIME_ORDER
    )
    periods = materialize(
        validity_periods(prices, "book_id", "price", "period_no"), "periods"
    )
    period_starts = periods.select(
        "book_id",
        F.col("valid_from").alias("record_time"),
        F.struct("period_no", "valid_to").alias("after_row"),
    )
    interactions = (
        shop.read("interactions")
        .filter(is_event(VIEW, CART))
        .select("book_id", is_event(VIEW).alias("is_view"), *TIME_ORDER)
    )
    counts = (
        as_of_join(interactions, period_starts, "book_id")
        .filter(F.col("valid_to").isNull() | (F.col("record_time") < F.col("valid_to")))
        .groupBy("book_id", "period_no")
        .agg(
            F.count_if("is_view").alias("view_count"),
            F.count_if(~F.col("is_view")).alias("cart_count"),
        )
    )
    metric_cols = ["view_count", "cart_count"]
    return (
        periods.join(counts, ["book_id", "period_no"], "left")
        .fillna(0, metric_cols)
        .select("book_id", "period_no", "price", "valid_from", "valid_to", *metric_cols)
    )


@job
def customer_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail with the old and new value of each changed customer field."""
    return field_changes(Shop(spark, data_dir).read("customer_changes")).select(
        *POSITION_COLUMNS,
        "field_name",
        "customer_id",
        "record_time",
        "old_value",
        "new_value",
    )


@job
def cdc_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find book changes that were replayed or whose before image indicates a missed change."""
    problems = chain_problems(BOOKS.envelopes(Shop(spark, data_dir)), "book_id")
    return problems.select(*POSITION_COLUMNS, "book_id", "op", "problem")
