"""Bank transactions and their reconciliation against the full order history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.numbers import floor_divide, total
from quireflow.functions.times import DAY, to_micros
from quireflow.operators.joins import lookup
from quireflow.operators.ranking import first_per_key
from quireflow.plans.catalog import job
from quireflow.plans.terms import get_latest_orders, get_latest_payments
from quireflow.sinks.tables import keep_last
from quireflow.sources.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.streaming.jobs import StreamJob, TableJob, build_window_totals_job

PAYMENT_WINDOW = timedelta(seconds=5)


def payment_table(payments: DataFrame, home: str | None = None) -> TableJob:
    """Build a job that keeps the latest record for each transaction, by arrival order."""
    return TableJob(payments, home, ["transaction_id"], keep_last(ARRIVAL_ORDER))


@job
def payment_table_latest(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert the payment log into a table, applying corrections and deduplicating resends."""
    table = (
        payment_table(Shop(spark, data_dir).stream("payments"), home)
        .catch_up()
        .result()
    )
    paid_at = F.timestamp_millis("paid_ms").alias("paid_at")
    return table.select(
        "transaction_id", "reference_number", paid_at, "amount", "record_time"
    )


def payment_totals(
    payments: DataFrame, home: str | None = None, lateness: timedelta | None = None
) -> StreamJob:
    """Build a job that sums the amounts of all payment records per window."""
    return build_window_totals_job(
        payments, home, PAYMENT_WINDOW, [], lateness, total_amount=F.col("amount")
    )


@job
def payment_totals_5s(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Maintain a table of the total payment amount per 5-second window."""
    payments = Shop(spark, data_dir).stream("payments")
    return payment_totals(payments, home, lateness).catch_up().result()


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Return the transaction count and total amount paid for each ``purchase_id``."""
    return (
        get_latest_payments(payments)
        .groupBy(F.col("reference_number").alias("purchase_id"))
        .agg(F.count("*").alias("payment_count"), F.sum("amount").alias("paid_amount"))
    )


@job
def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orders and transactions as settled, unpaid, underpaid, overpaid or unmatched."""
    shop = Shop(spark, data_dir)
    orders = get_latest_orders(shop.read("purchases")).select(
        "purchase_id", "total_amount"
    )
    total_amount = F.col("total_amount")
    paid_amount = F.col("paid_amount")
    outcome = (
        F.when(total_amount.isNull(), "no_order")
        .when(paid_amount == total_amount, "settled")
        .when(F.col("payment_count") == 0, "unpaid")
        .when(paid_amount < total_amount, "underpaid")
        .otherwise("overpaid")
    )
    return (
        orders.join(
            aggregate_payments_by_order(shop.read("payments")), "purchase_id", "full"
        )
        .fillna(0, ["payment_count", "paid_amount"])
        .withColumn("outcome", outcome)
        .withColumnRenamed("purchase_id", "reference")
    )


@job
def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outstanding amounts by order age in days, as of the latest purchase record."""
    shop = Shop(spark, data_dir)
    purchases = shop.read("purchases")
    orders = purchases.groupBy("purchase_id").agg(
        F.max_by("total_amount", F.struct(*ARRIVAL_ORDER)).alias("total_amount"),
        F.min("record_time").alias("placed_at"),
    )
    as_of_time = purchases.agg(F.max("record_time")).scalar()
    age_days = floor_divide(
        F.unix_micros(as_of_time) - F.unix_micros("placed_at"), to_micros(DAY)
    )
    amount_due = F.col("total_amount") - F.coalesce("paid_amount", F.lit(0))
    return (
        orders.join(
            aggregate_payments_by_order(shop.read("payments")), "purchase_id", "left"
        )
        .select(age_days.cast("int").alias("age_days"), amount_due.alias("owed"))
        .filter(F.col("owed") > 0)
        .groupBy("age_days")
        .agg(F.count("*").alias("order_count"), F.sum("owed").alias("amount_due"))
    )


@job
def shipped_before_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were assigned their first packet before they were paid in full."""
    shop = Shop(spark, data_dir)
    packed = shop.read("purchases").filter(F.col("packet").isNotNull())
    shipped = first_per_key(packed, ["purchase_id"], TIME_ORDER).select(
        "purchase_id",
        "packet",
        F.col("record_time").alias("shipped_at"),
        "total_amount",
    )
    payments = get_latest_payments(shop.read("payments")).select(
        F.col("reference_number").alias("purchase_id"), "amount", *TIME_ORDER
    )
    prepaid_amount = F.when(
        F.col("record_time") <= F.col("shipped_at"), F.col("amount")
    )
    # Keep payments on the left of the join so that orders with many payments (skew) can be salted.
    return (
        lookup(payments, shipped, ["purchase_id"], "inner", salt_by=POSITION_COLUMNS)
        .unionByName(shipped, allowMissingColumns=True)
        .groupBy(*shipped.columns)
        .agg(
            total(prepaid_amount).alias("paid_by_then"),
            total("amount").alias("paid_in_all"),
        )
        .filter(F.col("paid_by_then") < F.col("total_amount"))
    )
