"""Order line items: denormalization and auditing of order totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.numbers import total
from quireflow.operators.joins import as_of_join, lookup
from quireflow.operators.ranking import last_per_key
from quireflow.operators.records import union_all
from quireflow.plans.catalog import job
from quireflow.plans.terms import (
    BOOKS,
    CARRIER_ORDER,
    CHECKOUT,
    CUSTOMERS,
    get_latest_orders,
    get_placed_orders,
    filter_unshipped,
)
from quireflow.sinks.logs import write_versioned_snapshot
from quireflow.sources.schemas import TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.storage import materialize, create_scratch_folder

BOOK_FIELDS = ("book_id", "title", "authors", "categories", "price")


def explode_order_lines(orders: DataFrame) -> DataFrame:
    """Return one row per copy with a 1-based ``line_no``. Empty orders keep one null line."""
    lines = orders.select(
        "*", F.posexplode_outer("book_ids").alias("line_no", "book_id")
    )
    return lines.withColumn("line_no", F.col("line_no") + 1).drop("book_ids")


def get_orders_with_email(shop: Shop) -> DataFrame:
    """Return each order as originally placed, with the ``customer_email`` as of that time."""
    orders = get_placed_orders(shop.read("purchases")).drop("packet", "total_amount")
    with_email = as_of_join(orders, CUSTOMERS.versions(shop, "email"), "customer_id")
    return materialize(
        with_email.withColumnRenamed("email", "customer_email"), "orders"
    )


@job
def denormalize_order_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a checkout interaction per order line, with point-in-time customer and book data."""
    shop = Shop(spark, data_dir)
    lines = explode_order_lines(get_orders_with_email(shop)).filter(
        F.col("line_no").isNotNull()
    )
    return as_of_join(lines, BOOKS.versions(shop), "book_id").select(
        "purchase_id",
        "line_no",
        "record_time",
        "customer_email",
        *BOOK_FIELDS,
        F.lit(CHECKOUT).alias("event_type"),
    )


@job
def purchase_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total differs from the sum of their book prices at order time.

    Also includes orders with a book that had no price then, since their total cannot be verified.
    """
    shop = Shop(spark, data_dir)
    lines = explode_order_lines(
        get_placed_orders(shop.read("purchases")).drop("packet", "customer_id")
    )
    is_unpriced = F.col("line_no").isNotNull() & F.col("price").isNull()
    return (
        as_of_join(lines, BOOKS.versions(shop, "price"), "book_id")
        .groupBy("purchase_id", "total_amount")
        .agg(
            total("price").alias("expected_amount"),
            (F.col("total_amount") - total("price")).alias("difference"),
            F.count_if(is_unpriced).alias("unpriced_items"),
        )
        .filter((F.col("difference") != 0) | (F.col("unpriced_items") > 0))
    )


@job
def denormalized_purchases(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write one nested document per order, with current book details and latest shipment status."""
    shop = Shop(spark, data_dir)
    orders = materialize(get_latest_orders(shop.read("purchases")), "orders")
    latest_statuses = last_per_key(shop.read("shipments"), ["packet"], CARRIER_ORDER)
    packed = orders.filter(F.col("packet").isNotNull())
    with_status = lookup(
        packed, latest_statuses.drop(*TIME_ORDER), ["packet"], salt_by=["purchase_id"]
    )
    header_columns = ["purchase_id", "packet", "status", "status_ms", "total_amount"]
    lines = explode_order_lines(
        union_all([with_status, filter_unshipped(orders)]).select(
            *header_columns, "book_ids"
        )
    )
    line = F.struct("line_no", F.struct(*BOOK_FIELDS).alias("book"))
    sorted_lines = F.sort_array(
        F.collect_list(F.when(F.col("line_no").isNotNull(), line))
    )
    documents = (
        lookup(
            lines, BOOKS.current(shop), ["book_id"], salt_by=["purchase_id", "line_no"]
        )
        .groupBy(*header_columns)
        .agg(sorted_lines["book"].alias("books"))
        .select("purchase_id", "books", *header_columns[1:])
    )
    return write_versioned_snapshot(
        documents, f"{home or create_scratch_folder(spark, 'job')}/documents"
    )
