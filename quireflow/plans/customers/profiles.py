"""Customer value profiles and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quireflow.functions.times import utc_date
from quireflow.operators.joins import lookup
from quireflow.plans.catalog import job
from quireflow.plans.terms import (
    CUSTOMERS,
    VIEW,
    is_event,
    is_logged_in,
    get_placed_orders,
)
from quireflow.sources.shop import Shop


def buyer_days(purchases: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by customer and UTC day, with ``days_since`` the first order.

    Aggregating first limits each window partition to one row per day, even for frequent buyers.
    """
    return (
        get_placed_orders(purchases)
        .groupBy("customer_id", utc_date("record_time").alias("order_day"))
        .agg(F.count("*").alias("order_count"), F.sum("total_amount").alias("revenue"))
        .withColumn(
            "cohort_day", F.min("order_day").over(Window.partitionBy("customer_id"))
        )
        .withColumn("days_since", F.datediff("order_day", "cohort_day"))
    )


@job
def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of buyers grouped by first order date."""
    activity = (
        buyer_days(Shop(spark, data_dir).read("purchases"))
        .groupBy("cohort_day", "days_since")
        .agg(F.count("*").alias("active_buyers"), F.sum("revenue").alias("revenue"))
    )
    # The whole cohort is active on day 0, so the maximum active buyer count is the cohort size.
    size = (
        F.max("active_buyers")
        .over(Window.partitionBy("cohort_day"))
        .alias("cohort_size")
    )
    return activity.select("cohort_day", "days_since", size, "active_buyers", "revenue")


@job
def customer_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile of views, orders, spending and unpaid orders for each current customer.

    Views are joined on email address, so customers who share one each get its full view count.
    """
    shop = Shop(spark, data_dir)
    payments = (
        shop.read("payments")
        .groupBy(F.col("reference_number").alias("purchase_id"))
        .count()
    )
    order_metrics = (
        get_placed_orders(shop.read("purchases"))
        .join(payments, "purchase_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("total_amount").alias("ordered_amount"),
            F.max("record_time").alias("last_order_at"),
            F.count_if(F.col("count").isNull()).alias("unpaid_orders"),
        )
    )
    view_counts = (
        shop.read("interactions")
        .filter(is_event(VIEW) & is_logged_in())
        .groupBy(F.col("customer_email").alias("email"))
        .agg(F.count_distinct("record_key").alias("view_count"))
    )
    customers = CUSTOMERS.current(shop, "email")
    return (
        lookup(customers, view_counts, ["email"], salt_by=["customer_id"])
        .join(order_metrics, "customer_id", "left")
        .select(*customers.columns, *order_metrics.columns[1:], "view_count")
        .fillna(0, ["order_count", "ordered_amount", "unpaid_orders", "view_count"])
    )
