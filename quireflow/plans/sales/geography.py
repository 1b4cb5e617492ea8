"""Sales by the customer's current location. Unknown customers are grouped under null."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.times import format_utc, window_start
from quireflow.operators.joins import lookup
from quireflow.operators.ordered import running_count, scan
from quireflow.plans.catalog import job
from quireflow.plans.customers.profiles import buyer_days
from quireflow.plans.orders.enrichment import update_enriched_log
from quireflow.plans.terms import CUSTOMERS
from quireflow.sources.schemas import POSITION_COLUMNS, TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.storage import materialize, create_scratch_folder
from quireflow.streaming.jobs import StreamJob, build_window_totals_job

CITY_WINDOW = timedelta(minutes=30)


def build_city_counts_job(
    enriched: DataFrame, home: str | None = None, lateness: timedelta | None = None
) -> StreamJob:
    """Build a job that counts enriched purchase records per window and city."""
    return build_window_totals_job(
        enriched, home, CITY_WINDOW, ["city"], lateness, purchase_count=F.lit(1)
    )


@job
def purchases_per_city_30m(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Maintain a table of purchase record counts per city and 30-minute window.

    Every version and resend of an order is counted; ``revenue_by_geography`` counts it only once.
    """
    home = home or create_scratch_folder(spark, "job")
    enriched_log = update_enriched_log(Shop(spark, data_dir), f"{home}/enrichment")
    return (
        build_city_counts_job(enriched_log.stream(), f"{home}/counts", lateness)
        .catch_up()
        .result()
    )


@job
def city_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the changelog of counts per window and city, with one row per purchase record."""
    shop = Shop(spark, data_dir)
    cities = CUSTOMERS.current(shop, "city")
    enriched = lookup(
        shop.read("purchases"), cities, ["customer_id"], salt_by=POSITION_COLUMNS
    )
    window_key = window_start("record_time", CITY_WINDOW).alias("start")
    records = materialize(enriched.select(window_key, "city", *TIME_ORDER), "located")
    return scan(
        records, ["start", "city"], TIME_ORDER, purchase_count=running_count()
    ).select(
        *POSITION_COLUMNS,
        format_utc("start").alias("window_start"),
        "city",
        "purchase_count",
    )


@job
def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, buyers and revenue per day, country and city, with subtotals.

    Each customer has one location, so daily buyer counts are additive across cities and countries.
    Only the grand total could double-count buyers, so it counts each on their first order day only.
    """
    shop = Shop(spark, data_dir)
    locations = CUSTOMERS.current(shop, "country", "city")
    is_grand_total = F.grouping("order_day") == 1
    group_level = (
        F.when(is_grand_total, "all")
        .when(F.grouping("country") == 1, "day")
        .when(F.grouping("city") == 1, "country")
        .otherwise("city")
    )
    buyer_count = F.when(
        is_grand_total, F.count_if(F.col("days_since") == 0)
    ).otherwise(F.count("*"))
    dimensions = ["order_day", "country", "city"]
    metrics = ["order_count", "buyer_count", "revenue"]
    return (
        buyer_days(shop.read("purchases"))
        .join(locations, "customer_id", "left")
        .rollup(*dimensions)
        .agg(
            group_level.alias("group_level"),
            F.sum("order_count").alias("order_count"),
            buyer_count.alias("buyer_count"),
            F.sum("revenue").alias("revenue"),
        )
        .select("group_level", *dimensions, *metrics)
    )
