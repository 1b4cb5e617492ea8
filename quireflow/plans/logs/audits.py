"""Event log audits for choosing safe lateness bounds and join band widths."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.numbers import total
from quireflow.functions.times import shift_timestamp, format_utc, window_start
from quireflow.operators.bands import Band, band_sums
from quireflow.operators.records import union_all, with_log_clock
from quireflow.plans.browsing.views import VIEW_WINDOW
from quireflow.plans.catalog import job
from quireflow.plans.terms import (
    DELIVERED,
    UNDERWAY,
    VIEW,
    has_status,
    is_event,
    filter_unshipped,
)
from quireflow.sources.schemas import TIME_ORDER
from quireflow.sources.shop import Shop

EVENT_LOGS = ("interactions", "purchases", "payments", "shipments")
CANDIDATE_BAND_SECONDS = (60, 300, 1800, 3600, 86400)


@job
def log_health_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure missing offsets and lateness in every partition of the four event logs.

    Lateness is how far a record's event time lags the maximum seen so far in its partition.
    """
    shop = Shop(spark, data_dir)
    records = union_all(
        shop.read(log).select(F.lit(log).alias("log_name"), *TIME_ORDER)
        for log in EVENT_LOGS
    )
    lateness_ms = F.unix_millis("log_clock") - F.unix_millis("record_time")
    first_offset = F.min("log_offset")
    last_offset = F.max("log_offset")
    return (
        with_log_clock(records, "log_name")
        .groupBy("log_name", "log_partition")
        .agg(
            F.count("*").alias("record_count"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - first_offset + 1 - F.count("*")).alias("missing_offsets"),
            F.count_if(lateness_ms > 0).alias("late_count"),
            F.greatest(F.max(lateness_ms), F.lit(0)).alias("max_lateness_ms"),
        )
    )


@job
def late_window_updates(
    spark: SparkSession, data_dir: str, bound: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Report view counts updated by late records, and how many a lateness ``bound`` would drop.

    A view is late if its partition's maximum event time had already reached the end of its window.
    """
    records = Shop(spark, data_dir).read("interactions")
    projected = records.select(
        is_event(VIEW).alias("is_view"), "categories", *TIME_ORDER
    )

    def count_late_views(grace_period: timedelta) -> Column:
        return F.count_if(
            F.col("log_clock")
            >= shift_timestamp("window_start", VIEW_WINDOW + grace_period)
        )

    return (
        with_log_clock(projected)
        .filter("is_view")
        .withColumn("window_start", window_start("record_time", VIEW_WINDOW))
        .groupBy("window_start", "categories")
        .agg(
            F.count("*").alias("num_views"),
            count_late_views(timedelta(0)).alias("late_views"),
            count_late_views(bound).alias("beyond_bound_views"),
        )
        .filter(F.col("late_views") > 0)
        .withColumn("window_start", format_utc("window_start"))
    )


def compute_band_coverage(
    left: DataFrame, right: DataFrame, join_key: str, band_seconds: Sequence[int]
) -> DataFrame:
    """Count the matched left records and the joined pairs for each band width."""
    bands = {
        f"within_{seconds}": (F.lit(1), Band.around(timedelta(seconds=seconds)))
        for seconds in band_seconds
    }
    band_metrics = [
        F.struct(
            F.lit(seconds).alias("band_seconds"),
            F.count("*").alias("left_count"),
            F.count_if(F.col(match_count_column) > 0).alias("matched_count"),
            total(match_count_column).alias("pair_count"),
        )
        for seconds, match_count_column in zip(band_seconds, bands)
    ]
    match_counts = band_sums(
        left.select(join_key, *TIME_ORDER), right, [join_key], **bands
    )
    return match_counts.agg(F.array(*band_metrics).alias("bands")).select(
        F.inline("bands")
    )


@job
def join_band_coverage(
    spark: SparkSession,
    data_dir: str,
    band_seconds: Sequence[int] = CANDIDATE_BAND_SECONDS,
) -> DataFrame:
    """Count the payments and deliveries that a band join would match at each candidate width."""
    shop = Shop(spark, data_dir)
    payments = shop.read("payments").withColumnRenamed(
        "reference_number", "purchase_id"
    )
    shipments = shop.read("shipments")
    delivered = shipments.filter(has_status(DELIVERED))
    underway = shipments.filter(has_status(UNDERWAY))
    joins = {
        "payment": (filter_unshipped(shop.read("purchases")), payments, "purchase_id"),
        "delivery": (delivered, underway, "packet"),
    }
    return union_all(
        compute_band_coverage(*join_args, band_seconds).select(
            F.lit(name).alias("join_name"), "*"
        )
        for name, join_args in joins.items()
    )


@job
def reference_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned IDs, which events reference but no source contains, with their record counts."""
    shop = Shop(spark, data_dir)

    def read_ids(table: str, id_column: Column | str) -> DataFrame:
        ids = shop.read(table).select(id_column).toDF("missing_id").dropna()
        return ids.select(F.col("missing_id").cast("string"))

    book_ids = [
        read_ids("inventory_books", "book_id"),
        read_ids("book_changes", "book_id"),
    ]
    customer_ids = [
        read_ids("crm_customers", "customer_id"),
        read_ids("customer_changes", "customer_id"),
    ]
    purchase_ids = [read_ids("purchases", "purchase_id")]
    packet_ids = [read_ids("purchases", "packet")]
    checks = {
        "interaction_book": (read_ids("interactions", "book_id"), book_ids),
        "purchase_book": (
            read_ids("purchases", F.explode(F.array_distinct("book_ids"))),
            book_ids,
        ),
        "purchase_customer": (read_ids("purchases", "customer_id"), customer_ids),
        "payment_purchase": (read_ids("payments", "reference_number"), purchase_ids),
        "shipment_packet": (read_ids("shipments", "packet"), packet_ids),
    }
    # One aggregation replaces five anti-joins, so hot keys on either side are partially aggregated
    # before the shuffle.
    id_occurrences = union_all(
        union_all(
            [foreign_keys.withColumn("is_use", F.lit(True)), *parent_keys]
        ).withColumn("check_name", F.lit(name))
        for name, (foreign_keys, parent_keys) in checks.items()
    )
    return (
        id_occurrences.groupBy("check_name", "missing_id")
        .agg(F.count("is_use").alias("record_count"), F.count("*").alias("mentions"))
        .filter(F.col("record_count") == F.col("mentions"))
        .drop("mentions")
    )
