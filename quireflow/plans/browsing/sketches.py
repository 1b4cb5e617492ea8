"""Approximate metrics using sketches whose size is independent of traffic volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.times import utc_date
from quireflow.plans.catalog import job
from quireflow.plans.terms import VIEW, is_event, is_logged_in
from quireflow.sinks.logs import BatchLog, write_versioned_snapshot
from quireflow.sources.shop import Shop
from quireflow.storage import create_scratch_folder
from quireflow.streaming.jobs import MicroBatchJob

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error under 1%.
VIEWER_SKETCH_BITS = 14

# This many counters keeps each book's count error below 0.025% of total views. A 0.15% threshold
# therefore reports every book with at least 0.2% of views and none with less than 0.1%.
BOOK_COUNTERS = 10_000
HEAVY_HITTER_SHARE = 0.0015
MAX_HEAVY_HITTERS = 1000
SKETCHES_PER_MERGE = 256


@job
def approx_unique_viewers(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Estimate daily and all-time distinct viewers per category.

    Daily sketches are persisted, then merged into all-time rows, which have a null ``view_day``.
    """
    views = (
        Shop(spark, data_dir)
        .read("interactions")
        .filter(is_event(VIEW) & is_logged_in())
    )
    sketches = views.groupBy(
        "categories", utc_date("record_time").alias("view_day")
    ).agg(
        F.count("*").alias("view_count"),
        F.hll_sketch_agg("customer_email", VIEWER_SKETCH_BITS).alias("viewers"),
    )
    daily = write_versioned_snapshot(
        sketches, f"{home or create_scratch_folder(spark, 'job')}/daily-viewers"
    )
    all_time = daily.groupBy("categories").agg(
        F.sum("view_count").alias("view_count"),
        F.hll_union_agg("viewers").alias("viewers"),
    )
    return daily.unionByName(all_time, allowMissingColumns=True).select(
        "categories",
        "view_day",
        "view_count",
        F.hll_sketch_estimate("viewers").alias("approx_viewers"),
    )


class HeavyHitters(MicroBatchJob):
    """Tracks the most viewed books, using a single frequent-items sketch as its only state."""

    def __init__(self, interactions: DataFrame, home: str | None = None):
        super().__init__(interactions.filter(is_event(VIEW)).select("book_id"), home)
        schema = self._sketches(self.records).schema
        self.state = BatchLog(self.spark, f"{self.home}/sketch", schema)

    @staticmethod
    def _sketches(views: DataFrame) -> DataFrame:
        """Build one sketch per group of partitions to avoid merging them all in a single task."""
        merge_group = F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
        return (
            views.withColumn("group", merge_group)
            .groupBy("group")
            .agg(
                F.expr(f"approx_top_k_accumulate(book_id, {BOOK_COUNTERS})").alias(
                    "sketch"
                ),
                F.count("*").alias("total_views"),
            )
            .drop("group")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        partial_sketches = self._sketches(batch).unionByName(
            self.state.newest(batch_id - 1)
        )
        # Spark cannot combine an empty set of sketches. Grouping prevents this in empty tasks.
        merged = partial_sketches.groupBy(F.lit("all")).agg(
            F.expr(f"approx_top_k_combine(sketch, {BOOK_COUNTERS})").alias("sketch"),
            F.sum("total_views").alias("total_views"),
        )
        self.state.append(merged, batch_id)

    def result(self) -> DataFrame:
        top_books = F.inline(
            F.expr(f"approx_top_k_estimate(sketch, {MAX_HEAVY_HITTERS})")
        )
        return (
            self.state.newest()
            .select(top_books.alias("book_id", "approx_views"), "total_views")
            .filter(F.col("approx_views") >= HEAVY_HITTER_SHARE * F.col("total_views"))
        )


@job
def approx_heavy_hitter_books(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Find books with at least 0.2% of all views without maintaining a counter per book."""
    return (
        HeavyHitters(Shop(spark, data_dir).stream("interactions"), home)
        .catch_up()
        .result()
    )
