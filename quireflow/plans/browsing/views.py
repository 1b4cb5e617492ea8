"""Streaming aggregations of book views."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.times import to_micros, format_utc, window_index
from quireflow.operators.joins import lookup
from quireflow.operators.ranking import top_per_key
from quireflow.plans.catalog import job
from quireflow.plans.terms import BOOKS, VIEW, TableReader, is_event
from quireflow.sinks.tables import KeyedTable, ResultTable, aggregate_by_key
from quireflow.sources.schemas import POSITION_COLUMNS
from quireflow.sources.shop import Shop
from quireflow.storage import staged
from quireflow.streaming.jobs import MicroBatchJob, StreamJob, build_window_totals_job

VIEW_WINDOW = timedelta(seconds=30)


def category_views(
    interactions: DataFrame, home: str | None = None, lateness: timedelta | None = None
) -> StreamJob:
    """Build a job that counts views per window and unsplit ``categories`` value."""
    views = interactions.filter(is_event(VIEW))
    return build_window_totals_job(
        views, home, VIEW_WINDOW, ["categories"], lateness, num_views=F.lit(1)
    )


@job
def views_per_category_30s(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Maintain view counts per category in 30-second tumbling windows."""
    interactions = Shop(spark, data_dir).stream("interactions")
    return category_views(interactions, home, lateness).catch_up().result()


class TitleViews(MicroBatchJob):
    """Counts views per title and emits the updated count for each title in a batch.

    ``books`` is called on every batch to get current titles. Views are pre-aggregated by book
    before the lookup, so popular books do not skew the join.
    """

    def __init__(
        self, interactions: DataFrame, books: TableReader, home: str | None = None
    ):
        super().__init__(interactions.filter(is_event(VIEW)).select("book_id"), home)
        self.books = books
        self.table = ResultTable(
            self.spark,
            f"{self.home}/table",
            "title string, view_count bigint",
            ["title"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        book_counts = batch.groupBy("book_id").agg(F.count("*").alias("view_count"))
        with_titles = lookup(
            book_counts, self.books(book_counts.select("book_id")), ["book_id"]
        )
        with staged(with_titles.select("title", "view_count")) as batch_counts:
            previous_counts = self.table.matching(
                batch_counts.select("title"), batch_id - 1
            )
            by_title = batch_counts.unionByName(previous_counts).groupBy("title")
            self.table.upsert(
                by_title.agg(F.sum("view_count").alias("view_count")), batch_id
            )

    def result(self) -> DataFrame:
        return self.table.read()


@job
def views_per_title(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain a running view count per current title. Unknown books count under a null title."""
    shop = Shop(spark, data_dir)
    count_job = TitleViews(
        shop.stream("interactions"), lambda _: BOOKS.current(shop, "title"), home
    )
    return count_job.catch_up().result()


@job
def interaction_with_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each interaction with the current book record, keeping unmatched interactions."""
    shop = Shop(spark, data_dir)
    interactions = shop.read("interactions").select(
        *POSITION_COLUMNS, "book_id", "event_type", F.col("price").alias("shown_price")
    )
    books = BOOKS.current(shop).select(F.lit(True).alias("book_found"), "*")
    return lookup(interactions, books, ["book_id"], salt_by=POSITION_COLUMNS).fillna(
        False, "book_found"
    )


class TrendingBooks(MicroBatchJob):
    """Ranks the most viewed books in each sliding window.

    Views are pre-aggregated into non-overlapping *panes*, each one slide long. Window counts are
    summed from their panes, and only windows with a pane updated by the batch are re-ranked.
    """

    def __init__(
        self,
        interactions: DataFrame,
        home: str | None = None,
        width: timedelta = timedelta(minutes=30),
        slide: timedelta = timedelta(minutes=5),
        places: int = 3,
    ):
        if width % slide:
            raise ValueError("a window must be a whole number of slides wide")
        views = interactions.filter(is_event(VIEW)).select(
            window_index("record_time", slide).alias("pane"),
            "book_id",
            F.lit(1).cast("long").alias("view_count"),
        )
        super().__init__(views, home)
        self.depending_on(width=width, slide=slide, places=places)
        self.slide = slide
        self.panes_per_window = width // slide
        self.places = places
        self.panes = KeyedTable(
            self.spark,
            f"{self.home}/panes",
            views.schema,
            ["pane", "book_id"],
            aggregate_by_key(view_count=F.sum),
        )
        self.table = ResultTable(
            self.spark,
            f"{self.home}/table",
            "window_start string, view_rank int, book_id string, view_count bigint",
            ["window_start", "view_rank"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.panes.write(batch, batch_id)
        updated_panes = self.panes.written(batch_id)
        if self.panes.starts_at(batch_id):
            counts = self._window_counts(updated_panes)
        else:
            windows = updated_panes.select(
                self._neighbours("pane", -1).alias("window")
            ).distinct()
            required_panes = windows.select(self._neighbours("window", 1).alias("pane"))
            candidate_counts = self._window_counts(
                self.panes.matching(required_panes, batch_id)
            )
            counts = lookup(candidate_counts, windows, ["window"], "left_semi")
        order_by = [F.desc("view_count"), "book_id"]
        top_books = top_per_key(counts, ["window"], order_by, self.places, "view_rank")
        window_start = F.timestamp_micros(F.col("window") * to_micros(self.slide))
        self.table.upsert(
            top_books.withColumn("window_start", format_utc(window_start)), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _window_counts(self, panes: DataFrame) -> DataFrame:
        # Repartition before exploding into windows to shuffle at most one row per book and pane.
        exploded = panes.repartition("book_id").withColumn(
            "window", self._neighbours("pane", -1)
        )
        return exploded.groupBy("window", "book_id").agg(
            F.sum("view_count").alias("view_count")
        )

    def _neighbours(self, index_col: str, direction: int) -> Column:
        """Explode a pane into its windows (``direction`` -1) or a window into its panes (+1)."""
        end_index = F.col(index_col) + direction * (self.panes_per_window - 1)
        return F.explode(F.sequence(index_col, end_index))


@job
def trending_books_sliding(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain the three most viewed books per 30-minute window, sliding every five minutes."""
    return (
        TrendingBooks(Shop(spark, data_dir).stream("interactions"), home)
        .catch_up()
        .result()
    )
