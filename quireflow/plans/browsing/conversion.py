"""Conversion funnel and view-to-purchase attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.times import DAY, MICROSECOND, shift_timestamp
from quireflow.operators.joins import lookup
from quireflow.operators.ordered import KeyedOrder, next_value, latest, running_sum
from quireflow.operators.records import union_all
from quireflow.plans.catalog import job
from quireflow.plans.orders.lines import get_orders_with_email
from quireflow.plans.terms import CART, CHECKOUT, VIEW, is_event, is_logged_in
from quireflow.sources.schemas import POSITION_COLUMNS, TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.storage import materialize

JOURNEY_KEY = ("customer_email", "book_id")


@job
def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the journeys per category that reach each funnel stage: view, cart and checkout.

    A journey is one visitor's interactions with one book, starting at the first view. It counts as
    ordered if an add-to-cart event falls between that view and the visitor's last checkout. Only
    the latest add before that checkout matters, so a single aggregation covers every stage.
    """
    interactions = Shop(spark, data_dir).read("interactions").filter(is_logged_in())
    event_time = F.col("record_time")
    last_checkouts = (
        interactions.filter(is_event(CHECKOUT))
        .groupBy("customer_email")
        .agg(F.max(event_time).alias("last_checkout"))
    )
    adds = interactions.filter(is_event(CART))
    add_times = lookup(
        adds, last_checkouts, ["customer_email"], salt_by=POSITION_COLUMNS
    ).select(
        *JOURNEY_KEY,
        event_time.alias("added_at"),
        F.when(event_time <= F.col("last_checkout"), event_time).alias("bought_at"),
    )
    views = interactions.filter(is_event(VIEW)).select(
        *JOURNEY_KEY, F.struct(*TIME_ORDER, "categories").alias("view")
    )
    journeys = (
        views.unionByName(add_times, allowMissingColumns=True)
        .groupBy(*JOURNEY_KEY)
        .agg(
            F.min("view").alias("view"),
            F.max("added_at").alias("added_at"),
            F.max("bought_at").alias("bought_at"),
        )
        .filter(F.col("view").isNotNull())
    )
    return journeys.groupBy("view.categories").agg(
        F.count("*").alias("viewed"),
        F.count_if(F.col("added_at") >= F.col("view.record_time")).alias("carted"),
        F.count_if(F.col("bought_at") >= F.col("view.record_time")).alias("ordered"),
    )


def with_recent_views(
    events: DataFrame, views: DataFrame, keys: tuple[str, ...], lookback: timedelta
) -> DataFrame:
    """Add ``view_count`` and ``last_view_at`` from views matching ``keys`` in the lookback window.

    Duplicate views count once. Each view is active from its record time until the lookback expires
    or a duplicate supersedes it. The count is a running sum of +1 and -1 deltas emitted at the
    start and end of these intervals.
    """
    time = F.col("record_time")
    matched_views = lookup(
        views.select(*keys, "record_key", *TIME_ORDER),
        events.select(*keys).distinct(),
        keys,
        "left_semi",
        salt_by=POSITION_COLUMNS,
    )
    matched_views = materialize(matched_views, "views").withColumn(
        "is_event", F.lit(False)
    )
    targets = events.withColumn("is_event", F.lit(True))
    order = KeyedOrder.sampled(
        union_all([targets, matched_views]),
        keys,
        ["record_time", "is_event", *POSITION_COLUMNS],
    )

    expiry = F.least("resent_at", shift_timestamp(time, lookback + MICROSECOND))
    endpoints = F.stack(
        F.lit(2), *(time, F.lit(1), time), *(expiry, F.lit(-1), F.lit(None))
    )
    deltas = order.scan(matched_views, "record_key", resent_at=next_value(time)).select(
        *keys,
        *POSITION_COLUMNS,
        "is_event",
        endpoints.alias("record_time", "step", "viewed_at"),
    )
    timeline = order.scan(
        union_all([targets, deltas]),
        in_force=running_sum(F.col("step")),
        viewed_at=latest(F.col("viewed_at")),
    )
    return timeline.filter("is_event").select(
        *events.columns,
        F.coalesce("in_force", F.lit(0)).alias("view_count"),
        F.when(F.col("in_force") > 0, F.col("viewed_at")).alias("last_view_at"),
    )


@job
def view_to_purchase_attribution(
    spark: SparkSession, data_dir: str, lookback: timedelta = DAY
) -> DataFrame:
    """Attribute each ordered book to the buyer's views of it within ``lookback`` before the order.

    Views are matched on the buyer's email address as of the order time.
    """
    shop = Shop(spark, data_dir)
    book_id = F.explode(F.array_distinct("book_ids")).alias("book_id")
    order_lines = (
        get_orders_with_email(shop)
        .select("purchase_id", "customer_email", book_id, *TIME_ORDER)
        .dropna(subset="book_id")
    )
    views = shop.read("interactions").filter(is_event(VIEW) & is_logged_in())
    return with_recent_views(order_lines, views, JOURNEY_KEY, lookback).select(
        "purchase_id", "book_id", "view_count", "last_view_at"
    )
