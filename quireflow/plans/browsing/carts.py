"""Reconstruct shopping carts from the interaction log.

A cart contains a visitor's add-to-cart events up to their next checkout and never expires. Its
zero-based number is the count of preceding checkouts. Records are deduplicated by ``record_key``,
keeping the earliest.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.numbers import total
from quireflow.functions.times import HOUR, MICROSECOND, shift_timestamp, window_index
from quireflow.operators.joins import lookup
from quireflow.operators.ordered import (
    KeyedOrder,
    next_value,
    total_count,
    running_count,
    running_sum,
)
from quireflow.operators.ranking import first_per_key, last_per_key
from quireflow.operators.records import union_all
from quireflow.plans.catalog import job
from quireflow.plans.terms import CART, CHECKOUT, is_event, is_logged_in
from quireflow.sources.schemas import TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.storage import materialize
from quireflow.streaming.deadlines import EventTimeTimers
from quireflow.streaming.regroup import TimelineJob


def cart_steps(interactions: DataFrame) -> DataFrame:
    """Select the interaction columns needed to build carts.

    Only add-to-cart and checkout events from logged-in visitors keep their ``customer_email``.
    Other records are retained with null details, since one may be the earliest for its
    ``record_key`` during deduplication. That key is dropped if the input already has ``is_resend``.
    """
    is_cart_event = is_logged_in() & is_event(CART, CHECKOUT)
    detail_cols = ["customer_email", "book_id", "price"]
    return interactions.select(
        "is_resend" if "is_resend" in interactions.columns else "record_key",
        *[F.when(is_cart_event, F.col(name)).alias(name) for name in detail_cols],
        is_event(CHECKOUT).alias("is_checkout"),
        *TIME_ORDER,
    )


def assemble_carts(events: DataFrame, only_closed: bool = False) -> DataFrame:
    """Aggregate deduplicated events into one row per cart with an added item or a checkout.

    With ``only_closed``, open carts are filtered out before aggregation. Crawlers never check out,
    so their open carts can be very large.
    """
    is_checkout = F.col("is_checkout")
    event_time = F.col("record_time")
    cart_items = F.collect_list(F.when(~is_checkout, F.struct(*TIME_ORDER, "book_id")))

    def aggregate_carts(df: DataFrame, order: KeyedOrder) -> DataFrame:
        counted = order.scan(
            df, so_far=running_count(is_checkout), in_all=total_count(is_checkout)
        )
        numbered = counted.withColumn(
            "cart_no", F.col("so_far") - is_checkout.cast("long")
        )
        if only_closed:
            numbered = numbered.filter(F.col("cart_no") < F.col("in_all"))
        return numbered.groupBy("customer_email", "cart_no").agg(
            F.sort_array(cart_items)["book_id"].alias("book_ids"),
            total(F.when(~is_checkout, F.col("price"))).alias("cart_amount"),
            F.min(F.when(~is_checkout, event_time)).alias("opened_at"),
            F.max(F.when(is_checkout, event_time)).alias("closed_at"),
        )

    return KeyedOrder.sampled(events, ["customer_email"], TIME_ORDER).apart(
        events, aggregate_carts
    )


@job
def cart_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct every non-empty cart, open or closed, with its books in the order added."""
    events = cart_steps(Shop(spark, data_dir).read("interactions"))
    deduplicated = first_per_key(events, ["record_key"], TIME_ORDER).filter(
        is_logged_in()
    )
    carts = assemble_carts(materialize(deduplicated.drop("record_key"), "cart-steps"))
    return carts.filter(F.col("opened_at").isNotNull())


class CartPurchases(TimelineJob):
    """Creates one purchase per checkout. Late checkouts renumber the visitor's later purchases."""

    group = "customer_email"
    result_keys = ("customer_email", "cart_no")
    result_time = "placed_at"
    result_schema = (
        "customer_email string, cart_no bigint, purchase_id string, book_ids array<string>, "
        "packet string, total_amount bigint, placed_at timestamp"
    )

    def __init__(self, interactions: DataFrame, home: str | None = None):
        super().__init__(cart_steps(interactions), home, "record_key")

    def derive(self, facts: DataFrame, batch_id: int) -> DataFrame:
        column_mapping = {"cart_amount": "total_amount", "closed_at": "placed_at"}
        carts = assemble_carts(facts, only_closed=True).withColumnsRenamed(
            column_mapping
        )
        return self._with_id(carts.withColumn("packet", F.lit(None).cast("string")))

    def restarts(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Replay from each visitor's last checkout before the change, which emptied the cart."""
        stored = self.table.matching(changes.select(self.group), batch_id - 1)
        joined = lookup(stored, changes, [self.group], "inner", salt_by=["cart_no"])
        unaffected = joined.filter("placed_at < changed_at")
        restarts = first_per_key(
            unaffected, [self.group], [F.desc("placed_at"), "cart_no"]
        ).select(
            self.group,
            F.col("placed_at").alias("facts_from"),
            shift_timestamp("placed_at", MICROSECOND).alias("results_from"),
            F.col("cart_no").alias("carts_before"),
        )
        return changes.join(restarts, self.group, "left").fillna(0, "carts_before")

    def continued(self, results: DataFrame) -> DataFrame:
        return self._with_id(
            results.withColumn("cart_no", F.expr("cart_no + carts_before"))
        )

    @staticmethod
    def _with_id(carts: DataFrame) -> DataFrame:
        natural_key = F.concat_ws(":", "cart_no", "customer_email")
        return carts.withColumn("purchase_id", F.sha2(natural_key, 256))


@job
def purchases_from_carts(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain one purchase per checkout, with the cart's books and total amount."""
    return (
        CartPurchases(Shop(spark, data_dir).stream("interactions"), home)
        .catch_up()
        .result()
    )


class AbandonedCarts(TimelineJob):
    """Alerts on each add-to-cart event followed by no cart activity for the ``idle`` timeout.

    The table stores the cart state after each visitor's last event in each tumbling window of
    length ``idle``. Alerts are a subset of these rows; the rest are kept as restart points.
    """

    group = "customer_email"
    result_keys = ("customer_email", "record_time")
    result_time = "record_time"
    result_schema = (
        "customer_email string, record_time timestamp, item_count bigint, cart_amount bigint, "
        "is_alert boolean"
    )

    def __init__(
        self, interactions: DataFrame, home: str | None = None, idle: timedelta = HOUR
    ):
        super().__init__(cart_steps(interactions), home, "record_key")
        self.depending_on(idle=idle)
        timer_key_schema = "customer_email string, record_time timestamp"
        self.deadlines = EventTimeTimers(self.spark, self.home, timer_key_schema)
        self.idle = idle
        self.deadline = shift_timestamp("record_time", idle)

    def store_facts(self, batch: DataFrame, batch_id: int) -> None:
        super().store_facts(batch, batch_id)
        cart_adds = self.facts.written(batch_id).filter(~F.col("is_checkout"))
        self.deadlines.advance(
            batch, cart_adds.withColumn("deadline", self.deadline), batch_id
        )

    def touched(self, batch_id: int) -> DataFrame:
        return union_all([super().touched(batch_id), self.deadlines.due(batch_id)])

    def derive(self, facts: DataFrame, batch_id: int) -> DataFrame:
        is_add = ~F.col("is_checkout")
        time = F.col("record_time")
        next_at = F.col("next_at")

        def add_cart_totals(df: DataFrame, order: KeyedOrder) -> DataFrame:
            return order.scan(
                order.scan(
                    df, checkouts=running_count(~is_add), next_at=next_value(time)
                ),
                "checkouts",
                item_count=running_count(is_add),
                cart_amount=running_sum(F.when(is_add, F.col("price")).otherwise(0)),
            )

        states = KeyedOrder.sampled(facts, [self.group], TIME_ORDER).apart(
            facts, add_cart_totals
        )
        last_in_window = ~window_index(time, self.idle).eqNullSafe(
            window_index(next_at, self.idle)
        )
        is_idle = is_add & (next_at.isNull() | (next_at > self.deadline))
        is_alert = is_idle & self.deadlines.has_passed(self.deadline, batch_id)
        return states.filter(last_in_window).withColumn("is_alert", is_alert)

    def restarts(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Replay from after each visitor's last stored event whose deadline precedes the change."""
        stored = self.table.matching(changes.select(self.group), batch_id - 1)
        unaffected = lookup(
            stored, changes, [self.group], "inner", salt_by=["record_time"]
        ).filter(self.deadline < F.col("changed_at"))
        restarts = last_per_key(unaffected, [self.group], ["record_time"]).select(
            self.group,
            shift_timestamp("record_time", MICROSECOND).alias("facts_from"),
            shift_timestamp("record_time", MICROSECOND).alias("results_from"),
            F.struct("item_count", "cart_amount").alias("held"),
        )
        return changes.join(restarts, self.group, "left")

    def continued(self, results: DataFrame) -> DataFrame:
        prior = F.when(F.col("checkouts") == 0, F.col("held"))
        metrics = ("item_count", "cart_amount")
        return results.withColumns(
            {n: F.col(n) + F.coalesce(prior[n], F.lit(0)) for n in metrics}
        )

    def result(self) -> DataFrame:
        alerts = self.table.read().filter("is_alert").drop("is_alert")
        return alerts.withColumnRenamed("record_time", "last_added_at")


@job
def abandoned_cart_alerts(
    spark: SparkSession, data_dir: str, home: str | None = None, idle: timedelta = HOUR
) -> DataFrame:
    """Maintain one alert per idle period of a non-empty cart. Late records can retract alerts."""
    interactions = Shop(spark, data_dir).stream("interactions")
    return AbandonedCarts(interactions, home, idle).catch_up().result()
