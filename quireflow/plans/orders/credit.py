"""Credit holds for orders that would exceed a customer's credit limit.

An accepted order is *open* until the first payment that references it. An order is held if its
amount plus the customer's open amount exceeds the limit. Held orders never count as open, so each
decision depends on the previous ones.
"""

import heapq
import sys
from dataclasses import dataclass, field
from functools import partial
from typing import Self

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.operators.folds import fold_by_key
from quireflow.operators.joins import lookup
from quireflow.operators.records import union_all
from quireflow.plans.catalog import job
from quireflow.sinks.tables import KeyedTable, ResultTable, aggregate_by_key
from quireflow.sources.schemas import LOG_SCHEMA, TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.storage import workspace
from quireflow.streaming.jobs import MicroBatchJob

# Pickle this module by value so executors can use Account without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CREDIT_LIMIT_CENTS = 30_000

_ORDER_SCHEMA = f"purchase_id string, customer_id bigint, total_amount int, paid_at timestamp, {LOG_SCHEMA}"
_DECISION_SCHEMA = "open_orders bigint, open_amount bigint, is_accepted boolean"


@dataclass
class Account:
    """A customer's open order totals. Only orders with a payment time are tracked individually."""

    limit: int
    orders: int = 0
    amount: int = 0
    awaited: list[tuple[int, int]] = field(default_factory=list)

    def place(
        self, placed_at: int, amount: int, paid_at: int | None, is_settled: bool | None
    ) -> tuple[Self, tuple[int, int, bool]]:
        """Accept or hold an order. ``is_settled`` skips the check for an already accepted order."""
        while self.awaited and self.awaited[0][0] <= placed_at:
            self.orders -= 1
            self.amount -= heapq.heappop(self.awaited)[1]
        is_accepted = is_settled or self.amount + amount <= self.limit
        decision = self.orders, self.amount, is_accepted
        if is_accepted:
            self.orders += 1
            self.amount += amount
            if paid_at is not None:
                heapq.heappush(self.awaited, (paid_at, amount))
        return self, decision


def decide_orders(orders: DataFrame, limit: int) -> DataFrame:
    """Add each order's credit decision and its customer's open order totals at that time."""
    inputs = [
        F.unix_micros("record_time"),
        "total_amount",
        F.unix_micros("paid_at"),
        "is_settled",
    ]
    state_factory = partial(Account, limit)
    return fold_by_key(
        orders,
        ["customer_id"],
        TIME_ORDER,
        inputs,
        state_factory,
        Account.place,
        _DECISION_SCHEMA,
    )


class CreditDecisions(MicroBatchJob):
    """Maintains credit decisions, recomputing a customer's later ones when a record arrives late.

    The account state at the time of a change is rebuilt from only the orders that were open then.
    """

    def __init__(
        self,
        purchases: DataFrame,
        payments: DataFrame,
        home: str | None = None,
        limit: int = CREDIT_LIMIT_CENTS,
    ):
        placement = F.struct(*TIME_ORDER, "customer_id", "total_amount").alias(
            "placing"
        )
        payment_times = payments.selectExpr(
            "reference_number AS purchase_id", "record_time AS paid_at"
        )
        super().__init__(
            union_all([purchases.select("purchase_id", placement), payment_times]), home
        )
        self.depending_on(limit=limit)
        self.limit = limit
        keep_earliest = aggregate_by_key(placing=F.min, paid_at=F.min)
        self.orders = KeyedTable(
            self.spark,
            f"{self.home}/orders",
            self.records.schema,
            ["purchase_id"],
            keep_earliest,
        )
        keys = ["customer_id", "purchase_id"]
        self.table = ResultTable(
            self.spark,
            f"{self.home}/table",
            f"{_ORDER_SCHEMA}, {_DECISION_SCHEMA}",
            keys,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.orders.write(batch, batch_id)
        before, after = (
            df.dropna(subset="placing").select("purchase_id", "placing.*", "paid_at")
            for df in self.orders.before_and_after(batch_id)
        )
        after = after.withColumn("is_settled", F.lit(False))
        if self.orders.starts_at(batch_id):
            self.table.upsert(decide_orders(after, self.limit), batch_id)
            return

        record_time = F.col("record_time")
        changed_at = F.col("changed_at")
        was_open = F.col("is_accepted") & F.coalesce(
            F.col("paid_at") > changed_at, F.lit(True)
        )
        with workspace() as stage:
            after = stage(after)
            by_customer = union_all([before, after]).groupBy("customer_id")
            changes = stage(by_customer.agg(F.min(record_time).alias("changed_at")))
            stored = self.table.matching(changes.select("customer_id"), batch_id - 1)
            stored = lookup(
                stored, changes, ["customer_id"], "inner", salt_by=["purchase_id"]
            )
            to_replay = stored.withColumn("is_settled", record_time < changed_at)
            to_replay = stage(to_replay.filter(~F.col("is_settled") | was_open))
            unchanged = to_replay.join(after, "purchase_id", "left_anti").select(
                *after.columns
            )
            decisions = decide_orders(unchanged.unionByName(after), self.limit)
            is_recomputed = ~F.col("is_settled")
            self.table.replace(
                to_replay.filter(is_recomputed),
                decisions.filter(is_recomputed),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "purchase_id",
            "customer_id",
            F.col("record_time").alias("placed_at"),
            "total_amount",
            "open_orders",
            "open_amount",
            F.when(F.col("is_accepted"), "accept").otherwise("hold").alias("decision"),
        )


@job
def credit_limit_holds(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    limit: int = CREDIT_LIMIT_CENTS,
) -> DataFrame:
    """Accept or hold each order based on its customer's open amount and a credit limit in cents."""
    shop = Shop(spark, data_dir)
    decisions = CreditDecisions(
        shop.stream("purchases"), shop.stream("payments"), home, limit
    )
    return decisions.catch_up().result()
