"""Outstanding balance: unshipped purchase totals minus payments matched within a time window.

A purchase record without a packet *matches* each payment record that references it and falls within
the window before or after it. Records are not deduplicated. The balance is the sum of purchase
totals minus the amount of every match, and a purchase is unpaid until it has a match. A partial
payment therefore clears a purchase but leaves a balance; one outside the window clears nothing.
"""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.numbers import total
from quireflow.operators.bands import Band, band_join, band_sums
from quireflow.operators.ordered import running_count, running_sum, scan
from quireflow.operators.records import union_all
from quireflow.plans.catalog import job
from quireflow.plans.terms import MATCH_WINDOW, filter_unshipped
from quireflow.sinks.logs import RunningAggregateLog, write_versioned_snapshot
from quireflow.sinks.tables import ResultTable
from quireflow.sources.schemas import POSITION_COLUMNS, TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.storage import materialize, create_scratch_folder, staged
from quireflow.streaming.matching import MatchingJob

logger = logging.getLogger(__name__)


def _select_debts(purchases: DataFrame) -> DataFrame:
    amount = F.col("total_amount").cast("long").alias("amount")
    return filter_unshipped(purchases).select(
        "purchase_id", "customer_id", amount, *TIME_ORDER
    )


def _select_credits(payments: DataFrame) -> DataFrame:
    purchase_id = F.col("reference_number").alias("purchase_id")
    return payments.select(purchase_id, F.col("amount").cast("long"), *TIME_ORDER)


def union_debts_and_credits(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Union unshipped purchases with payments, flagging the purchases with ``is_debt``."""
    sources = {True: _select_debts(purchases), False: _select_credits(payments)}
    return union_all(
        df.withColumn("is_debt", F.lit(is_debt)) for is_debt, df in sources.items()
    )


def match_debts_to_payments(shop: Shop, within: timedelta) -> DataFrame:
    """Return unshipped purchase records with the count and total amount of matching payments."""
    band = Band.around(within)
    return band_sums(
        _select_debts(shop.read("purchases")),
        _select_credits(shop.read("payments")),
        ["purchase_id"],
        matches=(F.lit(1), band),
        paid=(F.col("amount"), band),
    )


class OutstandingPayments(MatchingJob):
    """Maintains the balance, logged after each batch, and a table of unpaid purchase records.

    An unmatched purchase is inserted in the batch it arrives in, and deleted when a match arrives.
    """

    def __init__(
        self,
        purchases: DataFrame,
        payments: DataFrame,
        home: str | None = None,
        within: timedelta = MATCH_WINDOW,
    ):
        super().__init__(
            union_debts_and_credits(purchases, payments), home, "purchase_id", within
        )
        self.balance = RunningAggregateLog(
            self.spark, f"{self.home}/outstanding-amount", "amount bigint", total
        )
        self.unpaid = ResultTable(
            self.spark,
            f"{self.home}/unpaid",
            _select_debts(purchases).schema,
            POSITION_COLUMNS,
        )

    def settle(self, records: DataFrame, batch_id: int) -> None:
        is_new, amount = F.col("is_new"), F.col("amount")
        match_totals = band_sums(
            records.filter("is_debt"),
            records.filter(~F.col("is_debt")),
            ["purchase_id"],
            matches=(F.lit(1), self.band),
            paid=(amount, self.band),
            new_matches=(is_new.cast("int"), self.band),
            newly_paid=(F.when(is_new, amount), self.band),
        )
        balance_delta = F.when(is_new, amount - F.col("paid")).otherwise(
            -F.col("newly_paid")
        )
        is_new_unpaid = is_new & (F.col("matches") == 0)
        is_cleared = (
            ~is_new
            & (F.col("matches") > 0)
            & (F.col("matches") == F.col("new_matches"))
        )
        with staged(match_totals) as debts:
            self.unpaid.upsert(
                debts.filter(is_new_unpaid | is_cleared), batch_id, withdrawn=is_cleared
            )
            self.balance.add(debts.select(balance_delta.alias("amount")), batch_id)
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "outstanding: %d cents", self.balance.read(batch_id).first().amount
            )

    def result(self) -> DataFrame:
        outputs = {"balance": self.balance.read(), "unpaid": self.unpaid.read()}
        combined = union_all(
            df.withColumn("row_kind", F.lit(kind)) for kind, df in outputs.items()
        )
        return combined.select(
            "row_kind", *POSITION_COLUMNS, "purchase_id", "customer_id", "amount"
        )


@job
def outstanding_payments_stream(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    within: timedelta = MATCH_WINDOW,
) -> DataFrame:
    """Track receivables incrementally: one ``balance`` row and one row per ``unpaid`` purchase."""
    shop = Shop(spark, data_dir)
    tracker = OutstandingPayments(
        shop.stream("purchases"), shop.stream("payments"), home, within
    )
    return tracker.catch_up().result()


@job
def purchase_payments(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    within: timedelta = MATCH_WINDOW,
) -> DataFrame:
    """Left join unshipped purchases to matching payments and write the pairs as nested structs."""
    shop = Shop(spark, data_dir)
    purchases = filter_unshipped(shop.read("purchases"))
    payments = shop.read("payments").withColumn(
        "purchase_id", F.col("reference_number")
    )
    pairs = band_join(
        purchases, payments, "purchase_id", Band.around(within), "payment", "left"
    )
    nested = pairs.select(
        F.struct(*purchases.columns).alias("purchase"),
        F.col("payment").dropFields("purchase_id").alias("payment"),
    )
    snapshot = write_versioned_snapshot(
        nested, f"{home or create_scratch_folder(spark, 'job')}/purchase-payments"
    )
    return snapshot.selectExpr(
        "purchase.log_partition",
        "purchase.log_offset",
        "payment.log_partition AS payment_partition",
        "payment.log_offset AS payment_offset",
        "purchase.purchase_id",
        "purchase.customer_id",
        "purchase.total_amount",
        "payment.transaction_id",
        "payment.paid_ms",
        "payment.amount",
    )


@job
def unpaid_purchases(
    spark: SparkSession, data_dir: str, within: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Return one row per unshipped purchase record with no matching payment."""
    unpaid = match_debts_to_payments(Shop(spark, data_dir), within).filter(
        F.col("matches") == 0
    )
    return unpaid.select(
        *POSITION_COLUMNS, "record_time", "purchase_id", "customer_id", "amount"
    )


@job
def outstanding_by_customer(
    spark: SparkSession, data_dir: str, within: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Build each customer's statement: their balance and their unpaid purchases, oldest first.

    Each statement is a single row. Use ``unpaid_purchases`` if the list is too large for one row.
    """
    is_unpaid = F.col("matches") == 0
    unpaid_records = F.collect_list(
        F.when(is_unpaid, F.struct(*TIME_ORDER, "purchase_id"))
    )
    return (
        match_debts_to_payments(Shop(spark, data_dir), within)
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("amount") - F.col("paid")).alias("amount_outstanding"),
            total(F.when(is_unpaid, F.col("amount"))).alias("unpaid_amount"),
            F.sort_array(unpaid_records)["purchase_id"].alias("unpaid_purchase_ids"),
        )
    )


def build_ledger_entries(shop: Shop, within: timedelta) -> DataFrame:
    """Build an ``opened`` entry per unshipped purchase record and a ``paid`` entry per match.

    A ``paid`` entry takes the later of the purchase and payment timestamps.
    """
    debts = _select_debts(shop.read("purchases"))
    credits = _select_credits(shop.read("payments"))
    opened_entries = debts.select(
        "purchase_id",
        *POSITION_COLUMNS,
        F.col("record_time").alias("changed_at"),
        F.col("amount").alias("delta"),
        F.lit(False).alias("is_payment"),
    )
    paid_entries = band_join(
        debts, credits, "purchase_id", Band.around(within), "payment"
    ).select(
        "purchase_id",
        *POSITION_COLUMNS,
        F.greatest("record_time", "payment.record_time").alias("changed_at"),
        (-F.col("payment.amount")).alias("delta"),
        F.lit(True).alias("is_payment"),
        F.col("payment.log_partition").alias("payment_partition"),
        F.col("payment.log_offset").alias("payment_offset"),
    )
    return union_all([opened_entries, paid_entries])


@job
def outstanding_balance_changelog(
    spark: SparkSession, data_dir: str, within: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Rebuild the ledger as ordered entries with a running outstanding balance."""
    entries = materialize(build_ledger_entries(Shop(spark, data_dir), within), "ledger")
    order_by = [
        "changed_at",
        "is_payment",
        *POSITION_COLUMNS,
        "payment_partition",
        "payment_offset",
    ]
    ledger = scan(
        entries,
        [],
        order_by,
        entry_no=running_count(),
        amount_outstanding=running_sum(F.col("delta")),
    )
    entry_kind = (
        F.when(F.col("is_payment"), "paid").otherwise("opened").alias("entry_kind")
    )
    return ledger.select(
        "entry_no",
        "changed_at",
        entry_kind,
        "purchase_id",
        "delta",
        "amount_outstanding",
    )
