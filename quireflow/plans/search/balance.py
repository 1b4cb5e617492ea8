"""Export the outstanding balance as search-index documents, one per second in which it changed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.numbers import total
from quireflow.functions.times import SECOND, MICROSECOND, shift_timestamp, window_start
from quireflow.operators.bands import Band, band_sums
from quireflow.operators.ordered import KeyedOrder, latest, running_sum, scan
from quireflow.operators.ranking import last_per_key
from quireflow.plans.catalog import job
from quireflow.plans.payments.outstanding import union_debts_and_credits
from quireflow.plans.search.exports import BALANCE_INDEX
from quireflow.plans.terms import MATCH_WINDOW
from quireflow.sinks.logs import RunningAggregateLog
from quireflow.sinks.search import BulkExport
from quireflow.sinks.tables import KeyedTable, aggregate_by_key
from quireflow.sources.schemas import POSITION_COLUMNS
from quireflow.sources.shop import Shop
from quireflow.storage import staged
from quireflow.streaming.matching import MatchingJob

_sum_deltas = aggregate_by_key(delta=F.sum, opened=F.sum, entries=F.sum)


def compute_balance_deltas(records: DataFrame, within: timedelta) -> DataFrame:
    """Compute timestamped deltas to the balance, unpaid record count and ledger entry count.

    A match takes effect at the time of its later record, so each record aggregates its matches
    with earlier records and the individual pairs are never materialized.
    """
    is_debt = F.col("is_debt")
    amount = F.col("amount")
    record_time = F.col("record_time")
    match_totals = band_sums(
        records,
        records,
        ["purchase_id"],
        advances=((~is_debt).cast("int"), Band.trailing(within)),
        advanced=(F.when(~is_debt, amount), Band.trailing(within)),
        waiting=(is_debt.cast("int"), Band(within, -MICROSECOND)),
    )
    reverse_time = -F.unix_micros(record_time)
    reverse_order = KeyedOrder.sampled(
        records.withColumn("countdown", reverse_time),
        ["purchase_id"],
        ["countdown", *POSITION_COLUMNS],
    )
    next_payment_at = latest(F.when(~is_debt, record_time))
    entries = reverse_order.scan(
        match_totals.withColumn("countdown", reverse_time), paid_at=next_payment_at
    )

    is_unpaid = is_debt & (F.col("advances") == 0)
    delta = F.when(is_debt, amount - F.col("advanced")).otherwise(
        -amount * F.col("waiting")
    )
    posted_at = F.when(is_debt | (F.col("waiting") > 0), record_time)
    cleared_at = F.when(
        is_unpaid & (F.col("paid_at") <= shift_timestamp(record_time, within)),
        F.col("paid_at"),
    )
    stacked_deltas = F.stack(
        F.lit(2),
        *(posted_at, delta, is_unpaid.cast("int"), F.lit(1)),
        *(cleared_at, F.lit(0).cast("long"), F.lit(-1), F.lit(0)),
    )
    deltas = entries.select(
        stacked_deltas.alias("at", "delta", "opened", "entries")
    ).dropna(subset="at")
    return deltas.withColumn("record_time", window_start("at", SECOND))


class BalanceSeries(MatchingJob):
    """Exports the balance and the number of unpaid records as of the end of each second.

    Seconds are based on event time (``record_time``). Documents are keyed by second and versioned
    by batch ID, so a late record overwrites only the documents from its second onward.
    """

    hops = 2

    def __init__(
        self,
        purchases: DataFrame,
        payments: DataFrame,
        home: str | None = None,
        within: timedelta = MATCH_WINDOW,
    ):
        records = union_debts_and_credits(purchases, payments).drop("customer_id")
        super().__init__(records, home, "purchase_id", within)
        totals_schema = "delta bigint, opened bigint"
        deltas_schema = f"record_time timestamp, {totals_schema}, entries bigint"
        self.moves = KeyedTable(
            self.spark,
            f"{self.home}/moves",
            deltas_schema,
            ["record_time"],
            _sum_deltas,
        )
        self.totals = RunningAggregateLog(
            self.spark, f"{self.home}/totals", totals_schema, total
        )
        doc_schema = "amount_outstanding bigint, unpaid_count bigint"
        self.export = BulkExport(
            self.spark, f"{self.home}/bulk", BALANCE_INDEX, doc_schema
        )

    def settle(self, records: DataFrame, batch_id: int) -> None:
        self.moves.write(self._new_moves(records, batch_id), batch_id)
        batch_deltas = self.moves.written(batch_id)
        self.totals.add(batch_deltas, batch_id)
        first_change = batch_deltas.agg(F.unix_seconds(F.min("record_time"))).scalar()
        balance, unpaid_count, start = (
            self.totals.read(batch_id).select("*", first_change).first()
        )

        # Work backward from the final totals to avoid reading rows before the earliest change.
        affected = self.moves.since(
            F.timestamp_seconds(F.lit(start).cast("long")), batch_id
        )
        with staged(
            affected.withColumn("countdown", -F.unix_seconds("record_time"))
        ) as deltas:
            delta, opened = F.col("delta"), F.col("opened")
            suffix_sums = scan(
                deltas,
                [],
                ["countdown"],
                deltas=running_sum(delta),
                opens=running_sum(opened),
            )
            metrics = {
                "amount_outstanding": balance - F.col("deltas") + delta,
                "unpaid_count": unpaid_count - F.col("opens") + opened,
            }
            doc_id = F.concat_ws(
                "+", F.lit(BALANCE_INDEX), F.unix_seconds("record_time")
            )
            self.export.write(
                suffix_sums.withColumns(metrics), batch_id, doc_id, F.lit(batch_id)
            )

    def result(self) -> DataFrame:
        latest_docs = last_per_key(self.export.read(), ["doc_id"], ["doc_version"])
        return latest_docs.select(
            "index_name", "doc_id", "extract_ts", *self.export.fields
        )

    def _new_moves(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Return the difference between the deltas computed with and without this batch."""
        deltas = compute_balance_deltas(records, self.band.before)
        if self.history.starts_at(batch_id):
            return deltas
        previous = compute_balance_deltas(
            records.filter(~F.col("is_new")), self.band.before
        )
        retractions = previous.withColumns(
            {name: -F.col(name) for name in ("delta", "opened", "entries")}
        )
        net_deltas = _sum_deltas(deltas.unionByName(retractions), ["record_time"])
        return net_deltas.filter("delta <> 0 OR opened <> 0 OR entries <> 0")


@job
def search_export_outstanding(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    within: timedelta = MATCH_WINDOW,
) -> DataFrame:
    """Export the outstanding balance as one document per second in which it changed."""
    shop = Shop(spark, data_dir)
    series = BalanceSeries(
        shop.stream("purchases"), shop.stream("payments"), home, within
    )
    return series.catch_up().result()
