"""Streaming payment jobs that read from and write to serialized topics."""

from collections.abc import Sequence
from datetime import timedelta
from threading import Event
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quireflow.functions.times import format_utc, window_start
from quireflow.operators.records import union_all
from quireflow.plans.catalog import job
from quireflow.plans.ingest.messages import TOPIC_SCHEMAS, TopicDecoding
from quireflow.plans.payments.outstanding import OutstandingPayments
from quireflow.plans.payments.transactions import PAYMENT_WINDOW
from quireflow.sinks.logs import SEED_BATCH, GLOBAL_KEY
from quireflow.sinks.tables import aggregate_by_key
from quireflow.sinks.topics import TopicLog
from quireflow.sources.shop import Shop
from quireflow.storage import create_scratch_folder
from quireflow.streaming.application import Application
from quireflow.streaming.jobs import TableJob, init_or_validate_job_dir


class PaymentTopics(NamedTuple):
    """Input and output topic names. Downstream consumers depend on the two output names."""

    purchases: str = "purchase"
    payments: str = "payment"
    totals: str = "TOTAL_PAYMENTS_BY_5SEC"
    balance: str = "outstanding-amount"


class PaymentTotalsPublisher(TableJob):
    """Sums payments per window and publishes each batch's updated windows, keyed by start time."""

    def __init__(self, payments: DataFrame, home: str | None, topic: str):
        window_key = format_utc(window_start("record_time", PAYMENT_WINDOW)).alias(
            "window_start"
        )
        amounts = payments.select(window_key, F.col("amount").cast("long"))
        super().__init__(
            amounts, home, ["window_start"], aggregate_by_key(amount=F.sum)
        )
        self.output = TopicLog(self.spark, self.home, topic)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        _, updated_windows = self.table.before_and_after(batch_id)
        self.output.publish(updated_windows, F.col("window_start"), batch_id)


class BalancePublisher(OutstandingPayments):
    """Publishes the outstanding balance (initially 0) under a single key after each batch."""

    def __init__(
        self, purchases: DataFrame, payments: DataFrame, home: str | None, topic: str
    ):
        super().__init__(purchases, payments, home)
        self.output = TopicLog(self.spark, self.home, topic)

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        self._publish(SEED_BATCH)
        return super().start(every)

    def settle(self, records: DataFrame, batch_id: int) -> None:
        super().settle(records, batch_id)
        self._publish(batch_id)

    def _publish(self, batch_id: int) -> None:
        self.output.publish(self.balance.read(batch_id), F.lit(GLOBAL_KEY), batch_id)


def build_payment_application(
    messages: DataFrame, home: str, topics: PaymentTopics = PaymentTopics()
) -> Application:
    """Build the ``decoded``, ``totals`` and ``balance`` jobs for a stream of messages."""
    schemas = {
        topics.purchases: TOPIC_SCHEMAS["purchase"],
        topics.payments: TOPIC_SCHEMAS["payment"],
    }

    def build_totals_job(
        decoder: TopicDecoding, job_home: str
    ) -> PaymentTotalsPublisher:
        return PaymentTotalsPublisher(
            decoder.logs[topics.payments].stream(), job_home, topics.totals
        )

    def build_balance_job(decoder: TopicDecoding, job_home: str) -> BalancePublisher:
        purchases, payments = (decoder.logs[topic].stream() for topic in schemas)
        return BalancePublisher(purchases, payments, job_home, topics.balance)

    app = Application(home)
    app.add("decoded", lambda job_home: TopicDecoding(messages, job_home, schemas))
    app.add("totals", build_totals_job, "decoded")
    app.add("balance", build_balance_job, "decoded")
    return app


@job
def topic_to_topic_run(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    topics: Sequence[str] = PaymentTopics(),
    from_end: bool = False,
    every: timedelta | None = None,
    stop: Event | None = None,
) -> DataFrame:
    """Decode purchases and payments as they arrive, and publish window totals and the balance.

    Returns the latest published amount for each key. With ``from_end``, only messages that arrive
    after the initial startup are processed. With ``every``, the jobs run until interrupted or until
    ``stop`` is set.
    """
    shop = Shop(spark, data_dir)
    home = home or create_scratch_folder(spark, "job")
    init_or_validate_job_dir(spark, home, {"topics": topics, "from_end": from_end})
    if from_end:
        shop = shop.from_current_end(home, ["raw_messages"])
    app = build_payment_application(
        shop.stream("raw_messages"), home, PaymentTopics(*topics)
    )
    app.run(every, stop)
    return union_all(
        app.job(name).output.latest("amount bigint") for name in ("totals", "balance")
    )
