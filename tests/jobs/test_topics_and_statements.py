"""Tests for jobs driven by topics or user-defined SQL statements. All messages are synthetic."""

import json

import pytest

from quireflow.plans.payments.topics import PaymentTopics, topic_to_topic_run
from quireflow.plans.statements.chains import Statement, user_sql_tables
from tests.shops import log_record, payment

TOPICS = PaymentTopics("orders-in", "bank-in", "sums", "owed")


def ordered(ms: int, offset: int, amount) -> dict:
    value = {"purchaseId": "p", "customerId": 1, "bookIds": [], "totalAmount": amount}
    return log_record(ms, offset, topic=TOPICS.purchases, payload=json.dumps(value))


def paid(ms: int, offset: int, amount) -> dict:
    value = {
        "transactionId": "t",
        "referenceNumber": "p",
        "timestamp": 0,
        "amount": amount,
    }
    return log_record(ms, offset, topic=TOPICS.payments, payload=json.dumps(value))


def test_topics_are_consumed_from_latest_offset_and_deduplicated(
    spark, after, tmp_path
):
    job = (
        topic_to_topic_run,
        "topic record_key amount",
        {"topics": TOPICS, "from_end": True},
    )
    assert after(*job, raw_messages=[ordered(0, 0, 999)]) == [("owed", "fixed", 0)]

    tombstone = log_record(0, 3, topic=TOPICS.payments)
    messages = [ordered(0, 1, 100), paid(300_000, 0, 30), paid(0, 1, "30"), tombstone]
    after(*job, raw_messages=messages * 2)
    assert after(*job, raw_messages=[*messages, paid(300_001, 4, 5)]) == [
        ("owed", "fixed", 70),
        ("sums", "2024-03-04 00:05:00", 35),
    ]
    sums = spark.read.parquet(f"{tmp_path}/home/totals/topics/sums/batch-*").orderBy(
        "batch_id"
    )
    assert [json.loads(row.payload)["amount"] for row in sums.collect()] == [30, 35]
    (rejected,) = spark.read.parquet(
        f"{tmp_path}/home/decoded/quarantine/batch-*"
    ).collect()
    assert rejected.payload == messages[2]["payload"]
    assert rejected.reason == "amount is not of type int"


def test_custom_sql_statements_run_without_leaking_temp_views(spark, after):
    statements = [
        Statement(
            "refunds", "SELECT -amount AS cents FROM payments_stream WHERE amount < 0"
        ),
        Statement(
            "refunded",
            "SELECT sum(cents) AS cents, max(cents) AS most FROM refunds",
            keys=[],
        ),
    ]
    job = (user_sql_tables, "cents most", {"statements": statements, "from_end": True})
    after(*job, payments=[payment(0, 0, "p", -1000)])
    assert after(*job, payments=[payment(0, 1, "p", -5), payment(0, 2, "p", 9)]) == [
        (5, 5)
    ]
    assert after(*job, payments=[payment(-(10**9), 3, "p", -2)]) == [(7, 5)]
    assert not spark.catalog.tableExists("refunds")

    statements[0] = Statement("refunds", "SELECT amount AS cents FROM payments_stream")
    with pytest.raises(ValueError, match="was built with sql="):
        after(*job)
