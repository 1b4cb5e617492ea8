"""Scenario tests for outstanding balances and shipping of paid orders."""

import re
from collections import Counter

from quireflow.plans.orders.packing import assign_packet_ids, purchase_shipped_versions
from quireflow.plans.payments.outstanding import (
    OutstandingPayments,
    outstanding_by_customer,
    purchase_payments,
)
from quireflow.sources.shop import Shop
from tests.compare import to_multiset
from tests.shops import append_input_files, payment, purchase


def test_outstanding_balance_by_payment_timing_and_amount(spark, tmp_path):
    cases = {
        "never": ([], 100, True),
        "at the bound": ([(300_000, 100)], 0, False),
        "just too late": ([(300_001, 100)], 100, True),
        "in advance": ([(-300_000, 100)], 0, False),
        "short": ([(5, 60)], 40, False),
        "twice": ([(5, 100), (6, 100)], -100, False),
    }
    purchases = [purchase(0, n, name, customer_id=n) for n, name in enumerate(cases)]
    payment_specs = [
        (ms, name, amount) for name, case in cases.items() for ms, amount in case[0]
    ]
    payments = [
        payment(ms, n, name, amount)
        for n, (ms, name, amount) in enumerate(payment_specs)
    ]
    data_dir = append_input_files(
        tmp_path, purchases=purchases, payments=[*payments, payment(0, 99, "stray")]
    )

    balances = outstanding_by_customer(spark, data_dir).drop("unpaid_amount")
    assert to_multiset(balances) == Counter(
        (n, balance, (name,) if is_unpaid else ())
        for n, (name, (_, balance, is_unpaid)) in enumerate(cases.items())
    )


def test_purchase_is_immediately_unpaid_and_cleared_by_late_arriving_payment(
    spark, tmp_path
):
    shop = Shop(spark, str(tmp_path / "shop"))

    def append_and_run(**tables) -> OutstandingPayments:
        append_input_files(tmp_path / "shop", **tables)
        streams = shop.stream("purchases"), shop.stream("payments")
        return OutstandingPayments(*streams, str(tmp_path / "home")).catch_up()

    def get_unpaid_ids(job: OutstandingPayments) -> set[str]:
        return {row.purchase_id for row in job.unpaid.read().collect()}

    max_int = 2**31 - 1
    assert get_unpaid_ids(
        append_and_run(purchases=[purchase(0, 0, "old", max_int)])
    ) == {"old"}
    assert get_unpaid_ids(
        append_and_run(purchases=[purchase(10**9, 1, "new", max_int)])
    ) == {"old", "new"}
    job = append_and_run(payments=[payment(1000, 0, "old", max_int)])
    assert get_unpaid_ids(job) == {"new"}
    balance_log = (
        job.balance.log.read().orderBy("batch_id").select("record_key", "amount")
    )
    assert balance_log.collect() == [
        ("fixed", max_int),
        ("fixed", 2 * max_int),
        ("fixed", max_int),
    ]


def test_missing_payment_is_stored_as_null_struct(spark, tmp_path):
    purchases = [
        purchase(0, 0, "paid"),
        purchase(0, 1, "open"),
        purchase(0, 2, "paid", packet=""),
    ]
    data_dir = append_input_files(
        tmp_path / "shop", purchases=purchases, payments=[payment(1, 0, "paid")]
    )
    purchase_payments(spark, data_dir, str(tmp_path / "home"))
    stored = spark.read.parquet(f"{tmp_path}/home/purchase-payments/batch-*")
    null_flags = stored.selectExpr("purchase.purchase_id", "payment IS NULL")
    assert to_multiset(null_flags) == Counter([("paid", False), ("open", True)])


def test_paid_orders_without_a_packet_ship_once(spark, tmp_path):
    purchases = [
        purchase(9, 0, "due", 1),
        purchase(0, 1, "due", 2, book_ids=["b", None, "b"]),
        purchase(0, 2, "unpaid"),
        purchase(0, 3, "shipped", packet=""),
        purchase(0, 4, "shipped"),
    ]
    payments = [
        payment(10**9, 0, "due", -1),
        payment(0, 1, "due"),
        payment(0, 2, "shipped"),
    ]
    data_dir = append_input_files(tmp_path, purchases=purchases, payments=payments)
    home = f"{tmp_path}/home"

    first = purchase_shipped_versions(spark, data_dir, home)
    (new_version,) = first.filter("is_new").collect()
    assert new_version == (
        "due",
        None,
        None,
        True,
        1,
        ["b", None, "b"],
        new_version.packet,
        2,
    )
    assert re.fullmatch("[0-9A-Za-z]{10}", new_version.packet)
    unchanged = first.filter("NOT is_new").drop("is_new")
    assert to_multiset(unchanged) == to_multiset(
        Shop(spark, data_dir).read("purchases").select(unchanged.columns)
    )

    assert to_multiset(purchase_shipped_versions(spark, data_dir)) == to_multiset(first)
    assert to_multiset(purchase_shipped_versions(spark, data_dir, home)) == to_multiset(
        first
    )
    assert spark.read.parquet(f"{home}/purchase/batch-*").count() == 1


def test_packet_ids_are_regenerated_on_collision(spark):
    orders = spark.range(400).selectExpr("string(id) AS purchase_id")
    existing_ids = spark.range(10, 100).selectExpr("string(id) AS packet")
    packets = dict(assign_packet_ids(orders, existing_ids, length=2).collect())
    assert len(packets) == len(set(packets.values())) == 400
    assert not set(packets.values()) & {str(number) for number in range(10, 100)}
