"""Tests for how late-arriving records and advancing event time affect stored results."""

from collections import Counter
from datetime import timedelta

import pytest

from quireflow.plans.browsing.carts import abandoned_cart_alerts, purchases_from_carts
from quireflow.plans.browsing.views import views_per_category_30s
from quireflow.plans.browsing.visits import browse_sessions_stream
from quireflow.plans.changes.tables import book_table_sync
from quireflow.plans.orders.alerts import big_purchase_alerts
from quireflow.plans.orders.credit import credit_limit_holds
from quireflow.plans.search.balance import search_export_outstanding
from quireflow.plans.shipping.delivery import DeliveryLog
from quireflow.plans.shipping.tracking import packet_status_fold, stuck_packet_alerts
from quireflow.sources.shop import Shop
from tests.compare import to_multiset
from tests.plans import get_plan_text
from tests.shops import (
    append_input_files,
    interaction,
    log_record,
    payment,
    purchase,
    report,
)

MINUTE, HOUR = 60_000, 3_600_000


@pytest.mark.parametrize(
    ("lateness", "counted"), [(None, 3), (timedelta(minutes=10), 2)]
)
def test_late_view_updates_window_unless_beyond_allowed_lateness(
    after, lateness, counted
):
    job = (views_per_category_30s, "window_start num_views", {"lateness": lateness})
    after(*job, interactions=[interaction(ms, ms, "view") for ms in (0, 29_999, HOUR)])
    assert after(
        *job, interactions=[interaction(1, 1, "view"), interaction(HOUR, 2, "view")]
    ) == [
        ("2024-03-04 00:00:00", counted),
        ("2024-03-04 01:00:00", 2),
    ]


def test_delivery_join_matches_late_reports_without_state_store_and_salts_hot_keys(
    spark, tmp_path, slicing, monkeypatch
):
    dispatches = [
        report(0, 0, "old", "underway"),
        report(99 * HOUR, 1, "hot", "underway"),
    ]
    deliveries = [
        report(99 * HOUR + 7, offset, "hot", "delivered") for offset in range(2, 302)
    ]
    shop = Shop(
        spark, append_input_files(tmp_path / "shop", shipments=dispatches + deliveries)
    )
    plans = []
    job = DeliveryLog(shop.stream("shipments"), str(tmp_path / "home"))
    original_append = job.log.append

    def capture_plan_and_append(batch_df, batch_id: int) -> bool:
        plans.append(get_plan_text(batch_df))
        return original_append(batch_df, batch_id)

    monkeypatch.setattr(job.log, "append", capture_plan_and_append)
    job.catch_up()
    append_input_files(
        tmp_path / "shop", shipments=[report(5, 302, "old", "delivered")]
    )
    query = job.start()
    query.awaitTermination()

    delivery_times = job.result().select("packet", "time_to_deliver")
    assert to_multiset(delivery_times) == Counter({("old", 5): 1, ("hot", 7): 300})
    assert not query.lastProgress.stateOperators
    assert "_salt" in plans[0]


def test_late_payment_reexports_balance_from_its_event_time(after, tmp_path):
    job = (search_export_outstanding, "amount_outstanding unpaid_count")
    orders = [purchase(1000 * second, second, f"p{second}") for second in range(4)]
    assert after(*job, purchases=orders) == [(100, 1), (200, 2), (300, 3), (400, 4)]
    assert after(*job, payments=[payment(2999, 0, "p0", 60)]) == [
        (100, 1),
        (200, 2),
        (240, 2),
        (340, 3),
    ]
    latest_batch = max(tmp_path.glob("home/bulk/batch-*"))
    assert (
        sum(file.read_text().count('"index"') for file in latest_batch.glob("part-*"))
        == 2
    )


def test_late_payment_recomputes_subsequent_credit_holds(after):
    job = (credit_limit_holds, "purchase_id open_amount decision", {"limit": 300})
    orders = [
        purchase(0, 0, "a", 200),
        purchase(10, 1, "b", 300),
        purchase(20, 2, "c", 100),
    ]
    assert after(*job, purchases=orders, payments=[payment(21, 0, "b")]) == [
        ("a", 0, "accept"),
        ("b", 200, "hold"),
        ("c", 200, "accept"),
    ]
    assert after(*job, payments=[payment(10, 1, "a", 1)]) == [
        ("a", 0, "accept"),
        ("b", 0, "accept"),
        ("c", 300, "hold"),
    ]


@pytest.mark.parametrize(
    ("job", "name", "value"),
    [
        (big_purchase_alerts, "threshold", 100_000),
        (browse_sessions_stream, "gap", timedelta(minutes=1)),
        (views_per_category_30s, "lateness", timedelta(minutes=1)),
    ],
)
def test_resuming_with_changed_parameter_raises(
    spark, empty_shop, tmp_path, job, name, value
):
    job(spark, empty_shop, str(tmp_path))
    with pytest.raises(ValueError, match=f"was built with {name}="):
        job(spark, empty_shop, str(tmp_path), **{name: value})


def test_late_record_merges_two_sessions(after):
    job = (browse_sessions_stream, "record_count")
    views = [interaction(0, 0, "view"), interaction(HOUR, 1, "view")]
    assert after(*job, interactions=views) == [(1,), (1,)]
    assert after(*job, interactions=[interaction(30 * MINUTE, 2, "wishlist")]) == [(3,)]


def test_late_checkout_splits_cart_and_earlier_duplicate_reverts_split(after):
    job = (purchases_from_carts, "cart_no book_ids total_amount")
    events = [
        interaction(0, 0, "cart", "a"),
        interaction(9, 1, "cart"),
        interaction(9, 2, "order"),
    ]
    assert after(*job, interactions=events) == [(0, ("a", "b"), 20)]
    late_checkout = interaction(5, 3, "order", record_key="late")
    assert after(*job, interactions=[late_checkout]) == [
        (0, ("a",), 10),
        (1, ("b",), 10),
    ]
    original = interaction(4, 4, "view", record_key="late", customer_email=None)
    assert after(*job, interactions=[original]) == [(0, ("a", "b"), 20)]


def test_other_visitors_advance_event_time_and_late_checkout_retracts_alert(after):
    job = (abandoned_cart_alerts, "item_count")
    anonymous_views = [
        interaction(ms, ms, "view", customer_email=None) for ms in (HOUR, HOUR + 1)
    ]
    assert (
        after(*job, interactions=[interaction(0, 0, "cart"), anonymous_views[0]]) == []
    )
    assert after(*job, interactions=[anonymous_views[1]]) == [(1,)]
    assert after(*job, interactions=[interaction(HOUR, 1, "order")]) == []


def test_stuck_packet_alert_fires_only_after_deadline(after):
    job = (stuck_packet_alerts, "packet")
    reports_at_deadline = [
        report(0, 0, "k", "underway"),
        report(300_000, 1, "other", "returned"),
    ]
    assert after(*job, shipments=reports_at_deadline) == []
    assert after(*job, shipments=[report(300_001, 2, "other", "returned")]) == [("k",)]
    assert after(*job, shipments=[report(300_000, 3, "k", "lost")]) == []


def test_late_dispatch_makes_rejected_transition_valid(after):
    job = (packet_status_fold, "packet_state since_ms accepted_count rejected_count")
    assert after(*job, shipments=[report(2, 0, "k", "lost")]) == [("new", None, 0, 1)]
    trip_reports = [report(3, 1, "k", "underway"), report(4, 2, "k", "delivered")]
    assert after(*job, shipments=trip_reports) == [("delivered", 4, 2, 1)]
    assert after(*job, shipments=[report(1, 3, "k", "underway")]) == [("lost", 2, 2, 2)]


def test_stale_change_does_not_restore_deleted_book(after):
    job = (book_table_sync, "price")
    inventory = [{"book_id": "b", "title": "T", "price": 1}]
    assert (
        after(
            *job,
            inventory_books=inventory,
            book_changes=[log_record(0, 5, book_id="b")],
        )
        == []
    )
    assert (
        after(
            *job, book_changes=[log_record(9, 4, book_id="b", after_row={"price": 2})]
        )
        == []
    )
    assert after(
        *job, book_changes=[log_record(0, 6, book_id="b", after_row={"price": 3})]
    ) == [(3,)]
