"""Boundary and tie-breaking tests with hand-computed expected results. All data is synthetic."""

from collections import Counter
from typing import NamedTuple

import pytest

from quireflow.plans.catalog import all_jobs
from tests.compare import to_multiset
from tests.helpers import run_concurrently
from tests.shops import (
    at,
    append_input_files,
    interaction,
    log_record,
    payment,
    purchase,
    report,
)

MINUTE, DAY = 60_000, 86_400_000


class Case(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]


def moved(ms: int, offset: int, city: str | None, customer_id: int = 1) -> dict:
    return log_record(
        ms, offset, customer_id=customer_id, after_row=city and {"city": city}
    )


def price_change(ms: int, offset: int, before: int | None, after: int | None) -> dict:
    images = {
        "before_row": before and {"price": before},
        "after_row": after and {"price": after},
    }
    return log_record(ms, offset, book_id="b", op="u", **images)


CUSTOMERS_WITH_CITY = [{"customer_id": 1, "city": "A"}]
CUSTOMERS_WITH_EMAIL = [{"customer_id": 1, "email": "a@shop.test"}]
INVENTORY_BOOKS = [{"book_id": "b", "price": 1}]

CASES = {
    "customer_history": Case(
        {
            "crm_customers": CUSTOMERS_WITH_CITY,
            "customer_changes": [
                moved(1, 0, "B"),
                moved(1, 1, "A"),
                moved(3, 2, "A"),
                moved(2, 3, None),
            ],
        },
        "version_no valid_from valid_to city",
        [(1, None, at(2), "A"), (2, at(3), None, "A")],
    ),
    "customers_at_time": Case(
        {"customer_changes": [moved(0, 1, "B"), moved(0, 0, None), moved(1, 2, "C")]},
        "city",
        [("B",)],
    ),
    "book_price_periods": Case(
        {
            "inventory_books": INVENTORY_BOOKS,
            "book_changes": [
                price_change(5, 0, 1, 2),
                price_change(7, 1, 2, 2),
                price_change(9, 2, 2, None),
            ],
            "interactions": [interaction(ms, ms, "view") for ms in (4, 5, 8, 9)],
        },
        "price valid_to view_count",
        [(1, at(5), 1), (2, at(9), 2)],
    ),
    "cdc_chain_audit": Case(
        {
            "inventory_books": INVENTORY_BOOKS,
            "book_changes": [
                price_change(-offset, offset, *prices)
                for offset, prices in enumerate(
                    [(1, 2), (1, 2), (9, None), (2, 3), (None, 4)]
                )
            ],
        },
        "log_offset problem",
        [(1, "replay"), (2, "stale_before"), (3, "unknown_row"), (4, "already_exists")],
    ),
    "log_health_audit": Case(
        {"payments": [payment(9, 3, "p"), payment(9, 4, "p"), payment(2, 8, "p")]},
        "record_count missing_offsets late_count max_lateness_ms",
        [(3, 3, 1, 7)],
    ),
    "late_window_updates": Case(
        {
            "interactions": [
                interaction(ms, offset, "cart" if ms else "view")
                for offset, ms in enumerate(
                    [29_999, 0, 30_000, 0, 629_999, 0, 630_000, 0]
                )
            ]
        },
        "num_views late_views beyond_bound_views",
        [(4, 3, 1)],
    ),
    "join_band_coverage": Case(
        {
            "purchases": [purchase(0, 0, "p")],
            "payments": [
                payment(ms, abs(ms), "p") for ms in (-MINUTE, MINUTE + 1, DAY, -DAY - 1)
            ],
        },
        "join_name pair_count",
        [("payment", pair_count) for pair_count in (1, 2, 2, 2, 3)]
        + [("delivery", 0)] * 5,
    ),
    "buyer_cohort_retention": Case(
        {
            "purchases": [
                purchase(-1, 0, "p"),
                purchase(0, 1, "q", 7),
                purchase(DAY, 2, "p"),
            ]
        },
        "days_since active_buyers revenue",
        [(0, 1, 100), (1, 1, 7)],
    ),
    "revenue_by_geography": Case(
        {
            "crm_customers": CUSTOMERS_WITH_CITY,
            "purchases": [purchase(-1, 0, "p"), purchase(0, 1, "q")],
        },
        "group_level buyer_count revenue",
        [("city", 1, 100), ("country", 1, 100), ("day", 1, 100)] * 2
        + [("all", 1, 200)],
    ),
    "customer_identity_groups": Case(
        {
            "crm_customers": [
                {"customer_id": i, "email": email}
                for i, email in enumerate(
                    ["a@x.test", " A@x.test", " ", " ", "é@x", "É@x"]
                )
            ]
        },
        "customer_id group_id",
        [(0, 0), (1, 0), (2, 2), (3, 3), (4, 4), (5, 5)],
    ),
    "customer_value_profile": Case(
        {
            "crm_customers": CUSTOMERS_WITH_EMAIL,
            "purchases": [
                purchase(0, 1, "p", 5),
                purchase(0, 0, "p", 3),
                purchase(1, 2, "q", 4),
            ],
            "payments": [payment(0, 0, "p", 0), payment(0, 1, "Q")],
            "interactions": [
                interaction(n, n, "view", record_key="resent") for n in range(2)
            ],
        },
        "order_count ordered_amount unpaid_orders view_count",
        [(2, 7, 1, 1)],
    ),
    "payment_reconciliation": Case(
        {
            "purchases": [
                purchase(0, i, purchase_id) for i, purchase_id in enumerate("abcd")
            ],
            "payments": [
                payment(9, 0, "a", transaction_id="corrected"),
                payment(0, 1, "b", transaction_id="corrected"),
                payment(0, 2, "c", 99),
                payment(0, 3, "d", 101),
                payment(0, 4, "e"),
            ],
        },
        "reference outcome",
        list(zip("abcde", ["unpaid", "settled", "underpaid", "overpaid", "no_order"])),
    ),
    "receivables_aging": Case(
        {
            "purchases": [
                purchase(0, 0, "a"),
                purchase(1, 1, "b"),
                purchase(DAY, 2, "c"),
            ],
            "payments": [payment(0, 0, "a", 99), payment(0, 1, "c")],
        },
        "age_days amount_due",
        [(1, 1), (0, 100)],
    ),
    "shipped_before_paid": Case(
        {
            "purchases": [
                purchase(5, 0, "a", packet="k"),
                purchase(5, 1, "b", packet="l"),
            ],
            "payments": [payment(5, 0, "a"), payment(6, 1, "b")],
        },
        "purchase_id paid_by_then paid_in_all",
        [("b", 0, 100)],
    ),
    "lost_packet_claims": Case(
        {
            "purchases": [purchase(0, 0, "p", packet="k")],
            "shipments": [
                report(0, 0, "k", "delivered"),
                report(0, 1, "k", "lost"),
                report(0, 2, "found", "delivered", status_ms=9),
                report(5, 3, "found", "lost"),
            ],
        },
        "packet purchase_id",
        [("k", "p")],
    ),
    "purchase_total_audit": Case(
        {
            "inventory_books": INVENTORY_BOOKS,
            "book_changes": [price_change(5, 0, 1, 2)],
            "purchases": [
                purchase(ms, ms, f"p{ms}", 2, book_ids=["b", "b"]) for ms in (4, 5)
            ],
        },
        "purchase_id difference",
        [("p5", -2)],
    ),
    "purchase_velocity_alerts": Case(
        {"purchases": [purchase(ms, ms, f"p{ms}") for ms in (0, 1, 300_000, 300_002)]},
        "purchase_id recent_count",
        [("p300000", 3)],
    ),
    "view_to_purchase_attribution": Case(
        {
            "crm_customers": CUSTOMERS_WITH_EMAIL,
            "purchases": [purchase(DAY, 0, "p", book_ids=["b", "b"])],
            "interactions": [
                interaction(ms, ms + 1, "view") for ms in (-1, 0, DAY, DAY + 1)
            ],
        },
        "view_count last_view_at",
        [(2, at(DAY))],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("edges")
    jobs = all_jobs()

    def run_case(name: str) -> Counter:
        result = jobs[name](
            spark, append_input_files(base_dir / name, **CASES[name].tables)
        )
        return to_multiset(result.select(*CASES[name].columns.split()))

    return run_concurrently(request, run_case)


@pytest.mark.parametrize("name", CASES)
def test_edge_case_returns_expected_rows(results, name):
    assert results[name].result() == Counter(CASES[name].rows)
