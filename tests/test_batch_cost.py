"""Tests that the stored rows scanned by a small batch do not grow with the job's history."""

from collections import defaultdict
from functools import partial
from pathlib import Path

import pytest

from quireflow.plans.catalog import all_jobs
from quireflow.sinks import tables
from tests.compare import assert_matches_statement
from tests.helpers import run_concurrently, session_settings
from tests.plans import rows_scanned
from tests.shops import (
    append_input_files,
    interaction,
    log_record,
    payment,
    purchase,
    report,
)

UPSERT_JOBS = [
    "abandoned_cart_alerts",
    "credit_limit_holds",
    "enriched_orders_refresh",
    "order_lifecycle",
    "purchase_velocity_alerts",
    "purchases_from_carts",
    "search_export_outstanding",
    "stuck_packet_alerts",
]
SHORT, LONG, HOUR = 1000, 10_000, 3_600_000


def generate_traffic(customer_ids: range, shift: int = 0) -> dict[str, list[dict]]:
    """Generate cart, order, payment, shipment and CDC events for one customer per hour."""
    logs = defaultdict(list)
    for n in customer_ids:
        ms = (n + shift) * HOUR
        offset = 2 * (n + shift)
        email = f"{n}@x.test"
        for step, event_type in enumerate(("cart", "order")):
            logs["interactions"].append(
                interaction(ms, offset + step, event_type, customer_email=email)
            )
        logs["purchases"].append(
            purchase(ms, offset, f"p{n}", customer_id=n, packet=f"k{n}")
        )
        logs["purchases"].append(
            purchase(ms, offset + 1, f"q{n + shift}", customer_id=n)
        )
        logs["payments"].append(payment(ms, offset, f"q{n}"))
        logs["shipments"].append(report(ms, offset, f"k{n}", "underway"))
        logs["customer_changes"].append(
            log_record(ms, offset, customer_id=n, after_row={"email": email})
        )
    return logs


def scans_of_a_small_batch(spark, folder: Path, scans: dict, name: str) -> list[list]:
    scans_per_history = []
    for history_size in (SHORT, LONG):
        shop_dir = folder / name / str(history_size)
        run_job = partial(all_jobs()[name], spark, str(shop_dir), f"{shop_dir}/home")
        append_input_files(shop_dir, **generate_traffic(range(history_size)))
        run_job()
        append_input_files(shop_dir, **generate_traffic(range(3), shift=history_size))
        scans[f"{shop_dir}/home"].clear()
        result_df = run_job()
        # Skip the final scan, which reads the full result for the caller. Jobs that write their
        # result to bulk files have no such scan.
        scans_per_history.append(
            scans[f"{shop_dir}/home"][: None if name.startswith("search") else -1]
        )
        assert_matches_statement(result_df, name, shop_dir)
    return scans_per_history


@pytest.fixture(scope="module")
def batch_scans(request, spark, tmp_path_factory):
    original_scan = tables.KeyedTable._scan
    scans = defaultdict(list)

    def spy_scan(table: tables.KeyedTable, *args):
        scans[str(Path(table.path).parent)].append(df := original_scan(table, *args))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "ROWS_PER_PAGE", 20)
        patch.setattr(tables.KeyedTable, "_scan", spy_scan)
        folder = tmp_path_factory.mktemp("cost")
        return run_concurrently(
            request, partial(scans_of_a_small_batch, spark, folder, scans)
        )


@pytest.mark.parametrize("name", UPSERT_JOBS)
def test_rows_scanned_stay_bounded_with_10x_history(spark, batch_scans, name):
    def count_scanned_rows(scan_df) -> int:
        df = scan_df.select("*")
        df.collect()
        return rows_scanned(df)

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        short_count, long_count = (
            sum(map(count_scanned_rows, scans)) for scans in batch_scans[name].result()
        )
    assert 0 < long_count <= 1.5 * short_count and long_count < SHORT, (
        short_count,
        long_count,
    )
