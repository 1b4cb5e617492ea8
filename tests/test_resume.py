"""Streaming jobs stay correct across late records, restarts, and mid-batch failures."""

from collections import defaultdict
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from quireflow import storage
from quireflow.plans.catalog import all_jobs
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_statement
from tests.helpers import FORCE_SKEW_SPLIT_SETTINGS, run_concurrently, session_settings
from tests.shops import append_input_files

JOBS = all_jobs()
SNAPSHOTS = {"inventory_books", "crm_customers"}
CHANGE_LOGS = {"book_changes", "customer_changes"}

# These jobs join against a lookup table at processing time, so the table must be fully loaded first.
LOOKUP_JOBS = [
    "purchase_enriched",
    "purchases_per_city_30m",
    "search_export_purchases",
    "user_sql_tables",
    "views_per_title",
]
# These jobs use Spark's built-in file sink, so they are stopped and resumed without fault injection.
FILE_SINK_JOBS = ["big_purchase_alerts", "interaction_archive", "replay_from_offset"]
STREAMING_JOBS = [
    *LOOKUP_JOBS,
    *FILE_SINK_JOBS,
    "abandoned_cart_alerts",
    "book_catalog_import",
    "book_table_sync",
    "browse_sessions_stream",
    "cdc_flat_feed",
    "cdc_raw_feed",
    "credit_limit_holds",
    "customer_file_import",
    "customer_table_sync",
    "customers_per_city_live",
    "delivery_times_stream",
    "enriched_orders_refresh",
    "interaction_dedup_stream",
    "order_lifecycle",
    "outstanding_payments_stream",
    "packet_status_fold",
    "payment_table_latest",
    "payment_totals_5s",
    "purchase_enriched_asof_stream",
    "purchase_frames_publish",
    "purchase_table_latest",
    "purchase_velocity_alerts",
    "purchases_from_carts",
    "search_export_outstanding",
    "search_upsert_by_key",
    "shipping_time_stream",
    "stream_observe",
    "stuck_packet_alerts",
    "topic_to_topic_run",
    "trending_books_sliding",
    "views_per_category_30s",
]
TIMELINE_JOBS = [
    "abandoned_cart_alerts",
    "credit_limit_holds",
    "purchase_velocity_alerts",
    "purchases_from_carts",
    "search_export_outstanding",
    "stuck_packet_alerts",
]


class InjectedFailure(Exception):
    """Simulates an application crash."""


class FaultInjector:
    """Wraps ``storage.publish`` to fail selected jobs after each new write."""

    def __init__(self):
        self._publish = storage.publish
        self._homes = set()

    def __call__(self, spark, target: str, write) -> bool:
        is_new = self._publish(spark, target, write)
        if is_new and target.startswith(tuple(self._homes)):
            raise InjectedFailure("staged failure")
        return is_new

    def restart_until_done(self, run_job, job_dir: str):
        self._homes.add(job_dir)
        for attempt in range(15):
            try:
                result = run_job()
            except (InjectedFailure, StreamingQueryException) as exc:
                assert "staged failure" in str(exc)
            else:
                self._homes.remove(job_dir)
                return result, attempt
        pytest.fail("the job keeps writing what it has written before")


def check_random_deliveries(
    spark, folder: Path, saboteur: FaultInjector, name: str
) -> None:
    tables = generate_edge_case_tables(seed=2)
    job_dir = str(folder / name / "home")
    preloaded = SNAPSHOTS | CHANGE_LOGS if name in LOOKUP_JOBS else SNAPSHOTS
    data_dir = append_input_files(
        folder / name, **{table: tables.pop(table) for table in preloaded}
    )
    run_job = partial(JOBS[name], spark, data_dir, job_dir)

    for batch_index in range(3):
        append_input_files(
            folder / name,
            **{table: rows[batch_index::3] for table, rows in tables.items()},
        )
        if batch_index == 1:
            result, failure_count = saboteur.restart_until_done(run_job, job_dir)
            assert failure_count > 0 or name in FILE_SINK_JOBS
        else:
            result = run_job()
        assert_matches_statement(result, name, data_dir)


def check_ordered_deliveries(spark, folder: Path, name: str) -> None:
    tables = generate_edge_case_tables(seed=3)
    rng = Random(3)
    batches = [defaultdict(list) for _ in range(5)]
    for table in ("interactions", "purchases", "payments", "shipments"):
        rows = sorted(tables[table], key=lambda row: row["record_time"])
        for index, row in enumerate(rows):
            batches[int(4 * index / len(rows) + rng.random() ** 4)][table].append(row)

    for batch in batches:
        data_dir = append_input_files(folder / name, **batch)
        assert_matches_statement(
            JOBS[name](spark, data_dir, f"{data_dir}/home"), name, data_dir
        )


@pytest.fixture(scope="module")
def random_deliveries(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("random")
    fault_injector = FaultInjector()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "publish", fault_injector)
        return run_concurrently(
            request, partial(check_random_deliveries, spark, folder, fault_injector)
        )


@pytest.fixture(scope="module")
def ordered_deliveries(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("ordered")
    with session_settings(spark, FORCE_SKEW_SPLIT_SETTINGS):
        return run_concurrently(
            request, partial(check_ordered_deliveries, spark, folder)
        )


@pytest.mark.parametrize("name", TIMELINE_JOBS)
def test_resumes_from_stored_results_with_mostly_ordered_input(
    ordered_deliveries, name
):
    ordered_deliveries[name].result()
