"""Integration tests for the streaming application and the CLI."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from fractions import Fraction
from threading import Event

import pytest

from quireflow import cli
from quireflow.plans.application import build_shop_application, shop_application_run
from quireflow.plans.catalog import all_jobs
from quireflow.plans.sql_views import register_views
from quireflow.sources.shop import Shop
from quireflow.streaming.application import Application
from quireflow.streaming.jobs import AppendJob, PrintJob
from tests.compare import STATEMENTS, assert_matches_statement
from tests.shops import START_TIME, append_input_files, log_record, purchase, report

SHORT_TRIGGER_INTERVAL = timedelta(milliseconds=200)


def wait_until(condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_chained_jobs_match_standalone_results(spark, awkward_shop, tmp_path):
    status = shop_application_run(spark, awkward_shop, str(tmp_path)).collect()
    app = build_shop_application(Shop(spark, awkward_shop), str(tmp_path))
    assert {row.job_name for row in status if row.stored_rows} == set(app.inputs)
    for name, inputs in app.inputs.items():
        if inputs and name in STATEMENTS:
            assert_matches_statement(app.job(name).result(), name, awkward_shop)


def test_running_application_applies_customer_update_and_stops_cleanly(spark, tmp_path):
    shop_dir = tmp_path / "shop"
    data_dir = append_input_files(
        shop_dir,
        crm_customers=[{"customer_id": 1, "city": "Old"}],
        purchases=[purchase(0, 0, "a")],
    )
    app = build_shop_application(Shop(spark, data_dir), str(tmp_path / "home"))
    stop_event = Event()

    def get_cities(job_name: str) -> list[str]:
        return sorted(row.city for row in app.job(job_name).result().collect())

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            app.follow, ["purchases_per_city_30m"], SHORT_TRIGGER_INTERVAL, stop_event
        )
        try:
            wait_until(lambda: get_cities("purchases_per_city_30m") == ["Old"])
            city_update = log_record(1, 0, customer_id=1, after_row={"city": "New"})
            append_input_files(shop_dir, customer_changes=[city_update])
            wait_until(lambda: get_cities("customer_table_sync") == ["New"])
            append_input_files(shop_dir, purchases=[purchase(2, 1, "b")])
            wait_until(lambda: get_cities("purchases_per_city_30m") == ["New", "Old"])
        finally:
            stop_event.set()
        future.result()
    assert not spark.streams.active


def test_job_failure_stops_other_jobs(spark, awkward_shop, tmp_path):
    payments_df = Shop(spark, awkward_shop).stream("payments")
    app = Application(str(tmp_path))
    app.add("sound", lambda job_dir: AppendJob(payments_df, job_dir))
    app.add(
        "broken",
        lambda job_dir: AppendJob(
            payments_df.selectExpr("amount div 0 AS never"), job_dir
        ),
    )
    with pytest.raises(RuntimeError, match="job broken failed"):
        app.follow(app.inputs, SHORT_TRIGGER_INTERVAL, Event())
    assert not spark.streams.active


def test_replay_starts_new_generation_and_keeps_previous_outputs(
    spark, tmp_path, capsys
):
    shipments = [report(0, 0, "k", "underway"), report(4321, 1, "k", "delivered")]
    data_dir = append_input_files(tmp_path / "shop", shipments=shipments)
    home_dir = tmp_path / "home"
    command = [
        "run",
        "shipping_time_stream",
        "--data",
        data_dir,
        "--home",
        str(home_dir),
    ]
    for extra_args in ([], [], ["--replay"]):
        cli.main(command + extra_args)
        assert "4321|         1|" in capsys.readouterr().out
    assert sorted(path.name for path in home_dir.iterdir()) == [
        "generation-0001",
        "generation-0002",
    ]


def test_run_accepts_job_parameters_and_writes_output(spark, awkward_shop, tmp_path):
    options = [
        "--set",
        "log=payments",
        "--set",
        "count=2",
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(["run", "stream_head", "--data", awkward_shop, *options])
    assert spark.read.parquet(f"{tmp_path}/out").select("amount").count() == 2


@pytest.mark.parametrize(
    ("job", "setting", "value"),
    [
        ("payment_totals_5s", "lateness=90", timedelta(seconds=90)),
        ("customers_at_time", "moment=2024-03-04", START_TIME),
        ("replay_from_offset", "start=2024-03-04T01:00+01:00", START_TIME),
        ("replay_from_offset", 'start={"0": 7}', {0: 7}),
        ("replay_from_offset", "start=null", None),
        ("replay_from_offset", "start=latest", "latest"),
        ("frequent_book_sets", "min_share=0.001", Fraction(1, 1000)),
        ("route_by_regex", 'routes=[["a", "b"]]', [["a", "b"]]),
    ],
)
def test_parameters_are_parsed_as_declared_type(job, setting, value):
    assert cli.parse_option(all_jobs()[job], setting)[1] == value


@pytest.mark.parametrize("setting", ["colour=red", "count=many"])
def test_invalid_parameter_exits_with_error_message(setting):
    with pytest.raises(SystemExit, match=setting.partition("=")[0]):
        cli.parse_option(all_jobs()["stream_head"], setting)


def test_sql_queries_logs_and_current_tables(spark, awkward_shop, tmp_path):
    query = """SELECT b.TITLE AS title, count(*) AS view_count
                   FROM interactions i LEFT JOIN book b USING (book_id)
                   WHERE event_type = 'view' GROUP BY ALL"""
    cli.main(["sql", query, "--data", awkward_shop, "--output", f"{tmp_path}/out"])
    assert_matches_statement(
        spark.read.parquet(f"{tmp_path}/out"), "views_per_title", awkward_shop
    )
    assert spark.table("payments_stream").isStreaming


def test_sql_queries_streaming_job_outputs(spark, awkward_shop, tmp_path):
    name = "payment_totals_5s"
    home_dir = str(tmp_path / "home")
    output_dir = str(tmp_path / "out")
    build_shop_application(
        Shop(spark, awkward_shop), cli.resolve_generation_dir(spark, home_dir, False)
    ).catch_up([name])
    cli.main(
        [
            "sql",
            f"TABLE {name}",
            "--data",
            awkward_shop,
            "--home",
            home_dir,
            "--output",
            output_dir,
        ]
    )
    assert_matches_statement(spark.read.parquet(output_dir), name, awkward_shop)


def test_sql_streaming_aggregate_is_resumable_and_queryable(spark, tmp_path, capsys):
    query = "SELECT status, count(*) FROM shipments_stream GROUP BY status"
    data_args = ["--data", append_input_files(tmp_path / "shop")]
    table_path = f"{tmp_path}/counts"
    with pytest.raises(SystemExit, match="--key"):
        cli.main(["sql", query, *data_args, "--output", table_path, "--every", "0"])
    for offset in range(2):
        append_input_files(
            tmp_path / "shop", shipments=[report(-offset, offset, "k", "lost")]
        )
        cli.main(
            [
                "sql",
                query,
                *data_args,
                "--output",
                table_path,
                "--every",
                "0",
                "--key",
                "status",
            ]
        )
    cli.main(["sql", "TABLE counts", *data_args, "--table", f"counts={table_path}"])
    assert re.search(r"lost\| +2\|", capsys.readouterr().out)


def test_streaming_query_prints_each_update(spark, tmp_path, capsys):
    for offset in range(2):
        data_dir = append_input_files(
            tmp_path, shipments=[report(0, offset, "k", "lost")]
        )
    register_views(Shop(spark, data_dir, files_per_batch=1))
    counts_df = spark.sql(
        "SELECT status, count(*) AS n FROM shipments_stream GROUP BY status"
    )
    PrintJob(counts_df, None).catch_up()
    assert re.findall(r"lost\| +(\d)", capsys.readouterr().out) == ["1", "2"]


def test_list_command_describes_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)
