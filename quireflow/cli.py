"""Command-line interface to list jobs, run a job once, run streaming jobs, or execute SQL."""

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from functools import partial
from threading import Event
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession

from quireflow import storage
from quireflow.plans.application import build_shop_application
from quireflow.plans.catalog import all_jobs
from quireflow.plans.sql_views import register_views
from quireflow.plans.statements.chains import Statement, statement_job
from quireflow.session import build_session
from quireflow.sources.shop import Shop
from quireflow.streaming.application import Application
from quireflow.streaming.jobs import AggregateJob, PrintJob


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quireflow").setLevel(logging.INFO)
    arguments = _parser().parse_args(argv)
    arguments.command(arguments)


def _parser() -> argparse.ArgumentParser:
    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    source_args.add_argument(
        "--master", help="Spark master, unless spark-submit sets one"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new folder for the result, in place of showing its start"
    )
    replay_args = argparse.ArgumentParser(add_help=False)
    replay_args.add_argument(
        "--replay",
        action="store_true",
        help="start from the beginning, beside earlier outputs",
    )
    trigger_args = argparse.ArgumentParser(add_help=False)
    trigger_args.add_argument(
        "--every",
        type=float,
        default=5,
        help="seconds between looks for input; 0 ends when idle",
    )

    parser = argparse.ArgumentParser(prog="quireflow", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run = commands.add_parser(
        "run", parents=[source_args, output_args, replay_args], help="run one job once"
    )
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("--home", help="folder for the job's outputs and progress")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job: durations in seconds, times in ISO format, lists as JSON",
    )
    run.set_defaults(command=_run)

    follow = commands.add_parser(
        "follow",
        parents=[source_args, replay_args, trigger_args],
        help="keep standing jobs running until stopped",
    )
    follow.add_argument(
        "jobs", nargs="*", help="by default all; their inputs are started too"
    )
    follow.add_argument("--home", required=True, help="folder for outputs and progress")
    follow.add_argument(
        "--files-per-batch", type=int, help="most input files in one batch"
    )
    follow.set_defaults(command=_follow)

    sql = commands.add_parser(
        "sql",
        parents=[source_args, output_args, trigger_args],
        help="run Spark SQL; on streams, until stopped",
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--home", help="the home given to follow, to query its jobs' results by name"
    )
    sql.add_argument(
        "--key",
        nargs="*",
        help="store a streaming aggregate in --output as a table with these key columns",
    )
    sql.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=FOLDER",
        help="query a table that was stored with --key under this name",
    )
    sql.set_defaults(command=_sql)
    return parser


def _list(_: argparse.Namespace) -> None:
    for name, job_fn in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job_fn).splitlines()[0].replace('``', '')}")


def _run(arguments: argparse.Namespace) -> None:
    job_fn = all_jobs()[arguments.job]
    options = dict(parse_option(job_fn, setting) for setting in arguments.set)
    if arguments.home and "home" not in inspect.signature(job_fn).parameters:
        raise SystemExit(
            f"{arguments.job} keeps nothing in a home; store its result with --output"
        )
    spark = build_session(arguments.master)
    if arguments.home:
        options["home"] = resolve_generation_dir(
            spark, arguments.home, arguments.replay
        )
    _write_or_show(job_fn(spark, arguments.data, **options), arguments.output)


def _follow(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    shop = Shop(spark, arguments.data, arguments.files_per_batch)
    app = build_shop_application(
        shop, resolve_generation_dir(spark, arguments.home, arguments.replay)
    )
    if unknown := sorted(set(arguments.jobs) - app.inputs.keys()):
        raise SystemExit(
            f"no standing job {unknown[0]}; there are {', '.join(sorted(app.inputs))}"
        )
    app.run(
        timedelta(seconds=arguments.every) or None, _create_stop_event(), arguments.jobs
    )


def _sql(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    generation_dir = arguments.home and resolve_generation_dir(
        spark, arguments.home, replay=False
    )
    register_views(Shop(spark, arguments.data), generation_dir)
    for name, _, table_dir in (table.partition("=") for table in arguments.table):
        AggregateJob.stored_in(spark, f"{table_dir}/query").createOrReplaceTempView(
            name
        )
    result_df = spark.sql(arguments.statement)
    if not result_df.isStreaming:
        _write_or_show(result_df, arguments.output)
        return
    make_job = partial(
        statement_job, spark, Statement("query", arguments.statement, arguments.key)
    )
    app = Application(arguments.output or storage.create_scratch_folder(spark, "job"))
    app.add("query", make_job if arguments.output else partial(PrintJob, result_df))
    try:
        app.run(timedelta(seconds=arguments.every) or None, _create_stop_event())
    except ValueError as error:
        raise SystemExit(str(error)) from error


def _create_stop_event() -> Event:
    """Return an event that is set on SIGINT (Ctrl-C) or SIGTERM."""
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def resolve_generation_dir(spark: SparkSession, base_dir: str, replay: bool) -> str:
    """Return the latest generation path under ``base_dir``, or the next one for a replay."""
    names = [
        name
        for name in storage.children(spark, base_dir)
        if name.startswith("generation-")
    ]
    latest = max((int(name.removeprefix("generation-")) for name in names), default=0)
    return f"{base_dir}/generation-{latest + 1 if replay else max(latest, 1):04d}"


def parse_option(job_fn: Callable, setting: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE`` using the type annotation of the matching job parameter."""
    name, _, text = setting.partition("=")
    parameters = dict(list(inspect.signature(job_fn).parameters.items())[2:])
    if name not in parameters:
        raise SystemExit(
            f"{job_fn.__name__} takes {', '.join(parameters) or 'nothing'}, not {name}"
        )
    annotation = parameters[name].annotation
    types = {annotation, *get_args(annotation)}
    try:
        if timedelta in types:
            return name, timedelta(seconds=float(text))
        if datetime in types and text[:1].isdigit():
            timestamp = datetime.fromisoformat(text)
            return name, (
                timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
            )
        if Fraction in types:
            return name, Fraction(text)
        value = text if types & {str, Literal[text]} else json.loads(text)
        return name, (
            {int(k): v for k, v in value.items()} if isinstance(value, dict) else value
        )
    except ValueError as error:
        raise SystemExit(f"cannot read {setting}: {error}") from error
