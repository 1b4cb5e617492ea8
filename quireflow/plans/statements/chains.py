"""Chained streaming SQL statements, each persisting its result for downstream statements."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from threading import Event
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quireflow.plans.catalog import job
from quireflow.plans.sql_views import register_views
from quireflow.session import create_isolated_session
from quireflow.sources.schemas import LOG_SCHEMA, TABLE_SCHEMAS
from quireflow.sources.shop import Shop
from quireflow.storage import read_folders, create_scratch_folder
from quireflow.streaming.application import Application
from quireflow.streaming.jobs import (
    AggregateJob,
    AppendJob,
    StreamJob,
    init_or_validate_job_dir,
)


class Statement(NamedTuple):
    """A streaming Spark SQL query whose result is exposed downstream as the view ``name``.

    Without ``keys``, the result is an append-only log that downstream statements read as a stream.
    With ``keys``, it is a table of the latest aggregate row per key, which they read as a snapshot
    taken when they start.
    """

    name: str
    sql: str
    keys: Sequence[str] | None = None


CARTS_BY_AUTHOR = (
    Statement(
        "cart_additions",
        """SELECT i.record_time, i.price, b.authors
           FROM interactions_stream i LEFT JOIN book b USING (book_id)
           WHERE i.event_type = 'cart'""",
    ),
    Statement(
        "hourly_carts",
        """SELECT date_format(window.start, 'yyyy-MM-dd HH:mm:ss') AS window_start, authors,
                  count(*) AS cart_count, sum(price) AS cart_amount, avg(price) AS mean_price
           FROM cart_additions GROUP BY window(record_time, '1 hour'), authors""",
        keys=("window_start", "authors"),
    ),
)


def statement_job(spark: SparkSession, statement: Statement, home: str) -> StreamJob:
    """Build a job that runs a statement against the session's views and stores its result."""
    df = spark.sql(statement.sql)
    keys = statement.keys
    if not df.isStreaming:
        raise ValueError(f"{statement.name} reads no stream, such as purchases_stream")
    if keys is None and _emits_updates(df):
        raise ValueError(
            f"{statement.name} is an aggregate, so it needs its key columns (--key)"
        )
    stream_job = AppendJob(df, home) if keys is None else AggregateJob(df, home, keys)
    return stream_job.depending_on(sql=" ".join(statement.sql.split()))


def _emits_updates(df: DataFrame) -> bool:
    jvm = df.sparkSession._jvm
    checker = getattr(
        jvm, "org.apache.spark.sql.catalyst.analysis.UnsupportedOperationChecker"
    )
    append_mode = getattr(jvm, "org.apache.spark.sql.streaming.OutputMode").Append()
    try:
        checker.checkForStreaming(df._jdf.queryExecution().analyzed(), append_mode)
    except AnalysisException as error:
        if "STREAMING_OUTPUT_MODE" not in str(error):
            raise
        return True
    return False


def build_statement_chain(
    shop: Shop, statements: Sequence[Statement], home: str
) -> Application:
    """Build a job named after each statement, with access to shop views and upstream results."""
    register_views(shop)

    def build_job(index: int, *args) -> StreamJob:
        *upstream_jobs, job_home = args
        for upstream_statement, upstream_job in zip(statements, upstream_jobs):
            df = (
                upstream_job.stream()
                if upstream_statement.keys is None
                else upstream_job.result()
            )
            df.createOrReplaceTempView(upstream_statement.name)
        return statement_job(shop.spark, statements[index], job_home)

    app = Application(f"{home}/results")
    for index, statement in enumerate(statements):
        app.add(statement.name, partial(build_job, index), *app.inputs)
    return app


@job
def user_sql_tables(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    statements: Sequence[Statement] = CARTS_BY_AUTHOR,
    from_end: bool = False,
    every: timedelta | None = None,
    stop: Event | None = None,
) -> DataFrame:
    """Run streaming SQL statements in UTC, store their outputs, and return the last one's result.

    With ``from_end``, only records that arrive after the initial startup are processed. With
    ``every``, the jobs run until interrupted or until ``stop`` is set.
    """
    statements = [Statement(*statement) for statement in statements]
    names = [statement.name for statement in statements]
    if (
        not names
        or len(set(names)) < len(names)
        or not all(map(str.isidentifier, names))
    ):
        raise ValueError("each statement needs a plain name of its own")
    shop, home = Shop(
        create_isolated_session(spark), data_dir
    ), home or create_scratch_folder(spark, "job")
    init_or_validate_job_dir(spark, home, {"from_end": from_end})
    if from_end:
        log_tables = [
            table
            for table, schema in TABLE_SCHEMAS.items()
            if LOG_SCHEMA in schema and shop.has(table)
        ]
        shop = shop.from_current_end(home, log_tables)
    app = build_statement_chain(shop, statements, home)
    app.run(every, stop)
    last_job = app.job(names[-1])
    if statements[-1].keys is None:
        return read_folders(spark, last_job.records.schema, [last_job.path])
    return AggregateJob.stored_in(spark, last_job.home)
