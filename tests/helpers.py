"""Helpers for running Spark checks concurrently and overriding session settings."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from quireflow.operators.skew import MIN_HOT_ROWS_SETTING

# These settings force a few hundred rows to use the same query plans as billions would.
FORCE_SKEW_SPLIT_SETTINGS = {
    MIN_HOT_ROWS_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def run_concurrently(
    request: pytest.FixtureRequest, func: Callable
) -> dict[str, Future]:
    """Call ``func`` with the ``name`` of every selected test that uses the requesting fixture.

    Query planning dominates on a few hundred rows, so several concurrent jobs take little longer
    than one.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
