"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from quireflow.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.compare import to_multiset
from tests.helpers import FORCE_SKEW_SPLIT_SETTINGS, session_settings
from tests.shops import append_input_files


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_settings(spark, {name: value})
        )


@pytest.fixture
def slicing(configure):
    """Force splitting and salting of skewed keys regardless of input size."""
    for name, value in FORCE_SKEW_SPLIT_SETTINGS.items():
        configure(name, value)


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample shops sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return append_input_files(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return append_input_files(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def after(spark, tmp_path):
    """Append input records, resume a job, and return the selected result columns as sorted rows."""

    def run_job(
        job, columns: str, options: dict | None = None, **tables
    ) -> list[tuple]:
        data_dir = append_input_files(tmp_path / "shop", **tables)
        result = job(spark, data_dir, str(tmp_path / "home"), **(options or {}))
        return sorted(to_multiset(result.select(*columns.split())).elements())

    return run_job
