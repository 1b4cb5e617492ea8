"""Every job expressible in SQL matches its reference statement and uses a scalable query plan."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from quireflow.plans.catalog import all_jobs
from tests.compare import STATEMENTS, assert_matches_statement
from tests.helpers import FORCE_SKEW_SPLIT_SETTINGS, run_concurrently, session_settings
from tests.plans import get_plan_text

JOBS = all_jobs()


def find_expensive_operators(df: DataFrame) -> set[str]:
    return set(
        re.findall(r"CartesianProduct|NestedLoopJoin|\w*EvalPython", get_plan_text(df))
    )


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_data):
    """Collect each job's rows and expensive operators, failing it if a Parquet write uses any."""
    original_write = DataFrameWriter.parquet

    def check_then_write(writer: DataFrameWriter, path: str) -> None:
        assert not find_expensive_operators(writer._df)
        original_write(writer, path)

    def run_job(name: str):
        result_df = JOBS[name](spark, str(sample_data / "sf0.01"))
        return result_df.toArrow(), find_expensive_operators(result_df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_then_write)
        return run_concurrently(request, run_job)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_shop):
    settings = FORCE_SKEW_SPLIT_SETTINGS | {
        "spark.sql.session.timeZone": "America/New_York"
    }
    with session_settings(spark, settings):
        return run_concurrently(
            request, lambda name: JOBS[name](spark, awkward_shop).toArrow()
        )


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_shop):
    return run_concurrently(
        request, lambda name: JOBS[name](spark, empty_shop).toArrow()
    )


def test_every_statement_belongs_to_a_job():
    assert set(STATEMENTS) <= set(JOBS)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data_without_expensive_operators(
    sample_results, sample_data, name
):
    rows, expensive_operators = sample_results[name].result()
    assert_matches_statement(rows, name, sample_data / "sf0.01")
    assert not expensive_operators


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_skew_in_non_utc_time_zone(
    awkward_results, awkward_shop, name
):
    assert (
        assert_matches_statement(awkward_results[name].result(), name, awkward_shop) > 0
    )


@pytest.mark.parametrize("name", sorted(set(JOBS) - {"shop_application_run"}))
def test_handles_empty_input(empty_results, empty_shop, name):
    rows = empty_results[name].result()
    if name in STATEMENTS:
        assert_matches_statement(rows, name, empty_shop)
    elif name == "rejected_input_report":
        assert rows["checked"].to_pylist() == rows["rejected"].to_pylist() == [0] * 8
    else:
        assert len(rows) == 0
