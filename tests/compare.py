"""Helpers for comparing a job's output with an independent reference implementation."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quireflow.plans.catalog import result_statements
from quireflow.sources.schemas import TABLE_SCHEMAS

STATEMENTS = result_statements()


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each shop table registered as a view."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for table in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')")
    return conn


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the shop tables and return its rows."""
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def solve_exact_ranks(edges: list[tuple]) -> dict:
    """Compute exact PageRank scores by solving for the random walk's stationary distribution."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[index[source], index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    if isinstance(value, list):
        return tuple(_normalize_value(item) for item in value)
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return value


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, with timestamps in UTC and lists as tuples."""
    return Counter(_normalize_value(row) for row in _to_arrow_table(data).to_pylist())


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    if pa.types.is_struct(data_type):
        return ", ".join(
            f"{field.name} {_type_name(field.type)}" for field in data_type
        )
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_statement(
    result: DataFrame | pa.Table, name: str, data_dir: str | Path
) -> int:
    """Assert that column names, types and rows match the reference SQL. Return the row count."""
    actual = _to_arrow_table(result)
    with connect(data_dir) as conn:
        expected = conn.sql(STATEMENTS[name]).to_arrow_table()
    assert _type_name(pa.struct(actual.schema)) == _type_name(
        pa.struct(expected.schema)
    )
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, (
        f"{name}: {len(extra)} surplus rows such as {extra[:3]}, "
        f"{len(missing)} missing rows such as {missing[:3]}"
    )
    return len(actual)
