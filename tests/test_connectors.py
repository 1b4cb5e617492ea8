"""Tests for JDBC snapshot partitioning, using a stub in place of the database."""

from types import SimpleNamespace

import duckdb

from quireflow.sources.connectors import read_database_table, topic_options


def capture_jdbc_read_args(spark, key: str, **options) -> tuple[tuple, dict]:
    """Return the partitioning args and kwargs of the JDBC read that snapshots the book table."""
    calls = []

    def stub_jdbc(url: str, table: str, *args, **kwargs):
        calls.append((args, kwargs))
        return spark.sql(
            "SELECT 5, 90" if "MIN(" in table else "SELECT 1 AS number, 'a' AS code"
        )

    stub_spark = SimpleNamespace(read=SimpleNamespace(jdbc=stub_jdbc))
    read_database_table(stub_spark, "jdbc:stub", "book", key, 4, **options)
    return calls[-1]


def test_numeric_key_is_range_partitioned(spark):
    assert capture_jdbc_read_args(spark, "number")[0] == ("number", 5, 91, 4)


def test_string_key_partitions_are_complete_disjoint_and_balanced(spark):
    predicates = capture_jdbc_read_args(spark, "code", text_hash="hash({})")[1][
        "predicates"
    ]
    books_query = "SELECT nullif('b' || range, 'b0') AS code FROM range(1000)"
    partitions = [
        duckdb.sql(f"FROM ({books_query}) WHERE {predicate}").fetchall()
        for predicate in predicates
    ]
    assert len(sum(partitions, [])) == len(set(sum(partitions, []))) == 1000
    assert min(map(len, partitions)) > 200


def test_topic_can_be_read_from_latest_offset():
    assert topic_options("broker", "payment", "latest")["startingOffsets"] == "latest"
