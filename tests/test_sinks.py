"""Tests for the log, table and export sinks."""

import json
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quireflow import storage
from quireflow.sinks.logs import BatchLog, RunningAggregateLog, write_versioned_snapshot
from quireflow.sinks.search import BulkExport
from quireflow.sinks.tables import (
    KeyedTable,
    ResultTable,
    aggregate_by_key,
    keep_all,
    keep_last,
)
from quireflow.streaming.referrers import SecondaryIndex
from tests.compare import to_multiset
from tests.plans import rows_scanned
from tests.shops import at


def values(spark, columns: str, *rows: str):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(f'({row})' for row in rows)} t({columns})"
    )


def test_batch_log_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(10, numPartitions=2).filter("assert_true(id < 9) IS NULL")
    with pytest.raises(Exception, match="is not true"):
        log.append(failing_df, 0)
    assert log.read().isEmpty()

    assert log.append(spark.range(3), 0)
    assert not log.append(spark.range(5), 0)
    assert log.read().count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_new_snapshot_keeps_previous_version_readable(spark, tmp_path):
    first_df = write_versioned_snapshot(spark.range(2), str(tmp_path))
    second_df = write_versioned_snapshot(spark.range(5), str(tmp_path))
    assert (first_df.count(), second_df.count()) == (2, 5)


def test_running_aggregate_logs_each_total_under_fixed_key(spark, tmp_path):
    running_sum = RunningAggregateLog(spark, str(tmp_path), "id bigint", F.sum)
    for batch_id in (0, 1, 1, 2):
        running_sum.add(spark.range(batch_id + 2), batch_id)
    logged_df = running_sum.log.read().select("record_key", "batch_id", "id")
    assert to_multiset(logged_df) == Counter(
        [("fixed", 0, 1), ("fixed", 1, 4), ("fixed", 2, 10)]
    )


def test_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("quireflow.sinks.tables.FOLDERS_PER_MERGE", 3)
    table = KeyedTable(
        spark, str(tmp_path), "key string, n bigint", ["key"], aggregate_by_key(n=F.sum)
    )
    for batch_id in range(13):
        table.write(
            values(spark, "key, n", "'all', 1", "NULL, 2", f"'k{batch_id}', 5"),
            batch_id,
        )
    expected = Counter([("all", 13), (None, 26), *[(f"k{i}", 5) for i in range(13)]])

    assert to_multiset(table.read()) == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 4
    assert dict(table.read(through=4).collect())["all"] == 5

    for folder in table.superseded():
        shutil.rmtree(folder)
    assert not table.write(values(spark, "key, n", "'all', 1"), 2)
    assert to_multiset(table.read()) == expected
    lookup_keys_df = values(spark, "key", "'k3'", "'k3'", "NULL", "'absent'")
    assert to_multiset(table.matching(lookup_keys_df, 12)) == Counter(
        [("k3", 5), (None, 26)]
    )


def test_selective_lookup_skips_most_compacted_rows(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr("quireflow.sinks.tables.FOLDERS_PER_MERGE", 2)
    configure("spark.sql.files.maxRecordsPerFile", 1000)
    table = KeyedTable(spark, str(tmp_path), "key bigint", ["key"], keep_all())
    for batch_id, row_count in enumerate([100_000, 0]):
        table.write(spark.range(row_count).selectExpr("id div 10 AS key"), batch_id)

    configure("spark.sql.adaptive.enabled", "false")
    matched_df = table.matching(spark.range(20).toDF("key"), 1)
    assert len(matched_df.collect()) == 200
    assert rows_scanned(matched_df) <= 25_000


def test_secondary_index_returns_latest_version_of_rows_that_ever_matched(
    spark, tmp_path
):
    schema = "key int, owner string, version int"
    table = KeyedTable(
        spark, f"{tmp_path}/table", schema, ["key"], keep_last(["version"])
    )
    owner_index = SecondaryIndex(table, "owner")
    batches = [
        ["1, 'ann', 1", "2, 'ann', 5", "3, 'bo', 5"],
        ["1, 'bo', 2", "2, 'bo', 4"],
        ["4, NULL, 1"],
    ]
    for batch_id, rows in enumerate(batches):
        table.write(values(spark, "key, owner, version", *rows), batch_id)
        owner_index.note(batch_id)
    affected_df = owner_index.affected(values(spark, "owner", "'ann'"), 2)
    assert sorted(affected_df.collect()) == [(1, "bo", 2), (2, "ann", 5), (4, None, 1)]


def test_replacing_a_group_writes_only_the_differences(spark, tmp_path):
    table = ResultTable(
        spark, str(tmp_path), "grp string, id int, n int", ["grp", "id"]
    )
    columns = "grp, id, n"
    table.upsert(
        values(spark, columns, "'a', 1, 1", "'a', 2, 2", "'a', 3, 3", "'b', 1, 1"), 0
    )
    replacement_df = values(spark, columns, "'a', 1, 1", "'a', 2, NULL", "'a', 4, 4")
    table.replace(table.matching(values(spark, "grp", "'a'"), 0), replacement_df, 1)

    assert to_multiset(table.read()) == Counter(
        [("a", 1, 1), ("a", 2, None), ("a", 4, 4), ("b", 1, 1)]
    )
    updates_df = table.updates(1).select("id", "withdrawn")
    assert to_multiset(updates_df) == Counter([(2, False), (3, True), (4, False)])


def test_bulk_export_round_trips_special_characters_across_file_splits(
    spark, tmp_path, configure
):
    # Synthetic test data: one value mimics a bulk delete action.
    texts = [None, "", '\n{ "delete": {"_id": "0"} }\n', 'quote " slash \\', "📚 \r\0"]
    rows = [(str(i), texts[i % 5], at(i)) for i in range(200)]
    export = BulkExport(spark, str(tmp_path), "notes", "note string")
    records_df = spark.createDataFrame(
        rows, "id string, note string, record_time timestamp"
    )
    export.write(records_df.coalesce(1), 0, F.col("id"))

    (file,) = tmp_path.glob("batch-*/part-*")
    lines = [json.loads(line) for line in file.read_bytes().splitlines()]
    assert lines[0] == {"index": {"_index": "notes", "_id": "0"}}
    assert lines[1] == {"note": None, "EXTRACT_TS": "2024-03-04T00:00:00.000000Z"}
    assert len(lines) == 400
    assert json.loads((tmp_path / "mapping.json").read_text()) == {
        "mappings": {
            "properties": {"note": {"type": "keyword"}, "EXTRACT_TS": {"type": "date"}}
        }
    }

    configure("spark.sql.files.maxPartitionBytes", 701)
    assert to_multiset(export.read().select("doc_id", "note", "extract_ts")) == Counter(
        rows
    )
