"""Tests for log replay, republishing, archiving and exports."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quireflow.plans.browsing.views import TitleViews
from quireflow.plans.logs import copies
from quireflow.plans.search import balance, exports
from quireflow.sinks.logs import list_committed_batches
from quireflow.sources.shop import Shop
from tests.awkward import generate_edge_case_tables
from tests.compare import to_multiset
from tests.shops import at, append_input_files, interaction


@pytest.mark.parametrize(
    ("start", "replayed"),
    [(None, "abcd"), (at(10), "bc"), (at(99), ""), ({0: 2, 1: 0}, "cd"), ({1: 0}, "d")],
)
def test_replay_starts_from_configured_position(spark, tmp_path, start, replayed):
    records = [
        interaction(0, 0, "view", "a"),
        interaction(10, 1, "view", "b"),
        interaction(5, 2, "view", "c"),
        interaction(9, 3, "view", "d", partition=1),
    ]
    result = copies.replay_from_offset(
        spark, append_input_files(tmp_path, interactions=records), start=start
    )
    assert "".join(sorted(row.book_id for row in result.collect())) == replayed


def test_replay_from_latest_reads_all_records_arriving_after_first_run(after):
    job = (copies.replay_from_offset, "book_id", {"start": "latest"})
    assert after(*job, interactions=[interaction(9, 0, "view", "old")]) == []
    assert after(*job, interactions=[interaction(0, 1, "view", "a")]) == [("a",)]
    assert after(*job, interactions=[interaction(0, 0, "view", "b", partition=1)]) == [
        ("a",),
        ("b",),
    ]


def test_replay_backfills_records_skipped_before_start_offset_is_resolved(after):
    job = (copies.replay_from_offset, "log_offset")
    assert after(*job, interactions=[interaction(-1, 5, "view")]) == []
    assert after(*job, interactions=[interaction(0, 3, "view")]) == [(3,), (5,)]


def test_rekeying_preserves_payments_and_assigns_contiguous_offsets(
    spark, awkward_shop, slicing
):
    published = copies.payments_rekey_publish(spark, awkward_shop)
    source = Shop(spark, awkward_shop).read("payments")
    expected = source.selectExpr(
        "log_partition",
        "log_offset",
        "reference_number",
        "transaction_id",
        "paid_ms",
        "amount",
        "unix_millis(record_time)",
    )
    assert to_multiset(published.drop("new_partition", "new_offset")) == to_multiset(
        expected
    )

    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for row in published.orderBy("record_ms", "log_partition", "log_offset").collect():
        offsets_by_partition[row.new_partition].append(row.new_offset)
        partitions_by_key[row.record_key].add(row.new_partition)
    assert set(offsets_by_partition) == set(range(16))
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())


def test_archive_stores_full_records_partitioned_by_day(spark, awkward_shop, tmp_path):
    shop = Shop(spark, awkward_shop)
    archive = (
        copies.daily_archive(shop.stream("interactions"), str(tmp_path))
        .catch_up()
        .result()
    )
    assert to_multiset(archive.drop("record_day")) == to_multiset(
        shop.read("interactions")
    )
    assert (tmp_path / "log" / "record_day=2024-03-03").is_dir()


def test_restored_file_with_old_mtime_is_ingested(spark, tmp_path):
    data_dir = tmp_path / "shop"
    home = str(tmp_path / "home")
    copies.interaction_archive(
        spark, append_input_files(data_dir, interactions=[interaction(0, 0, "x")]), home
    )
    existing_paths = set(data_dir.rglob("*"))
    append_input_files(data_dir, interactions=[interaction(0, 1, "x")])
    for restored_path in set(data_dir.rglob("*")) - existing_paths:
        os.utime(restored_path, (10**9, 10**9))
    assert (
        copies.interaction_archive(spark, str(data_dir), home).first().record_count == 2
    )


def test_batch_emits_updated_counts_only_for_affected_titles(spark, tmp_path):
    inventory = [
        {"book_id": key, "title": title, "price": 1}
        for key, title in ("aX", "bX", "cY")
    ]
    shop = Shop(spark, append_input_files(tmp_path / "shop", inventory_books=inventory))
    for books in ("ac", "b"):
        append_input_files(
            tmp_path / "shop",
            interactions=[interaction(0, ord(b), "view", b) for b in books],
        )
        job = TitleViews(
            shop.stream("interactions"),
            lambda _: shop.read("inventory_books"),
            f"{tmp_path}/home",
        ).catch_up()
    assert job.table.updates(1).select("title", "view_count").collect() == [("X", 2)]


def test_replaying_bulk_files_in_order_yields_latest_actions(spark, tmp_path):
    changes = generate_edge_case_tables(seed=3)["book_changes"]
    for part in range(4):
        data_dir = append_input_files(tmp_path, book_changes=changes[part::4])
    shop = Shop(spark, data_dir, files_per_batch=1)
    job = exports.BookIndexSync(shop.stream("book_changes")).catch_up()

    batches = list_committed_batches(spark, job.export.path)
    index = {}
    for batch_id in batches:
        for action in job.export.read([batch_id]).collect():
            assert action.doc_version >= index.get(action.doc_id, action).doc_version
            index[action.doc_id] = action
    assert len(batches) == 4
    # Delete actions have no document body, so their exported timestamp is null.
    exported_time = F.when(F.col("doc_action") == "index", F.col("extract_ts"))
    latest_actions = job.result().withColumn("extract_ts", exported_time)
    assert Counter(index.values()) == Counter(latest_actions.collect())


def test_balance_export_is_idempotent_with_unique_doc_ids(
    spark, awkward_shop, tmp_path
):
    first = balance.search_export_outstanding(spark, awkward_shop, str(tmp_path))
    second = balance.search_export_outstanding(spark, awkward_shop, str(tmp_path))
    assert to_multiset(first) == to_multiset(second)
    assert first.select("doc_id").distinct().count() == first.count()
