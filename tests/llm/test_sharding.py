"""Tests that shards are balanced by byte size, ordered by key and have contiguous slots."""

import re
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from quireflow.llm.sharding import (
    TOLERANCE,
    assign_shards,
    document_shards,
    write_shards,
)
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    edge_case_rows,
    load_sample_rows,
    write_documents,
    to_tuples,
)
from tests.plans import get_plan_text


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row.shard].append(row)
    assert by_shard.keys() <= set(range(n_shards))
    target_size = sum(row.size for row in rows) / n_shards
    max_deviation = max(TOLERANCE * target_size, max(row.size for row in rows))
    for shard in range(n_shards):
        assert (
            abs(sum(row.size for row in by_shard[shard]) - target_size) <= max_deviation
        )
        assert sorted(row.slot for row in by_shard[shard]) == list(
            range(len(by_shard[shard]))
        )


def test_shard_manifest_on_sample_and_edge_cases(spark, sample_data, tmp_path):
    rows = load_sample_rows(sample_data / "sf0.01") + edge_case_rows()
    manifest = document_shards(spark, write_documents(tmp_path, rows))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    assert_same_rows(
        manifest.drop("shard", "slot"),
        [
            (doc_id, len(data) + 8, zlib.crc32(data), "bytes", None)
            for doc_id, data in encoded
        ],
    )
    assert_balanced_and_contiguous(manifest.collect(), 24)
    shuffled_columns = re.search(
        r"Exchange.*\n.*Project \[(.*)", get_plan_text(manifest)
    )[1]
    assert not re.search(r"(^|, )text#\d+(, [a-z(]|\])", shuffled_columns)


def test_only_oversized_duplicate_groups_are_split_across_shards(spark):
    id_col = F.col("id")
    group = F.floor(id_col / 6)
    text = F.when(id_col % 3 == 0, "hot").otherwise(
        F.repeat(group.cast("string"), group % 9 + 1)
    )
    docs = spark.range(30_000).select(
        id_col.alias("doc_id"), F.concat(text, F.lit(".")).alias("text")
    )
    rows = assign_shards(docs, 12).collect()
    assert_balanced_and_contiguous(rows, 12)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot."
    ]
    assert sorted(assign_shards(docs.repartition(3), 12).collect()) == sorted(rows)


def test_rows_with_same_id_and_text_are_split_across_shards(spark):
    rows = [(doc_id, "x" * (doc_id % 40)) for doc_id in range(2000)]
    rows += [(7, "again and again")] * 1500 + [(None, None)] * 1000
    sharded = assign_shards(documents(spark, rows), 12)
    assert_balanced_and_contiguous(sharded.collect(), 12)
    assert_same_rows(
        sharded.select("doc_id", "text", "`a.b`"), [(*row, "mine") for row in rows]
    )


def test_shards_are_ordered_by_custom_key(spark):
    docs = documents(
        spark, [(doc_id or None, "x" * (doc_id % 40)) for doc_id in range(2000)]
    )
    sharded = assign_shards(docs, 5, key=F.col("doc_id")).orderBy("shard", "slot")
    assert to_tuples(sharded.select("doc_id", "range")) == [
        (n or None, "mine") for n in range(2000)
    ]


def test_handles_fewer_documents_than_shards_and_empty_input(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (None, None)]
    write_shards(documents(spark, rows), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written.select("doc_id", "text", "slot"),
        [(1, "a", 0), (1, "a", 1), (None, None, 0)],
    )
    assert assign_shards(documents(spark, [])).collect() == []
