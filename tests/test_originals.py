"""Tests for deduplicating resent records: which are flagged, and how many rows are shuffled."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from quireflow import storage
from quireflow.operators import repeats
from quireflow.plans.browsing.visits import marked_interactions
from quireflow.sources.shop import Shop
from tests.plans import metric_values
from tests.shops import append_input_files, interaction


def make_interactions_batch(spark, data_dir, records):
    return Shop(spark, append_input_files(data_dir, interactions=records)).read(
        "interactions"
    )


def test_unique_records_are_written_without_shuffle(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    shuffled_row_counts = []
    original_publish = storage.publish

    def spy_publish(session, target, write):
        df = write.__self__._df
        df.collect()
        shuffled_row_counts.extend(metric_values(df, "shuffleRecordsWritten"))
        return original_publish(session, target, write)

    monkeypatch.setattr(storage, "publish", spy_publish)
    records = [
        interaction(n, n, "view", record_key=f"e{n % 2000}") for n in range(2010)
    ]
    batch_df = make_interactions_batch(spark, tmp_path / "shop", records)
    job = marked_interactions(batch_df, str(tmp_path / "home"))
    job.apply(batch_df, 0)
    assert sorted(row.log_offset for row in job.result().collect()) == list(range(2000))
    assert 0 < sum(shuffled_row_counts) < 100


@pytest.mark.parametrize("words", [1, repeats.BITMAP_WORDS])
def test_duplicate_flags_are_exact_regardless_of_bitmap_saturation(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(repeats, "BITMAP_WORDS", words)
    keys = [None, *[f"e{n}" for n in range(1, 300)]]
    first_records = [
        interaction(n, n, "view", record_key=keys[n % 300]) for n in range(340)
    ]
    later_records = [
        interaction(-1, 400, "view", record_key="e100"),
        interaction(500, 401, "view", record_key="e101"),
        interaction(500, 402, "view"),
    ]
    batches = [
        make_interactions_batch(spark, tmp_path / str(n), records)
        for n, records in enumerate((first_records, later_records))
    ]
    job = marked_interactions(batches[0], str(tmp_path / "home"))
    for batch_id in (0, 0, 1):
        job.apply(batches[batch_id], batch_id)

    flags = Counter((row.log_offset, row.is_resend) for row in job.log.read().collect())
    flag_updates = [(400, False), (100, True), (401, True), (402, False)]
    assert flags == Counter([(n, n >= 300) for n in range(340)] + flag_updates)
    expected_offsets = sorted({*range(300), 400, 402} - {100})
    assert sorted(row.log_offset for row in job.result().collect()) == expected_offsets


@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_set_in_session(
    spark, tmp_path, configure, chosen, codec
):
    if chosen:
        configure("spark.sql.parquet.compression.codec", chosen)
    batch_df = make_interactions_batch(
        spark, tmp_path / "shop", [interaction(0, 0, "view")]
    )
    marked_interactions(batch_df, str(tmp_path / "home")).apply(batch_df, 0)
    footers = [
        pq.read_metadata(path) for path in tmp_path.glob("home/**/part-*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {codec}
