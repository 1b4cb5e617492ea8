"""Tests that the Jaccard similarity join exactly matches a brute-force comparison."""

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quireflow.llm import jaccard, linking, shingles
from quireflow.llm.statements import result_statements
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    load_sample_rows,
    write_documents,
    to_tuples,
)
from tests.llm.graphs import degrees_and_components


def brute_force_clusters(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1)) if words else []
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    node_stats = degrees_and_components([row[0] for row in rows], edges)
    return [
        (row[0], len(shingle_set), *stats)
        for row, shingle_set, stats in zip(rows, shingle_sets, node_stats)
    ]


def adversarial_rows() -> list[tuple]:
    words = random_text(1, 400).split()
    footer = random_text(2, 70)
    texts = [
        # Sliding windows form a transitive chain whose endpoints do not overlap.
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 8)),
        # Prefixes of increasing length cross size bands and hit the threshold exactly.
        *(" ".join(random_text(3, 130).split()[:length]) for length in range(1, 130)),
        *(replace_words(random_text(4, 120), seed, seed % 4) for seed in range(70)),
        *(f"{random_text(100 + seed, seed)} {footer}" for seed in range(30)),
        *(
            f"{random_text(6, 150)} {random_text(200 + seed, seed % 8 or seed)}"
            for seed in range(80)
        ),
        *[random_text(5, 30)] * 130,
        *[
            "One TWO",
            "one\ttwo\n",
            "ÉTÉ",
            "éTé",
            "été",
            "a a a a a",
            "a " * 50,
            "a a a a",
        ],
        replace_words(random_text(905, 60_000), 1, 900),
    ]
    ids = random.Random(0).sample(range(len(texts)), len(texts))
    return [*zip(ids, texts), (None, random_text(5, 30)), *edge_case_rows()]


@pytest.mark.parametrize(
    ("width", "threshold"), [(5, Fraction(4, 5)), (2, Fraction(1, 2))]
)
def test_join_matches_brute_force_with_forced_splits(
    spark, slicing, monkeypatch, width, threshold
):
    monkeypatch.setattr(shingles, "BATCH_BYTES", 100_000)
    monkeypatch.setattr(linking, "PART_ITEMS", 16)
    monkeypatch.setattr(linking, "CROWD_ITEMS", 5)
    rows = adversarial_rows()
    joined = jaccard.jaccard_join(documents(spark, rows), width, float(threshold))
    result = joined.select("doc_id", "n_shingles", "n_links", "component_id")
    assert_same_rows(result, brute_force_clusters(rows, width, threshold))


def test_near_duplicate_documents_matches_reference_sql(spark, sample_data, tmp_path):
    data_dir = write_documents(
        tmp_path, load_sample_rows(sample_data / "sf0.01") + edge_case_rows()
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(result_statements()["near_duplicate_documents"]).fetchall()
    assert any(doc_id != component_id for doc_id, _, component_id, _ in expected)
    assert_same_rows(jaccard.near_duplicate_documents(spark, data_dir), expected)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        jaccard, "similar_sets", lambda *_: pytest.fail("pairs were compared")
    )
    docs = documents(
        spark, [(doc_id, f"{random_text(1, 50)} {doc_id}") for doc_id in range(3000)]
    )
    joined = jaccard.jaccard_join(docs).select("n_links", "component_id")
    assert_same_rows(joined, [(2999, 0)] * 3000)


def test_duplicate_rows_do_not_create_oversized_batches(spark, slicing, monkeypatch):
    original_sorted_sets = shingles._sorted_sets

    def size_limited_sorted_sets(batch, width):
        if len(batch) > 40:
            raise MemoryError(f"a batch of {len(batch)} rows")
        return original_sorted_sets(batch, width)

    monkeypatch.setattr(shingles, "BATCH_BYTES", 4000)
    monkeypatch.setattr(shingles, "_sorted_sets", size_limited_sorted_sets)
    text = random_text(1, 100)
    rows = (
        [(5, text)] * 90
        + [(None, text)] * 60
        + [(6, random_text(2, 30))] * 70
        + [(None, None)] * 200
    )
    rows += [
        (3, replace_words(text, 1, 1)),
        (9, text),
        (5, random_text(3, 20)),
        (8, "twice"),
        (8, "twice"),
    ]
    joined = jaccard.jaccard_join(documents(spark, rows))
    result = joined.select("doc_id", "n_shingles", "n_links", "component_id")
    assert_same_rows(result, brute_force_clusters(rows, 5, Fraction(4, 5)))


def test_drop_near_duplicates_keeps_one_document_per_cluster(spark):
    text = random_text(1, 100)
    rows = [
        (7, text),
        (3, replace_words(text, 1, 1)),
        (3, replace_words(text, 1, 1)),
        (None, text),
        (8, ""),
        (9, ""),
    ]
    docs = documents(spark, [*rows, (None, random_text(2, 9))])
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(to_tuples(deduplicated.select("doc_id", "kept")), key=str) == [
        (doc_id, "mine") for doc_id in (3, 8, 9, None)
    ]


SETS = st.lists(
    st.sets(st.integers(-150, 150), min_size=1).map(sorted), min_size=1, max_size=6
)


@settings(deadline=None)
@given(SETS, SETS)
def test_bitmap_bounds_never_underestimate_overlap(left, right):
    overlaps = np.array([[len(set(a) & set(b)) for b in right] for a in left])
    assert (jaccard.overlap_bounds(pa.array(left), pa.array(right)) >= overlaps).all()


def test_bitmap_bounds_prune_unrelated_sets():
    sets = pa.array(
        np.sort(np.random.default_rng(0).integers(2**62, size=(50, 200))).tolist()
    )
    bounds = jaccard.overlap_bounds(sets, sets)
    assert bounds[~np.eye(50, dtype=bool)].max() < 100


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.jaccard_join(documents(spark, []), threshold=0)
