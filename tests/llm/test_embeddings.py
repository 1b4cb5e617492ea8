"""Tests that the LSH cosine join matches a brute-force comparison, with no false positives."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quireflow.llm import embeddings, linking
from quireflow.llm.polytopes import PolytopeHash, rotate, normalize_rows
from tests.llm.corpora import assert_same_rows, with_clashing_columns
from tests.llm.graphs import degrees_and_components


def vectors_at_cosine(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    normalized = normalize_rows(vectors)
    noise = np.random.default_rng(seed).standard_normal(vectors.shape)
    noise = normalize_rows(
        noise - normalized * (noise * normalized).sum(axis=1, keepdims=True)
    )
    return cosine * normalized + math.sqrt(1 - cosine**2) * noise


def table(
    ids: list, vectors: list, element_type: pa.DataType = pa.float64()
) -> pa.Table:
    columns = pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(element_type))
    return pa.table(columns, ["vec_id", "embedding"])


def brute_force_clusters(rows: pa.Table) -> list[tuple]:
    ids = rows["vec_id"].to_pylist()
    by_dimension = {}
    edges = []
    for index, vector in enumerate(rows["embedding"].to_pylist()):
        if (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            by_dimension.setdefault(len(vector), {})[index] = np.array(
                vector
            ) / math.hypot(*vector)
    for group in by_dimension.values():
        normalized, indices = np.array(list(group.values())), list(group)
        edges += [
            (indices[a], indices[b])
            for a, b in np.argwhere(np.triu(normalized @ normalized.T >= 0.95, 1))
        ]
    node_stats = degrees_and_components(ids, edges)
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (degree, min_id) in zip(ids, node_stats)
    ]


def test_cosine_join_handles_clusters_chains_and_edge_cases(
    spark, slicing, monkeypatch
):
    monkeypatch.setattr(linking, "PART_ITEMS", 16)
    monkeypatch.setattr(linking, "CROWD_ITEMS", 5)
    base_vectors = np.random.default_rng(0).standard_normal((60, 48))
    chain = [[math.cos(step / 4), math.sin(step / 4)] for step in range(12)]
    vectors = [
        *base_vectors.tolist(),
        *vectors_at_cosine(base_vectors[:20], 0.9501, 1).tolist(),
        *vectors_at_cosine(base_vectors[20:40], 0.9499, 2).tolist(),
        *vectors_at_cosine(base_vectors[[40] * 70], 0.975, 3).tolist(),
        *vectors_at_cosine(base_vectors[[41] * 80], 0.995, 4).tolist(),
        *vectors_at_cosine(base_vectors[[41] * 4], 0.955, 5).tolist(),
        *[base_vectors[41].tolist()] * 90,
        *(base_vectors[42] * scale for scale in (1e200, 1e-200, -1)),
        *chain,
        *[None, [], [0.0, -0.0], [1.0, 0.0, 0.0]] * 2,
        *[[1.0, None], [1.0, math.nan], [-math.inf, 1.0]] * 2,
    ]
    ids = list(range(len(vectors), 0, -1))
    rows = table(
        [*ids, ids[50], None, None], [*vectors, vectors[50], vectors[51], [3.0]]
    )
    joined = embeddings.cosine_join(
        with_clashing_columns(spark.createDataFrame(rows)), recall=0.99999
    )
    assert_same_rows(
        joined.select("vec_id", "n_links", "component_id", "kept"),
        brute_force_clusters(rows),
    )


def test_near_duplicate_embeddings_matches_brute_force(spark, sample_data, tmp_path):
    sample = pq.read_table(sample_data / "sf0.01/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    vectors = sample + vectors_at_cosine(np.array(sample[:100]), 0.985, 1).tolist()
    rows = table(list(range(len(vectors))), vectors, pa.float32())
    pq.write_table(rows, tmp_path / "embeddings.parquet")
    assert_same_rows(
        embeddings.near_duplicate_embeddings(spark, str(tmp_path)),
        brute_force_clusters(rows),
    )


def test_cosine_join_handles_empty_input(spark):
    assert embeddings.cosine_join(spark.createDataFrame(table([], []))).collect() == []


@pytest.mark.parametrize(
    ("count", "dimensions"), [(10**3, 3), (10**5, 64), (10**7, 100)]
)
def test_recall_at_threshold_holds_across_dataset_sizes(count, dimensions):
    hasher = PolytopeHash.calibrated(count, dimensions, 0.95, embeddings.RECALL)
    vectors = np.random.default_rng(5).standard_normal((1000, dimensions))
    buckets = hasher.buckets(vectors)
    neighbor_buckets = hasher.buckets(vectors_at_cosine(vectors, 0.95, 6))
    collisions = (buckets[..., :1] == neighbor_buckets) | (
        neighbor_buckets[..., :1] == buckets
    )
    assert collisions.any(axis=(1, 2)).mean() >= 0.99
    assert collisions.any(axis=2).mean() > 1.3 * collisions[..., 0].mean()


def test_unrelated_vectors_rarely_collide():
    vectors = np.random.default_rng(5).standard_normal((3000, 64))
    primary_buckets = PolytopeHash.calibrated(
        3000, 64, 0.95, embeddings.RECALL
    ).buckets(vectors)[..., 0]
    assert len(np.unique(primary_buckets)) > 0.99 * primary_buckets.size


def test_rotation_preserves_inner_products():
    columns = np.random.default_rng(0).standard_normal((128, 20)).astype(np.float32)
    rotated = rotate(columns, np.random.default_rng(1))
    assert np.allclose(rotated.T @ rotated, columns.T @ columns, atol=1e-3)
    assert not np.allclose(np.abs(rotated), np.abs(columns), atol=0.1)
