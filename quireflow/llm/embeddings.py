"""Near-duplicate detection for embeddings.

Multi-probe cross-polytope LSH generates candidate pairs, which are verified by cosine similarity in
double precision. Bucket matching uses only ids; a vector is shuffled for verification only if it
belongs to a candidate pair.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.llm.arrays import as_lists, flatten_lists, chunked_udf
from quireflow.llm.documents import read_table
from quireflow.llm.linking import (
    SimilarityMetric,
    duplicate_aggregates,
    link_items,
    with_links,
)
from quireflow.llm.polytopes import PROBES, PolytopeHash, normalize_rows
from quireflow.storage import materialize, workspace

THRESHOLD = 0.95
RECALL = 0.995


def cosine_join(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    seed: int = 0,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose cosine similarity is at least ``threshold``.

    Returns each row's ``n_links`` to other rows, its ``component_id`` (the smallest id in its
    connected component) and ``kept`` (whether that id is its own). Pairs below the threshold are
    never linked. Pairs at the threshold are found with probability ``recall`` at any corpus size,
    and closer pairs with higher probability. Equal vectors, including duplicate rows, always link.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Rows with a null id are linked like any other.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    embedding = F.col("embedding")
    embedding_hash = F.when(_has_direction(embedding), F.xxhash64(embedding))
    df = vectors.select(
        F.col("vec_id").cast("long"), embedding_hash.alias("item"), "embedding"
    )
    with workspace() as checkpoint:
        items = checkpoint(
            df.filter(F.col("item").isNotNull())
            .groupBy("item")
            .agg(*duplicate_aggregates("vec_id"), F.first("embedding").alias("payload"))
            .withColumn("size", F.size("payload"))
        )
        count, dimensions = items.agg(
            F.count("*"), F.mode("size", deterministic=True)
        ).first()
        hashing = PolytopeHash.calibrated(
            count, dimensions or 1, threshold, recall, seed
        )
        buckets_udf = chunked_udf(
            partial(_compute_buckets, hashing), "array<bigint>", 1 << 17
        )
        hashed = checkpoint(
            items.select("item", buckets_udf(F.col("payload")).alias("buckets"))
        )
        bucket_keys = hashed.select(
            "item", F.posexplode("buckets").alias("place", "key")
        ).select("item", "key", (F.col("place") % (PROBES + 1) == 0).alias("at_home"))
        metric = SimilarityMetric(
            partial(similar_vectors, threshold), partial(_is_near, threshold)
        )
        links = link_items(items, bucket_keys, metric, pack=True)
        return materialize(
            with_links(checkpoint(df.drop("embedding")), links, "vec_id"), "cosine"
        )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate component, link count and ``kept`` flag."""
    joined = cosine_join(read_table(spark, data_dir, "embeddings"))
    return joined.select("vec_id", "n_links", "component_id", "kept")


def similar_vectors(
    threshold: float, left: pa.Array, right: pa.Array, pairs: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidate ``pairs`` with cosine similarity of at least ``threshold``."""
    is_similar = np.zeros_like(pairs)
    right_groups = _group_by_dimension(right)
    for dim, (left_idx, left_matrix) in _group_by_dimension(left).items():
        if dim in right_groups:
            right_idx, right_matrix = right_groups[dim]
            is_similar[np.ix_(left_idx, right_idx)] = (
                left_matrix @ right_matrix.T >= threshold
            )
    return pairs & is_similar


def _is_near(threshold: float, own: Column, leader: Column) -> Column:
    """Check whether the vectors are within half the threshold angle, less a rounding margin."""
    min_cosine = math.cos(0.499 * math.acos(threshold))

    @F.arrow_udf("boolean")
    def is_near(vectors: pa.Array, leaders: pa.Array) -> pa.Array:
        mask = np.array(pc.equal(vectors.value_lengths(), leaders.value_lengths()))
        same_dim_idx = np.flatnonzero(mask)
        leader_groups = _group_by_dimension(leaders.take(same_dim_idx))
        for dim, (row_idx, matrix) in _group_by_dimension(
            vectors.take(same_dim_idx)
        ).items():
            mask[same_dim_idx[row_idx]] = (
                np.vecdot(matrix, leader_groups[dim][1]) > min_cosine
            )
        return pa.array(mask)

    return is_near(own, leader)


def _has_direction(vector: Column) -> Column:
    """Check that a vector is finite and non-zero.

    ``array_contains`` returns null for a vector with a null but no NaN, so it is rejected too.
    """
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (
        ~F.array_contains(vector, float("nan"))
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def _group_by_dimension(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector dimension to its row indices and a matrix of their unit vectors."""
    dims = vectors.value_lengths().to_numpy()
    groups = {}
    for dim in np.unique(dims).tolist():
        row_idx = np.flatnonzero(dims == dim)
        groups[dim] = row_idx, normalize_rows(
            flatten_lists(vectors.take(row_idx))[0].reshape(-1, dim)
        )
    return groups


def _compute_buckets(hashing: PolytopeHash, vectors: pa.Array) -> pa.Array:
    buckets = np.zeros((len(vectors), hashing.tables * (PROBES + 1)), np.int64)
    for row_idx, matrix in _group_by_dimension(vectors).values():
        buckets[row_idx] = hashing.buckets(matrix).reshape(len(row_idx), -1)
    return as_lists(buckets.ravel(), np.arange(len(vectors) + 1) * buckets.shape[1])
