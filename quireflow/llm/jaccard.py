"""Exact Jaccard similarity self-join of documents on their word shingles.

Documents are compared in *tiles*, each holding a bounded number of sets from adjacent size bands.
Within a tile, each set is hashed to a bitmap. The Hamming distance between two bitmaps gives an
upper bound on the set overlap (Sandes, Teodoro and Melo, "Bitmap filter", Information Systems
2020), and sorted arrays are intersected only for pairs that can still reach the threshold.

Tiling a whole band would be quadratic in the corpus size, so prefix filtering limits a tile to sets
that also share one of their rarest shingles. Every matching pair does, so no match is lost.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.llm.arrays import count_per_row, flatten_lists, offsets_to_row_indices
from quireflow.llm.documents import KEY, read_table, join_results
from quireflow.llm.linking import (
    SimilarityMetric,
    duplicate_aggregates,
    link_items,
    with_links,
)
from quireflow.llm.shingles import MAX_FREQUENCY, shingle_sets
from quireflow.storage import materialize, workspace

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BITS_PER_SHINGLE = 4


def jaccard_join(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns each document's ``n_shingles``, its ``n_links`` to other rows, its ``component_id`` (the
    smallest id in its connected component), and ``kept``, which is true if that id is its own.

    Words are compared after ASCII lowercasing; shingles and whole sets are compared by 64-bit hash.
    A text with fewer than ``width`` words is a single shingle. A text without words has no links.
    Duplicate rows link to each other. A row with a null id is linked like any other, and its
    ``component_id`` is null only if every id in its component is null.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width at least 1"
        )
    cutoff = Fraction(threshold).limit_denominator(1_000_000)
    with workspace() as stage:
        sets = stage(shingle_sets(docs, width, cutoff))
        items = stage(
            sets.filter(F.col("item").isNotNull())
            .groupBy("item")
            .agg(
                *duplicate_aggregates("doc_id"),
                F.first("size").alias("size"),
                F.first("shingles").alias("payload"),
                F.first("prefix").alias("prefix"),
            )
        )
        metric = SimilarityMetric(
            partial(similar_sets, cutoff), partial(_is_near, cutoff)
        )
        links = link_items(items, _banded_keys(items, cutoff), metric)
        rows = sets.select(*KEY, F.col("size").alias("n_shingles"), "item")
        return materialize(with_links(rows, links, "doc_id"), "jaccard")


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id per connected component."""
    representatives = jaccard_join(docs, width, threshold).filter("kept").select(*KEY)
    return (
        join_results(docs, representatives, "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct links."""
    joined = jaccard_join(read_table(spark, data_dir))
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def _banded_keys(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Build blocking keys that index each set in its own size band and probe the band below.

    Bands are slightly wider than the maximum size ratio of matching sets, to absorb rounding error.
    """
    band = F.floor(F.log("size") / math.log(1.01 / threshold))
    may_be_shared = F.col("frequency") > F.least("copies", F.lit(MAX_FREQUENCY - 1))
    return (
        items.select("item", "copies", band.alias("band"), F.inline("prefix"))
        .filter(may_be_shared)
        .withColumn("below", F.explode(F.lit([0, 1])))
        .select(
            "item",
            F.xxhash64("shingle", F.col("band") - F.col("below")).alias("key"),
            (F.col("below") == 0).alias("at_home"),
        )
    )


def _is_near(threshold: Fraction, own: Column, leader: Column) -> Column:
    """Check whether a set is close enough to the leader to belong to its clique.

    Two sets match if their symmetric difference is at most ``(1 - t) / (1 + t)`` of their combined
    size. This holds if each differs from the leader by at most that fraction of its own size.
    """
    max_ratio = (1 - threshold) / (1 + threshold)
    size = F.size(own).cast("long")
    distance = size + F.size(leader) - 2 * F.size(F.array_intersect(own, leader))
    return distance * max_ratio.denominator <= size * max_ratio.numerator


def similar_sets(
    threshold: Fraction, left: pa.Array, right: pa.Array, pairs: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``pairs`` of sorted sets that meet the Jaccard ``threshold``."""
    left_values, left_offsets = flatten_lists(left)
    size_sums = np.diff(left_offsets)[:, None] + right.value_lengths().to_numpy()
    required = -(
        -size_sums
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )
    mask = pairs & (overlap_bounds(left, right) >= required)
    for row in np.flatnonzero(mask.any(axis=1)):
        left_set = left_values[left_offsets[row] : left_offsets[row + 1]]
        candidates = np.flatnonzero(mask[row])
        values, offsets = flatten_lists(right.take(candidates))
        is_missing = (
            left_set.take(np.searchsorted(left_set, values), mode="clip") != values
        )
        overlaps = np.diff(offsets) - count_per_row(is_missing, offsets)
        mask[row, candidates] = overlaps >= required[row, candidates]
    return mask


def overlap_bounds(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return an upper bound on the overlap of each pair of sets.

    Each bit set in only one of two bitmaps implies a shingle present in only one of the two sets.
    """
    left_sizes, right_sizes = (
        sets.value_lengths().to_numpy() for sets in (left, right)
    )
    words = math.ceil(
        BITS_PER_SHINGLE * int(max(left_sizes.max(), right_sizes.max())) / 64
    )
    right_bitmaps = _build_bitmaps(right, words)
    hamming_distances = np.stack(
        [
            np.bitwise_count(row ^ right_bitmaps).sum(1, np.int64)
            for row in _build_bitmaps(left, words)
        ]
    )
    bitmap_bounds = (left_sizes[:, None] + right_sizes - hamming_distances) // 2
    return np.minimum(bitmap_bounds, np.minimum(left_sizes[:, None], right_sizes))


def _build_bitmaps(sets: pa.Array, words: int) -> np.ndarray:
    shingles, offsets = flatten_lists(sets)
    bits = np.zeros((len(sets), 64 * words), bool)
    bits[offsets_to_row_indices(offsets), shingles % (64 * words)] = True
    return np.packbits(bits, axis=1).view(np.uint64)
