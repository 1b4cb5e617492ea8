"""Build each document's shingle set and find its rarest shingles by exact corpus frequency.

Documents are hash-partitioned into batches of a few megabytes. Shingle counts are pre-aggregated
per batch and summed globally, and each batch receives totals only for shingles that occur more than
once. Even a shingle shared by a third of all documents therefore produces just one entry per batch,
which bounds the load on any task.

Rows with the same id and text hash to the same batch. If they would exceed the batch size, their
key is treated as *skewed* and one representative row is processed for the whole group.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quireflow.llm.arrays import (
    as_lists,
    as_structs,
    count_per_row,
    flatten_strings,
    flatten_lists,
    lengths_to_offsets,
    iter_chunks,
    run_offsets,
)
from quireflow.llm.documents import KEY, fingerprint, text_or_empty
from quireflow.llm.words import hash_strings, split_words, hash_ngrams
from quireflow.operators.joins import lookup
from quireflow.operators.skew import shuffle_partitions
from quireflow.storage import materialize

# Target batch size in bytes. Each document counts as its text size plus ROW_BYTES of overhead.
BATCH_BYTES = 6 << 20
ROW_BYTES = 32

_COUNTS_SCHEMA = "batch bigint, bucket bigint, codes array<int>, counts array<int>"
_SETS_SCHEMA = (
    "doc_id bigint, fingerprint bigint, size bigint, item bigint, shingles array<bigint>, "
    "prefix array<struct<shingle bigint, frequency int>>"
)
MAX_FREQUENCY = 2**31 - 1


def shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each document's distinct shingle count (``size``) and its prefix-filtering columns.

    Two sets can reach the Jaccard ``threshold`` only if their *prefixes*, the
    ``size - ceil(threshold * size) + 1`` rarest shingles, intersect. Most documents share no prefix
    shingle with any other and need no further processing. The rest get their sorted ``shingles``,
    a hash of that set as ``item``, and the ``prefix`` shingles that also occur in other documents.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), fingerprint(), text_or_empty().alias("text")
    )
    group_bytes = F.sum(F.octet_length("text") + ROW_BYTES)
    key_stats = texts.groupBy(*KEY).agg(
        F.count("*").alias("rows"), group_bytes.alias("load")
    )
    is_skewed = (F.col("rows") > 1) & (F.col("load") > BATCH_BYTES)
    total_bytes, has_skew = key_stats.agg(
        F.coalesce(F.sum("load"), F.lit(0)), F.bool_or(is_skewed)
    ).first()
    n_batches = max(
        math.ceil(total_bytes / BATCH_BYTES),
        min(shuffle_partitions(docs), total_bytes >> 18),
        1,
    )
    unit_weighted = texts.withColumn("rows", F.lit(1))
    if not has_skew:
        return _build_shingle_sets(unit_weighted, n_batches, width, threshold)

    skewed_keys = materialize(key_stats.filter(is_skewed).drop("load"), "piles")
    skewed_texts = lookup(texts, skewed_keys, KEY, "inner")
    weighted = lookup(unit_weighted, skewed_keys, KEY, "left_anti").unionByName(
        skewed_texts.dropDuplicates(KEY)
    )
    sets = materialize(
        _build_shingle_sets(weighted, n_batches, width, threshold), "sets"
    )
    representatives = materialize(
        lookup(sets, skewed_keys, KEY, "left_semi"), "stand-ins"
    )
    skewed_sets = lookup(skewed_texts.select(*KEY), representatives, KEY, "inner")
    return lookup(sets, skewed_keys, KEY, "left_anti").unionByName(skewed_sets)


def _build_shingle_sets(
    texts: DataFrame, n_batches: int, width: int, threshold: Fraction
) -> DataFrame:
    """Build shingle sets in ``n_batches`` batches, weighting each text by its ``rows`` column."""
    batches = texts.withColumn(
        "batch", F.pmod(F.xxhash64(*KEY), F.lit(n_batches))
    ).groupBy("batch")

    def count_batch_shingles(batch: pa.Table) -> pa.Table:
        shingles = np.concatenate([values for values, _ in _sorted_sets(batch, width)])
        tokens, counts = np.unique(
            _shingles_to_tokens(shingles, n_batches), return_counts=True
        )
        weights = batch["rows"].to_numpy()
        for row in np.flatnonzero(weights > 1):
            row_shingles, _ = next(_sorted_sets(batch.take([row]), width))
            np.add.at(
                counts,
                np.searchsorted(tokens, _shingles_to_tokens(row_shingles, n_batches)),
                weights[row] - 1,
            )
        batch_ids = np.full(len(tokens), batch["batch"][0].as_py())
        return _pack_counts(batch_ids, tokens >> 32, tokens, counts)

    def build_batch_sets(batch: pa.Table, shared_counts: pa.Table) -> pa.Table:
        tokens, frequencies, _ = _unpack_counts(shared_counts)
        order = np.argsort(tokens)
        # Append a sentinel larger than any token so the search needs no bounds check.
        tokens = np.append(tokens[order], n_batches << 32)
        frequencies = np.append(frequencies[order], 1)
        chunks = []
        for shingles, offsets in _sorted_sets(batch, width):
            query_tokens = _shingles_to_tokens(shingles, n_batches)
            idx = np.searchsorted(tokens, query_tokens)
            frequency = np.where(
                tokens[idx] == query_tokens, frequencies[idx], 1
            ).astype(np.int32)
            chunks.append(_with_prefixes(shingles, offsets, frequency, threshold))
        sets = pa.concat_tables(chunks)
        return pa.table(
            [*batch.select(KEY).columns, *sets.columns], [*KEY, *sets.column_names]
        )

    partial_counts = batches.applyInArrow(count_batch_shingles, _COUNTS_SCHEMA)
    shared_counts = partial_counts.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, _COUNTS_SCHEMA
    )
    return batches.cogroup(shared_counts.groupBy("batch")).applyInArrow(
        build_batch_sets, _SETS_SCHEMA
    )


def _sorted_sets(
    batch: pa.Table, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each document's sorted, distinct shingle hashes with row offsets, chunk by chunk."""
    for texts in iter_chunks(batch["text"].combine_chunks(), 1 << 20):
        data, offsets = flatten_strings(texts)
        lowered = np.frombuffer(data.tobytes().lower(), np.uint8)
        shingles, offsets = hash_ngrams(split_words(lowered, offsets), width)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_duplicate = np.zeros(len(shingles) + 1, bool)
        is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
        is_duplicate[offsets] = False
        yield shingles[~is_duplicate[:-1]], offsets - lengths_to_offsets(
            count_per_row(is_duplicate, offsets)
        )


def _shingles_to_tokens(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each shingle to the token used to count it: a bucket id and a 32-bit code in that bucket.

    The bucket count grows with the corpus, so collisions are rare. A collision inflates a shingle's
    frequency, but affects the shingle order consistently across all documents.
    """
    return (shingles >> 32) % n_buckets << 32 | shingles & 0xFFFFFFFF


def _pack_counts(
    batch: np.ndarray, bucket: np.ndarray, tokens: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack consecutive entries with the same batch and bucket into one row."""
    offsets = run_offsets(batch << 32 | bucket)
    return pa.table(
        {
            "batch": batch[offsets[:-1]],
            "bucket": bucket[offsets[:-1]],
            "codes": as_lists(tokens.astype(np.int32), offsets),
            "counts": as_lists(
                np.minimum(counts, MAX_FREQUENCY).astype(np.int32), offsets
            ),
        }
    )


def _unpack_counts(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows into flat arrays of tokens, counts and batch ids."""
    codes, offsets = flatten_lists(packed["codes"].combine_chunks())
    counts, _ = flatten_lists(packed["counts"].combine_chunks())
    batch, bucket = (
        np.repeat(packed[col].to_numpy(), np.diff(offsets))
        for col in ("batch", "bucket")
    )
    return bucket << 32 | codes.view(np.uint32), counts, batch


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    tokens, counts, batch = _unpack_counts(bucket)
    _, inverse = np.unique(tokens, return_inverse=True)
    totals = np.bincount(inverse, counts)[inverse]
    is_shared = totals > 1
    return _pack_counts(
        batch[is_shared], tokens[is_shared] >> 32, tokens[is_shared], totals[is_shared]
    )


def _with_prefixes(
    shingles: np.ndarray,
    offsets: np.ndarray,
    frequency: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    sizes = np.diff(offsets)
    n_shared = count_per_row(frequency > 1, offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_candidate = (n_shared >= min_overlap) & (sizes > 0)
    prefix_sizes = np.where(is_candidate, n_shared - min_overlap + 1, 0)

    set_hashes = np.zeros(len(sizes), np.int64)
    prefixes = [np.zeros(0, np.int64)]
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(offsets[row], offsets[row + 1])
        set_hashes[row] = hash_strings([shingles[row_slice].tobytes()])[0]
        rarest_first = offsets[row] + np.argsort(frequency[row_slice], kind="stable")
        prefixes.append(rarest_first[sizes[row] - n_shared[row] :][: prefix_sizes[row]])
    prefix_indices = np.concatenate(prefixes)
    prefix = as_structs(
        shingle=shingles[prefix_indices], frequency=frequency[prefix_indices]
    )
    return pa.table(
        {
            "size": sizes,
            "item": pa.array(set_hashes, mask=~is_candidate),
            "shingles": as_lists(
                shingles[is_candidate.repeat(sizes)],
                lengths_to_offsets(sizes * is_candidate),
            ),
            "prefix": as_lists(prefix, lengths_to_offsets(prefix_sizes)),
        }
    )
