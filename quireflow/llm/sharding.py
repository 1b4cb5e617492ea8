"""Range-partition records into shards of nearly equal byte size, using sampled splitters.

Records are ordered by a key. Size-weighted sampling places splitters at byte quantiles, and one
aggregation computes the exact size of each range between them. A range is *oversized* if it is too
large for one task, or if it straddles a shard boundary and is too large to assign to either side.
Oversized ranges are resampled and split until none remain. Each shard is then a sequence of
consecutive ranges. Rows are numbered per range, so no task ever holds a whole shard.
"""

from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quireflow.llm.documents import read_table, text_or_empty
from quireflow.operators.skew import array_literal, shuffle_partitions
from quireflow.storage import materialize, staged

SHARDS = 24
# Per-record overhead in bytes, added to the text size.
RECORD_BYTES = 8
# A shard may deviate from its target size by this fraction or by one record, whichever is larger.
TOLERANCE = 0.005
# Up to this many rows with the same id and text (e.g. upsampled by a mix) count as one record.
MAX_COLOCATED_DUPLICATES = 8

# Target number of new ranges per shard or task in each sampling pass, and the cap on that total.
RANGES_PER_PART, MAX_NEW_RANGES = 32, 32_768
SAMPLES_PER_RANGE = 8

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# A record's sort key and a tiebreaker hash for records with the same key.
Point = tuple[int, int]


class KeyRange(NamedTuple):
    """Statistics for the records that have exactly ``number`` splitters at or below their point."""

    number: int
    size: int
    rows: int
    first: list[int]
    last: list[int]

    @property
    def is_one_key(self) -> bool:
        """Whether the range contains a single key, and so can only be split on the tiebreaker."""
        return self.first[0] == self.last[0]


def assign_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    key: Column | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add each document's ``size`` in bytes, its ``shard``, and its 0-based ``slot`` in the shard.

    Shards and slots are ordered by the integer ``key``, nulls first. The default key is a hash of
    the text, which randomizes the corpus order and keeps identical texts adjacent. Records with the
    same key are split across shards only when needed to meet ``tolerance``.

    A null text counts as zero bytes. Up to ``MAX_COLOCATED_DUPLICATES`` rows with the same id and
    text get consecutive slots in one shard; larger duplicate groups are split like any other
    records that share a key. Some shards stay empty if there are fewer documents than shards, or if
    documents are larger than a shard.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("there must be a shard, and a tolerance above 0")
    key = (
        F.xxhash64(text_or_empty())
        if key is None
        else F.coalesce(key.cast("long"), F.lit(_LOWEST))
    )
    size = F.octet_length(text_or_empty()).cast("long") + RECORD_BYTES
    # ``slot`` temporarily holds a record's point and ``shard`` its range index. This reserves no
    # extra column names, and text stays out of the shuffle unless the caller selects it.
    records = docs.withColumns(
        {"size": size, "slot": F.array(key, F.xxhash64("doc_id", "text"))}
    )
    while True:
        with staged(records.selectExpr("size", "slot AS point")) as points:
            splitters, ranges = _find_splitters(points, shards, tolerance)
        oversized = _find_oversized_ranges(
            ranges, shards, tolerance, shuffle_partitions(docs)
        )
        if not (
            skewed_ranges := [r for r in oversized if r.rows > MAX_COLOCATED_DUPLICATES]
        ):
            break
        records = _break_ties(records, skewed_ranges)

    assignment = F.get(
        array_literal(_assign_ranges_to_shards(ranges, shards), "array<array<bigint>>"),
        F.col("shard"),
    )
    row_number = F.row_number().over(Window.partitionBy("shard").orderBy("slot"))
    return (
        records.withColumn("shard", _range_index(F.col("slot"), splitters))
        .withColumn("slot", row_number)
        .withColumns(
            {
                "shard": assignment[0].cast("int"),
                "slot": assignment[1] + F.col("slot") - 1,
            }
        )
    )


def write_shards(docs: DataFrame, output_dir: str, shards: int = SHARDS) -> None:
    """Write the documents as Parquet to a new ``output_dir``, partitioned by ``shard``."""
    sharded = assign_shards(docs, shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(output_dir)


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Return a manifest of size-balanced shards: each document's size, checksum, shard and slot."""
    checksum = F.crc32(text_or_empty().cast("binary"))
    docs = read_table(spark, data_dir).withColumn("text_crc32", checksum)
    return assign_shards(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _break_ties(records: DataFrame, skewed_ranges: list[KeyRange]) -> DataFrame:
    """Salt the tiebreaker so each record in the single-point ``skewed_ranges`` has a unique point.

    These records differ only by their position in the input. The salted records are materialized so
    that a task retry cannot assign them different ids.
    """
    key = F.col("slot")[0]
    tiebreaker = F.col("slot")[1]
    is_skewed = tiebreaker.isin([r.first[1] for r in skewed_ranges])
    salted_point = F.array(key, F.xxhash64(tiebreaker, F.monotonically_increasing_id()))
    salted = materialize(
        records.filter(is_skewed).withColumn("slot", salted_point), "piles"
    )
    return records.filter(~is_skewed).union(salted)


def _find_splitters(
    points: DataFrame, shards: int, tolerance: float
) -> tuple[list[Point], list[KeyRange]]:
    n_tasks = shuffle_partitions(points)
    n_new_ranges = min(RANGES_PER_PART * max(shards, n_tasks), MAX_NEW_RANGES)
    splitters: list[Point] = []
    while True:
        bucketed = points.withColumn("range", _range_index(F.col("point"), splitters))
        aggs = F.sum("size"), F.count("*"), F.min("point"), F.max("point")
        ranges = sorted(
            KeyRange(*row) for row in bucketed.groupBy("range").agg(*aggs).collect()
        )
        oversized = [
            r
            for r in _find_oversized_ranges(ranges, shards, tolerance, n_tasks)
            if r.first != r.last
        ]
        if not oversized:
            return splitters, ranges
        quantiles = _sample_splitters(
            bucketed, oversized, n_new_ranges, seed=len(splitters)
        )
        # Also split each range before its last key to guarantee progress regardless of the sample.
        last_keys = [
            (r.last[0], r.last[1] if r.is_one_key else _LOWEST) for r in oversized
        ]
        splitters = sorted({*splitters, *quantiles, *last_keys})


def _find_oversized_ranges(
    ranges: list[KeyRange], shards: int, tolerance: float, n_tasks: int
) -> list[KeyRange]:
    total = sum(r.size for r in ranges)

    def is_oversized(key_range: KeyRange, end: int) -> bool:
        crosses_boundary = (end - key_range.size) * shards // total != (
            end * shards - 1
        ) // total
        exceeds_tolerance = (
            crosses_boundary and key_range.size > tolerance * total / shards
        )
        return exceeds_tolerance or key_range.size > total / (4 * n_tasks)

    ends = accumulate(r.size for r in ranges)
    return [r for r, end in zip(ranges, ends) if is_oversized(r, end)]


def _sample_splitters(
    bucketed: DataFrame, oversized: list[KeyRange], n_new_ranges: int, seed: int
) -> list[Point]:
    """Sample splitters that divide ``oversized`` into about ``n_new_ranges`` of equal byte size.

    Each record is sampled with probability ``size / bytes_per_sample``, so the sample count scales
    with ``n_new_ranges`` rather than with the data volume.
    """
    bytes_per_sample = sum(r.size for r in oversized) / (
        n_new_ranges * SAMPLES_PER_RANGE
    )
    is_one_key = {r.number: r.is_one_key for r in oversized}
    flags = [is_one_key.get(i) for i in range(oversized[-1].number + 1)]
    split_within_key = F.get(array_literal(flags, "array<boolean>"), F.col("range"))
    uniform = F.pmod(F.xxhash64(F.lit(seed), "point"), F.lit(2**52)) / 2**52
    samples = (
        bucketed.filter(uniform * bytes_per_sample < F.col("size"))
        .filter(split_within_key.isNotNull())
        .groupBy(F.col("point")[0], F.when(split_within_key, F.col("point")[1]))
        .agg(F.sum(F.greatest(F.col("size") / bytes_per_sample, F.lit(1))))
        .collect()
    )

    splitters, range_weight = [], 0.0
    for key, tiebreaker, weight in sorted(samples):
        if range_weight + weight > SAMPLES_PER_RANGE:
            splitters.append((key, _LOWEST if tiebreaker is None else tiebreaker))
            range_weight = 0.0
        range_weight += weight
        if weight > SAMPLES_PER_RANGE:
            splitters.append(
                (key, _HIGHEST if tiebreaker is None else min(tiebreaker + 1, _HIGHEST))
            )
    return splitters


def _assign_ranges_to_shards(
    ranges: list[KeyRange], shards: int
) -> list[tuple[int, int] | None]:
    """Assign each range to the shard that contains its middle byte.

    Return a list of (shard, first slot) indexed by range number, with None for empty ranges.
    """
    ends = list(accumulate(r.size for r in ranges))
    shard_ids = [
        (2 * end - r.size) * shards // (2 * ends[-1]) for r, end in zip(ranges, ends)
    ]
    row_offsets = list(accumulate((r.rows for r in ranges), initial=0))
    assignments = {
        r.number: (shard, offset - row_offsets[bisect_left(shard_ids, shard)])
        for r, shard, offset in zip(ranges, shard_ids, row_offsets)
    }
    return [assignments.get(i) for i in range(max(assignments, default=0) + 1)]


def _range_index(point: Column, splitters: list[Point]) -> Column:
    """Count the sorted ``splitters`` at or below ``point`` using binary search."""
    splitter_array = array_literal(splitters, "array<array<bigint>>")
    steps = [2**power for power in reversed(range(len(splitters).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return index + F.when(
            F.get(splitter_array, index + step - 1) <= point, step
        ).otherwise(0)

    return F.aggregate(array_literal(steps, "array<int>"), F.lit(0), advance)
