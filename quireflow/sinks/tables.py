"""Keyed merge-on-read Parquet tables, updated incrementally by streaming micro-batches.

Each batch writes only its own rows, merged by key, and reads merge them with earlier batches. Write
cost therefore scales with batch size rather than table size, and records can be arbitrarily late.
The table can also be read as of any batch (time travel), so a retried batch sees exactly the same
state as its first attempt.

To limit read amplification, every eight batches are compacted into one folder, every eight of those
into another, and so on. Replaced folders are retained for active readers; see ``superseded``.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quireflow import storage
from quireflow.functions.numbers import isin_with_pushdown
from quireflow.functions.times import MINUTE, window_index
from quireflow.operators.joins import lookup
from quireflow.operators.ranking import first_per_key, last_per_key
from quireflow.sinks.logs import SEED_BATCH

FOLDERS_PER_MERGE = 8
MERGE_LEVELS = 6

# Files are sorted by *zone* so that lookups can skip Parquet pages. A zone is a hash bucket of the
# first key column, or its minute if it is a timestamp. Lookups that touch more than
# MAX_LISTED_ZONES zones fall back to a full scan.
ZONES = 2**20
MAX_LISTED_ZONES = 10_000
ROWS_PER_PAGE = 2000

# Merges rows by key, typically to one row per key. Must be commutative and associative.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def keep_first(order: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the first row per key, sorted by ``order``."""
    return lambda df, keys: first_per_key(df, keys, order)


def keep_last(order: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the last row per key, sorted by ``order``."""
    return lambda df, keys: last_per_key(df, keys, order)


def keep_all() -> MergeFunction:
    """Return a merge function that keeps every row, preserving each key's history for lookups."""
    return lambda df, keys: df


def aggregate_by_key(**agg_funcs: Callable[[str], Column]) -> MergeFunction:
    """Return a merge function that applies a per-column aggregate, e.g. ``F.sum`` or ``F.min``."""
    return lambda df, keys: df.groupBy(*keys).agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )


def _filter_by_lookup(
    df: DataFrame, wanted: DataFrame, at_least: str | None = None
) -> DataFrame:
    if at_least is None:
        return lookup(df, wanted.distinct(), wanted.columns, "left_semi")
    # Wrap the column in a struct so that null compares as the lowest value.
    join_keys = wanted.drop(at_least).columns
    value = F.struct(at_least)
    bounds = wanted.groupBy(*join_keys).agg(F.min(value).alias("_lowest"))
    return (
        lookup(df, bounds, join_keys, "inner")
        .filter(value >= F.col("_lowest"))
        .drop("_lowest")
    )


class _BatchRange(NamedTuple):
    """The inclusive range of batch IDs stored in one folder."""

    first: int
    last: int


def _ranges_containing(batch_id: int) -> list[_BatchRange]:
    """Return the batch's range at each compaction level, written or not, widest first."""
    widths = [FOLDERS_PER_MERGE**level for level in range(MERGE_LEVELS, -1, -1)]
    starts = [batch_id - (batch_id - SEED_BATCH) % width for width in widths]
    return [
        _BatchRange(start, start + width - 1) for start, width in zip(starts, widths)
    ]


def _ranges_ending_with(batch_id: int) -> list[_BatchRange]:
    return [span for span in _ranges_containing(batch_id) if span.last == batch_id]


class KeyedTable:
    """A table that merges rows by key across all batches using a ``MergeFunction``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge: MergeFunction,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._merge = merge

    def write(
        self, df: DataFrame, batch_id: int, unique_df: DataFrame | None = None
    ) -> bool:
        """Write a batch unless it is already committed. Return whether this call wrote it.

        ``unique_df`` holds extra rows that skip the shuffle; their keys must be unique in the batch.
        """
        if any(map(self._is_stored, _ranges_containing(batch_id))):
            return False
        self._compact_before(batch_id)
        typed_cols = [
            F.col(field.name).cast(field.dataType) for field in self.schema.toNullable()
        ]
        merged_df = self._reduce(df.select(*typed_cols))
        if unique_df is not None:
            merged_df = merged_df.unionByName(unique_df.select(*typed_cols))
        return self._store(self._zoned(merged_df), _BatchRange(batch_id, batch_id))

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table as of batch ``through``, inclusive (default: latest)."""
        spans = self._cover(through)
        df = self._scan(spans)
        return self._reduce(df) if len(spans) > 1 else df

    def matching(
        self, wanted: DataFrame, through: int | None = None, at_least: str | None = None
    ) -> DataFrame:
        """Semi-join the table as of batch ``through`` with ``wanted`` on the latter's columns.

        ``wanted`` must include the first key column, used for zone pruning, and may include other
        keys. The ``at_least`` column acts as an inclusive lower bound instead; null is unbounded.
        """
        spans, zone_filter = self._cover(through), None
        if not spans:
            return self._scan(spans)
        zones = (
            self._zoned(wanted).select("_zone").distinct().take(MAX_LISTED_ZONES + 1)
        )
        if len(zones) <= MAX_LISTED_ZONES:
            zone_filter = isin_with_pushdown("_zone", [zone for (zone,) in zones])
        return self._reduce(
            _filter_by_lookup(self._scan(spans, zone_filter), wanted, at_least)
        )

    def since(self, start: Column, through: int) -> DataFrame:
        """Return rows as of batch ``through`` whose first key, a timestamp, is >= ``start``."""
        df = self._scan(self._cover(through), F.col("_zone") >= self._zone(start))
        return self._reduce(df.filter(F.col(self.keys[0]) >= start))

    def written(self, batch_id: int) -> DataFrame:
        """Return the rows written by a single batch."""
        return self._scan([_BatchRange(batch_id, batch_id)])

    def before_and_after(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images for the keys written by a batch."""
        batch_df = self.written(batch_id)
        before_df = self.matching(batch_df.select(*self.keys), batch_id - 1)
        if self.starts_at(batch_id):
            return before_df, batch_df
        return before_df, self._reduce(before_df.unionByName(batch_df))

    def starts_at(self, batch_id: int) -> bool:
        """Return whether the table has no committed batches before ``batch_id``."""
        return not self._cover(batch_id - 1)

    def next_batch(self) -> int:
        """Return the next batch ID after all committed batches."""
        return max((span.last for span in self._spans()), default=SEED_BATCH) + 1

    def superseded(self) -> list[str]:
        """List the folders replaced by compaction, which a retention policy may delete."""
        stored_spans = set(self._spans())
        active_spans = self._cover(
            max((span.last for span in stored_spans), default=SEED_BATCH)
        )
        return [
            self._folder(span) for span in sorted(stored_spans.difference(active_spans))
        ]

    def _reduce(self, df: DataFrame) -> DataFrame:
        return self._merge(df, self.keys).select(*self.schema.names)

    def _zone(self, key: Column) -> Column:
        is_timestamp = self.schema[self.keys[0]].dataType.typeName() == "timestamp"
        return (
            window_index(key, MINUTE)
            if is_timestamp
            else F.pmod(F.xxhash64(key), F.lit(ZONES))
        )

    def _zoned(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_zone", self._zone(F.col(self.keys[0])))

    def _folder(self, span: _BatchRange) -> str:
        return f"{self.path}/batches-{span.first - SEED_BATCH:09d}-{span.last - SEED_BATCH:09d}"

    def _spans(self) -> list[_BatchRange]:
        names = [
            n
            for n in storage.children(self.spark, self.path)
            if n.startswith("batches-")
        ]
        return [
            _BatchRange(*[int(bound) + SEED_BATCH for bound in name.split("-")[1:]])
            for name in names
        ]

    def _is_stored(self, span: _BatchRange) -> bool:
        return storage.exists(self.spark, self._folder(span))

    def _cover(self, through: int | None) -> list[_BatchRange]:
        """Return the fewest stored ranges that cover each batch up to ``through`` exactly once.

        Folder names are derived from that ID, so a running job avoids a full directory listing.
        """
        spans = []
        batch_id = self.next_batch() - 1 if through is None else through
        while batch_id >= SEED_BATCH:
            if widest_span := next(
                filter(self._is_stored, _ranges_ending_with(batch_id)), None
            ):
                spans.append(widest_span)
                batch_id = widest_span.first
            batch_id -= 1
        return spans

    def _scan(
        self, spans: Sequence[_BatchRange], zone_filter: Column | None = None
    ) -> DataFrame:
        file_schema = StructType(list(self.schema)).add("_zone", "long")
        df = storage.read_folders(
            self.spark, file_schema, [self._folder(span) for span in spans]
        )
        return (df if zone_filter is None else df.filter(zone_filter)).drop("_zone")

    def _store(self, df: DataFrame, span: _BatchRange) -> bool:
        writer = storage.compressed_writer(df.sortWithinPartitions("_zone"))
        writer = writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE)
        return storage.publish(self.spark, self._folder(span), writer.parquet)

    def _compact_before(self, batch_id: int) -> None:
        target = _ranges_ending_with(batch_id - 1)[0]
        if SEED_BATCH <= target.first < target.last:
            source_spans = [
                span for span in self._cover(target.last) if span.first >= target.first
            ]
            df = self._zoned(self._reduce(self._scan(source_spans)))
            # The row hash acts as a salt, so a skewed key can be split across several files.
            self._store(
                df.repartitionByRange("_zone", F.xxhash64(*self.schema.names)), target
            )


class ResultTable:
    """A keyed result table that supports upserts and deletes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        revision_schema = (
            StructType(list(self.schema))
            .add("withdrawn", "boolean")
            .add("batch_id", "long")
        )
        self.revisions = KeyedTable(
            spark, path, revision_schema, keys, keep_last(["batch_id"])
        )

    def upsert(
        self, df: DataFrame, batch_id: int, withdrawn: Column | None = None
    ) -> bool:
        """Upsert ``df`` by key, soft-deleting the rows that match ``withdrawn``."""
        metadata_cols = {
            "withdrawn": F.lit(False) if withdrawn is None else withdrawn,
            "batch_id": F.lit(batch_id),
        }
        return self.revisions.write(df.withColumns(metadata_cols), batch_id)

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the changes."""
        key = F.struct(*self.keys).alias("key")
        row = F.struct(*self.schema.names)
        old = old_df.select(key, row.alias("old"))
        new = new_df.select(key, row.alias("new"))
        changes_df = (
            new.join(old, "key", "full")
            .filter(~F.col("new").eqNullSafe(F.col("old")))
            .select(
                F.coalesce("new", "old").alias("row"),
                F.col("new").isNull().alias("_gone"),
            )
        )
        self.upsert(changes_df.select("row.*", "_gone"), batch_id, F.col("_gone"))

    def read(self) -> DataFrame:
        """Return the current rows, excluding deleted ones."""
        return self._in_force(self.revisions.read())

    def matching(
        self, wanted: DataFrame, through: int, at_least: str | None = None
    ) -> DataFrame:
        """Look up non-deleted rows as of batch ``through``; see ``KeyedTable.matching``."""
        return self._in_force(self.revisions.matching(wanted, through, at_least))

    def updates(self, batch_id: int) -> DataFrame:
        """Return a batch's changelog: upserted rows, and deleted rows flagged ``withdrawn``."""
        return self.revisions.written(batch_id)

    def _in_force(self, revisions: DataFrame) -> DataFrame:
        return revisions.filter(~F.col("withdrawn")).select(*self.schema.names)
