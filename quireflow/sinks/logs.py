"""Append-only outputs, stored as one Parquet folder per batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quireflow import storage

# Batch ID for the initial load, which precedes a stream's first micro-batch (ID 0).
SEED_BATCH = -1

# Constant record key for logs that hold the successive values of a global aggregate.
GLOBAL_KEY = "fixed"


def batch_folder(path: str, batch_id: int) -> str:
    """Return a batch's folder path. Names sort in batch order, with the seed batch first."""
    return f"{path}/batch-{batch_id - SEED_BATCH:09d}"


def list_committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Return the IDs of the committed batches under ``path`` in ascending order."""
    names = [
        name for name in storage.children(spark, path) if name.startswith("batch-")
    ]
    return [int(name.removeprefix("batch-")) + SEED_BATCH for name in names]


def next_batch(spark: SparkSession, path: str) -> int:
    """Return the next batch ID after those committed under ``path``."""
    return max(list_committed_batches(spark, path), default=SEED_BATCH) + 1


class BatchLog:
    """An append-only log that downstream jobs can read as a batch or streaming source."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write a batch unless it is already committed. Return whether this call wrote it."""
        writer = storage.compressed_writer(df.select(*self.schema.names))
        return storage.publish(
            self.spark, batch_folder(self.path, batch_id), writer.parquet
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed batches)."""
        if batch_ids is None:
            batch_ids = list_committed_batches(self.spark, self.path)
        folders = [batch_folder(self.path, batch_id) for batch_id in batch_ids]
        return storage.read_folders(self.spark, self.schema, folders)

    def newest(self, through: int | None = None) -> DataFrame:
        """Read the latest batch, or the latest one at or before batch ``through`` if given."""
        if through is not None and storage.exists(
            self.spark, batch_folder(self.path, through)
        ):
            return self.read([through])
        batch_ids = list_committed_batches(self.spark, self.path)
        return self.read(
            [batch for batch in batch_ids if through is None or batch <= through][-1:]
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all existing and future batches."""
        return self.spark.readStream.schema(self.schema).parquet(f"{self.path}/batch-*")


class RunningAggregateLog:
    """Global running aggregates, logged as one record per batch under a constant key.

    ``agg_func``, such as ``F.sum``, merges each batch into the running metrics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        metrics_ddl: str,
        agg_func: Callable[[str], Column],
    ):
        metadata_ddl = "record_key string, batch_id bigint, logged_at timestamp"
        self.log = BatchLog(spark, path, f"{metadata_ddl}, {metrics_ddl}")
        self._figures = [
            agg_func(field.name).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(metrics_ddl)
        ]

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Aggregate ``df`` (one column per metric) with the previous values and log the result."""
        previous_df = self.read(batch_id - 1)
        updated_df = (
            df.select(*previous_df.columns).unionByName(previous_df).agg(*self._figures)
        )
        metadata_cols = {
            "record_key": F.lit(GLOBAL_KEY),
            "batch_id": F.lit(batch_id).cast("long"),
            "logged_at": F.current_timestamp(),
        }
        self.log.append(updated_df.withColumns(metadata_cols), batch_id)

    def read(self, through: int | None = None) -> DataFrame:
        """Return one row with the metrics as of batch ``through`` (default: latest)."""
        return self.log.newest(through).agg(*self._figures)


def write_versioned_snapshot(
    df: DataFrame, path: str, *partition_cols: str
) -> DataFrame:
    """Write ``df`` as a new full snapshot, partitioned by ``partition_cols``, and read it back.

    Earlier versions are retained. The highest-numbered folder is the current version.
    """
    spark = df.sparkSession
    snapshot_path = batch_folder(path, next_batch(spark, path))
    storage.publish(spark, snapshot_path, df.write.partitionBy(*partition_cols).parquet)
    return spark.read.schema(df.schema).parquet(snapshot_path).select(*df.columns)
