"""Batch and streaming readers for the shop's input tables."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow import storage
from quireflow.sources.schemas import TABLE_SCHEMAS

# By default, the file source silently skips files modified over a week before the newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Shop:
    """Input tables stored as ``<table>.parquet``, each a single file or a directory that may grow.

    ``files_per_batch`` limits the micro-batch size, and therefore the work repeated on restart. If
    unset, a stream reads all available files in one batch, which clears a backlog fastest.
    """

    spark: SparkSession
    data_dir: str
    files_per_batch: int | None = None
    ends: str | None = None

    def from_current_end(self, home: str, tables: Iterable[str]) -> Self:
        """Return a copy whose streams for the given log tables start after the latest offsets.

        The first call saves each partition's latest offset in ``home``, so a job resuming from
        there still receives every record that has arrived since.
        """
        for table in tables:
            storage.publish(
                self.spark,
                f"{home}/ends/{table}",
                self._last_offsets(table).write.parquet,
            )
        return replace(self, ends=f"{home}/ends")

    def has(self, *tables: str) -> bool:
        """Return whether all the given tables exist."""
        return all(storage.exists(self.spark, self._path(table)) for table in tables)

    def read(self, table: str) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self._path(table))

    def stream(self, table: str) -> DataFrame:
        """Stream the table's existing files and any added later."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table]).options(
            **NO_FILE_AGE_LIMIT_OPTIONS
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        path = self._path(table)
        if storage.is_file(self.spark, path):
            # The file source accepts a directory or glob pattern, but not a single file path.
            path = (
                re.sub(r"([\\{}\[\]*?])", r"\\\1", path.removesuffix("parquet"))
                + "{parquet}"
            )
        stream_df = reader.parquet(path)
        if not (self.ends and storage.exists(self.spark, f"{self.ends}/{table}")):
            return stream_df
        offsets_df = self.spark.read.parquet(f"{self.ends}/{table}")
        return (
            stream_df.join(offsets_df, offsets_df.drop("last_offset").columns, "left")
            .filter("last_offset IS NULL OR log_offset > last_offset")
            .select(*stream_df.columns)
        )

    def _last_offsets(self, table: str) -> DataFrame:
        df = self.read(table)
        partition_cols = [
            name for name in ("topic", "log_partition") if name in df.columns
        ]
        return df.groupBy(*partition_cols).agg(F.max("log_offset").alias("last_offset"))

    def _path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"
