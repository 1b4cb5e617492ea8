"""Streaming deduplication that keeps the earliest record per ID, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quireflow.operators.ranking import first_per_key
from quireflow.operators.repeats import sift_repeats
from quireflow.sinks.logs import BatchLog
from quireflow.sinks.tables import KeyedTable, keep_first
from quireflow.sources.schemas import POSITION_COLUMNS, TIME_ORDER
from quireflow.storage import workspace
from quireflow.streaming.jobs import MicroBatchJob


class DeduplicationState:
    """Maintains a ``table`` with the earliest record for each value of ``id_col``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, id_col: str):
        self.table = KeyedTable(spark, path, schema, [id_col], keep_first(TIME_ORDER))

    def changes(
        self, batch_df: DataFrame, batch_id: int, unique_df: DataFrame | None = None
    ) -> DataFrame:
        """Write a batch and return its new earliest records plus any records they supersede.

        Superseded records have ``is_resend`` set. ``unique_df`` holds additional records known to
        have no duplicates within the batch.
        """
        self.table.write(batch_df, batch_id, unique_df)
        new_df = self.table.written(batch_id)
        keys = self.table.keys
        if self.table.starts_at(batch_id):
            return new_df.withColumn("is_resend", F.lit(False))

        def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
            flagged_row = F.struct("*", F.lit(side == "old").alias("is_resend"))
            return df.select(
                *keys,
                flagged_row.alias(side),
                F.struct(*TIME_ORDER).alias(f"{side}_at"),
            )

        old_df = self.table.matching(new_df.select(*keys), batch_id - 1)
        return (
            prepare_join_side(new_df, "new")
            .join(prepare_join_side(old_df, "old"), keys, "left")
            .filter("old IS NULL OR new_at < old_at")
            .select(F.inline(F.array_compact(F.array("new", "old"))))
        )


class DeduplicationJob(MicroBatchJob):
    """Maintains a deduplicated table and appends every record to ``log`` with an ``is_resend`` flag.

    A record superseded by a late-arriving earlier copy is logged again, flagged as a resend.
    """

    def __init__(self, stream_df: DataFrame, home: str | None, id_col: str):
        super().__init__(stream_df, home)
        self.originals = DeduplicationState(
            self.spark, f"{self.home}/table", stream_df.schema, id_col
        )
        flagged_df = stream_df.withColumn("is_resend", F.lit(False))
        self.log = BatchLog(self.spark, f"{self.home}/log", flagged_df.schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.originals.table
        with sift_repeats(batch_df, table.keys) as (
            unique_df,
            candidates_df,
        ), workspace() as stage:
            changes_df = self.originals.changes(candidates_df, batch_id, unique_df)
            if table.starts_at(batch_id):
                # With no prior state, every resend's original is among the duplicate candidates.
                earliest_df = first_per_key(candidates_df, table.keys, TIME_ORDER)
                duplicates_df = candidates_df.join(
                    earliest_df, list(POSITION_COLUMNS), "left_anti"
                )
            else:
                changes_df = stage(changes_df)
                duplicates_df = batch_df.join(
                    changes_df, list(POSITION_COLUMNS), "left_anti"
                )
            flagged_df = changes_df.unionByName(
                duplicates_df.withColumn("is_resend", F.lit(True))
            )
            self.log.append(flagged_df, batch_id)

    def result(self) -> DataFrame:
        return self.originals.table.read()
