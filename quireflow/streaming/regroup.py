"""Streaming jobs whose results can be changed arbitrarily by late-arriving records.

Sessions, carts and folds depend on record order within a group, so a late record cannot simply be
added to them. These jobs persist the facts they need and, after each micro-batch, recompute only
the results that the batch may have affected. Facts and results are keyed by group, so a batch
reads only the state of its own groups.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quireflow.operators.joins import lookup
from quireflow.sinks.tables import KeyedTable, MergeFunction, ResultTable, keep_last
from quireflow.sources.schemas import TIME_ORDER
from quireflow.storage import staged, workspace
from quireflow.streaming.jobs import MicroBatchJob
from quireflow.streaming.originals import DeduplicationState


class GroupRecomputeJob(MicroBatchJob):
    """Merges records into a fact table and recomputes the results of each affected group.

    Subclasses set the ``group`` column (the leading key of the fact and result tables) and define
    the result schema and keys. Facts use the input schema unless ``schema`` is given.
    """

    group: str
    result_schema: str
    result_keys: Sequence[str]

    def __init__(
        self,
        records: DataFrame,
        home: str | None,
        keys: Sequence[str],
        merge_fn: MergeFunction,
        schema: StructType | None = None,
    ):
        super().__init__(records, home)
        schema = schema or records.schema
        self.facts = KeyedTable(
            self.spark, f"{self.home}/facts", schema, keys, merge_fn
        )
        self.table = ResultTable(
            self.spark, f"{self.home}/table", self.result_schema, self.result_keys
        )

    @abstractmethod
    def derive(self, facts: DataFrame, batch_id: int) -> DataFrame:
        """Compute the results for the groups in ``facts``."""

    def touched(self, batch_id: int) -> DataFrame:
        """Return the facts that trigger recomputation in this batch."""
        return self.facts.written(batch_id)

    def store_facts(self, batch_df: DataFrame, batch_id: int) -> None:
        """Persist all data needed to derive the results."""
        self.facts.write(batch_df, batch_id)

    def first_facts(self, batch_id: int) -> DataFrame:
        """Return all facts as of the first batch, which need no merging."""
        return self.facts.written(batch_id).filter(F.col(self.group).isNotNull())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store_facts(batch_df, batch_id)
        if self.facts.starts_at(batch_id):
            self.table.upsert(
                self.derive(self.first_facts(batch_id), batch_id), batch_id
            )
        else:
            self.revise(
                self.touched(batch_id).filter(F.col(self.group).isNotNull()), batch_id
            )

    def revise(self, changed_facts: DataFrame, batch_id: int) -> None:
        """Recompute and replace the stored results of the affected groups."""
        with (
            staged(changed_facts.select(self.group).distinct()) as groups,
            staged(self.facts.matching(groups, batch_id)) as facts,
        ):
            stale = self.table.matching(groups, batch_id - 1)
            self.table.replace(stale, self.derive(facts, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class TimelineJob(GroupRecomputeJob):
    """A ``GroupRecomputeJob`` for long group histories that recomputes only the affected tail.

    Facts are deduplicated to the earliest record per ``record_id``. The job does this itself unless
    the input already has ``is_resend`` from a shared ``DeduplicationJob``. Each result corresponds
    to one fact and holds its timestamp in the column named by ``result_time``.
    """

    result_time: str

    def __init__(self, records: DataFrame, home: str | None, record_id: str):
        schema = records.withColumn("is_resend", F.lit(False)).schema
        # Once a record is flagged as a duplicate, it never becomes an original again.
        super().__init__(
            records, home, [self.group, *TIME_ORDER], keep_last(["is_resend"]), schema
        )
        self.originals = None
        if "is_resend" not in records.columns:
            path = f"{self.home}/originals"
            self.originals = DeduplicationState(
                self.spark, path, records.schema, record_id
            )

    @abstractmethod
    def restarts(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return each group's restart point, given its earliest change time, ``changed_at``.

        Results at or after ``results_from`` are recomputed from facts at or after ``facts_from``.
        Null means no lower bound. Any additional columns are passed to ``continued``.
        """

    def continued(self, results: DataFrame) -> DataFrame:
        """Adjust recomputed results to account for the history before the restart point."""
        return results

    def store_facts(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.originals:
            batch_df = self.originals.changes(batch_df, batch_id)
        super().store_facts(batch_df.filter(F.col(self.group).isNotNull()), batch_id)

    def first_facts(self, batch_id: int) -> DataFrame:
        return super().first_facts(batch_id).filter(~F.col("is_resend"))

    def revise(self, changed_facts: DataFrame, batch_id: int) -> None:
        changes = changed_facts.groupBy(self.group).agg(
            F.min("record_time").alias("changed_at")
        )
        with workspace() as stage:
            restarts = stage(self.restarts(stage(changes), batch_id))
            facts_from = restarts.selectExpr(self.group, "facts_from AS record_time")
            results_from = restarts.selectExpr(
                self.group, f"results_from AS {self.result_time}"
            )
            facts = self.facts.matching(facts_from, batch_id, at_least="record_time")
            derived = self.derive(stage(facts.filter(~F.col("is_resend"))), batch_id)
            updates = lookup(
                derived, restarts, [self.group], "inner", [self.result_time]
            ).filter(
                F.coalesce(
                    F.col(self.result_time) >= F.col("results_from"), F.lit(True)
                )
            )
            stale = self.table.matching(
                results_from, batch_id - 1, at_least=self.result_time
            )
            self.table.replace(stale, self.continued(updates), batch_id)
