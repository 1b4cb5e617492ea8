"""Stateful folds over each key's ordered rows, using a state machine or a custom function."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from graphlib import TopologicalSorter
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quireflow.operators.ordered import KeyedOrder, preceding_first

State = TypeVar("State")


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    inputs: Sequence[Column | str],
    init_state: Callable[[], State],
    update: Callable[..., tuple[State, tuple]],
    output_ddl: str,
) -> DataFrame:
    """Fold over each key's ordered rows and add the columns declared in ``output_ddl``.

    Each key starts from ``init_state()``, which may return any Python value. For each row, sorted
    by ``order_by``, ``update(state, *inputs)`` returns the next state and the row's outputs.

    Rows are streamed from Spark's external sort, so only one state is in memory at a time. However,
    a custom function must process a key's rows sequentially. Prefer a running aggregate or
    ``fold_transitions`` where possible, since those also split hot keys.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_type = to_arrow_type(schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            input_rows, *arguments = batch.columns
            outputs = []
            for is_first, *values in zip(*[column.to_pylist() for column in arguments]):
                state, output = update(init_state() if is_first else state, *values)
                outputs.append(output)
            yield pa.record_batch(
                [input_rows, pa.array(outputs, arrow_type)], ["row", "output"]
            )

    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1
    ordered = df.select(F.struct("*").alias("row"), is_first, *inputs)
    folded = ordered.mapInArrow(
        fold, StructType([ordered.schema["row"]]).add("output", schema)
    )
    return folded.select("row.*", "output.*")


def fold_transitions(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    target_col: str,
    initial_state: str,
    transitions: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Run a state machine over each key's ordered rows and return one row per key.

    The result has the last accepted row as ``last_move``, plus accepted and rejected counts.

    Each key starts in ``initial_state``. A row requests the state in ``target_col`` and is rejected
    unless ``transitions`` allows it from the current state. The transitions must be acyclic. A key's
    n-th transition is then the first allowed row after the previous one, so the fold takes one scan
    per step of the longest path and never collects a key's rows into a list.
    """
    TopologicalSorter(transitions).prepare()

    def is_allowed(state: Column) -> Column:
        cases = [
            F.when(state == src, F.col(target_col).isin(*dsts))
            for src, dsts in transitions.items()
        ]
        return F.coalesce(*cases, F.lit(False))

    def fold(rows: DataFrame, order: KeyedOrder) -> DataFrame:
        rows = rows.withColumns(
            {"_state": F.lit(initial_state), "_accepted": F.lit(False)}
        )
        frontier = {initial_state}
        while frontier := {dst for src in frontier for dst in transitions.get(src, ())}:
            rows = rows.withColumn("_allowed", is_allowed(F.col("_state")))
            next_state = preceding_first(F.when(F.col("_allowed"), F.col(target_col)))
            is_transition = F.col("_allowed") & F.col("_state").isNull()
            rows = order.scan(rows, _state=next_state)
            rows = rows.withColumn("_accepted", F.col("_accepted") | is_transition)
        accepted = F.col("_accepted")
        row = F.struct(*df.columns)
        return rows.groupBy(key).agg(
            F.max_by(row, F.when(accepted, F.struct(*order_by))).alias("last_move"),
            F.count_if(accepted).alias("accepted_count"),
            F.count_if(~accepted).alias("rejected_count"),
        )

    return KeyedOrder.sampled(df, [key], order_by).apart(df, fold)
