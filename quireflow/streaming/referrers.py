"""Secondary index for finding stored rows that reference a changed record."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quireflow.sinks.tables import KeyedTable


class SecondaryIndex:
    """Maps each value of a table's ``column`` to the keys of all rows that have ever held it.

    Index entries are keyed by that value, so lookups avoid a full table scan.
    """

    def __init__(self, table: KeyedTable, column: str):
        self.table, self.column = table, column
        index_cols = [column, *table.keys]
        self._pairs = KeyedTable(
            table.spark,
            f"{table.path}-by-{column}",
            StructType([table.schema[name] for name in index_cols]),
            index_cols,
            lambda df, _: df.distinct(),
        )

    def note(self, batch_id: int) -> None:
        """Index the rows that the given batch wrote to the table."""
        self._pairs.write(
            self.table.written(batch_id).dropna(subset=self.column), batch_id
        )

    def affected(self, changed_df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows, as of a batch, whose key it wrote or that ever referenced ``changed_df``."""
        keys = self.table.keys
        referencing_keys_df = self._pairs.matching(
            changed_df.select(self.column), batch_id - 1
        ).select(*keys)
        written_keys_df = self.table.written(batch_id).select(*keys)
        return self.table.matching(
            written_keys_df.unionByName(referencing_keys_df), batch_id
        )
