"""Export to a search index, as newline-delimited JSON files for its bulk API."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from quireflow import storage
from quireflow.sinks.logs import batch_folder, list_committed_batches

# Document field that holds the record timestamp.
TIME_FIELD = "EXTRACT_TS"

# Maps Spark types to index field types. Strings are exact-match keywords, never analysed text.
FIELD_TYPES = {
    "string": "keyword",
    "boolean": "boolean",
    "int": "integer",
    "bigint": "long",
    "double": "double",
    "date": "date",
    "timestamp": "date",
}

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Only action lines have a space after the opening brace, so readers can split a file on entry
# boundaries without separating an action from its document.
_BULK_ACTION_PREFIX = "{ "


def position_id(topic: str) -> Column:
    """Build a document ID from topic, partition and offset, so each version is its own document."""
    return F.concat_ws("+", F.lit(topic), "log_partition", "log_offset")


def field_mapping(data_type: DataType) -> dict:
    """Return the index field mapping for a Spark data type."""
    if isinstance(data_type, StructType):
        return {
            "properties": {
                field.name: field_mapping(field.dataType) for field in data_type
            }
        }
    if isinstance(data_type, ArrayType):
        return field_mapping(data_type.elementType)
    return {"type": FIELD_TYPES[data_type.simpleString()]}


class BulkExport:
    """One index's ``mapping.json`` and a folder of bulk files per batch, to be loaded in order.

    ``fields`` declares the documents' fields other than the time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        index: str,
        fields: str,
        entries_per_file: int = 100_000,
    ):
        self.spark = spark
        self.path = path
        self.index = index
        self.fields = StructType.fromDDL(fields).names
        self.document = StructType.fromDDL(f"{fields}, {TIME_FIELD} timestamp")
        self.entries_per_file = entries_per_file

    def write(
        self,
        df: DataFrame,
        batch_id: int,
        doc_id: Column,
        version: Column | None = None,
        is_deleted: Column | None = None,
    ) -> None:
        """Export records, timestamped by ``record_time``, unless the batch is already committed.

        Passing ``version`` enables external versioning, so the index rejects stale updates. Records
        matching ``is_deleted`` are written as delete actions.
        """
        mapping = json.dumps({"mappings": field_mapping(self.document)}, indent=2)
        storage.write_text_if_absent(self.spark, f"{self.path}/mapping.json", mapping)

        metadata_cols = [F.lit(self.index).alias("_index"), doc_id.alias("_id")]
        if version is not None:
            metadata_cols += [
                version.alias("version"),
                F.lit("external_gte").alias("version_type"),
            ]

        def build_action_line(action: str) -> Column:
            prefix = F.lit(f'{_BULK_ACTION_PREFIX}"{action}": ')
            return F.concat(prefix, F.to_json(F.struct(*metadata_cols)), F.lit(" }"))

        source = F.to_json(
            F.struct(*self.fields, F.col("record_time").alias(TIME_FIELD)),
            {**_JSON_OPTIONS, "ignoreNullFields": "false"},
        )
        entry = F.concat_ws("\n", build_action_line("index"), source)
        if is_deleted is not None:
            entry = F.when(is_deleted, build_action_line("delete")).otherwise(entry)
        writer = df.select(entry).write.option(
            "maxRecordsPerFile", self.entries_per_file
        )
        storage.publish(self.spark, batch_folder(self.path, batch_id), writer.text)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the exported actions and documents from the given batches (default: all)."""
        if batch_ids is None:
            batch_ids = list_committed_batches(self.spark, self.path)
        folders = [batch_folder(self.path, batch_id) for batch_id in batch_ids]
        entries_df = self.spark.read.text(folders, lineSep=f"\n{_BULK_ACTION_PREFIX}")
        lines = F.split(F.ltrim("value", F.lit(_BULK_ACTION_PREFIX)), "\n")
        action = F.from_json(
            F.concat(F.lit("{"), F.get(lines, 0)),
            "map<string, struct<_index string, _id string, version bigint>>",
        )
        parsed_df = entries_df.select(
            F.from_json(F.get(lines, 1), self.document, _JSON_OPTIONS).alias(
                "document"
            ),
            action.alias("action"),
        ).select("document", F.explode_outer("action").alias("doc_action", "target"))
        return parsed_df.select(
            F.col("target._index").alias("index_name"),
            F.col("target._id").alias("doc_id"),
            "doc_action",
            F.col("target.version").alias("doc_version"),
            *[f"document.{name}" for name in self.fields],
            F.col(f"document.{TIME_FIELD}").alias("extract_ts"),
        )
