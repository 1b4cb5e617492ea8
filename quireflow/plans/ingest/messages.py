"""Ingestion jobs for serialized messages. Dumps may contain duplicate rows, which are removed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.text import safe_folder_name
from quireflow.operators.ordered import running_count, scan
from quireflow.operators.records import (
    Route,
    select_position_first,
    rekey,
    apply_routes,
    union_all,
)
from quireflow.plans.catalog import job
from quireflow.sinks.logs import BatchLog, write_versioned_snapshot
from quireflow.sinks.tables import KeyedTable, keep_all
from quireflow.sources.avro_frames import (
    AvroField,
    FrameSchema,
    encode_frame,
    with_decoded_frame,
)
from quireflow.sources.json_records import (
    JsonField,
    parse_json_objects,
    parse_tagged_json_objects,
)
from quireflow.sources.schemas import LOG_SCHEMA, POSITION_COLUMNS, TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.storage import materialize, create_scratch_folder, staged
from quireflow.streaming.jobs import ValidatedLogJob, MicroBatchJob

TopicSchemas = Mapping[str, Sequence[JsonField]]

TOPIC_SCHEMAS = {
    "interaction": (
        JsonField("customer_email", "customerEmail", required=False),
        JsonField("book_id", "id"),
        JsonField("title", "title"),
        JsonField("authors", "authors", required=False),
        JsonField("categories", "categories", required=False),
        JsonField("price", "price", "int"),
        JsonField("event_type", "event"),
    ),
    "purchase": (
        JsonField("purchase_id", "purchaseId"),
        JsonField("customer_id", "customerId", "bigint"),
        JsonField("book_ids", "bookIds", "array<string>"),
        JsonField("packet", "packet", required=False),
        JsonField("total_amount", "totalAmount", "int"),
    ),
    "payment": (
        JsonField("transaction_id", "transactionId"),
        JsonField("reference_number", "referenceNumber"),
        JsonField("event_ms", "timestamp", "bigint"),
        JsonField("amount", "amount", "int"),
    ),
    "shipping": (
        JsonField("packet", "packet"),
        JsonField("event_ms", "timestamp", "bigint"),
        JsonField("status", "status"),
    ),
}

PURCHASE_FRAME = FrameSchema(
    schema_id=21,
    fields=(
        AvroField("purchase_id"),
        AvroField("customer_id", "bigint"),
        AvroField("book_ids", "array<string>"),
        AvroField("packet", required=False),
        AvroField("total_amount", "int"),
    ),
)

SCHEMA_CHANGE_TOPIC = "schema-changes"
SCHEMA_CHANGE = (
    JsonField("database_name", "databaseName"),
    JsonField("ddl", "ddl"),
    JsonField("binlog_file", "source.file"),
    JsonField("binlog_pos", "source.pos", "bigint"),
)

DEFAULT_ROUTES = (Route("(purchase|payment)", "orders.$1"), Route("(.*)", "$1-raw"))


def _outcome() -> Column:
    return (
        F.when(F.col("payload").isNull(), "tombstone")
        .when(F.col("reason").isNull(), "ok")
        .otherwise("invalid")
    )


def _quarantine(
    decoded: DataFrame, source_columns: Sequence[str], home: str
) -> DataFrame:
    invalid = decoded.filter(F.col("outcome") == "invalid").select(
        *source_columns, "outcome", "reason"
    )
    return write_versioned_snapshot(invalid, f"{home}/quarantine")


def decode_topics(
    messages: DataFrame, schemas: TopicSchemas = TOPIC_SCHEMAS
) -> DataFrame:
    """Parse the topics in ``schemas`` into typed columns, an ``outcome`` and any error ``reason``."""
    decoded = parse_tagged_json_objects(messages, "payload", "topic", schemas)
    return decoded.withColumn("outcome", _outcome())


class TopicDecoding(MicroBatchJob):
    """Decodes a stream of JSON messages into one typed log per topic for downstream streaming jobs.

    Redelivered messages are deduplicated within and across batches. Tombstones are skipped, and
    invalid messages are written to ``quarantine`` with their payload and rejection reason.
    """

    def __init__(
        self,
        messages: DataFrame,
        home: str | None = None,
        schemas: TopicSchemas = TOPIC_SCHEMAS,
    ):
        topic_messages = messages.filter(F.col("topic").isin(*schemas)).dropna(
            subset="payload"
        )
        super().__init__(
            topic_messages.withColumn("payload", F.col("payload").cast("string")), home
        )
        self.depending_on(topics=sorted(schemas))
        self.schemas = schemas
        key_schema = topic_messages.select(
            "log_offset", "log_partition", "topic"
        ).schema
        self.seen = KeyedTable(
            self.spark, f"{self.home}/seen", key_schema, key_schema.names, keep_all()
        )
        quarantine_schema = self.records.withColumn("reason", F.lit("")).schema
        self.quarantine = BatchLog(
            self.spark, f"{self.home}/quarantine", quarantine_schema
        )
        self.logs = {}
        for topic, schema in schemas.items():
            schema_ddl = ", ".join(
                [*(f"{field.column} {field.type}" for field in schema), LOG_SCHEMA]
            )
            self.logs[topic] = BatchLog(
                self.spark, f"{self.home}/topics/{topic}", schema_ddl
            )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.seen.write(batch, batch_id)
        seen_keys = self.seen.matching(self.seen.written(batch_id), batch_id - 1)
        new_messages = batch.join(seen_keys, self.seen.keys, "left_anti").distinct()
        with staged(decode_topics(new_messages, self.schemas)) as decoded:
            is_valid = F.col("outcome") == "ok"
            self.quarantine.append(decoded.filter(~is_valid), batch_id)
            for topic, log in self.logs.items():
                log.append(
                    decoded.filter(is_valid & (F.col("topic") == topic)), batch_id
                )

    def result(self) -> DataFrame:
        logs = self.logs.items()
        return union_all(
            log.read().withColumn("topic", F.lit(topic)) for topic, log in logs
        )


@job
def topic_decode(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Validate the JSON messages of the four event topics and write one typed table per topic.

    Tombstones stay in their topic's table. Invalid messages go to ``quarantine`` with their payload
    and rejection reason. Returns every message with its outcome and, if valid, its parsed fields.
    """
    home = home or create_scratch_folder(spark, "job")
    messages = Shop(spark, data_dir).read("raw_messages").distinct()
    envelope_columns = ["topic", "record_key", *TIME_ORDER, "outcome"]
    decoded = materialize(decode_topics(messages), "decoded")
    snapshots = [_quarantine(decoded, messages.columns, home)]
    for topic, schema in TOPIC_SCHEMAS.items():
        accepted = decoded.filter(
            (F.col("topic") == topic) & (F.col("outcome") != "invalid")
        )
        topic_table = accepted.select(
            *envelope_columns, *[field.column for field in schema]
        )
        snapshots.append(write_versioned_snapshot(topic_table, f"{home}/{topic}"))
    fields = dict.fromkeys(
        field.column for schema in TOPIC_SCHEMAS.values() for field in schema
    )
    return union_all(snapshots).select("topic", *POSITION_COLUMNS, "outcome", *fields)


def decode_frames(frames: DataFrame, schema: FrameSchema = PURCHASE_FRAME) -> DataFrame:
    """Decode Avro frames into typed columns, an ``outcome`` and any error ``reason``."""
    return with_decoded_frame(frames, "payload", schema).withColumn(
        "outcome", _outcome()
    )


@job
def purchase_frames_decode(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Decode Avro purchase frames into the ``purchase`` table and quarantine malformed frames."""
    home = home or create_scratch_folder(spark, "job")
    frames = Shop(spark, data_dir).read("purchase_frames").distinct()
    decoded = materialize(decode_frames(frames), "decoded")
    accepted = decoded.filter(F.col("outcome") != "invalid").drop("payload", "reason")
    snapshots = [
        write_versioned_snapshot(accepted, f"{home}/purchase"),
        _quarantine(decoded, frames.columns, home),
    ]
    fields = [field.column for field in PURCHASE_FRAME.fields]
    return union_all(snapshots).select(
        *POSITION_COLUMNS, "record_key", "outcome", *fields
    )


def frame_log(purchases: DataFrame, home: str | None = None) -> ValidatedLogJob:
    """Build a job that publishes purchases as Avro frames keyed by purchase ID."""
    frames = rekey(purchases, "purchase_id").withColumn(
        "payload", encode_frame(PURCHASE_FRAME)
    )
    reason = F.when(
        F.col("payload").isNull(), "has a null that the wire format cannot hold"
    )
    output_columns = ["record_key", "payload", *TIME_ORDER]
    validated = frames.withColumn("reason", reason)
    return ValidatedLogJob(
        validated, home, "purchase", output_columns, purchases.columns
    )


@job
def purchase_frames_publish(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Publish purchases in the wire format that consumers expect and return the frames."""
    purchases = Shop(spark, data_dir).stream("purchases")
    return select_position_first(frame_log(purchases, home).catch_up().result())


def decode_schema_changes(messages: DataFrame) -> DataFrame:
    """Parse schema-change messages into typed columns, with a ``reason`` for invalid ones."""
    schema_changes = messages.filter(F.col("topic") == SCHEMA_CHANGE_TOPIC)
    return parse_json_objects(schema_changes, "payload", SCHEMA_CHANGE)


@job
def schema_change_feed(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write a numbered schema-change history per database, separate from the row-level feeds."""
    home = home or create_scratch_folder(spark, "job")
    raw_messages = Shop(spark, data_dir).read("raw_messages")
    decoded = materialize(decode_schema_changes(raw_messages.distinct()), "decoded")
    is_valid = F.col("reason").isNull()
    write_versioned_snapshot(
        decoded.filter(~is_valid).select(*raw_messages.columns, "reason"),
        f"{home}/quarantine",
    )
    valid = decoded.filter(is_valid)
    history = scan(valid, ["database_name"], TIME_ORDER, change_no=running_count())
    change_columns = ["database_name", "change_no", "ddl", "binlog_file", "binlog_pos"]
    return write_versioned_snapshot(
        history.select(*POSITION_COLUMNS, "record_time", *change_columns),
        f"{home}/history",
    )


@job
def route_by_regex(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    routes: Sequence[Route] = DEFAULT_ROUTES,
) -> DataFrame:
    """Rename topics using a chain of regex rules and write messages partitioned by routed topic."""
    home = home or create_scratch_folder(spark, "job")
    messages = Shop(spark, data_dir).read("raw_messages").distinct()
    routed = messages.select(
        "topic",
        *POSITION_COLUMNS,
        apply_routes(F.col("topic"), routes).alias("routed_topic"),
        "record_key",
        "payload",
        "record_time",
    )
    with_folder = routed.withColumn("folder", safe_folder_name(F.col("routed_topic")))
    return write_versioned_snapshot(with_folder, f"{home}/topics", "folder").drop(
        "folder"
    )
