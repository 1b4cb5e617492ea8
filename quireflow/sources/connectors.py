"""Adapters between Spark's Kafka and JDBC connectors and the schemas that the jobs expect.

Streaming jobs take DataFrames as input, so any of these sources can replace a ``Shop`` table.
The Kafka package and the database's JDBC driver must be on the cluster's classpath.
"""

import json
from collections.abc import Mapping
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegralType


def topic_options(
    servers: str,
    topic: str,
    start: datetime | Mapping[int, int] | Literal["latest"] | None = None,
) -> dict[str, str]:
    """Build Kafka options to read from a timestamp, partition offsets, latest or earliest."""
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    if isinstance(start, datetime):
        return options | {
            "startingTimestamp": str(int(start.timestamp() * 1000)),
            "startingOffsetsByTimestampStrategy": "latest",
        }
    offsets = json.dumps({topic: dict(start)}) if isinstance(start, Mapping) else start
    return options | {"startingOffsets": offsets or "earliest"}


def stream_topic(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream a Kafka topic as log records with a binary ``payload`` for JSON or Avro decoding."""
    return from_kafka_columns(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_columns(messages: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the log schema."""
    return messages.selectExpr(
        "topic",
        "CAST(key AS string) AS record_key",
        "value AS payload",
        "timestamp AS record_time",
        "partition AS log_partition",
        "offset AS log_offset",
    )


def to_kafka_columns(
    df: DataFrame, topic: str, key_col: str = "record_key"
) -> DataFrame:
    """Format rows for the Kafka sink, with a string key and the whole row as a JSON value."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.col(key_col).cast("string").alias("key"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value"),
    )


def topic_writer(messages: DataFrame, servers: str) -> DataStreamWriter:
    """Return a Kafka writer for a stream with ``topic``, ``record_key`` and ``payload`` columns."""
    kafka_df = messages.selectExpr("topic", "record_key AS key", "payload AS value")
    return kafka_df.writeStream.format("kafka").option(
        "kafka.bootstrap.servers", servers
    )


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    text_hash: str = "CRC32({})",
) -> DataFrame:
    """Read a table snapshot over JDBC in ``num_partitions`` parallel partitions.

    An integral ``key`` is range-partitioned so that queries can use its index. Other keys are
    hash-partitioned with ``text_hash``, a database SQL template that hashes a value to an integer.
    """
    properties = dict(properties or {})
    (key_field,) = spark.read.jdbc(url, table, properties=properties).select(key).schema
    if not isinstance(key_field.dataType, IntegralType):
        partition_expr = (
            f"COALESCE(ABS(MOD({text_hash.format(key)}, {num_partitions})), 0)"
        )
        predicates = [f"{partition_expr} = {index}" for index in range(num_partitions)]
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    bounds_query = f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) bounds"
    min_key, max_key = spark.read.jdbc(url, bounds_query, properties=properties).first()
    start, end = min_key or 0, (max_key or 0) + 1
    return spark.read.jdbc(
        url, table, key, start, end, num_partitions, properties=properties
    )
