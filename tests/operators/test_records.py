"""Tests for topic routing, start positions and Kafka column mapping."""

import pytest
from pyspark.sql import functions as F

from quireflow.operators.records import Route, apply_routes
from quireflow.sources import connectors
from quireflow.sources.json_records import JsonField, parse_json_objects
from tests.shops import START_TIME


@pytest.mark.parametrize(
    ("topic", "expected"),
    [
        ("payment", "orders.payment-raw"),
        ("payment-retry", "payment-retry-raw"),
        ("old.purchase", "old.purchase-raw"),
        ("Payment", "Payment-raw"),
        ("payment\n", "payment\n"),
        ("", "-raw"),
    ],
)
def test_route_applies_once_and_requires_full_topic_match(spark, topic, expected):
    routes = [Route("purchase|payment", "orders.$0"), Route("(.*)", "$1-raw")]
    assert (
        spark.range(1).select(apply_routes(F.lit(topic), routes)).first()[0] == expected
    )


def test_kafka_column_mapping_round_trips(spark):
    df = spark.createDataFrame([(7, 'a "b"'), (8, None)], "id int, name string")
    kafka_df = connectors.to_kafka_columns(df, "customer", "id").withColumns(
        {"timestamp": F.lit(START_TIME), "partition": F.lit(2), "offset": F.lit(5)}
    )
    log_df = connectors.from_kafka_columns(kafka_df).withColumn(
        "text", F.col("payload").cast("string")
    )
    schema = [JsonField("id", "id", "int"), JsonField("name", "name", required=False)]
    decoded_df = parse_json_objects(log_df, "text", schema).select(
        "topic", "record_key", "id", "name"
    )
    assert decoded_df.collect() == [
        ("customer", "7", 7, 'a "b"'),
        ("customer", "8", 8, None),
    ]


def test_start_positions_map_to_kafka_options():
    assert connectors.topic_options("broker", "t")["startingOffsets"] == "earliest"
    assert (
        connectors.topic_options("broker", "t", {0: 5})["startingOffsets"]
        == '{"t": {"0": 5}}'
    )
    assert (
        connectors.topic_options("broker", "t", START_TIME)["startingTimestamp"]
        == "1709510400000"
    )
