"""Output topics, stored as logs of keyed JSON messages compatible with the decoders and Kafka."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.operators.ranking import last_per_key
from quireflow.sinks.logs import BatchLog


class TopicLog(BatchLog):
    """The message log for one ``topic``, with at most one message per key in each batch."""

    def __init__(self, spark: SparkSession, home: str, topic: str):
        schema = "topic string, record_key string, payload string, batch_id bigint"
        super().__init__(spark, f"{home}/topics/{topic}", schema)
        self.topic = topic

    def publish(self, df: DataFrame, key: Column, batch_id: int) -> None:
        """Publish rows as JSON with ``key`` cast to string, skipping already committed batches."""
        messages = df.select(
            F.lit(self.topic).alias("topic"),
            key.cast("string").alias("record_key"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("payload"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        self.append(messages, batch_id)

    def latest(self, payload_schema: str) -> DataFrame:
        """Return the latest message for each key, decoded using ``payload_schema``."""
        latest_df = last_per_key(self.read(), ["record_key"], ["batch_id"])
        decoded_df = latest_df.withColumn(
            "value", F.from_json("payload", payload_schema)
        )
        return decoded_df.select("topic", "record_key", "value.*")
