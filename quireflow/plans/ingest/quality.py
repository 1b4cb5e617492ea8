"""Data quality reporting on rejected records from each serialized source."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quireflow.operators.records import union_all
from quireflow.plans.catalog import job
from quireflow.plans.ingest import files, messages
from quireflow.sources.shop import Shop


@job
def rejected_input_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count import and decoding rejections by source and reason, for follow-up with producers.

    ``checked`` counts all of a source's records, excluding tombstones. An unreadable file counts as
    one record. A source with no rejections has one row, with a null reason and ``rejected`` of 0.
    """
    shop = Shop(spark, data_dir)
    raw_messages, frames = [
        shop.read(table).dropna(subset="payload").distinct()
        for table in ("raw_messages", "purchase_frames")
    ]
    schemas = {
        **messages.TOPIC_SCHEMAS,
        messages.SCHEMA_CHANGE_TOPIC: messages.SCHEMA_CHANGE,
    }
    tables = {
        "catalog_files": files.book_entries(shop.read("catalog_files")),
        "customer_files": files.customer_entries(shop.read("customer_files")),
        "purchase_frames": messages.decode_frames(frames),
    }
    validation_results = [
        df.select(F.lit(name).alias("source"), "reason") for name, df in tables.items()
    ]
    validation_results.append(
        messages.decode_topics(raw_messages, schemas).selectExpr(
            "topic AS source", "reason"
        )
    )
    all_sources = spark.range(1).select(
        F.explode(F.lit([*tables, *schemas])).alias("source")
    )
    source_window = Window.partitionBy("source")
    return (
        union_all(
            [
                union_all(validation_results).withColumn("was_read", F.lit(True)),
                all_sources,
            ]
        )
        .groupBy("source", "reason")
        .agg(F.count("reason").alias("rejected"), F.count("was_read").alias("checked"))
        .withColumn("checked", F.sum("checked").over(source_window))
        .withColumn("is_clean", F.sum("rejected").over(source_window) == 0)
        .filter("is_clean OR rejected > 0")
        .drop("is_clean")
    )
