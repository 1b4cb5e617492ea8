"""Helpers for reading a corpus and joining per-document results back to the full rows."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Join key that identifies a document in a results table.
KEY = ["doc_id", "fingerprint"]

# Minimum input bytes that justify a task, and Spark's default minimum file split size.
_LEAST_TASK_BYTES = 1 << 20
_LEAST_SPLIT_BYTES = 4 << 20


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``<table>.parquet`` file or directory in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def repartition_small_corpus(docs: DataFrame) -> DataFrame:
    """Repartition for parallelism if the corpus is too small to give every core an input split."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    size = docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    partitions = (
        min(size // _LEAST_TASK_BYTES, cores)
        if size < cores * _LEAST_SPLIT_BYTES
        else 0
    )
    return docs.repartition(partitions, "doc_id") if partitions > 1 else docs


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` per array element in ``func``."""
    return F.get(F.transform(F.array(value), func), 0)


def fingerprint(*extra_cols: str) -> Column:
    """Hash the text together with any ``extra_cols`` that a result depends on."""
    return F.xxhash64(F.xxhash64("text"), *extra_cols).alias("fingerprint")


def join_results(
    docs: DataFrame, results: DataFrame, how: str, *extra_cols: str
) -> DataFrame:
    """Join documents to ``results``, returning ``key``, a ``row`` struct and the result columns.

    This is the only shuffle of the text needed to apply results. The join key includes the id,
    which avoids skew. ``extra_cols`` are the additional columns used in the fingerprint.
    """
    results = results.withColumn("key", F.struct(*KEY)).drop(*KEY)
    # Cast up front: an implicit cast in the join would make a later groupBy on the key reshuffle.
    join_key = F.struct("doc_id", fingerprint(*extra_cols)).cast(
        results.schema["key"].dataType
    )
    return docs.select(join_key.alias("key"), F.struct("*").alias("row")).join(
        results, "key", how
    )


def with_new_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct with a new ``text``, updating any ``n_chars`` where it changed."""
    schema = df.schema["row"].dataType
    row = F.col("row").withField("text", F.col("new_text"))
    if "n_chars" in schema.names:
        unchanged = F.col("new_text").eqNullSafe(F.col("row.text"))
        length = F.length("new_text").cast(schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return (
        df.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )
