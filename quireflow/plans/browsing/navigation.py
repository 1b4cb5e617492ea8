"""Analyze visitor navigation between book pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.times import shift_timestamp
from quireflow.operators.graphs import page_rank
from quireflow.operators.ordered import previous_value, scan
from quireflow.plans.browsing.visits import SESSION_GAP
from quireflow.plans.catalog import job
from quireflow.plans.terms import VIEW, is_event, is_logged_in
from quireflow.sources.schemas import TIME_ORDER
from quireflow.sources.shop import Shop


def book_transitions(interactions: DataFrame) -> DataFrame:
    """Count direct in-session transitions from book ``source`` to book ``target`` as ``weight``."""
    views = interactions.filter(is_event(VIEW) & is_logged_in()).select(
        "customer_email", F.col("book_id").alias("target"), *TIME_ORDER
    )
    view_pairs = scan(
        views,
        ["customer_email"],
        TIME_ORDER,
        source=previous_value(F.col("target")),
        visit_ends=previous_value(shift_timestamp("record_time", SESSION_GAP)),
    )
    is_edge = (F.col("source") != F.col("target")) & (
        F.col("record_time") <= F.col("visit_ends")
    )
    return (
        view_pairs.filter(is_edge)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


@job
def book_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score books by PageRank over the weighted graph of page transitions."""
    transitions = book_transitions(Shop(spark, data_dir).read("interactions"))
    return page_rank(transitions).withColumnRenamed("node", "book_id")
