"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.times import utc_date
from quireflow.plans.catalog import job
from quireflow.plans.models.training import log_scale
from quireflow.plans.terms import get_placed_orders
from quireflow.sources.shop import Shop
from quireflow.storage import materialize

RFM_FEATURES = ("order_count", "ordered_amount", "idle_days")
MAX_FIT_ATTEMPTS = 20


def rfm_features(purchases: DataFrame) -> DataFrame:
    """Compute each customer's order count, total amount and recency as of the shop's last order."""
    customers = (
        get_placed_orders(purchases)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("total_amount").alias("ordered_amount"),
            F.max(utc_date("record_time")).alias("last_day"),
        )
    )
    customers = materialize(customers, "buyers")
    as_of_date = F.lit(customers.agg(F.max("last_day")).first()[0])
    return customers.withColumn("idle_days", F.datediff(as_of_date, "last_day")).drop(
        "last_day"
    )


def _fit_kmeans_with_retries(features: DataFrame, segments: int) -> KMeansModel:
    """Fit k-means, retrying on empty clusters unless there are too few distinct points."""
    for seed in range(MAX_FIT_ATTEMPTS):
        estimator = KMeans(
            k=segments, seed=seed, initSteps=2 + seed, maxIter=100, tol=0.01
        )
        model = estimator.setPredictionCol("segment").fit(features)
        nonempty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            nonempty_clusters == segments
            or nonempty_clusters == features.select("features").distinct().count()
        ):
            return model
    raise RuntimeError(f"found no {segments} segments in {MAX_FIT_ATTEMPTS} starts")


@job
def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means on log-scaled, standardized RFM features."""
    customers = rfm_features(Shop(spark, data_dir).read("purchases"))
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    log_features = customers.withColumn(
        "logs", array_to_vector(F.array(*map(log_scale, RFM_FEATURES)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    features = scaler.fit(log_features).transform(log_features)
    return (
        _fit_kmeans_with_retries(features, segments)
        .transform(features)
        .select(*customers.columns, "segment")
    )
