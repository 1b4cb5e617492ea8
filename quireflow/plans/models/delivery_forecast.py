"""Forecast shipment delivery times."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.operators.joins import as_of_join
from quireflow.plans.catalog import job
from quireflow.plans.models.training import log_scale, train_and_store
from quireflow.plans.shipping.delivery import compute_transit_times
from quireflow.plans.shipping.tracking import EXPECTED_TRANSIT_TIME
from quireflow.plans.terms import CUSTOMERS, DEFAULT_AS_OF_TIME, get_packed_orders
from quireflow.sources.schemas import POSITION_COLUMNS
from quireflow.sources.shop import Shop
from quireflow.storage import materialize, create_scratch_folder

NUMERIC_FEATURES = ("log_copies", "has_order")
CATEGORICAL_FEATURES = ("country",)


def trip_features(shop: Shop) -> DataFrame:
    """Build order and customer features for each dispatched shipment as of its dispatch time."""
    transit_times = compute_transit_times(shop.read("shipments")).dropna(
        subset="underway_ms"
    )
    dispatched_at = F.timestamp_millis("underway_ms")
    is_order_known = F.coalesce(F.col("record_time") <= dispatched_at, F.lit(False))
    dispatches = transit_times.join(
        get_packed_orders(shop.read("purchases")), "packet", "left"
    ).select(
        *transit_times.columns,
        *POSITION_COLUMNS,
        dispatched_at.alias("record_time"),
        F.when(is_order_known, F.col("customer_id")).alias("customer_id"),
        log_scale(F.when(is_order_known, F.size("book_ids"))).alias("log_copies"),
        is_order_known.cast("double").alias("has_order"),
    )
    country_history = CUSTOMERS.versions(shop, "country")
    with_country = as_of_join(
        materialize(dispatches, "dispatches"), country_history, "customer_id"
    )
    return with_country.select(
        *transit_times.columns, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    )


def label_trips(shipments: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return shipments delivered before the cutoff, with their log duration as ``label``.

    Each example gets a Huber ``weight`` that caps its influence beyond one interquartile range from
    the median, so extreme delays count no more than other slow deliveries. If there are no
    examples, returns a single synthetic one with the expected transit time.
    """
    delivered = shipments.filter(
        (F.col("delivered_ms") < cutoff_ms) & (F.col("duration") > 0)
    )
    examples = delivered.select(
        *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, F.log("duration").alias("label")
    )
    # Flooring to two decimals leaves at most a few thousand values, so exact quartiles are cheap.
    quartiles = examples.agg(
        F.percentile(F.floor("label", 2), [0.25, 0.5, 0.75])
    ).first()[0]
    if not quartiles:
        default_label = F.log(
            F.lit(EXPECTED_TRANSIT_TIME.total_seconds() * 1000)
        ).alias("label")
        fallback_example = shipments.sparkSession.range(1).select(
            default_label, F.lit(1.0).alias("weight")
        )
        return examples.unionByName(fallback_example, allowMissingColumns=True).fillna(
            0.0
        )
    q1, median, q3 = quartiles
    huber_threshold = F.lit(q3 - q1 + 0.01)
    abs_deviation = F.abs(F.col("label") - median)
    return examples.withColumn(
        "weight", huber_threshold / F.greatest(abs_deviation, huber_threshold)
    )


@job
def delivery_time_forecast(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    cutoff: datetime = DEFAULT_AS_OF_TIME,
) -> DataFrame:
    """Train on deliveries before the cutoff and predict later shipments' transit times at dispatch.

    Distance and weight have multiplicative effects on transit time, so the model is linear in log
    duration and predicts the typical duration rather than the arithmetic mean.
    """
    cutoff_ms = int(cutoff.timestamp() * 1000)
    shipments = materialize(trip_features(Shop(spark, data_dir)), "trips")
    examples = label_trips(shipments, cutoff_ms)
    # The normal equation solver rejects regularization when all labels are identical.
    example_count, label_range = examples.agg(
        F.count("*"), F.max("label") - F.min("label")
    ).first()
    estimator = LinearRegression(
        regParam=1 / example_count if label_range else 0.0,
        standardization=False,
        solver="normal",
        weightCol="weight",
    )
    path = f"{home or create_scratch_folder(spark, 'job')}/model"
    model = train_and_store(
        examples, NUMERIC_FEATURES, CATEGORICAL_FEATURES, estimator, path
    )
    return model.transform(shipments.filter(F.col("underway_ms") >= cutoff_ms)).select(
        "packet", "underway_ms", F.exp("prediction").alias("predicted_ms")
    )
