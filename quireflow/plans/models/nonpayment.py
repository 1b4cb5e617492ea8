"""Score orders by nonpayment risk."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.numbers import floor_divide
from quireflow.functions.times import utc_hour
from quireflow.operators.joins import as_of_join
from quireflow.plans.catalog import job
from quireflow.plans.models.training import log_scale, train_and_store
from quireflow.plans.terms import CUSTOMERS, DEFAULT_AS_OF_TIME, get_placed_orders
from quireflow.sources.shop import Shop
from quireflow.storage import materialize, create_scratch_folder

NUMERIC_FEATURES = ("log_amount", "log_copies")
CATEGORICAL_FEATURES = ("country", "quarter_of_day")


def order_features(shop: Shop) -> DataFrame:
    """Build order and customer features as of the time each order was placed."""
    orders = get_placed_orders(shop.read("purchases"))
    with_item_count = orders.withColumn("copies", F.size("book_ids")).drop(
        "book_ids", "packet"
    )
    return as_of_join(
        with_item_count, CUSTOMERS.versions(shop, "country"), "customer_id"
    ).select(
        "purchase_id",
        "total_amount",
        "record_time",
        log_scale("total_amount").alias("log_amount"),
        log_scale("copies").alias("log_copies"),
        "country",
        floor_divide(utc_hour("record_time"), 6).cast("string").alias("quarter_of_day"),
    )


def label_orders(orders: DataFrame, payments: DataFrame, cutoff: datetime) -> DataFrame:
    """Return orders placed before the cutoff, with ``label`` 1 if still unpaid at the cutoff.

    Two synthetic rows with negligible weight, one per class, keep the model well-defined when the
    history is empty or contains only one class.
    """
    paid = (
        payments.filter(F.col("record_time") < cutoff)
        .select(
            F.col("reference_number").alias("purchase_id"), F.lit(0.0).alias("label")
        )
        .distinct()
    )
    history = (
        orders.filter(F.col("record_time") < cutoff)
        .join(paid, "purchase_id", "left")
        .select(
            *NUMERIC_FEATURES,
            *CATEGORICAL_FEATURES,
            "label",
            F.lit(1.0).alias("weight"),
        )
    )
    synthetic_examples = orders.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"), F.lit(0.001).alias("weight")
    )
    examples = history.unionByName(synthetic_examples, allowMissingColumns=True)
    return examples.fillna({"label": 1.0} | dict.fromkeys(NUMERIC_FEATURES, 0.0))


@job
def nonpayment_risk_scores(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    cutoff: datetime = DEFAULT_AS_OF_TIME,
) -> DataFrame:
    """Train on orders before the cutoff and predict the nonpayment risk of each later order.

    The model is a logistic regression on the order's size, its time of day and the customer's
    country, with a standard normal prior on each coefficient.
    """
    shop = Shop(spark, data_dir)
    orders = materialize(order_features(shop), "orders")
    examples = materialize(
        label_orders(orders, shop.read("payments"), cutoff), "examples"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / examples.count(),
        standardization=False,
        tol=1e-4,
    )
    path = f"{home or create_scratch_folder(spark, 'job')}/model"
    model = train_and_store(
        examples, NUMERIC_FEATURES, CATEGORICAL_FEATURES, estimator, path
    )
    return model.transform(orders.filter(F.col("record_time") >= cutoff)).select(
        "purchase_id", "total_amount", vector_to_array("probability")[1].alias("risk")
    )
