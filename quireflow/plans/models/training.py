"""Helpers for training and saving linear models."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quireflow import storage
from quireflow.sinks.logs import batch_folder, next_batch

# Categorical features are hashed, so they use this many coefficients regardless of cardinality.
CATEGORY_HASH_BUCKETS = 512


def log_scale(value: Column | str) -> Column:
    """Return ``ln(1 + value)``, treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def train_and_store(
    examples: DataFrame,
    numeric_features: Sequence[str],
    categorical_features: Sequence[str],
    estimator: Estimator,
    path: str,
) -> PipelineModel:
    """Fit ``estimator`` to ``label``, save a new model version under ``path``, and load it back."""
    stages = [
        FeatureHasher(
            inputCols=list(categorical_features),
            outputCol="slots",
            numFeatures=CATEGORY_HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*numeric_features, "slots"], outputCol="features"),
        estimator,
    ]
    spark = examples.sparkSession
    version_path = batch_folder(path, next_batch(spark, path))
    storage.publish(spark, version_path, Pipeline(stages=stages).fit(examples).save)
    return PipelineModel.load(version_path)
