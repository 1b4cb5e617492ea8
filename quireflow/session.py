"""SparkSession builders and the recommended configuration for quireflow jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and cluster config override the recommended values."""
    builder = SparkSession.builder.appName("quireflow").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Streaming jobs rerun the same plans every batch, far exceeding the default of 100.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key in RECOMMENDED_SETTINGS:
        apply_recommended_setting(spark, key)
    return spark


def apply_recommended_setting(spark: SparkSession, key: str) -> None:
    """Set a config key to its recommended value unless it is already set in the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, RECOMMENDED_SETTINGS[key])


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings, but in UTC and with separate temporary views."""
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or key.startswith("spark.quireflow."):
            isolated_session.conf.set(key, value)
    isolated_session.conf.set("spark.sql.session.timeZone", "UTC")
    return isolated_session
