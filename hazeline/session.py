"""Spark session setup with recommended settings. Query results do not depend on them."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults that can be overridden through spark-submit or spark-defaults.conf.
PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, so filters on ingested_at could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def start_session(
    app_name: str = "hazeline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Master, memory and storage credentials come from the deployment."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in PREFERRED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
