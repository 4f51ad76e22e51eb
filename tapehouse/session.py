"""SparkSession setup for CLI jobs, and temporary session config overrides."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Resource sizing, the master and ``spark.checkpoint.dir`` are cluster-specific and come from spark-submit.
SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording the call site of every column expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run or streaming micro-batch has more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Optimize skewed joins even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single filing can take megabytes, and a whole batch of rows has to fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def build_session(name: str = "tapehouse") -> SparkSession:
    """Return the active session, or create one with ``SPARK_CONFIG``."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(name).config(map=SPARK_CONFIG).getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
