"""SparkSession setup for the CLI, and session helpers that operators use to choose their parallelism."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Load steps share much of their generated code, so use a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only when not already set by the caller or `spark-submit`.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimise skewed joins even if this introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text processing is CPU-intensive, so even small shuffles benefit from running across multiple cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}
# Listing local files on the driver is faster than launching a Spark job.
LOCAL_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Query results do not depend on these settings, including the time zone."""
    builder = SparkSession.builder.appName("hirelake").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    current_conf = spark.conf.getAll
    for key, value in (DEFAULTS | (LOCAL_DEFAULTS if is_local(spark) else {})).items():
        if key not in current_conf:
            spark.conf.set(key, value)
    return spark


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    current_conf = spark.conf.getAll
    added_keys = [key for key in settings if key not in current_conf]
    for key in added_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of shuffle partitions."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
