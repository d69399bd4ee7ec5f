"""SparkSession setup and tuning configuration for the labtally jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when no partition exceeds this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterative and streaming jobs repeat their plans; the default cache holds only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, compiling generated code triggers class lookups on the driver.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "labtally",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Without `local_cores`, `spark-submit` sets the master."""
    builder = SparkSession.builder.appName(app_name).config(map=TUNING_CONFIG)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for the actions run inside the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
