"""A Spark session tuned for these jobs. The library also works with any existing session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column operator triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A report or graph traversal generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The jobs add no custom classes, and a per-session class loader slows code generation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving resources (and by default the master) to `spark-submit`."""
    builder = SparkSession.builder.appName("tickmark").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
