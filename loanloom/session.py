"""Build a Spark session tuned for these jobs. Job results do not depend on this configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Incremental and iterative jobs repeat their plans, so keep the generated classes cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Even small datasets can produce hundreds of daily files. Write them on all cores and list them in a few tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64kb",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def build_session(
    app_name: str = "loanloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
