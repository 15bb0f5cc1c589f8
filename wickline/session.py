"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster, spark-submit or the caller can override.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Bars compress well and are expensive to label, so even a small shuffle benefits from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile methods above this size, which a large detector registry could generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Per-symbol files are small. By default, Spark starts one task per 32 files and one listing task per directory.
    "spark.sql.files.openCostInBytes": "512k",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    startup_conf = {**_STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("wickline").config(map=startup_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    listing_conf = {
        _LISTING_PARALLELISM_KEY: str(
            max(2 * spark.sparkContext.defaultParallelism, 16)
        )
    }
    for key, value in (_SQL_DEFAULTS | listing_conf).items():
        if key not in startup_conf and not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    return spark
