"""Build a Spark session tuned for these jobs.

The settings do not affect results: every function also works with a caller-provided session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Iterative and streaming jobs rerun the same plans; the default of 100 entries recompiles them each time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording Python call sites takes several JVM calls for each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_JOIN_CONFIG_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when all partitions of one side are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` override all defaults; cluster config overrides the join defaults."""
    builder = SparkSession.builder.appName("tilltune").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _JOIN_CONFIG_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
