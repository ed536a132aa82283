"""Build a Spark session with the settings the jobs are tuned for."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM doesn't JIT-compile methods above this size, which codegen for wide rows easily exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming queries run the same plans in every micro-batch, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "airlag", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and `spark.checkpoint.dir` come from the cluster."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
