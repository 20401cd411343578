"""Spark session settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Optional defaults. Memory, parallelism and the shared folder belong in the cluster configuration.
DEFAULT_SETTINGS = {
    "spark.app.name": "masthead",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys, the only setting required for correctness, and return the session.

    When a JSON object has duplicate keys, the last value is used. Without this setting Spark
    treats the whole document as invalid. Creating a ``TableStore`` calls this function.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with ``settings`` overriding the defaults, or apply them to the active one."""
    defaults = {} if SparkSession.getActiveSession() else DEFAULT_SETTINGS
    builder = SparkSession.builder.config(map={**defaults, **(settings or {})})
    return configure(builder.getOrCreate())
