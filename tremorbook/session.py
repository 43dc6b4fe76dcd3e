"""Spark session settings."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A micro-batch uses more generated classes than the default cache size of 100, and with
    # artifact isolation a restarted stream would recompile them all for its own class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. Master and resources are left to spark-submit."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    return spark


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key instead of rejecting the whole document.

    This is the only setting the library changes on a caller-provided session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
