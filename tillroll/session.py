"""SparkSession configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillroll.sources.workspace import is_local

SETTINGS = {
    # A sum of cents that overflows must fail rather than wrap around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Joins that are too large to broadcast rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def _tune_for_local_mode(spark: SparkSession) -> None:
    """Use one shuffle partition per core and split small files, unless already configured."""
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": "512k",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and parallelism are left to the deployment."""
    builder = SparkSession.builder.appName("tillroll")
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark):
        _tune_for_local_mode(spark)
    return spark
