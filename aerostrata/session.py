"""Spark session setup and default configuration for the data lake jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results; the library works with any session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The streams accept arbitrarily late records, so their state is unbounded and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile larger methods, which makes stages over wide rows several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A run generates more classes than the default cache size of 100, so the next run would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("aerostrata").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a clone of the session with ``settings`` applied, leaving other queries unaffected."""
    # A new session would reject some settings the builder accepts, such as the shared directory. A clone inherits them.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session
