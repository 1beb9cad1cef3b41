"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark import SparkConf
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.app.name": "moundwork",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pitch rows are highly compressible, so even a small shuffle benefits from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The jobs share most of their transformations, so generated code can be reused across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Prevents a race in which one thread restores a value that another had temporarily lowered.
_SETTINGS_LOCK = RLock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, applying ``overrides`` on top of ``SESSION_DEFAULTS``.

    Results do not depend on these defaults, so every job also runs in an externally built session.
    """
    conf = SparkConf().setAll(list({**SESSION_DEFAULTS, **(overrides or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``overrides`` to the clone without affecting other queries."""
    cloned = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in overrides.items():
        cloned.conf.set(key, value)
    return cloned


@contextmanager
def at_most(spark: SparkSession, setting: str, limit: int) -> Iterator[None]:
    """Temporarily cap a numeric Spark setting at ``limit``, restoring its value on exit."""
    with _SETTINGS_LOCK:
        original_value = spark.conf.get(setting)
        spark.conf.set(setting, min(int(original_value), limit))
        try:
            yield
        finally:
            spark.conf.set(setting, original_value)
