"""Spark session creation and scoped configuration overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs write many checkpoints; let Spark delete those that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reuse generated code across repeated stages, such as loop iterations and micro-batches.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_locks = WeakValueDictionary()
_registry_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Unspecified settings come from ``spark-submit`` and the cluster."""
    builder = SparkSession.builder.appName("webindex").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and override settings on the clone, leaving other queries unaffected."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to ``spark``. A query runs in the session of its first input."""
    return spark.range(1).limit(0).select().unionByName(df, allowMissingColumns=True)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Holds a per-session lock, so threads block each other only if they share a session.
    """
    with _get_session_conf_lock(spark):
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def _get_session_conf_lock(spark: SparkSession) -> AbstractContextManager:
    # Several Python objects may wrap the same session, so key the lock on the JVM object.
    session_id = spark._jsparkSession.hashCode()
    with _registry_lock:
        return _settings_locks.setdefault(session_id, threading.RLock())
