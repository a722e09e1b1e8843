"""Spark session setup and default configuration, tuned for the loadlens jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a call site for every column expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A pipeline generates several hundred classes, which a stream reuses in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Labels, logs and responses compress very well, so small inputs can still be costly to process.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# On a cluster, streaming state may exceed the heap, so use RocksDB, which can spill to disk.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maximum open files per task before it falls back to sorting rows by partition column.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. SQL settings passed here or to spark-submit override defaults."""
    builder = SparkSession.builder.appName("loadlens")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _apply_defaults(spark)
    return spark


@contextmanager
def borrowed_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for SQL settings that are unset in the caller's session."""
    applied_keys = _apply_defaults(spark)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Enable concurrent writers for ``df`` so partitioned writes avoid a full sort and spill.

    The result uses a separate session, because changing the setting would break in-progress writes.
    """
    spark = df.sparkSession
    view_name = f"loadlens_{uuid.uuid4().hex}"
    writer_session = spark.newSession()
    for key, value in (
        _CONCURRENT_WRITER_SETTINGS | spark.conf.getAll
    ).items() - writer_session.conf.getAll.items():
        # Spark rejects changes to static settings, which all sessions share anyway.
        with suppress(AnalysisException):
            writer_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return writer_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _apply_defaults(spark: SparkSession) -> list[str]:
    defaults = dict(SQL_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    else:
        defaults.update(CLUSTER_DEFAULTS)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
