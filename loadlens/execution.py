"""Helpers for materialization, caching, concurrent actions and partition sizing."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import array, explode

from loadlens.session import with_concurrent_writers
from loadlens.storage import create_scratch_location

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows per partition: the minimum that justifies a task, the target, and the maximum.
_FEW_ROWS = 10_000
_USUAL_ROWS = 250_000
_MOST_ROWS = 2_000_000

# Up to this many partitions, Spark writes shuffle output without buffering it in memory.
_UNBUFFERED_PARTITIONS = 200

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, to survive executor loss."""
    spark = rows.sparkSession
    location = create_scratch_location(spark)
    if stack := _cleanup_stack.get():
        stack.callback(location.discard)
    output_df = with_concurrent_writers(rows) if partition_by else rows
    output_df.write.parquet(location.path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(location.path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build_df``, then delete its intermediate scratch data.

    Calls can be nested: an inner call's result is kept until the outer call's result is written.
    """
    with ExitStack() as stack, releasing_shuffles(spark):
        token = _cleanup_stack.set(stack)
        try:
            result = build_df()
        finally:
            _cleanup_stack.reset(token)
        return materialize(result)


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """On exit, delete the scratch data that this thread materialized inside the context."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it ends instead of waiting for garbage collection.

    Intended for chains of :func:`materialize` calls, which never reuse an earlier step's shuffle.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context for reuse by writes. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, and return their results in order."""
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
        return [future.result() for future in futures]


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    Predicate pushdown inlines an ordinary column's expression at every reference in a filter.
    Filters on a generator's output are not pushed down, so the value is wrapped in ``explode``.
    """
    return rows.withColumn(name, explode(array(value)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for compute-heavy work on small rows."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the partitions needed to sort or group ``row_count`` rows, bounding rows per task.

    Spark sizes partitions by compressed bytes, which underestimates rows with long repeated labels.
    """
    by_parallelism = min(
        spark.sparkContext.defaultParallelism, 2 + row_count // _FEW_ROWS
    )
    by_target_size = min(math.ceil(row_count / _USUAL_ROWS), _UNBUFFERED_PARTITIONS)
    return max(by_parallelism, by_target_size, math.ceil(row_count / _MOST_ROWS))


def estimate_partitions_if_large(spark: SparkSession, row_count: int) -> int | None:
    """Return :func:`estimate_partitions`, or ``None`` if the rows fit one target-size partition."""
    return estimate_partitions(spark, row_count) if row_count > _USUAL_ROWS else None


def group_by_partitioned(
    rows: DataFrame, num_partitions: int | None, *keys: str
) -> GroupedData:
    """Group ``rows`` by ``keys`` in ``num_partitions`` partitions; ``None`` lets Spark choose."""
    return (
        rows if num_partitions is None else rows.repartition(num_partitions, *keys)
    ).groupBy(*keys)
