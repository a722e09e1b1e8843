"""Input history for streams that accept arbitrarily late data.

Unbounded lateness rules out a watermark, so Spark's state store would have to retain all input
indefinitely. The input is stored in a Parquet table instead, and each batch reads back only the
files that contain its keys. A replayed batch appends its rows again, so downstream computations
must tolerate duplicates.

Keys may arrive in any order. Rows are partitioned by *period*, and a batch scans only the
partitions for its keys, regardless of the history's size. If the key determines the period, such as
a job's creation date, these are the batch's own partitions. Otherwise, *lookup hints* in the batch
identify the additional ones. :func:`track_days_per_key` tracks them in the state store, with one
small entry per key.

Within a partition, files are sorted by a compact hash *bucket* of the key, so lookups skip files
and pages that contain none of the batch's buckets. If a batch has keys in most buckets, the lookup
still reads only the key and bucket columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    pmod,
    to_date,
)

from loadlens.operators.joins import look_up
from loadlens.sinks.layout import TableLayout
from loadlens.sinks.output import Output
from loadlens.sinks.table_files import (
    find_files_with_keys,
    list_partitions,
    parquet_file_sizes,
    read_partitions,
    find_files_to_compact,
)

_NUM_BUCKETS = 2**12
_IS_LOOKUP_HINT_COLUMN = "_is_signpost"


@dataclass(frozen=True)
class HistoryStore:
    """A store of input rows keyed by an integer, such as an ID, a hash or a time bucket."""

    name: str

    def add(
        self,
        output: Output,
        rows: DataFrame,
        key: Column,
        batch_id: int,
        extra_keys: Sequence[Column] = (),
        period: str = "0",
    ) -> DataFrame:
        """Append a batch and return a superset of the stored rows that match its keys.

        ``is_new`` flags the rows from this batch. ``extra_keys`` lists additional keys to look up
        for each new row. ``period`` is a SQL partition expression that must have the same value
        for all rows with one of those keys, unless ``rows`` comes from :func:`with_lookup_hints`.
        """
        table_name = f"_history/{self.name}"
        observation = Observation()
        is_data_row = (
            ~col(_IS_LOOKUP_HINT_COLUMN)
            if _IS_LOOKUP_HINT_COLUMN in rows.columns
            else lit(True)
        )
        table_dir = output.root / table_name
        lookup_keys = [key_col.cast("bigint") for key_col in (key, *extra_keys)]
        keyed_df = rows.withColumns(
            {
                "_key": lookup_keys[0],
                "_bucket": _bucket(lookup_keys[0]),
                "_batch": lit(batch_id),
            }
        )
        schema = keyed_df.drop(_IS_LOOKUP_HINT_COLUMN).schema
        reader = output.spark.read.schema(schema)
        layout = TableLayout(folder=("period", period), sort_by=("_bucket",))

        def read_files(files: set[str]) -> DataFrame:
            return reader.parquet(*((table_dir / file).path for file in files))

        buckets = array_distinct(
            concat(*(collect_set(_bucket(key_col)) for key_col in lookup_keys))
        )
        buckets_metric = array_join(buckets.cast("array<string>"), ",").alias("buckets")
        periods_metric = array_join(
            collect_set(expr(period).cast("string")), ","
        ).alias("periods")
        observed_df = keyed_df.observe(observation, buckets_metric, periods_metric)
        staging_dir = output.stage(
            observed_df.filter(is_data_row).drop(_IS_LOOKUP_HINT_COLUMN), layout
        )
        staged_partitions = list_partitions(staging_dir)
        partitions_to_scan = set(staged_partitions)
        if staged_partitions:
            partitions_to_scan.update(
                f"period={value}" for value in observation.get["periods"].split(",")
            )

        output.finish_replacing(table_name)
        if small_files := find_files_to_compact(table_dir, batch_id, staged_partitions):
            output.replace_files(
                table_name,
                small_files,
                [output.stage(read_files(small_files).hint("rebalance"), layout)],
            )
        files = set(parquet_file_sizes(staging_dir, staged_partitions))
        if any((table_dir / partition).exists() for partition in partitions_to_scan):
            keys_df = reader.parquet(staging_dir.path).select(
                explode(array(*lookup_keys)).alias("_key")
            )
            existing_df = read_partitions(table_dir, schema, partitions_to_scan)
            candidates_df = existing_df.filter(
                f"_bucket IN ({observation.get['buckets']})"
            )
            files |= find_files_with_keys(table_dir, candidates_df, keys_df.distinct())
        output.replace_files(table_name, set(), [staging_dir])
        is_new = (col("_batch") == batch_id).alias("is_new")
        return read_files(files).select(
            *rows.drop(_IS_LOOKUP_HINT_COLUMN).columns, is_new
        )


def with_lookup_hints(rows: DataFrame, hints_df: DataFrame) -> DataFrame:
    """Add hint rows, which are not stored but identify additional history partitions to scan.

    A hint row needs only the columns used to compute the key and the period.
    """
    return rows.withColumn(_IS_LOOKUP_HINT_COLUMN, lit(False)).unionByName(
        hints_df.withColumn(_IS_LOOKUP_HINT_COLUMN, lit(True)), allowMissingColumns=True
    )


def track_days_per_key(stream_df: DataFrame, key: str) -> DataFrame:
    """For each key in a batch, emit every distinct ``day`` of ``ts`` seen for it so far.

    The stream must be written in update mode. Each batch then costs one state lookup per key.
    """
    days_df = stream_df.groupBy(key).agg(collect_set(to_date("ts")).alias("days"))
    return days_df.select(key, explode("days").alias("day"))


def filter_updated_keys(history_df: DataFrame, *key: str) -> DataFrame:
    """Return all rows for the keys that have at least one new row."""
    return look_up(
        history_df,
        history_df.filter("is_new").select(*key).distinct(),
        key,
        "left_semi",
    )


def _bucket(key: Column) -> Column:
    return pmod(F.hash(key), lit(_NUM_BUCKETS))
