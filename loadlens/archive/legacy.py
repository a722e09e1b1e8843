"""Legacy logic for reading run folders, kept to reproduce the numbers in older reports.

Those reports paired a folder's files by position in two sorted lists of file names, so one missing
file shifts every later pair. They also relied on a header that omits one column, so the column they
averaged as mean latency is actually the median.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    isnotnull,
    lit,
    substring,
    when,
    zeroifnull,
)

from loadlens.archive.files import KIND_OTHER, STATUS_OK
from loadlens.archive.formats import FOLDER, LIVE_FORMAT, RESULTS_FORMAT, FileFormat
from loadlens.operators.ordered import SUM, with_running_aggregate
from loadlens.performance.repetitions import summarise_repetitions


def build_positional_pairs(file_stats: DataFrame) -> DataFrame:
    """Pair each folder's results and live files in lexicographic order (``rep10`` before ``rep2``).

    Each pair includes ``avg_latency_ms`` and ``gpu_util_percent`` as legacy reports computed them.
    """
    ranked = with_running_aggregate(
        file_stats.filter(col("kind") != KIND_OTHER),
        "files_before",
        SUM,
        lit(1),
        keys=[*FOLDER, "kind"],
        order=["path"],
        block=substring(col("repetition").cast("string"), 1, 4),
    )
    pair_no = (zeroifnull("files_before") + 1).cast("int").alias("pair_no")
    return (
        ranked.groupBy(*FOLDER, pair_no)
        .agg(
            _repetition_for_format(RESULTS_FORMAT).alias("results_repetition"),
            _repetition_for_format(LIVE_FORMAT).alias("live_repetition"),
            (
                _repetition_for_format(RESULTS_FORMAT)
                != _repetition_for_format(LIVE_FORMAT)
            ).alias("mispaired"),
            bool_and(col("status") == STATUS_OK).alias("usable"),
            F.max("p50_latency_ms").alias("avg_latency_ms"),
            F.max("gpu_util_percent").alias("gpu_util_percent"),
        )
        .filter(isnotnull("mispaired"))
    )


def summarise_positional_pairs(pairs: DataFrame) -> DataFrame:
    """Summarise each folder's valid pairs and count those with mismatched repetitions."""
    mispaired_count = count_if("mispaired").alias("mispaired")
    return summarise_repetitions(pairs.filter("usable"), FOLDER, mispaired_count)


def _repetition_for_format(file_format: FileFormat) -> Column:
    return F.max(when(col("kind") == file_format.kind, col("repetition")))
