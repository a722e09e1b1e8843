"""Publish each run's full report: chart points, time-series panels and axis limits.

Each table groups its rows by run. Republishing a run overwrites its whole group, which removes
stale rows for deleted sequences and leaves other runs untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from loadlens.archive import charts, summaries
from loadlens.archive.files import KIND_OTHER, STATUS_OK, parse_file_rows
from loadlens.archive.formats import FOLDER, LIVE_FORMAT, RUN_KEY
from loadlens.archive.runs import run_day_layout, with_run_columns
from loadlens.execution import freeing_scratch, materialize
from loadlens.operators.joins import look_up
from loadlens.performance.repetitions import summarise_repetitions
from loadlens.plans.names import NamingConvention, describe_sequences
from loadlens.sinks.groups import GroupedTable, replace_groups_in_tables
from loadlens.sinks.output import Output


def _run_grouped_table(name: str, *key: str) -> GroupedTable:
    return GroupedTable(name, RUN_KEY, key, run_day_layout(*key))


CHART_POINTS = _run_grouped_table("reports/chart_points", "sequence")
PANEL_SERIES = _run_grouped_table(
    "reports/panel_series", "sequence", "repetition", "panel", "line_no"
)
AXIS_LIMITS = _run_grouped_table("reports/axis_limits", "sequence", "panel")
REJECTED_FILES = _run_grouped_table("rejected/report_files", "path")


def publish_reports(
    files: DataFrame,
    labels: DataFrame,
    naming: NamingConvention,
    output: Output,
    sequences: Sequence[str] | None = None,
) -> DataFrame:
    """Write the report for every run in ``files`` and return one overview row per sequence.

    If ``sequences`` is given, the reports include only those. The overview is read back from the
    written tables.
    """
    runs = materialize(with_run_columns(files).select(*RUN_KEY).distinct())
    files = summaries.filter_by_sequences(files, sequences)
    with freeing_scratch():
        digests = materialize(summaries.file_digests(files))
        live_rows = materialize(parse_file_rows(files, LIVE_FORMAT))
        paths = digests.select("path")
        points = chart_points(digests, labels, naming)
        limits = charts.compute_axis_limits(paths, live_rows)
        tables = {
            REJECTED_FILES: skipped_files(digests),
            PANEL_SERIES: charts.panel_series(paths, live_rows),
            AXIS_LIMITS: limits,
            CHART_POINTS: points,
        }
        replace_groups_in_tables(output, runs, tables)
    return build_overview(
        CHART_POINTS.read(output, runs, points), AXIS_LIMITS.read(output, runs, limits)
    )


def chart_points(
    digests: DataFrame, labels: DataFrame, naming: NamingConvention
) -> DataFrame:
    """Build one labelled chart point per sequence folder, including those with no valid repetitions."""
    folders = (
        digests.filter(col("kind") != KIND_OTHER)
        .groupBy(*FOLDER)
        .agg(count_if(col("status") != STATUS_OK).alias("skipped_files"))
    )
    means = summarise_repetitions(summaries.compute_repetition_means(digests), FOLDER)
    x_max = (F.max("avg_latency_ms_mean") * charts.AXIS_PADDING_FACTOR).alias("x_max")
    points = folders.join(means, list(FOLDER), "left").fillna({"repetitions": 0})
    labelled = describe_sequences(points, labels, naming)
    return look_up(labelled, means.groupBy(*RUN_KEY).agg(x_max), RUN_KEY, "left")


def skipped_files(digests: DataFrame) -> DataFrame:
    """Return the files excluded from their run's chart points, with the ``reason``."""
    unrecognised_files = digests.filter(col("kind") == KIND_OTHER).select(
        "path", lit("stray")
    )
    return with_run_columns(summaries.skipped_files(digests).union(unrecognised_files))


def build_overview(points: DataFrame, limits: DataFrame) -> DataFrame:
    """Join each chart point with its total panel point count and the latency panel's axis limits."""
    is_latency = col("panel") == charts.LATENCY_PANEL
    panel_stats = limits.groupBy(*FOLDER).agg(
        F.sum("points").alias("panel_points"),
        F.max(when(is_latency, col("x_min"))).alias("x_min"),
        F.max(when(is_latency, col("y_max"))).alias("latency_y_max"),
    )
    return points.join(panel_stats, list(FOLDER), "left").select(
        *(*FOLDER, "family", "n_servers", "label", "skipped_files", "repetitions"),
        *("avg_latency_ms_mean", "avg_latency_ms_std"),
        *("gpu_util_percent_mean", "gpu_util_percent_std"),
        zeroifnull("panel_points").alias("panel_points"),
        *("x_min", "latency_y_max", "x_max"),
    )
