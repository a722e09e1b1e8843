"""Data for the two standard charts: four time-series panels, and GPU utilisation versus latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from loadlens.archive.files import parse_file_paths
from loadlens.archive.formats import (
    FILE_KEY,
    FOLDER,
    LIVE_FORMAT,
    RESULTS_FORMAT,
    RUN_KEY,
)
from loadlens.archive.summaries import summarise_folders, filter_by_sequences
from loadlens.functions.clock import floor_time, seconds
from loadlens.operators.as_of import resample_as_of
from loadlens.operators.joins import look_up
from loadlens.performance.repetitions import mean_and_stddev
from loadlens.plans.names import NamingConvention, describe_sequences

# Axis padding for the legends: above and to the right of the data, and before the first point.
AXIS_PADDING_FACTOR = 1.2
LEAD_IN_MINUTES = 7

LATENCY_PANEL = "latency_ms"
GPU_PANEL = "gpu_percent"


def panel_series(files: DataFrame, live_rows: DataFrame) -> DataFrame:
    """Return one row per live row and panel, for folders that have a results file.

    Null values are preserved so that they plot as gaps. ``live_rows`` holds the parsed rows of the
    live files. Only the ``path`` column of ``files`` is required.
    """
    return _filter_chartable_lines(files, live_rows).select(
        *FILE_KEY, "line_no", _unpivot_panels()
    )


def compute_mean_curves(
    files: DataFrame, live_rows: DataFrame, step_s: int, max_age_s: int
) -> DataFrame:
    """Compute each panel's mean and standard deviation across repetitions, per folder and time step.

    Elapsed time is measured from each repetition's first row, and the latest row is forward-filled
    for up to ``max_age_s``. Nulls in that row are not filled from earlier rows.
    """
    resampled = resample_as_of(
        _filter_chartable_lines(files, live_rows),
        FILE_KEY,
        "line_no",
        step_s,
        max_age_s,
    )
    return (
        resampled.select(*FOLDER, "elapsed_s", _unpivot_panels())
        .filter(isnotnull("value"))
        .groupBy(*FOLDER, "panel", "elapsed_s")
        .agg(count("*").alias("repetitions"), *mean_and_stddev("value", "value"))
    )


def compute_axis_limits(files: DataFrame, live_rows: DataFrame) -> DataFrame:
    """Compute the axis limits of each folder's four panels across all repetitions."""
    value_columns = _panel_value_columns()
    extents = live_rows.groupBy(*FOLDER).agg(
        count("*").alias("lines"),
        F.min("ts").alias("earliest"),
        *(F.max(value).alias(panel) for panel, value in value_columns.items()),
    )
    peaks = (
        struct(lit(panel).alias("panel"), col(panel).alias("peak"))
        for panel in value_columns
    )
    y_max = (
        when(col("panel") == GPU_PANEL, 100.0)
        .when(col("peak") > 0, col("peak") * AXIS_PADDING_FACTOR)
        .when(col("lines") > 0, 1.0)
    )
    return (
        _find_chartable_folders(files)
        .join(extents, list(FOLDER), "left")
        .select("*", inline(array(*peaks)))
        .select(
            *FOLDER,
            "panel",
            zeroifnull("lines").alias("points"),
            "peak",
            y_max.alias("y_max"),
            (col("earliest") - seconds(LEAD_IN_MINUTES * 60)).alias("x_min"),
        )
    )


def downsample_series(series: DataFrame) -> DataFrame:
    """Downsample to the first, last, min and max value per minute, preserving the plotted shape."""
    sort_key = struct("ts", "line_no")
    return (
        series.dropna(subset=["ts", "value"])
        .groupBy(*FILE_KEY, "panel", floor_time("ts", 60).alias("minute_start"))
        .agg(
            count("*").alias("points"),
            min_by("value", sort_key).alias("open_value"),
            max_by("value", sort_key).alias("close_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def build_tradeoff_points(
    files: DataFrame,
    runs: DataFrame,
    labels: DataFrame,
    sequences: Sequence[str],
    naming: NamingConvention,
) -> DataFrame:
    """Build a labelled chart point for each requested sequence in ``runs``, with the run's ``x_max``."""
    selected_files = look_up(
        parse_file_paths(filter_by_sequences(files, sequences)),
        runs,
        RUN_KEY,
        "left_semi",
    )
    points = describe_sequences(
        summarise_folders(selected_files.select(*files.columns)), labels, naming
    )
    # A run has at most one point per requested sequence, so the window partitions are small.
    max_latency = F.max("avg_latency_ms_mean").over(Window.partitionBy(*RUN_KEY))
    return points.withColumn("x_max", max_latency * AXIS_PADDING_FACTOR)


def _panel_value_columns() -> dict[str, Column]:
    return {
        "clients": col("running_clients").cast("double"),
        "servers": col("running_servers").cast("double"),
        LATENCY_PANEL: col("total_latency"),
        GPU_PANEL: col("gpu_util") * 100,
    }


def _unpivot_panels() -> Column:
    """Unpivot a live row into one (``panel``, ``ts``, ``value``) row per panel."""
    points = (
        struct(lit(panel).alias("panel"), "ts", value.alias("value"))
        for panel, value in _panel_value_columns().items()
    )
    return inline(array(*points))


def _filter_chartable_lines(files: DataFrame, live_rows: DataFrame) -> DataFrame:
    return look_up(live_rows, _find_chartable_folders(files), FOLDER, "left_semi")


def _find_chartable_folders(files: DataFrame) -> DataFrame:
    """Return the folders that have both results and live files, valid or not. Reads only paths."""
    has_results, has_live = (
        bool_or(col("kind") == f.kind) for f in (RESULTS_FORMAT, LIVE_FORMAT)
    )
    folders = (
        parse_file_paths(files)
        .groupBy(*FOLDER)
        .agg((has_results & has_live).alias("has_both"))
    )
    return folders.filter("has_both").drop("has_both")
