"""Jobs that read, summarise, compare and chart the CSV files of archived runs.

``source`` either contains the ``result_files`` table or is a ``NAMESPACE/RUN/SEQUENCE/`` directory
tree. Passing a ``namespace`` restricts a job to that namespace, in which case ``source`` may also
be that test bed's own results folder or one of its run folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadlens.archive import (
    charts,
    comparisons,
    downloads,
    jobs,
    legacy,
    reports,
    studies,
    summaries,
)
from loadlens.archive.files import KIND_OTHER, audit, parse_file_paths
from loadlens.archive.formats import (
    FILE_KEY,
    FOLDER,
    LIVE_FORMAT,
    RESULTS_FORMAT,
    FileFormat,
)
from loadlens.archive.runs import get_latest_runs, filter_by_runs, summarise_run_folders
from loadlens.archive.scans import ScanResult, scan_copies, scan_pieces
from loadlens.domain import AUTOSCALED, RUN_PREFIX
from loadlens.execution import cached, materialize, run_concurrently
from loadlens.operators.sliding import DEFAULT_WINDOW
from loadlens.performance.repetitions import summarise_repetitions
from loadlens.plans.names import FIXED_PREFIX, NamingConvention
from loadlens.sinks.layout import TableLayout
from loadlens.sinks.output import Output
from loadlens.sources.tables import (
    read_optional_table,
    read_result_files,
    read_result_pieces,
    read_table,
    table_location,
)

_LINE_LAYOUT = TableLayout(sort_by=(*FILE_KEY, "line_no"))


def audit_result_files(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Report the kind and validation status of each downloaded file."""
    return audit(read_result_files(spark, source, namespace))


def list_run_folders(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """List the run folders with their start time and valid files, and flag the latest run."""
    return summarise_run_folders(read_result_files(spark, source, namespace))


def scan_result_rows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Parse all valid results files into one typed table.

    Writes ``result_rows`` and ``rejected/results_files``.
    """
    scan = _scan_source(spark, source, RESULTS_FORMAT, namespace)
    return _write_scan_tables(
        Output(spark, output), "result_rows", scan.rows, scan.skipped, RESULTS_FORMAT
    )


def scan_live_rows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Parse all valid live files into one typed table.

    Writes ``live_rows`` and ``rejected/live_files``.
    """
    scan = _scan_source(spark, source, LIVE_FORMAT, namespace)
    return _write_scan_tables(
        Output(spark, output), "live_rows", scan.rows, scan.skipped, LIVE_FORMAT
    )


def repetition_summary(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Compute mean latency and GPU utilisation for each repetition whose two files are valid."""
    files = read_result_files(spark, source, namespace)
    return summaries.compute_repetition_means(summaries.file_digests(files))


def summarise_result_folders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sequences: Sequence[str] | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Summarise each sequence folder across its repetitions, optionally limited to ``sequences``.

    Writes ``folder_repetitions``, ``folder_summary`` and ``rejected/folder_files``.
    """
    files = summaries.filter_by_sequences(
        read_result_files(spark, source, namespace), sequences
    )
    sink = Output(spark, output)
    with cached(summaries.file_digests(files)) as file_stats:
        repetitions = summaries.compute_repetition_means(file_stats)
        summary, *_ = run_concurrently(
            lambda: sink.replace(
                "folder_summary", summarise_repetitions(repetitions, FOLDER)
            ),
            lambda: sink.replace("folder_repetitions", repetitions),
            lambda: sink.set_aside("folder_files", summaries.skipped_files(file_stats)),
        )
    return summary


def publish_run_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    namespace: str | None = None,
    runs: Sequence[str] | None = None,
    sequences: Sequence[str] | None = None,
    fixed_prefix: str = FIXED_PREFIX,
    autoscaled_name: str = AUTOSCALED,
    labels: str | None = None,
) -> DataFrame:
    """Write each run's chart points, time-series panels and axis limits, and return an overview.

    Overwrites those runs' rows in ``reports/chart_points``, ``reports/panel_series``,
    ``reports/axis_limits`` and ``rejected/report_files``. Labels are read from the
    ``sequence_labels`` table in the ``labels`` directory, or otherwise from the source if present.
    """
    all_files = read_result_files(spark, source, namespace)
    files = filter_by_runs(all_files, runs)
    matching_files = parse_file_paths(
        summaries.filter_by_sequences(files, sequences)
    ).filter(col("kind") != KIND_OTHER)
    if matching_files.isEmpty() and not all_files.isEmpty():
        raise FileNotFoundError(
            f"{source} has no results or live file of these runs and sequences"
        )
    read_labels = read_optional_table if labels is None else read_table
    sequence_labels = read_labels(spark, labels or source, "sequence_labels")
    naming = NamingConvention(fixed_prefix, autoscaled_name)
    return reports.publish_reports(
        files, sequence_labels, naming, Output(spark, output), sequences
    )


def import_archived_jobs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Reconstruct individual load jobs from results files, so archived runs can be analysed by phase.

    Updates ``archived_jobs``, ``imported_copies``, ``rejected/archived_files`` and
    ``rejected/archived_lines`` for the files that have a newer copy.
    """
    return jobs.import_jobs(
        read_result_files(spark, source, namespace), Output(spark, output)
    )


def assemble_study(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    namespace: str | None = None,
    runs: Sequence[str] | None = None,
) -> DataFrame:
    """Merge the latest valid attempt at each repetition into one run folder per namespace.

    Writes the files to ``studies/NAMESPACE/multiseq_study/``, so ``studies`` can be the source of
    any report. ``study_repetitions`` records each repetition's origin, and
    ``rejected/study_attempts`` records why other attempts were rejected.
    """
    files = filter_by_runs(read_result_files(spark, source, namespace), runs)
    return studies.merge_runs_into_studies(files, Output(spark, output))


def report_latest_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sequences: Sequence[str] | None = None,
    namespace: str | None = None,
    fixed_prefix: str = FIXED_PREFIX,
    autoscaled_name: str = AUTOSCALED,
) -> DataFrame:
    """Build the chart data of GPU utilisation versus latency for each namespace's latest run.

    ``sequences`` defaults to fixed fleets of one to ten servers plus autoscaling. Labels are read
    from the source's ``sequence_labels`` table if present. Writes ``chart_points``.
    """
    files = read_result_files(spark, source, namespace)
    runs = get_latest_runs(files)
    if runs.isEmpty():
        raise FileNotFoundError(f"{source} holds no run folder NAMESPACE/{RUN_PREFIX}*")
    labels = read_optional_table(spark, source, "sequence_labels")
    naming = NamingConvention(fixed_prefix, autoscaled_name)
    selected_sequences = naming.standard_sequences() if sequences is None else sequences
    points = charts.build_tradeoff_points(
        files, runs, labels, selected_sequences, naming
    )
    return Output(spark, output).replace("chart_points", points)


def timeline_panels(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    namespace: str | None = None,
    run_name: str | None = None,
    sequences: Sequence[str] | None = None,
) -> DataFrame:
    """Build the time series of client count, server count, latency and GPU utilisation.

    Writes ``panel_series`` and ``rejected/live_files``.
    """
    scan = _scan_source(spark, source, LIVE_FORMAT, namespace, run_name, sequences)
    series = charts.panel_series(scan.paths, scan.rows)
    return _write_scan_tables(
        Output(spark, output), "panel_series", series, scan.skipped, LIVE_FORMAT
    )


def panel_bounds(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    run_name: str | None = None,
    sequences: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the axis limits of each time-series panel."""
    scan = _scan_source(spark, source, LIVE_FORMAT, namespace, run_name, sequences)
    return charts.compute_axis_limits(scan.paths, scan.rows)


def thin_panel_series(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    run_name: str | None = None,
    sequences: Sequence[str] | None = None,
) -> DataFrame:
    """Downsample each time series to one row per minute, so that long runs render quickly."""
    scan = _scan_source(spark, source, LIVE_FORMAT, namespace, run_name, sequences)
    return charts.downsample_series(charts.panel_series(scan.paths, scan.rows))


def align_repetitions(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    run_name: str | None = None,
    sequences: Sequence[str] | None = None,
    step_s: int = DEFAULT_WINDOW.step_s,
    max_age_s: int = DEFAULT_WINDOW.range_s,
) -> DataFrame:
    """Align each sequence's repetitions by elapsed time and compute the mean and standard deviation."""
    scan = _scan_source(spark, source, LIVE_FORMAT, namespace, run_name, sequences)
    return charts.compute_mean_curves(
        scan.paths, materialize(scan.rows), step_s, max_age_s
    )


def pair_files_by_position(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Show how legacy reports paired each folder's files, and flag mismatched pairs."""
    return _load_positional_pairs(spark, source, namespace).drop(
        "avg_latency_ms", "gpu_util_percent"
    )


def legacy_sequence_summary(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Summarise each sequence folder as legacy reports did, including their known bugs."""
    return legacy.summarise_positional_pairs(
        _load_positional_pairs(spark, source, namespace)
    )


def best_tradeoffs(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Flag the sequences that are Pareto-optimal for low latency and high GPU utilisation."""
    files = read_result_files(spark, source, namespace)
    return comparisons.flag_pareto_optimal(summaries.summarise_folders(files))


def autoscaled_vs_fixed(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    fixed_prefix: str = FIXED_PREFIX,
    autoscaled_name: str = AUTOSCALED,
) -> DataFrame:
    """Compare autoscaling with each fixed-size fleet in the same run."""
    repetitions = materialize(repetition_summary(spark, source, namespace))
    return comparisons.compare_autoscaling_to_fixed(
        repetitions, NamingConvention(fixed_prefix, autoscaled_name)
    )


def run_over_run_change(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Show how each sequence changed since its previous run, to catch regressions."""
    files = read_result_files(spark, source, namespace)
    return comparisons.compare_consecutive_runs(summaries.summarise_folders(files))


def load_response_table(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Aggregate latency and GPU utilisation by the number of clients and servers actually running."""
    live_rows = _scan_source(spark, source, LIVE_FORMAT, namespace).rows
    required_columns = (
        "namespace",
        "running_clients",
        "running_servers",
        "total_latency",
        "gpu_util",
    )
    return comparisons.aggregate_by_load(
        materialize(live_rows.select(*required_columns))
    )


def _scan_source(
    spark: SparkSession,
    source: str,
    file_format: FileFormat,
    namespace: str | None,
    run_name: str | None = None,
    sequences: Sequence[str] | None = None,
) -> ScanResult:
    is_table = table_location(spark, source, "result_files").exists()
    read_fn, scan_fn = (
        (read_result_files, scan_copies)
        if is_table
        else (read_result_pieces, scan_pieces)
    )
    files = filter_by_runs(
        read_fn(spark, source, namespace), None if run_name is None else [run_name]
    )
    return scan_fn(summaries.filter_by_sequences(files, sequences), file_format)


def _load_positional_pairs(
    spark: SparkSession, source: str, namespace: str | None
) -> DataFrame:
    files = read_result_files(spark, source, namespace)
    return legacy.build_positional_pairs(summaries.file_digests(files))


def _write_scan_tables(
    sink: Output,
    table_name: str,
    rows: DataFrame,
    rejected_files: DataFrame,
    file_format: FileFormat,
) -> DataFrame:
    written_rows, _ = run_concurrently(
        lambda: sink.replace(table_name, rows, _LINE_LAYOUT),
        lambda: sink.set_aside(f"{file_format.kind}_files", rejected_files),
    )
    return written_rows
