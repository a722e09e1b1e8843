"""Reconstruct individual load jobs from results files.

The harness appends the client rows of all phases to one file without recording the phase. Jobs can
be recovered because each pod name is the job name plus a unique suffix, and jobs were appended in
execution order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    regexp_extract,
    row_number,
    when,
)

from loadlens.archive.files import (
    audit,
    parse_file_paths,
    filter_by_format,
    parse_file_rows,
    get_rejected_files,
)
from loadlens.archive.formats import FILE_KEY, RESULTS_FORMAT
from loadlens.archive.runs import run_day_layout
from loadlens.domain import CONFIGURATION_KEY
from loadlens.execution import freeing_scratch, materialize
from loadlens.sinks.groups import GroupedTable, replace_groups_in_tables
from loadlens.sinks.output import Output


def _file_grouped_table(name: str, *key: str) -> GroupedTable:
    return GroupedTable(
        name, FILE_KEY, key, run_day_layout("sequence", "repetition", *key)
    )


JOBS = _file_grouped_table("archived_jobs", "job_name")
IMPORTED_COPIES = _file_grouped_table("imported_copies")
REJECTED_FILES = _file_grouped_table("rejected/archived_files")
REJECTED_LINES = _file_grouped_table("rejected/archived_lines", "line_no")

# Job-level values that are repeated on every row of a job, but may be null on some.
_POLLED_COLUMNS = ("envoy_overhead_avg", "gpu_util_avg")


def import_jobs(files: DataFrame, output: Output) -> DataFrame:
    """Incrementally import jobs from new or updated results files, and return all stored jobs.

    Copies that are not newer than the imported one are skipped without parsing. A newer copy
    replaces all of its file's jobs, so a truncated or invalid one deletes the jobs that it lacks.
    ``IMPORTED_COPIES`` is written last, so an interrupted import loses no data.
    """
    copies = parse_file_paths(filter_by_format(files, RESULTS_FORMAT))
    with freeing_scratch():
        latest = materialize(
            copies.groupBy(*FILE_KEY).agg(F.max("copied_at").alias("copied_at"))
        )
        imported = IMPORTED_COPIES.read(output, latest, latest).withColumnRenamed(
            "copied_at", "noted"
        )
        is_newer = isnull("noted") | (col("copied_at") > col("noted"))
        new_copies = materialize(
            latest.join(imported, list(FILE_KEY), "left").filter(is_newer).drop("noted")
        )

        files_to_import = copies.join(
            new_copies, new_copies.columns, "left_semi"
        ).select(*files.columns)
        rows = materialize(
            validate_result_rows(parse_file_rows(files_to_import, RESULTS_FORMAT))
        )
        jobs = reconstruct_jobs(rows.filter(isnull("reason")))
        rejected_files = parse_file_paths(get_rejected_files(audit(files_to_import)))
        tables = {
            REJECTED_FILES: rejected_files.select(*FILE_KEY, "path", "reason"),
            REJECTED_LINES: rows.dropna(subset="reason").select(
                *FILE_KEY, "line_no", "reason"
            ),
            JOBS: jobs,
            IMPORTED_COPIES: new_copies,
        }
        replace_groups_in_tables(output, new_copies.select(*FILE_KEY), tables)
    return output.read_like(JOBS.name, jobs)


def validate_result_rows(rows: DataFrame) -> DataFrame:
    """Add each result row's ``job_name`` and a rejection ``reason``, which is null for valid rows."""
    job_name = nullif(regexp_extract("pod_name", r"(?s)\A(.*)-", 1), lit(""))
    parse_error = when(isnull("row_repetition"), "cut_line").when(
        isnull("job_name"), "no_job"
    )
    first_valid_line_no = F.min(when(parse_error.isNull(), col("line_no")))
    is_duplicate = col("line_no") > first_valid_line_no.over(
        Window.partitionBy(*FILE_KEY, "pod_name")
    )
    reason = coalesce(parse_error, when(is_duplicate, "repeated_pod"))
    return rows.withColumn("job_name", job_name).withColumn("reason", reason)


def reconstruct_jobs(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per file and ``job_name``, with ``job_no`` in order of first appearance.

    Only clients with a positive latency count as ``reports`` and contribute to the job's latency
    and throughput metrics.
    """
    has_latency = col("avg_latency_us") > 0

    def reported_value(name: str) -> Column:
        return when(has_latency, col(name))

    def first_non_null(name: str) -> Column:
        return min_by(name, when(isnotnull(name), col("line_no"))).alias(name)

    job_order_window = Window.partitionBy(*FILE_KEY).orderBy(F.min("line_no"))
    return rows.groupBy(*FILE_KEY, "job_name").agg(
        (row_number().over(job_order_window) - 1).alias("job_no"),
        *map(first_non_null, CONFIGURATION_KEY),
        count("*").alias("pods"),
        count_if(has_latency).alias("reports"),
        (avg(reported_value("avg_latency_us")) / 1000).alias("latency_ms"),
        F.sum(reported_value("throughput_ips")).alias("throughput_ips"),
        (F.max(reported_value("p99_latency_us")) / 1000).alias("worst_p99_ms"),
        *map(first_non_null, _POLLED_COLUMNS),
    )
