"""Merge each namespace's repetitions from multiple runs into a single study.

A comparison of many sequences rarely completes in one run, so the harness is rerun for the missing
repetitions. An *attempt* is one run's execution of a repetition. The study takes both files from
the latest attempt in which both are valid, and writes them as a run folder that any report can read.

All attempts are stored, so runs can be added in any order, and the study falls back to an older
attempt if a newer one turns out to be invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    inline,
    isnull,
    lit,
    nullif,
    regexp_replace,
    struct,
    when,
)

from loadlens.archive.files import (
    KIND_OTHER,
    STATUS_OK,
    parse_file_paths,
    validate_files,
    get_latest_copies,
)
from loadlens.archive.formats import FILE_KEY, FORMATS
from loadlens.archive.runs import run_day_layout
from loadlens.archive.summaries import summarise_copies, compute_repetition_means
from loadlens.domain import RUN_PREFIX
from loadlens.execution import freeing_scratch, materialize
from loadlens.operators.joins import look_up
from loadlens.sinks.groups import GroupedTable, replace_groups_in_tables
from loadlens.sinks.layout import TableLayout
from loadlens.sinks.output import Output
from loadlens.sinks.text_files import write_files

# Output subfolder that contains NAMESPACE/STUDY_NAME/SEQUENCE/FILE.
STUDIES_FOLDER = "studies"
STUDY_NAME = f"{RUN_PREFIX}study"

STUDY_REPETITION_KEY = ("namespace", "sequence", "repetition")
_NAMESPACE_BUCKETS = 16


def _repetition_grouped_table(name: str, *key_cols: str) -> GroupedTable:
    partition = "namespace_group", f"crc32(namespace) % {_NAMESPACE_BUCKETS}"
    layout = TableLayout(
        folder=partition,
        cluster_by=partition[:1],
        sort_by=(*STUDY_REPETITION_KEY, *key_cols),
    )
    return GroupedTable(name, STUDY_REPETITION_KEY, key_cols, layout)


REPETITIONS = _repetition_grouped_table("study_repetitions")
REJECTED_ATTEMPTS = _repetition_grouped_table("rejected/study_attempts", "run_name")

# File contents are stored by run and validation results by repetition, so adding a run does not
# rewrite the contents of earlier runs.
_ATTEMPT_FILES = GroupedTable(
    "attempt_files", (*FILE_KEY, "kind"), (), run_day_layout("sequence", "repetition")
)
_ATTEMPT_VERDICTS = _repetition_grouped_table("attempt_verdicts", "run_name", "kind")


def merge_runs_into_studies(files: DataFrame, output: Output) -> DataFrame:
    """Reselect the attempt for each repetition in ``files`` and return all study repetitions.

    Metrics are computed from the files as read back from the study.
    """
    is_attempt_file = (col("kind") != KIND_OTHER) & col("run_name").startswith(
        RUN_PREFIX
    )
    incoming = parse_file_paths(files).filter(is_attempt_file)
    with freeing_scratch():
        file_keys = materialize(incoming.select(*_ATTEMPT_FILES.group).distinct())
        repetition_keys = file_keys.select(*STUDY_REPETITION_KEY).distinct()
        all_copies = incoming.union(
            _ATTEMPT_FILES.read(output, file_keys, incoming)
        ).select(*files.columns)
        latest_copies = materialize(parse_file_paths(get_latest_copies(all_copies)))
        new_statuses = validate_files(latest_copies).select(
            *_ATTEMPT_FILES.group, "status"
        )
        unchanged_statuses = _ATTEMPT_VERDICTS.read(
            output, repetition_keys, new_statuses
        ).join(file_keys, file_keys.columns, "left_anti")
        file_statuses = materialize(new_statuses.unionByName(unchanged_statuses))
        _ATTEMPT_FILES.replace(output, file_keys, latest_copies)

        attempts = materialize(rank_attempts(file_statuses))
        selected = attempts.groupBy(*STUDY_REPETITION_KEY).agg(
            count("*").alias("attempts"), F.max("chosen_run").alias("run_name")
        )
        metrics = _write_study(selected, latest_copies, output)
        metric_cols = "client_rows", "live_rows", "avg_latency_ms", "gpu_util_percent"
        with_metrics = selected.join(
            metrics.select(*STUDY_REPETITION_KEY, *metric_cols),
            list(STUDY_REPETITION_KEY),
            "left",
        )
        repetitions = with_metrics.fillna(0, metric_cols[:2])
        rejected = attempts.dropna(subset="reason")
        tables = {
            _ATTEMPT_VERDICTS: file_statuses,
            REJECTED_ATTEMPTS: rejected,
            REPETITIONS: repetitions,
        }
        replace_groups_in_tables(output, repetition_keys, tables)
    return output.read_like(REPETITIONS.name, repetitions)


def rank_attempts(file_statuses: DataFrame) -> DataFrame:
    """Return each attempt with its repetition's ``chosen_run`` and, if rejected, the ``reason``."""

    def file_error(kind: str) -> Column:
        status = coalesce(
            F.max(when(col("kind") == kind, col("status"))), lit("missing")
        )
        return when(status != STATUS_OK, concat(lit(f"{kind}_"), status))

    errors = nullif(concat_ws(",", *(file_error(fmt.kind) for fmt in FORMATS)), lit(""))
    attempts = file_statuses.groupBy(*FILE_KEY).agg(errors.alias("reason"))
    latest_valid_run = F.max(when(isnull("reason"), col("run_name"))).alias(
        "chosen_run"
    )
    superseded = when(col("run_name") != col("chosen_run"), "superseded")
    ranked = look_up(
        attempts,
        attempts.groupBy(*STUDY_REPETITION_KEY).agg(latest_valid_run),
        STUDY_REPETITION_KEY,
    )
    return ranked.withColumn("reason", coalesce("reason", superseded))


def _write_study(
    selected: DataFrame, template_df: DataFrame, output: Output
) -> DataFrame:
    """Write both files of each repetition's selected run and return metrics computed from them.

    A repetition with a null ``run_name`` is left without files.
    """
    format_structs = (
        struct(lit(fmt.kind).alias("kind"), lit(fmt.stem).alias("stem"))
        for fmt in FORMATS
    )
    path_parts = (
        _escape_folder_name("namespace"),
        _escape_folder_name("sequence"),
        "stem",
        "repetition",
    )
    path = format_string(f"%s/{STUDY_NAME}/%s/%s%d.csv", *path_parts)
    targets = selected.select(*FILE_KEY, inline(array(*format_structs))).withColumn(
        "path", path
    )
    contents = _ATTEMPT_FILES.read(output, targets.dropna(), template_df).select(
        *_ATTEMPT_FILES.group, "content"
    )
    study_files = targets.join(contents, list(_ATTEMPT_FILES.group), "left")

    written = materialize(
        write_files(study_files.select("path", "content"), output, STUDIES_FOLDER)
    )
    file_stats = summarise_copies(written.withColumn("copied_at", lit(None)))
    return compute_repetition_means(targets.join(file_stats, "path"))


def _escape_folder_name(col_name: str) -> Column:
    """Escape ``.`` and ``..`` with a percent sign to prevent path traversal out of the study."""
    return regexp_replace(col_name, r"\A%*\.\.?\z", "%$0")
