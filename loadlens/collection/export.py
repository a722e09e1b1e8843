"""Export collected results as per-run folders of CSV files for users and legacy tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    format_string,
    inline,
    lit,
    octet_length,
    replace,
    sha2,
    struct,
    substring,
    to_csv,
    translate,
    url_encode,
    when,
)

from loadlens.archive.formats import FORMATS, LIVE_FORMAT, RESULTS_FORMAT, FileFormat
from loadlens.domain import REPETITION_KEY, RUN_PREFIX
from loadlens.operators.joins import look_up
from loadlens.sinks.output import Output
from loadlens.sinks.text_files import write_csv_files

EXPORT_FOLDER = "results"

_CSV_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Names that allow path traversal, are hidden from readers, or are invalid on some file systems.
_UNSAFE_NAME_PATTERN = r'\A[._]|[\x00-\x1f/\\:*?"<>|%]'
_MAX_NAME_LENGTH = 200


def plan_export_files(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """List two files per launched repetition, with logical ``path`` and sanitized ``file`` path."""
    started_at = col("started_at").cast("string")
    timestamp = translate(substring(started_at, 1, 19), " -:", "_")
    run_name = concat(
        lit(RUN_PREFIX), timestamp, lit("_"), col("run_id").cast("string")
    )
    format_structs = (
        struct(
            lit(file_format.kind).alias("kind"),
            format_string(f"{file_format.stem}%d.csv", "repetition").alias("name"),
            lit(file_format.header + file_format.line_end).alias("header"),
        )
        for file_format in FORMATS
    )
    namespace = col("namespace")
    sequence = col("sequence")
    return (
        jobs.select(*REPETITION_KEY)
        .distinct()
        .join(runs, "run_id")
        .select("*", inline(array(*format_structs)))
        .select(
            *REPETITION_KEY,
            "kind",
            concat_ws("/", namespace, run_name, sequence, "name").alias("path"),
            concat_ws(
                "/",
                _sanitize_name(namespace),
                run_name,
                _sanitize_name(sequence),
                "name",
            ).alias("file"),
            "header",
        )
    )


def export_files(
    files: DataFrame, results: DataFrame, live_metrics: DataFrame, output: Output
) -> DataFrame:
    """Return a manifest of ``files`` with the ``data_rows`` count read back from each.

    The files are written when the returned DataFrame is evaluated.
    """
    result_lines = _lines(
        results.withColumn("row_repetition", col("repetition")),
        RESULTS_FORMAT,
        "phase_no",
        "pod_name",
    )
    live_lines = _lines(live_metrics, LIVE_FORMAT, "ts", "poll_id")
    file_key = [*REPETITION_KEY, "kind"]
    # Header rows are null in every sort column, so they sort first.
    lines = (
        result_lines.unionByName(live_lines, allowMissingColumns=True)
        .transform(look_up, files.select(*file_key, "file"), file_key)
        .unionByName(
            files.select("file", col("header").alias("line")), allowMissingColumns=True
        )
    )
    sort_columns = ["phase_no", "pod_name", "ts", "poll_id"]
    written_files = write_csv_files(lines, output, EXPORT_FOLDER, sort_columns)
    return files.join(written_files, "file").select(
        *file_key, "path", (col("records") - 1).alias("data_rows")
    )


def _lines(df: DataFrame, file_format: FileFormat, *sort_columns: str) -> DataFrame:
    csv_record = to_csv(struct(*file_format.fields), _CSV_OPTIONS)
    return df.select(
        *REPETITION_KEY,
        lit(file_format.kind).alias("kind"),
        *sort_columns,
        concat(csv_record, lit(file_format.line_end)).alias("line"),
    )


def _sanitize_name(name: Column) -> Column:
    """URL-encode an empty or unsafe name with a ``%`` prefix, or hash it if it is too long."""
    encoded = concat(lit("%"), replace(url_encode(name), lit("*"), lit("%2A")))
    escaped = when((name == "") | name.rlike(_UNSAFE_NAME_PATTERN), encoded).otherwise(
        name
    )
    digest = concat(lit("%~"), sha2(name, 256))
    return when(octet_length(escaped) <= _MAX_NAME_LENGTH, escaped).otherwise(digest)
