"""Classify and validate downloaded files, and parse them into typed rows."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    create_map,
    exists,
    get,
    greatest,
    isnull,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from loadlens.archive.formats import FILE_KEY, FOLDER, FORMATS, FileFormat
from loadlens.execution import with_costly_column
from loadlens.functions.fields import parse_field

KIND_OTHER = "other"
STATUS_OK = "ok"

_STEM_PATTERN = "|".join(file_format.stem for file_format in FORMATS)
_PATH_PATTERN = rf"\A([^/]+)/([^/]+)/([^/]+)/({_STEM_PATTERN})(0|[1-9]\d{{0,8}})\.csv\z"


def parse_file_paths(files: DataFrame) -> DataFrame:
    """Add the ``kind``, folder and ``repetition`` columns parsed from ``path``.

    Unrecognised paths get ``KIND_OTHER`` as their kind and nulls in the other columns.
    """
    return files.withColumns(_path_columns())


def filter_by_format(files: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return all copies of the files in the given format."""
    return (
        parse_file_paths(files)
        .filter(col("kind") == file_format.kind)
        .select(*files.columns)
    )


def get_latest_copies(copies: DataFrame) -> DataFrame:
    """Return the latest row per ``path`` by ``copied_at``, even if its content is shorter or null."""
    value_columns = (name for name in copies.columns if name != "path")
    return copies.groupBy("path").agg(
        *(max_by(name, "copied_at").alias(name) for name in value_columns)
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Parse each copy's path and add its ``status`` and data ``lines`` (null for invalid files).

    The first non-empty line is the header. A line with too many fields means that a corrupt
    download concatenated two lines, so the whole file is marked as malformed.
    """
    line_count = size("_lines")
    data_lines = F.slice("_lines", 2, greatest(line_count, lit(0)))
    field_count = coalesce(
        *(when(col("kind") == f.kind, len(f.fields)) for f in FORMATS)
    )
    is_malformed = exists(data_lines, lambda line: has_extra_fields(line, field_count))
    content_status = verdict(isnull("content"), line_count, is_malformed)
    status = when(col("kind") == KIND_OTHER, "ignored").otherwise(content_status)
    return (
        parse_file_paths(files)
        .transform(with_costly_column, "_lines", non_empty_lines())
        .transform(with_costly_column, "status", status)
        .withColumn("lines", when(col("status") == STATUS_OK, data_lines))
        .drop("_lines")
    )


def non_empty_lines() -> Column:
    """Split ``content`` into an array of non-empty lines."""
    return array_remove(split("content", r"\r?\n"), "")


def has_extra_fields(line: Column, field_count: Column | int) -> Column:
    return size(split(line, ",")) > field_count


def verdict(is_unreadable: Column, line_count: Column, is_malformed: Column) -> Column:
    """Return the validation status of a results or live file. ``line_count`` includes the header."""
    return (
        when(is_unreadable, "unreadable")
        .when(line_count == 0, "empty")
        .when(line_count == 1, "header_only")
        .when(is_malformed, "malformed")
        .otherwise(STATUS_OK)
    )


def data_rows() -> Column:
    """Count a file's data lines after ``validate_files``; 0 for invalid files."""
    return zeroifnull(array_size("lines")).cast("bigint").alias("data_rows")


def audit(files: DataFrame) -> DataFrame:
    """Return the validation status of each path's latest copy, without shuffling file content."""
    statuses = get_latest_copies(
        validate_files(files).select("path", "copied_at", "status", data_rows())
    )
    return parse_file_paths(statuses).select(
        "path", "kind", *FILE_KEY, "status", "data_rows"
    )


def get_rejected_files(audited: DataFrame) -> DataFrame:
    """Return the ``path`` and ``reason`` of each results or live file that failed validation."""
    rejected = audited.filter(
        (col("kind") != KIND_OTHER) & (col("status") != STATUS_OK)
    )
    return rejected.select("path", col("status").alias("reason"))


def parse_file_rows(files: DataFrame, file_format: FileFormat) -> DataFrame:
    """Parse the valid files of a format into one row per data line. Unparseable fields become null."""
    latest_files = validate_files(
        get_latest_copies(filter_by_format(files, file_format))
    )
    lines = latest_files.select(*FILE_KEY, posexplode("lines").alias("index", "line"))
    return parse_lines(lines.withColumn("line_no", col("index") + 1), file_format)


def parse_lines(numbered_lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Parse each ``line`` into typed columns, keeping the file key and ``line_no``."""
    split_lines = numbered_lines.select(
        *FILE_KEY, "line_no", split("line", ",").alias("fields")
    )
    fields = (
        parse_field(get("fields", position), data_type).alias(name)
        for position, (name, data_type) in enumerate(file_format.fields.items())
    )
    return split_lines.select(*FILE_KEY, "line_no", *fields)


def parse_field_values(file_format: FileFormat, field_name: str) -> Column:
    """Parse one field from a validated file's ``lines`` into a typed array; null for other formats."""
    position = file_format.position(field_name)
    data_type = file_format.fields[field_name]
    raw_values = transform("lines", lambda line: get(split(line, ","), position))
    values = transform(raw_values, lambda text: parse_field(text, data_type))
    return when(col("kind") == file_format.kind, values)


@functools.cache
def _path_columns() -> dict[str, Column]:
    """Build the path-parsing expressions. Cached because a job parses paths in several steps."""

    def extract_group(group: int) -> Column:
        return get(regexp_extract_all("path", lit(_PATH_PATTERN), group), 0)

    kind_by_stem = create_map(
        *(lit(text) for f in FORMATS for text in (f.stem, f.kind))
    )
    return {
        "kind": coalesce(kind_by_stem[extract_group(4)], lit(KIND_OTHER)),
        **{name: extract_group(group) for group, name in enumerate(FOLDER, start=1)},
        "repetition": extract_group(5).cast("int"),
    }
