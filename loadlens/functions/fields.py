"""Strict parsers for the text fields of result files.

Spark's casts trim whitespace, accept ``inf``, ``nan`` and ``1d``, and reject ``120.0`` as an
integer. Each field is therefore validated against a regex first; invalid values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, when

from loadlens.functions.numbers import finite_or_null

DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++(?:\.0*+)?\z"
_ZERO_PATTERN = r"\A[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?\d++)?\z"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a field as string, double, int, bigint or timestamp_ntz."""
    match data_type:
        case "string":
            return when(text != "", text)
        case "double":
            return when(
                text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
            )
        case "int" | "bigint":
            return _parse_integer(text, data_type)
        case "timestamp_ntz":
            return when(
                text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
            )
    raise ValueError(f"no reader for fields of type {data_type}")


def _parse_integer(text: Column, data_type: str) -> Column:
    """Parse an integer without converting via double, which loses precision for large values."""
    decimal_value = text.try_cast("decimal(38,19)")
    in_range = text.rlike(DECIMAL_PATTERN) & F.abs(text.try_cast("double")).between(
        1, 1e19
    )
    return (
        when(
            text.rlike(_INTEGER_PATTERN),
            substring_index(text, ".", 1).try_cast(data_type),
        )
        .when(text.rlike(_ZERO_PATTERN), 0)
        .when(in_range, when(decimal_value % 1 == 0, decimal_value.try_cast(data_type)))
    )
