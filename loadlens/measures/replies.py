"""Parse metrics server replies, each a JSON list with one value per pod or GPU."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    from_json,
    get,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from loadlens.execution import with_costly_column
from loadlens.functions.fields import DECIMAL_PATTERN

REPLY_KEY = ("poll_id", "measure")

# The exact strings the server returns for an idle pod or GPU. "0.0" is a real measurement.
IDLE_MARKERS = ("NaN", "0")
INFINITIES = ("+Inf", "-Inf")

_METRIC_SCHEMA = "struct<pod string, gpu string>"
_ENTRY_SCHEMA = f"struct<metric {_METRIC_SCHEMA}, value array<string>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Fast path for the server's compact success format. A matching body is valid JSON with no quote,
# brace or bracket inside a string, so its fields can be extracted with regular expressions.
_STRING_PATTERN = r'"[^"\\{}\[\]\x00-\x1f]*+"'
_LABELS_PATTERN = rf"\{{(?:{_STRING_PATTERN}:{_STRING_PATTERN}(?:,{_STRING_PATTERN}:{_STRING_PATTERN})*+)?+\}}"
_SECONDS_PATTERN = r"(?:0|[1-9]\d{0,18}+)(?:\.\d{1,9}+)?+"
_COMPACT_ENTRY_PATTERN = rf'\{{"metric":{_LABELS_PATTERN},"value":\[{_SECONDS_PATTERN},{_STRING_PATTERN}\]\}}'
_COMPACT_REPLY_PATTERN = (
    r'\A\{"status":"success","data":\{"resultType":"vector","result":'
    rf"\[(?:{_COMPACT_ENTRY_PATTERN}(?:,{_COMPACT_ENTRY_PATTERN})*+)?+\]\}}\}}\z"
)


def decode_replies(responses: DataFrame) -> DataFrame:
    """Parse each response into ``labels`` and ``values`` arrays, or set a rejection ``reason``.

    Labels are structs of ``pod`` and ``gpu``. Idle markers and non-numeric values become null.
    ``body`` is retained only for rejected responses. Duplicates are not removed.
    """
    status = col("http_status")
    parsed = col("parsed")
    is_compact = col("is_compact")
    reason = (
        when(status.isNull(), "no_reply")
        .when(status >= 400, "http_error")
        .when(isnull("body"), "no_body")
        .when(~is_compact & ~parsed.is_json, "malformed_json")
    )
    raw_labels = regexp_extract_all("body", lit(r'\{"metric":(\{[^}]*+\})'))
    extracted_labels = transform(
        raw_labels, lambda text: from_json(text, _METRIC_SCHEMA)
    )
    labels = when(is_compact, extracted_labels).otherwise(parsed.entries.metric)
    extracted_values = regexp_extract_all("body", lit(r'\[[\d.]++,"([^"]*+)'))
    parsed_values = transform(parsed.entries, lambda entry: get(entry.value, 1))
    values = transform(
        when(is_compact, extracted_values).otherwise(parsed_values), _parse_sample_value
    )
    return _with_parsed_body(responses).select(
        *REPLY_KEY,
        "job_id",
        "ts",
        "http_status",
        reason.alias("reason"),
        when(reason.isNotNull(), col("body")).alias("body"),
        when(reason.isNull(), labels).alias("labels"),
        when(reason.isNull(), values).alias("values"),
    )


def rejected_replies(replies: DataFrame) -> DataFrame:
    """Return the rejected replies with their raw body and rejection reason."""
    rejected = replies.filter(isnotnull("reason"))
    return rejected.select(*REPLY_KEY, "job_id", "ts", "http_status", "body", "reason")


def reply_values(replies: DataFrame) -> DataFrame:
    """Explode replies into deduplicated rows of non-null values; ``entry_no`` is the array index."""
    entries = posexplode_outer(arrays_zip("labels", "values")).alias(
        "entry_no", "entry"
    )
    value = col("entry.values")
    return (
        replies.select(*REPLY_KEY, "job_id", "ts", entries)
        .filter(value.isNotNull())
        .select(
            *REPLY_KEY,
            "entry_no",
            "job_id",
            "ts",
            "entry.labels.*",
            value.alias("value"),
        )
        .distinct()
    )


def _with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add ``is_compact`` and, for other bodies, a ``parsed`` struct of ``is_json`` and ``entries``.

    A single malformed entry would invalidate the whole array, so the rare body that doesn't match
    the schema is reparsed entry by entry.
    """
    typed = col("_typed")
    raw_entries = from_json(
        "body", _body_schema("string"), _STRICT_JSON_OPTIONS
    ).data.result
    fallback_entries = transform(
        raw_entries, lambda text: from_json(text, _ENTRY_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    fallback_bodies = _parse_enveloped("string").bodies
    parsed = when(
        typed.misfit.isNull(),
        _parse_result(typed.bodies.seal, get(typed.bodies, 1).data.result),
    ).otherwise(
        _parse_result(transform(fallback_bodies, _extract_checksum), fallback_entries)
    )
    needs_parser = ~col("is_compact")
    return (
        with_costly_column(
            responses, "is_compact", col("body").rlike(_COMPACT_REPLY_PATTERN)
        )
        .withColumn(
            "_typed", when(needs_parser, _parse_enveloped(_body_schema(_ENTRY_SCHEMA)))
        )
        .transform(with_costly_column, "parsed", when(needs_parser, parsed))
    )


def _body_schema(entry_type: str) -> str:
    return f"struct<data struct<result array<{entry_type}>>, seal string>"


def _parse_enveloped(body_type: str) -> Column:
    """Parse the body as the middle element of a ``bodies`` array, between two checksum sentinels.

    ``from_json`` ignores trailing content after a top-level value, but not inside an array. The
    checksum is a hash of the body, so a body that closes the array early can't forge the sentinel.
    """
    sentinel = concat(lit('{"seal":"'), _body_checksum(), lit('"}'))
    envelope = concat(
        lit('{"bodies":['), sentinel, lit(","), "body", lit(","), sentinel, lit("]}")
    )
    return from_json(
        envelope, f"bodies array<{body_type}>, misfit string", _STRICT_JSON_OPTIONS
    )


def _body_checksum() -> Column:
    return xxhash64("body").cast("string")


def _extract_checksum(text: Column) -> Column:
    return get_json_object(text, "$.seal")


def _parse_result(checksums: Column, entries: Column) -> Column:
    is_valid = (
        (size(checksums) == 3)
        & (get(checksums, 0) == _body_checksum())
        & (get(checksums, 2) == _body_checksum())
    )
    return struct(is_valid.eqNullSafe(True).alias("is_json"), entries.alias("entries"))


def _parse_sample_value(text: Column) -> Column:
    is_number = text.rlike(DECIMAL_PATTERN) | text.isin(*INFINITIES)
    return when(~text.isin(*IDLE_MARKERS) & is_number, text.try_cast("double"))
