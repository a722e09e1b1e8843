"""Expressions for metric sample labels. A label with a null or empty value is treated as absent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, nullif

_TYPICAL_LABEL_COUNT = 6


def label(name: str) -> Column:
    """Extract one entry of the ``labels`` map, aliased to its name."""
    return nullif(col("labels")[name], lit("")).alias(name)


def label_set() -> Column:
    """Serialize ``labels`` as ``name=value,...`` sorted by name, since a map cannot be a key.

    This dominates the cost of scanning samples. Higher-order functions are interpreted rather than
    code-generated, so the first labels are unrolled and only the remainder use ``transform``.
    """
    entries = "sort_array(map_entries(labels))"
    unrolled_pairs = ", ".join(
        _label_pair_sql(f"get({entries}, {index})")
        for index in range(_TYPICAL_LABEL_COUNT)
    )
    extra_entries = f"slice({entries}, {_TYPICAL_LABEL_COUNT + 1}, size(labels))"
    extra_pairs = f"transform({extra_entries}, entry -> {_label_pair_sql('entry')})"
    extra_pairs_or_null = (
        f"CASE WHEN size(labels) > {_TYPICAL_LABEL_COUNT} THEN {extra_pairs} END"
    )
    return expr(f"concat_ws(',', {unrolled_pairs}, {extra_pairs_or_null})").alias(
        "label_set"
    )


def _label_pair_sql(entry: str) -> str:
    return f"CASE WHEN {entry}.value != '' THEN concat({entry}.key, '=', {entry}.value) END"
