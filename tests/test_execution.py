"""Tests for the cleanup of materialized intermediate tables."""

from __future__ import annotations

import pytest

from loadlens.execution import materialize, materialize_with_cleanup
from loadlens.storage import Location


def exists(df) -> bool:
    return Location(df.sparkSession, df.inputFiles()[0]).exists()


def test_cleanup_keeps_only_result_and_preexisting_tables(spark):
    existing_df = materialize(spark.range(5))
    intermediates = {}

    def build_inner():
        intermediates["step"] = materialize(existing_df.filter("id > 0"))
        return intermediates["step"].filter("id > 1")

    def build_outer():
        intermediates["inner"] = materialize_with_cleanup(spark, build_inner)
        assert exists(intermediates["inner"]) and not exists(intermediates["step"])
        return intermediates["inner"].filter("id > 2")

    result_df = materialize_with_cleanup(spark, build_outer)
    assert sorted(row.id for row in result_df.collect()) == [3, 4]
    assert exists(existing_df) and not exists(intermediates["inner"])


def test_cleans_up_intermediate_tables_on_failure(spark):
    intermediates = []

    def materialize_then_fail():
        intermediates.append(materialize(spark.range(5)))
        raise ValueError("no outcome")

    with pytest.raises(ValueError, match="no outcome"):
        materialize_with_cleanup(spark, materialize_then_fail)
    assert not exists(intermediates[0])
    assert exists(materialize(spark.range(5)))
