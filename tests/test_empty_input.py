"""Tests that jobs return empty results for empty input."""

from __future__ import annotations

import pytest

from loadlens.catalog import get_all_jobs


@pytest.mark.parametrize("name", sorted(get_all_jobs().keys() - {"report_latest_run"}))
def test_empty_input_returns_no_rows(spark, source, side_by_side):
    def assert_empty_result(name):
        assert get_all_jobs()[name](spark, source.path).collect() == []

    side_by_side(assert_empty_result)
