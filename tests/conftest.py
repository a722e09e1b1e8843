"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from loadlens.session import build_session
from loadlens.sinks.output import Output
from tests.recordings import SourceBuilder
from tests.untidy import generate_dirty_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Test tables are tiny, so avoid the cost of zeroing large memory pages in each task.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # DST starts in this time zone during the recorded weeks and must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that holds the recorded tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def recorded(data_root) -> str:
    """Return the path of a realistic dataset that is small enough to read quickly."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def untidy(spark, tmp_path_factory) -> str:
    """Return the path of a small dataset with many data quality issues."""
    return SourceBuilder(tmp_path_factory.mktemp("untidy")).add(
        **generate_dirty_tables(seed=1)
    )


@pytest.fixture(params=["recorded", "untidy"])
def either(request) -> str:
    """Parametrise a test over the realistic and dirty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def source(spark, tmp_path) -> SourceBuilder:
    """Return a source builder with empty tables for the test to populate."""
    return SourceBuilder(tmp_path / "source")


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def outcomes() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, outcomes, name):
    """Return a runner that calls ``check(name)`` for a test parametrised by ``name``.

    Small jobs leave most cores idle, so the first case runs all selected cases in a thread pool.
    Each case then reports its own cached result.
    """

    def run_check(check) -> None:
        if (request.function, name) not in outcomes:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            with ThreadPoolExecutor(4) as pool:
                for case_name in (case.callspec.params["name"] for case in cases):
                    outcomes[request.function, case_name] = pool.submit(
                        check, case_name
                    )
        outcomes[request.function, name].result()

    return run_check
