"""Tests for column functions, covering cast and time zone edge cases."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from loadlens.functions.clock import (
    floor_time,
    from_instant,
    seconds_between,
    to_instant,
)
from loadlens.functions.fields import parse_field
from loadlens.functions.labels import label, label_set
from loadlens.functions.numbers import magnitude_bucket

PARSE_CASES = {
    "double": {
        "12": 12.0,
        "12.": 12.0,
        "-.5": -0.5,
        "1e-05": 1e-05,
        **dict.fromkeys(
            ["", ".", " 1", "1\n", "1d", "0x10", "inf", "nan", "1e999", "1.2.3", "٣"]
        ),
    },
    "bigint": {
        "120.0": 120,
        "+7.": 7,
        "1.5e3": 1500,
        "-0.0e-400": 0,
        "9007199254740993": 9007199254740993,
        "9.223372036854775807e18": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", "120.5", "1e-30", "1e-999999999", "1e999999999"]
        ),
    },
    "int": {"2147483647.0": 2**31 - 1, "2147483648": None, "3e9": None},
    "timestamp_ntz": {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.25": datetime(2025, 3, 9, 2, 30, 0, 250_000),
        "2025-03-09T02:30:00.1234567": None,
        "2025-02-29T00:00:00": None,
        "2025-03-09T24:00:00": None,
        "2025-03-09T23:59:60": None,
        "2025-03-09 02:30:00": None,
    },
    "string": {" a ": " a ", "": None},
}


@pytest.mark.parametrize("data_type", PARSE_CASES)
def test_fields_are_parsed_strictly(spark, data_type):
    df = spark.createDataFrame(
        [(text,) for text in PARSE_CASES[data_type]], "text string"
    )
    parsed_df = df.withColumn("value", parse_field(col("text"), data_type))
    assert dict(parsed_df.collect()) == PARSE_CASES[data_type]
    assert dict(parsed_df.dtypes)["value"] == data_type


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 4, 500_000)
    df = spark.createDataFrame(
        [
            (
                datetime(2025, 3, 9, 1, 30),
                dst_gap_ts,
                datetime(1969, 12, 31, 23, 59, 59, 500_000),
            )
        ],
        "start timestamp_ntz, ts timestamp_ntz, old timestamp_ntz",
    )
    assert df.select(
        seconds_between("start", "ts"),
        floor_time("ts", 5),
        floor_time("old", 60),
        from_instant(to_instant("ts")),
    ).first() == (
        3604.5,
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59),
        dst_gap_ts,
    )


def test_label_set_sorts_by_name_and_skips_null_or_empty_labels(spark):
    labels = [({"a-b": "2", "a": "1", "pod": "", "gpu": None, "Z": "x,y"},), ({},)]
    df = spark.createDataFrame(labels, "labels map<string, string>")
    result = df.select(label_set(), label("pod")).collect()
    assert result == [("Z=x,y,a=1,a-b=2", None), ("", None)]


def test_label_set_includes_all_labels_at_any_size(spark):
    sizes = range(1, 20)
    labels = [({f"k{n:02d}": str(n) for n in reversed(range(size))},) for size in sizes]
    df = spark.createDataFrame(labels, "labels map<string, string>")
    expected = [(",".join(f"k{n:02d}={n}" for n in range(size)),) for size in sizes]
    assert df.select(label_set()).collect() == expected


def test_magnitude_bucket_is_monotonic(spark):
    values = [-1e308, -5.0, -1e-300, 0.0, 1e-300, 1.0, 1.01, 1e308]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    buckets = [row[0] for row in df.select(magnitude_bucket("value")).collect()]
    assert buckets == sorted(buckets)
