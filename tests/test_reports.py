"""Tests for parsing metrics and messages from synthetic client logs, some deliberately malformed."""

from __future__ import annotations

import pytest

from loadlens.reports import queries
from tests.comparing import assert_rows
from tests.recordings import log


def test_only_first_match_is_extracted(spark, source):
    logs = [
        log(
            "doubled",
            "Throughput: 5 infer/sec\nThroughput: 6 infer/sec dequeue\r\n 7\tusec",
        ),
        log("garbled", "Throughput: 1.2.3 infer/sec Throughput: 4 infer/sec"),
        log(
            "huge",
            f"Throughput: {'9' * 400} infer/sec queue {'9' * 19} usec queue 1 usec",
        ),
        log("long", "noise\n" * 200_000 + "queue 8 usec"),
        log("null", None),
    ]
    assert_rows(
        queries.extract_client_report(spark, source.add(pod_logs=logs * 2)),
        "pod_name throughput_ips queue_us",
        [
            ("doubled", 5.0, 7),
            ("garbled", None, None),
            ("huge", None, None),
            ("long", None, 8),
            ("null", None, None),
        ],
    )


def test_reads_log_files_including_empty_files(spark, tmp_path):
    files = {
        "7/a.log": b"\xff Batch size:\n100",
        "7/_b.log": b"",
        "notes.txt": b"Batch size: 1",
    }
    (tmp_path / "7").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert_rows(
        queries.extract_client_report(spark, str(tmp_path)),
        "job_id pod_name batch_size",
        [(7, "a", 100), (7, "_b", None)],
    )


def test_source_without_logs_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="neither"):
        queries.extract_client_report(spark, str(tmp_path))


def test_extracts_custom_patterns(spark, source):
    path = source.add(pod_logs=[log("a", "took 12. s, retries=x")])
    patterns = {"took `s`": r"took ([\d.]+) s", "retries": r"retries=(\w+)"}
    assert_rows(
        queries.extract_custom_patterns(spark, path, patterns),
        "name value",
        [("took `s`", 12.0), ("retries", None)],
    )


def test_failure_messages_are_grouped_with_numbers_masked(spark, source):
    logs = [
        *[log("a", "ERROR: port 80\r\nERROR: port 8001\nWARN: \nnot ERROR: here")] * 2,
        log("a", "ERROR: port 9", job_id=2),
    ]
    assert_rows(
        queries.failure_messages(spark, source.add(pod_logs=logs)),
        "level wording lines pods jobs",
        [("ERROR", "port #", 3, 2, 2), ("WARN", "", 1, 1, 1)],
    )


def test_log_reader_accepts_any_bigint_job_id_and_reports_skipped_files(
    spark, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr("loadlens.sources.folders.BYTES_PER_BATCH", 1)
    for folder in (2**63 - 1, -5, 2**63, "notes"):
        (tmp_path / str(folder)).mkdir()
        (tmp_path / str(folder) / "a.log").write_text("Batch size: 4")
    reports_df = queries.extract_client_report(spark, str(tmp_path))
    assert_rows(reports_df, "job_id batch_size", [(2**63 - 1, 4), (-5, 4)])
    assert "skipped 2 files" in caplog.text
