"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from loadlens.catalog import get_all_jobs
from loadlens.cli import main
from tests.comparing import assert_rows
from tests.recordings import log, make_report_log


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, source, tmp_path):
    save_path = str(tmp_path / "saved")
    path = source.add(pod_logs=[log("a", "retries=3")])
    options = ["--patterns", r"tries=retries=(\d+)", "--save", save_path]
    assert main(["extract_custom_patterns", path, *options]) == 0
    assert_rows(spark.read.parquet(save_path), "name value", [("tries", 3.0)])


def test_prints_result_by_default(source, capsys):
    path = source.add(
        pod_logs=[
            make_report_log("a", 10),
            make_report_log("b", 10),
            make_report_log("slowpoke", 12),
        ]
    )
    assert main(["straggler_pods", path, "--factor", "1.1"]) == 0
    assert "slowpoke" in capsys.readouterr().out


def test_missing_input_prints_error_and_returns_nonzero(spark, tmp_path, capsys):
    assert main(["job_completion", str(tmp_path)]) == 1
    assert "client_jobs.parquet does not exist" in capsys.readouterr().err
