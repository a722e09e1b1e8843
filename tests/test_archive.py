"""Tests for run folders of CSV files. The files are synthetic, and some are deliberately corrupt."""

from __future__ import annotations

import pytest

from loadlens.archive import queries
from loadlens.archive.downloads import CURRENT_FILES, read_inventory, upsert_copies
from loadlens.crosscheck import get_sql
from loadlens.sources.schemas import SCHEMAS
from tests.comparing import assert_matches_sql, assert_rows, run_sql
from tests.recordings import RUN_FOLDER, at, make_file_copy, live_file, results_file


def write_folder(root, copies) -> str:
    """Write file copies under ``root``; null content is written as invalid UTF-8."""
    for copy in copies:
        file = root / copy["path"]
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(
            b"\xff" if copy["content"] is None else copy["content"].encode()
        )
    return str(root)


def test_audit_uses_latest_copy_of_each_path(spark, source):
    contents = [
        None,
        "\r\n\n",
        "\nheader\r\n",
        "h\n1,2,3,4,5,6,7",
        "1,2,3,4,5,6,7\n\n,,,,,\nx",
    ]
    copies = [
        make_file_copy(f"b/r/s/live_metrics_rep{n}.csv", text, 9)
        for n, text in enumerate(contents)
    ]
    older_copy = live_file(0, 0.5, folder="b/r/s")
    path = source.add(
        result_files=[
            *copies,
            older_copy,
            make_file_copy("b/r/s/results_rep01.csv", "h\n1"),
        ]
    )
    assert_rows(
        queries.audit_result_files(spark, path),
        "repetition status data_rows",
        [
            (0, "unreadable", 0),
            (1, "empty", 0),
            (2, "header_only", 0),
            (3, "malformed", 0),
            (4, "ok", 2),
            (None, "ignored", 0),
        ],
    )


def test_summary_weights_repetitions_equally_and_reports_skipped_files(
    spark, source, output
):
    copies = [
        *(results_file(0, 1000, 1000, 4000), live_file(0, 0.0, 0.4, "")),
        *(results_file(1, 4000), live_file(1, "nan")),
        *(results_file(2, 9000), live_file(2)),
        results_file(0, 1, folder=f"{RUN_FOLDER}/unwanted"),
    ]
    path = source.add(result_files=copies)
    assert_rows(
        queries.summarise_result_folders(
            spark, path, output.root.path, ["seq", "absent"]
        ),
        "repetitions avg_latency_ms_mean avg_latency_ms_std gpu_util_percent_mean",
        [(2, 3.0, 2**0.5, 20.0)],
    )
    assert_rows(
        output.read("folder_repetitions"), "repetition client_rows", [(0, 3), (1, 1)]
    )
    assert_rows(
        output.read("rejected/folder_files"),
        "path reason",
        [(copies[4]["path"], "unpaired"), (copies[5]["path"], "header_only")],
    )


def test_folder_input_matches_table_input(spark, recorded, tmp_path):
    latest_copies_sql = (
        "SELECT DISTINCT ON (path) * FROM result_files ORDER BY path, copied_at DESC"
    )
    folder = write_folder(
        tmp_path / "my results", run_sql(recorded, latest_copies_sql).to_pylist()
    )
    for job in (queries.audit_result_files, queries.summarise_result_folders):
        assert_matches_sql(job(spark, folder), recorded, get_sql(job.__name__))


def test_missing_location_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        queries.summarise_result_folders(spark, str(tmp_path / "nowhere"))


def test_report_latest_run_requires_only_results_folder(spark, tmp_path):
    latency_by_folder = {
        "a/multiseq_1/autoscaled": 9000,
        "a/multiseq_2/fixed_2servers": 5000,
        "a/multiseq_2/fixed_11servers": 7000,
        "a/zebra/autoscaled": 1000,
        "b/multiseq_1/autoscaled": 1000,
    }
    copies = [make_file_copy("b/multiseq_2/notes.txt", "")]
    for folder, latency in latency_by_folder.items():
        copies += [
            results_file(0, latency, folder=folder),
            live_file(0, 1, folder=folder),
        ]
    assert_rows(
        queries.report_latest_run(spark, write_folder(tmp_path, copies)),
        "namespace label n_servers x_max",
        [("a", "fixed_2servers", 2, 6.0)],
    )


def test_report_latest_run_raises_without_run_folder(spark, source):
    with pytest.raises(FileNotFoundError, match="no run folder"):
        queries.report_latest_run(
            spark, source.add(result_files=[make_file_copy("a/multiseq_1", "")])
        )


def test_legacy_reports_mispair_files_and_average_medians(spark, source):
    copies = [results_file(2, 2000), results_file(10, 8000), live_file(2, 0.5)]
    path = source.add(result_files=copies)
    assert_rows(
        queries.pair_files_by_position(spark, path),
        "pair_no results_repetition live_repetition mispaired",
        [(1, 10, 2, True)],
    )
    assert_rows(
        queries.legacy_sequence_summary(spark, path), "avg_latency_ms_mean", [(4.0,)]
    )


def test_panel_bounds_include_axis_padding(spark, source):
    path = source.add(result_files=[results_file(0), live_file(5, "", 0.3)])
    assert_rows(
        queries.panel_bounds(spark, path),
        "panel points peak y_max x_min",
        [
            ("clients", 2, 1.0, 1.2, at(-420)),
            ("servers", 2, 1.0, 1.2, at(-420)),
            ("latency_ms", 2, 10.0, 12.0, at(-420)),
            ("gpu_percent", 2, 30.0, 100.0, at(-420)),
        ],
    )


def test_late_and_replayed_downloads_do_not_overwrite_content(spark, output):
    batches = [
        [make_file_copy("a", "long text", 5), make_file_copy("b", "stays", 5)],
        [make_file_copy("a", None, 9)],
        [make_file_copy("a", "oldest", 1)],
    ]
    files_after_batch = []
    for batch in [*batches, batches[0]]:
        upsert_copies(spark.createDataFrame(batch, SCHEMAS["result_files"]), output)
        files_after_batch.append(set(CURRENT_FILES.read(output).inputFiles()))
    assert_rows(
        CURRENT_FILES.read(output), "path content", [("a", None), ("b", "stays")]
    )
    assert_rows(
        read_inventory(output),
        "path first_copied_at copied_at size_bytes",
        [("a", at(1), at(9), None), ("b", at(5), at(5), 5)],
    )
    assert files_after_batch[1] == files_after_batch[2] == files_after_batch[3]


def test_reads_test_bed_or_run_folder_when_namespace_is_given(spark, tmp_path):
    copies = []
    for folder, latency in {
        "bed/multiseq_1/seq": 1000,
        "bed/multiseq_2/seq": 2000,
    }.items():
        copies += [
            results_file(0, latency, folder=folder),
            live_file(0, 1, folder=folder),
        ]
    root = write_folder(tmp_path, copies)
    all_runs = [("bed", "multiseq_1", 1.0), ("bed", "multiseq_2", 2.0)]
    for subpath, expected in {
        "": all_runs,
        "/bed": all_runs,
        "/bed/multiseq_2": all_runs[1:],
    }.items():
        summary_df = queries.summarise_result_folders(
            spark, root + subpath, namespace="bed"
        )
        assert_rows(summary_df, "namespace run_name avg_latency_ms_mean", expected)
    with pytest.raises(FileNotFoundError, match="give a namespace"):
        queries.summarise_result_folders(spark, f"{root}/bed")


def test_panel_bounds_filter_by_run_and_sequences(spark, source):
    folders = ["a/one/x", "a/one/y", "a/two/x", "ab/one/x"]
    copies = [
        make_file(0, 1, folder=folder)
        for folder in folders
        for make_file in (results_file, live_file)
    ]
    path = source.add(result_files=copies)
    bounds_df = queries.panel_bounds(
        spark, path, namespace="a", run_name="one", sequences=["x"]
    )
    assert_rows(bounds_df, "namespace run_name sequence", [("a", "one", "x")] * 4)
