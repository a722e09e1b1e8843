"""Tests for loading and reloading reports, imported jobs and studies from tables and folders."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, input_file_name, raise_error

from loadlens.archive import queries, reports
from loadlens.archive.runs import read_stored_run
from loadlens.sinks.output import Output
from loadlens.sources.tables import read_result_pieces
from tests.comparing import assert_rows, assert_same_rows, collect_sorted_rows
from tests.recordings import (
    RUN_FOLDER,
    SourceBuilder,
    at,
    make_file_copy,
    live_file,
    results_file,
)
from tests.stores import out_of_bounds, get_file_mtimes

OLD = "multiseq_20250101_000000"
NEW = "multiseq_20250202_000000"


def make_attempt_files(
    folder: str, repetition: int, latency_us: int, second: float = 0.0
) -> list[dict]:
    file_kwargs = {"folder": f"bed/{folder}", "second": second}
    return [
        results_file(repetition, latency_us, **file_kwargs),
        live_file(repetition, 0.2, 0.4, **file_kwargs),
    ]


def write_copies_to_disk(root: Path, copies: list[dict]) -> str:
    for copy in copies:
        (root / copy["path"]).parent.mkdir(parents=True, exist_ok=True)
        (root / copy["path"]).write_bytes(copy["content"].encode())
    return str(root)


def line(
    pod: str, latency_us: object = 1000, p99_us: object = "", mode: str = "bare"
) -> str:
    return f"2,{pod},100,1.5,{latency_us},,,,{p99_us},,,,,,,0.25,,0.5,,{mode},3,0"


def make_results_copy(
    *lines: str, folder: str = f"{RUN_FOLDER}/seq", number=0, second=0.0
) -> dict:
    return make_file_copy(
        f"{folder}/results_rep{number}.csv", "\n".join(["header", *lines]), second
    )


@pytest.fixture
def run_on(spark, output, tmp_path_factory):
    """Provide a function that runs a job on only the given file copies, reusing one output."""

    def run_job(job, *copies: dict, **options):
        path = SourceBuilder(tmp_path_factory.mktemp("load")).add(result_files=copies)
        return job(spark, path, output.root.path, **options)

    return run_job


def test_report_matches_expected_values_from_table_and_run_folder(
    spark, source, output, tmp_path
):
    copies = [
        *make_attempt_files("trial/n.4gpus", 0, 2000),
        *make_attempt_files("trial/n.4gpus", 1, 4000),
        live_file(2, folder="bed/trial/n.4gpus"),
        results_file(0, 9000, folder="bed/trial/elastic"),
        make_file_copy("bed/trial/notes.txt", "rerun on Monday"),
        *make_attempt_files(f"{OLD}/nx2", 0, 50_000),
    ]
    source.add(
        result_files=copies,
        sequence_labels=[{"sequence": "elastic", "label": "Elastic"}],
    )
    naming_options = {"fixed_prefix": "n.", "autoscaled_name": "elastic"}
    overview_df = queries.publish_run_reports(
        spark, source.path, output.root.path, **naming_options
    )
    assert_rows(
        overview_df,
        "family n_servers label skipped_files repetitions avg_latency_ms_mean avg_latency_ms_std"
        " panel_points x_min latency_y_max x_max",
        [
            ("fixed", 4, "n.4gpus", 1, 2, 3.0, 2**0.5, 16, at(-420), 12.0, 3.6),
            ("autoscaled", None, "Elastic", 0, 0, None, None, 0, None, None, 3.6),
            ("other", None, "nx2", 0, 1, 50.0, None, 8, at(-420), 12.0, 60.0),
        ],
    )
    rejected_df = read_stored_run(output, reports.REJECTED_FILES.name, "bed", "trial")
    assert_rows(rejected_df, "reason", [("header_only",), ("stray",), ("unpaired",)])

    folder = f"{write_copies_to_disk(tmp_path / 'results', copies)}/bed/trial"
    single_run_df = queries.publish_run_reports(
        spark, folder, None, "bed", labels=source.path, **naming_options
    )
    assert_same_rows(
        collect_sorted_rows(single_run_df),
        collect_sorted_rows(overview_df.filter("run_name = 'trial'")),
    )


def test_republishing_run_overwrites_only_its_report(output, run_on, monkeypatch):
    same_day_run = NEW.replace("000000", "120000")
    folders = f"{OLD}/a", f"{NEW}/a", f"{NEW}/b", f"{same_day_run}/a"
    run_on(
        queries.publish_run_reports,
        *(copy for folder in folders for copy in make_attempt_files(folder, 0, 1000)),
    )
    updated_files = [
        *make_attempt_files(f"{NEW}/a", 0, 7000),
        *make_attempt_files(f"{OLD}/a", 0, 9000),
    ]
    with out_of_bounds(get_file_mtimes(output, "reports/*/run_day=20250101/*")):
        republished_df = run_on(queries.publish_run_reports, *updated_files, runs=[NEW])
        assert_rows(republished_df, "run_name sequence x_max", [(NEW, "a", 8.4)])
    for table in (reports.CHART_POINTS, reports.PANEL_SERIES, reports.AXIS_LIMITS):
        stored_df = output.read(table.name).select("run_name", "sequence").distinct()
        assert collect_sorted_rows(stored_df) == [
            (OLD, "a"),
            (NEW, "a"),
            (same_day_run, "a"),
        ]

    mtimes_before = get_file_mtimes(output)
    original_skipped_files = reports.skipped_files
    error_col = raise_error("disk is full").cast("string")
    monkeypatch.setattr(
        reports,
        "skipped_files",
        lambda files: original_skipped_files(files).withColumn("x", error_col),
    )
    with pytest.raises(Exception, match="disk is full"):
        run_on(
            queries.publish_run_reports,
            *updated_files,
            make_file_copy(f"bed/{OLD}/stray", ""),
        )
    assert get_file_mtimes(output) == mtimes_before


def test_publishing_without_result_files_raises(spark, run_on, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        queries.publish_run_reports(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError, match="no results or live file"):
        run_on(queries.publish_run_reports, make_file_copy("bed/run/notes.txt", ""))


def test_imports_archived_jobs_from_disk(spark, output, tmp_path):
    lines = [
        "2,load-b-x1,100,1.5,99",
        line("load-z-x1", 2000, 5000, mode=""),
        line("load-b-x1", 0),
        line("load-z-x2", 4000, mode="autoscaled"),
        line("load-z-x1", 9000, 9000),
        line("nameless"),
        line("-x1"),
    ]
    folder = write_copies_to_disk(
        tmp_path / "results", [make_results_copy(*lines), make_results_copy(number=1)]
    )
    assert_rows(
        queries.import_archived_jobs(spark, folder, output.root.path),
        "job_name job_no mode pods reports latency_ms throughput_ips worst_p99_ms gpu_util_avg",
        [
            ("load-z", 0, "autoscaled", 2, 2, 3.0, 3.0, 5.0, 0.5),
            ("load-b", 1, "bare", 1, 0, None, None, None, 0.5),
        ],
    )
    reasons = [(1, "cut_line"), (5, "repeated_pod"), (6, "no_job"), (7, "no_job")]
    assert_rows(output.read("rejected/archived_lines"), "line_no reason", reasons)
    assert_rows(
        output.read("rejected/archived_files"),
        "repetition reason",
        [(1, "header_only")],
    )


def test_reimport_replaces_all_jobs_of_a_file_only_if_copy_is_newer(output, run_on):
    run_on(
        queries.import_archived_jobs,
        make_results_copy(line("a-1"), line("b-1"), "2,c-1", second=10),
        make_results_copy(line("d-1"), number=1, second=10),
        make_results_copy(line("e-1"), number=2, second=10),
        make_results_copy(line("f-1"), folder=f"bed/{NEW}/seq"),
    )
    with out_of_bounds(get_file_mtimes(output, "[!_]*/**/run_day=20250202/*")):
        stored_df = run_on(
            queries.import_archived_jobs,
            make_results_copy(line("b-1"), second=20),
            make_results_copy(line("older-1"), number=1, second=5),
            make_results_copy(number=2, second=20),
        )
    assert_rows(stored_df, "job_name job_no", [("b", 0), ("d", 0), ("f", 0)])
    assert not get_file_mtimes(output, "rejected/archived_lines/*/*")


def test_study_selects_latest_valid_attempts_regardless_of_load_order(
    spark, output, run_on
):
    newer_files = [
        *make_attempt_files(f"{NEW}/a", 0, 5000),
        make_attempt_files(f"{NEW}/a", 1, 6000)[0],
    ]
    newer_files += [
        make_attempt_files(f"{NEW}/b", 0, 1)[0],
        *make_attempt_files(f"{NEW}/c", 0, 7000),
        *make_attempt_files("x/a", 0, 1),
    ]
    older_files = [
        *make_attempt_files(f"{OLD}/a", 0, 1000),
        *make_attempt_files(f"{OLD}/a", 1, 2000),
    ]
    older_files += make_attempt_files(f"{OLD}/b", 0, 1)[1:]
    run_on(queries.assemble_study, *newer_files, *older_files, runs=[NEW, "x"])
    mtimes_before = get_file_mtimes(output, "studies/**/*")
    study_df = run_on(queries.assemble_study, *older_files)
    columns = (
        "sequence repetition attempts run_name client_rows live_rows avg_latency_ms"
    )
    unchanged_rows = [("a", 1, 2, OLD, 1, 2, 2.0), ("b", 0, 2, None, 0, 0, None)]
    assert_rows(
        study_df,
        columns,
        [("a", 0, 2, NEW, 1, 2, 5.0), ("c", 0, 1, NEW, 1, 2, 7.0), *unchanged_rows],
    )
    assert mtimes_before.items() < get_file_mtimes(output, "studies/**/*").items()
    assert_rows(
        output.read("rejected/study_attempts"),
        "run_name reason",
        [(OLD, "superseded"), (OLD, "results_missing"), *[(NEW, "live_missing")] * 2],
    )

    invalid_files = [
        live_file(0, folder=f"bed/{NEW}/{sequence}", second=9) for sequence in "ac"
    ]
    study_df = run_on(queries.assemble_study, *invalid_files)
    assert_rows(
        study_df,
        columns,
        [("a", 0, 2, OLD, 1, 2, 1.0), ("c", 0, 1, None, 0, 0, None), *unchanged_rows],
    )
    summary_df = queries.summarise_result_folders(spark, (output.root / "studies").path)
    assert_rows(
        summary_df,
        "run_name sequence avg_latency_ms_mean",
        [("multiseq_study", "a", 1.5)],
    )

    mtimes_before = get_file_mtimes(output)
    run_on(queries.assemble_study, *older_files, *newer_files)
    assert get_file_mtimes(output) == mtimes_before


def test_study_preserves_file_contents_and_prevents_path_traversal(
    output, run_on, tmp_path
):
    traversal_path = f"../{OLD}/.."
    copies = [
        results_file(0, 1000, folder=traversal_path),
        live_file(0, 0.5, folder=traversal_path),
    ]
    assert_rows(
        run_on(queries.assemble_study, *copies), "sequence client_rows", [("..", 1)]
    )
    written_dirs = {file.parent for file in tmp_path.glob("**/*.csv")}
    assert written_dirs == {Path(output.root.path, "studies/%../multiseq_study/%..")}
    contents = {file.read_bytes().decode() for file in tmp_path.glob("**/*.csv")}
    assert contents == {copy["content"] for copy in copies}


@pytest.mark.parametrize("piece_bytes", [7, 300])
def test_large_file_split_across_tasks_matches_unsplit_read(
    spark, source, tmp_path, monkeypatch, piece_bytes
):
    lines = [
        line(f"größe-{number}", number) + "\r\n" * (number % 3) for number in range(40)
    ]
    extra_columns_line = "," * 22
    copies = [
        make_file_copy(
            f"{RUN_FOLDER}/seq/results_rep0.csv",
            "\n".join(["\n" * 400, extra_columns_line, *lines]),
        ),
        make_results_copy(*lines, extra_columns_line, number=1),
        make_results_copy(number=2),
        make_file_copy(f"{RUN_FOLDER}/seq/results_rep3.csv", ""),
    ]
    folder = write_copies_to_disk(tmp_path / "results", copies)
    # The invalid UTF-8 byte is synthetic test data.
    Path(folder, RUN_FOLDER, "seq/results_rep4.csv").write_bytes(
        b"header\n" * 99 + b"\xff"
    )
    monkeypatch.setattr("loadlens.sources.folders.PIECE_BYTES", piece_bytes)
    splits_df = read_result_pieces(spark, folder).filter(
        col("path").endswith("rep0.csv")
    )
    assert splits_df.select(input_file_name()).distinct().count() > 3

    unsplit_rows = collect_sorted_rows(
        queries.scan_result_rows(spark, source.add(result_files=copies))
    )
    assert (
        collect_sorted_rows(queries.scan_result_rows(spark, folder, f"{tmp_path}/out"))
        == unsplit_rows
    )
    assert len(unsplit_rows) == 40
    rejected_df = (
        Output(spark, f"{tmp_path}/out").read("rejected/results_files").orderBy("path")
    )
    reasons = [row.reason for row in rejected_df.collect()]
    assert reasons == ["malformed", "header_only", "empty", "unreadable"]
