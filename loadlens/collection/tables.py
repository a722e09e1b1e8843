"""Table definitions for collected results, and helpers for reading them by run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from loadlens.domain import REPETITION_KEY
from loadlens.sinks.layout import TableLayout
from loadlens.sinks.output import Output
from loadlens.sinks.upserts import UpsertTable

RESULT_TABLE = "client_results"
LIVE_TABLE = "live_metrics"

RUNS_PER_FOLDER = 100_000


def repetition_layout(row_key: str) -> TableLayout:
    """Return a layout range-partitioned by run. ``row_key`` lets a single job span files."""
    partition_spec = ("run_block", f"run_id div {RUNS_PER_FOLDER}")
    return TableLayout(
        folder=partition_spec,
        sort_by=(*REPETITION_KEY, "job_id", row_key),
        in_ranges=True,
    )


RESULTS = UpsertTable(
    RESULT_TABLE, ("job_id", "pod_name"), repetition_layout("pod_name")
)
LIVE = UpsertTable(LIVE_TABLE, ("poll_id",), repetition_layout("poll_id"))
RECOMPUTED_LIVE = UpsertTable("recomputed_live_metrics", LIVE.key, LIVE.layout)


def runs_between(min_run_id: int, max_run_id: int) -> Column:
    """Build a ``run_id`` range filter that also prunes ``run_block`` partitions."""
    block_bounds = (
        expr(f"{int(run_id)} div {RUNS_PER_FOLDER}")
        for run_id in (min_run_id, max_run_id)
    )
    return col("run_block").between(*block_bounds) & col("run_id").between(
        min_run_id, max_run_id
    )


def run_filter_for_jobs(jobs: DataFrame) -> Column:
    """Build a filter on the ``run_id`` range of ``jobs``, so that scans skip files outside it."""
    return col("run_id").between(*jobs.agg(F.min("run_id"), F.max("run_id")).first())


def read_run(
    output: Output,
    table: str,
    run_id: int,
    sequence: str | None = None,
    repetition: int | None = None,
) -> DataFrame:
    """Read the rows of one run, sequence or repetition without a full table scan."""
    df = output.read(table).filter(runs_between(run_id, run_id)).drop("run_block")
    for column, value in (("sequence", sequence), ("repetition", repetition)):
        if value is not None:
            df = df.filter(col(column) == value)
    return df
