"""Incrementally maintain a stored history of the three window measures.

A sample affects only the few windows that contain it. After a batch is merged into the stored
samples, only the *affected* windows are recomputed, using all stored samples that they cover, and
overwritten in the history. No other daily partition is read or written.

Affected windows are derived from the input batch, not from the rows that the merge changed. A load
that fails after its merge can therefore be completed by retrying the same batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, to_date

from loadlens.execution import freeing_scratch, materialize, run_concurrently
from loadlens.functions.clock import (
    BLOCK_SECONDS,
    from_epoch_second,
    seconds,
    time_block,
)
from loadlens.operators.sliding import DEFAULT_WINDOW, SlidingWindow
from loadlens.sinks.groups import GroupedTable
from loadlens.sinks.layout import TableLayout
from loadlens.sinks.output import Output
from loadlens.timeseries import gpu, proxy, retention
from loadlens.timeseries.selection import Selection

WINDOW_KEY = ("namespace", "window_end")
WINDOW_MEASURES = GroupedTable(
    "window_measures",
    group=WINDOW_KEY,
    key=(),
    layout=TableLayout(
        folder=("day", "to_date(window_end)"), cluster_by=("day",), sort_by=WINDOW_KEY
    ),
)

_WINDOW_MEASURES_SCHEMA = """
    namespace string, window_end timestamp_ntz,
    envoy_overhead double, total_latency double, gpu_util double, day date
"""


@dataclass(frozen=True)
class WindowMeasureStore:
    """Manage an output's :data:`WINDOW_MEASURES` table and the samples it is computed from."""

    output: Output
    release: str = proxy.DEFAULT_RELEASE
    window: SlidingWindow = DEFAULT_WINDOW

    def __post_init__(self) -> None:
        window_config = {"range_s": self.window.range_s, "step_s": self.window.step_s}
        self.output.keep_to(WINDOW_MEASURES.name, release=self.release, **window_config)

    def load(self, scraped: DataFrame) -> None:
        """Ingest scraped rows of any age, and insert, update or delete the affected windows."""
        self.merge(scraped)
        self._recompute(self._touched_by(scraped))

    def merge(self, scraped: DataFrame) -> None:
        """Merge scraped rows into the stored samples. Call :meth:`refresh` to update the windows."""
        run_concurrently(
            lambda: retention.merge_samples(scraped, self.output),
            lambda: retention.keep_unusable(scraped, self.output),
        )

    def refresh(self, selection: Selection) -> None:
        """Recompute all windows in ``selection`` from the stored samples."""
        samples = selection.leading_up(
            retention.read_as_scraped(self.output), self.window.range_s
        )
        affected_windows = selection.in_time(self._touched_by(samples))
        self._recompute(
            affected_windows.union(self.read(selection).select(*WINDOW_KEY))
        )

    def read(self, selection: Selection | None = None) -> DataFrame:
        """Read the stored windows. An optional ``selection`` filters rows and prunes partitions."""
        self.output.finish_replacing(WINDOW_MEASURES.name)
        schema_template = self.output.spark.createDataFrame([], _WINDOW_MEASURES_SCHEMA)
        stored = self.output.read_like(WINDOW_MEASURES.name, schema_template)
        return (
            (selection or Selection()).leading_up(stored, 0, "window_end").drop("day")
        )

    def _touched_by(self, scraped: DataFrame) -> DataFrame:
        is_input_metric = (
            proxy.is_inference_traffic(self.release) | gpu.is_utilisation()
        )
        return self.window.ends_around(
            scraped.filter(is_input_metric).select("namespace", "ts")
        )

    def _recompute(self, windows: DataFrame) -> None:
        with freeing_scratch():
            windows = materialize(windows.distinct())
            measures = window_measures(
                self._samples_near(windows), self.release, self.window
            )
            updated_measures = measures.join(windows, list(WINDOW_KEY), "left_semi")
            WINDOW_MEASURES.replace(self.output, windows, updated_measures)

    def _samples_near(self, windows: DataFrame) -> DataFrame:
        """Read each namespace's stored samples in the time blocks that overlap its windows."""
        window_bounds = (
            col("window_end") - seconds(offset_s)
            for offset_s in (self.window.range_s, 1)
        )
        block_id = explode(sequence(*map(time_block, window_bounds))).alias("stretch")
        blocks = materialize(windows.select("namespace", block_id).distinct())
        day = to_date(from_epoch_second(col("stretch") * BLOCK_SECONDS)).alias("day")
        samples = retention.read_as_scraped(self.output, blocks.select(day))
        block_bounds = blocks.agg(F.min("stretch"), F.max("stretch") + 1).first()
        ts_bounds = (
            from_epoch_second(lit(bound).cast("bigint") * BLOCK_SECONDS)
            for bound in block_bounds
        )
        samples_in_range = samples.filter(col("ts").between(*ts_bounds)).withColumn(
            "stretch", time_block("ts")
        )
        return samples_in_range.join(blocks, blocks.columns, "left_semi")


def window_measures(
    scraped: DataFrame, release: str, window: SlidingWindow
) -> DataFrame:
    """Compute the three measures for each window with an active proxy pod or a GPU, even if idle."""
    sized_window = proxy.sized_for_counters(window, scraped)
    traffic = proxy.series_traffic(scraped, release, sized_window)
    latencies = proxy.namespace_latencies(traffic, sized_window.roll_up_tasks)
    return (
        latencies.filter(col("latency_pods") + col("overhead_pods") > 0)
        .join(gpu.sliding_utilisation(scraped, window), list(WINDOW_KEY), "full")
        .select(*WINDOW_KEY, "envoy_overhead", "total_latency", "gpu_util")
    )
