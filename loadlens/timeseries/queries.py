"""Jobs over scraped samples: sliding-window measures, long-term storage and data quality.

Windows end at every multiple of ``step_s`` seconds and cover the preceding ``range_s`` seconds. A
window job can be filtered to one ``namespace`` and to windows ending in ``[since, until)``. It can
also read the table that :func:`compact_samples` wrote to the ``compacted`` directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.execution import freeing_scratch, run_concurrently
from loadlens.operators.sliding import DEFAULT_WINDOW, SlidingWindow
from loadlens.sinks.layout import TableLayout
from loadlens.sinks.output import Output
from loadlens.sources.tables import read_table
from loadlens.timeseries import counters, health, sketches
from loadlens.timeseries.history import WindowMeasureStore
from loadlens.timeseries.samples import is_counter, samples


def series_health(spark: SparkSession, source: str, long_gap_s: int = 30) -> DataFrame:
    """List every series with its invalid values, conflicts, scrape gaps and counter resets."""
    return health.build_series_catalogue(
        _read_metric_samples(spark, source), long_gap_s
    )


def late_sample_audit(
    spark: SparkSession, source: str, patience_s: int = 30
) -> DataFrame:
    """Report how late samples arrive, to help choose a watermark delay for streaming jobs."""
    return health.audit_late_arrivals(_read_metric_samples(spark, source), patience_s)


def approx_series_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct series and pods per metric and day, to monitor churn."""
    return sketches.estimate_daily_cardinality(_read_metric_samples(spark, source))


def _read_metric_samples(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "metric_samples")
