"""Streaming jobs that update tables incrementally as input arrives.

With an ``inbox``, a job ingests new files from it, either once or every ``every_s`` seconds.
Otherwise it replays the tables recorded in ``source``. Each job returns the stored table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadlens.operators.sliding import DEFAULT_WINDOW, SlidingWindow
from loadlens.streaming import (
    counters,
    folders,
    jobs,
    live,
    missing_replies,
    servers,
    stalls,
)
