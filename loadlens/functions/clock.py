"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``unix_micros`` and ``timestampdiff`` depend on the session time zone and give wrong
results around daylight saving transitions, so this module uses interval arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, timestamp_micros, unix_micros

BLOCK_SECONDS = 600

_SECONDS_BEFORE_1970 = 62_135_596_800


def seconds(count: int) -> Column:
    """Return an interval of ``count`` whole seconds."""
    return expr(f"INTERVAL '{int(count)}' SECOND")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return _elapsed(start, end).cast("decimal(18,6)").cast("double")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact microseconds from ``start`` to ``end``."""
    return (_elapsed(start, end).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def epoch_second(ts: Column | str) -> Column:
    """Return whole seconds since the Unix epoch, rounded down.

    The cast truncates towards zero, so it is applied to the non-negative offset from year 1.
    """
    since_year_1 = _elapsed(expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"), ts).cast(
        "bigint"
    )
    return since_year_1 - _SECONDS_BEFORE_1970


def from_epoch_second(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`epoch_second`."""
    return _epoch() + seconds(1) * epoch_seconds


def floor_time(ts: Column | str, step_s: int) -> Column:
    """Round ``ts`` down to a multiple of ``step_s`` seconds."""
    return from_epoch_second(time_block(ts, step_s) * step_s)


def time_block(ts: Column | str, width_s: int = BLOCK_SECONDS) -> Column:
    """Return the index of the time bucket containing ``ts``, for partitioning long time series."""
    return floor(epoch_second(ts) / width_s)


def epoch_micros(ts: Column | str) -> Column:
    """Return the exact microseconds since the Unix epoch."""
    return micros_between(_epoch(), ts)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return _epoch() + _microsecond() * micros


def to_instant(ts: Column | str) -> Column:
    """Interpret ``ts`` as UTC. Watermarks require time-zone-aware timestamps."""
    return timestamp_micros(epoch_micros(ts))


def from_instant(instant: Column | str) -> Column:
    """Convert an instant to ``TIMESTAMP_NTZ`` in UTC; the inverse of :func:`to_instant`."""
    return from_epoch_micros(unix_micros(instant))


def _elapsed(start: Column | str, end: Column | str) -> Column:
    return _to_column(end) - _to_column(start)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")
