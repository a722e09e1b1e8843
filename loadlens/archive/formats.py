"""File names and schemas of the two CSV files that each repetition produces."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from loadlens.domain import MEASURES
from loadlens.measures.polls import SAMPLE_STATS
from loadlens.reports.figures import METRIC_TYPES

RUN_KEY = ("namespace", "run_name")
FOLDER = (*RUN_KEY, "sequence")
FILE_KEY = (*FOLDER, "repetition")

# Maps column names to CSV header names where the two differ.
_HEADER_NAMES = {"row_repetition": "repetition", "ts": "timestamp"}


@dataclass(frozen=True)
class FileFormat:
    """Format of CSV files named ``<stem><repetition>.csv``, with ``fields`` as the ordered schema."""

    kind: str
    stem: str
    fields: Mapping[str, str]
    line_end: str

    @property
    def header(self) -> str:
        return ",".join(_HEADER_NAMES.get(name, name) for name in self.fields)

    def position(self, field: str) -> int:
        """Return a field's zero-based index. Legacy headers omit a column, so they are unreliable."""
        return list(self.fields).index(field)


RESULTS_FORMAT = FileFormat(
    kind="results",
    stem="results_rep",
    fields={
        "n_clients": "int",
        "pod_name": "string",
        **METRIC_TYPES,
        **dict.fromkeys(SAMPLE_STATS, "double"),
        "mode": "string",
        "n_servers": "int",
        "row_repetition": "int",
    },
    line_end="\n",
)

LIVE_FORMAT = FileFormat(
    kind="live",
    stem="live_metrics_rep",
    fields={
        "ts": "timestamp_ntz",
        "running_clients": "int",
        "running_servers": "int",
        **dict.fromkeys(MEASURES, "double"),
    },
    line_end="\r\n",
)

FORMATS = (RESULTS_FORMAT, LIVE_FORMAT)
