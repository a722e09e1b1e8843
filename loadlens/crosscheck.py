"""Plain DuckDB statements of what the jobs compute, for checking them on small data.

Each package keeps its statements in ``sql/``. They are written to be obviously right rather than
fast, and may select from the recorded tables and from each other by file name.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@functools.cache
def statements() -> dict[str, str]:
    """The text of every statement, by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def prepend_dependencies(sql: str) -> str:
    """``sql`` preceded by the statements that it builds on."""
    needed: dict[str, str] = {}

    def visit(text: str) -> None:
        for name in _RELATION_PATTERN.findall(text):
            if name in statements() and name not in needed:
                visit(statements()[name])
                needed[name] = statements()[name]

    visit(sql)
    steps = ",\n".join(f"{name} AS (\n{text})" for name, text in needed.items())
    return f"WITH {steps}\nSELECT * FROM (\n{sql})" if needed else sql


def get_sql(name: str) -> str:
    """The named statement, ready to run on views of the recorded tables."""
    return prepend_dependencies(statements()[name])
