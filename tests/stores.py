"""Helpers for detecting which stored files a job reads or modifies."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

from loadlens.sinks.output import Output


def get_file_mtimes(output: Output, pattern: str = "[!_]*/**/*.*") -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each matching Parquet or CSV file."""
    files = Path(output.root.path).glob(pattern)
    return {
        file: file.stat().st_mtime_ns
        for file in files
        if file.suffix in (".parquet", ".csv")
    }


@contextmanager
def out_of_bounds(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt ``files`` so that reads fail, and assert that none is overwritten."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        # Zero-fill the file to simulate corruption.
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        assert not any(file.read_bytes())
        file.write_bytes(content)
