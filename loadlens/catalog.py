"""Job registry. A job is a public function in a package's ``queries`` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "collection",
    "plans",
    "cluster",
    "reports",
    "measures",
    "timeseries",
    "performance",
    "archive",
    "models",
    "streaming",
)

Job = Callable[..., DataFrame]


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return a package's jobs by name, in definition order."""
    module = importlib.import_module(f"loadlens.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs by name. Each takes a session and a source; other parameters are optional."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }
