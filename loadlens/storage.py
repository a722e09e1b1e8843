"""Access to Spark's configured file systems, and scratch space for intermediate results."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from loadlens.session import is_local

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


class Location:
    """A file or directory, accessed through the same connectors as Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.qualified().rpartition("/")[2]

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file in this directory, keyed by name."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }

    def qualified(self) -> str:
        """Return the absolute path with its scheme, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        if not self.exists():
            self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(f"cannot move {self} onto {target}")
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    @functools.cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @functools.cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ScratchLocation(Location):
    """A unique temporary path in a shared directory. No other location type can be deleted."""

    def __init__(self, shared_dir: Location) -> None:
        super().__init__(shared_dir.spark, f"{shared_dir}/loadlens-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


def open_task_file_system(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a :meth:`Location.qualified` path with PyArrow, as Python tasks lack JVM access."""
    if qualified_path.startswith("file:"):
        return LocalFileSystem(), qualified_path.removeprefix("file:")
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", qualified_path), safe=":/@")
    )


def create_scratch_location(spark: SparkSession) -> ScratchLocation:
    """An unused place in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that unset. It gets a temporary folder that lasts as long as
    the Python process.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = f"file:{_get_local_scratch_dir().name}"
    return ScratchLocation(Location(spark, shared_dir))


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="loadlens-", ignore_cleanup_errors=True)
