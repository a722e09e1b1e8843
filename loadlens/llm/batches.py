"""NumPy views of the Arrow batches processed by Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Small enough that the arrays derived from one slice of text fit in a core's CPU cache.
SLICE_BYTES = 2**18

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

Tool = TypeVar("Tool")


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(
        cls, array: pa.Array, dtype: np.dtype | type | str = np.uint8
    ) -> RaggedArray:
        """View the bytes of a string or binary array as ``dtype``. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Convert a numeric Arrow list array. Nulls become empty rows."""
        lengths = pc.list_value_length(array).fill_null(0)
        return cls.of_lengths(np.asarray(pc.list_flatten(array)), np.asarray(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-row sum of integer ``terms``, which must be aligned with ``values``."""
        totals = np.zeros(len(self), np.int64)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.starts[non_empty], dtype=np.int64
        )
        return totals

    def ending_with(self, value: int) -> RaggedArray:
        """Return a copy with ``value`` appended to each row."""
        return RaggedArray.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def to_binary(self) -> pa.Array:
        offsets = pa.py_buffer((self.offsets * self.values.itemsize).astype(np.int64))
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position in its run, given consecutive run lengths."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - (np.cumsum(lengths) - lengths)[run_ids]


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one Arrow binary value."""
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Both the JVM and the Python worker hold each batch in memory, and Spark's default limit is many
    times larger. The setting is not restored, because Spark only reads it when an action runs.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into even slices of about ``target_bytes`` of ``text``."""
    for batch in filter(len, batches):
        # Add a fixed overhead, since a row uses memory even if its text is empty.
        row_bytes = (
            np.asarray(pc.binary_length(batch["text"]).fill_null(0), np.int64) + 16
        )
        total_bytes = int(row_bytes.sum())
        slice_ids = (
            (np.cumsum(row_bytes) - row_bytes)
            * -(-total_bytes // target_bytes)
            // total_bytes
        )
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[str], Tool], config: str
) -> Callable[[], Tool]:
    """Return a getter for tasks that lazily builds ``factory(config)`` once per Python worker.

    Workers reuse broadcast values across tasks, so the instance and its caches are reused too.
    ``config``, such as a tokenizer definition, is broadcast and must not grow with the corpus.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": config})

    def get_instance() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(cache["recipe"])
        return cache["tool"]

    return get_instance
