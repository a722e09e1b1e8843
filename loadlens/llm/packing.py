"""Pack documents into training sequences using Karmarkar-Karp differencing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from loadlens.llm.batches import RaggedArray, enumerate_runs, split_text_batches
from loadlens.llm.tables import select_id_and_text
from loadlens.llm.tokenizing import TOKENIZING_SLICE_BYTES, library_encoder_factory

# A context window's token count and the indices of its pieces.
Window = tuple[int, list[int]]

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    most_padding: float = 0.01,
    pool_bytes: int = TOKENIZING_SLICE_BYTES,
    has_fixed_order: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and pack into sequences of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as
    little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    Each task packs its own partition in pools of about ``pool_bytes`` of text, so there is no
    shuffle. Partitions are sorted first to make task retries deterministic; set ``has_fixed_order``
    to skip the sort if the row order is already stable, as in a file scan. A document fills as many
    complete sequences as possible. Its remainder is split further only if the pool would otherwise
    exceed the minimum number of sequences by more than the fraction ``most_padding``.

    A null text is treated as empty and yields a single ``end_id``. Duplicate rows and rows with a
    null id are packed normally. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or most_padding < 0:
        raise ValueError(
            "capacity must be positive, and most_padding must not be negative"
        )
    get_encoder = library_encoder_factory(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for pool in split_text_batches(batches, pool_bytes):
            ids = get_encoder().encode(pool["text"]).ending_with(end_id)
            lengths, windows = _plan_packing(ids.lengths, capacity, most_padding)
            first_id = (pool["partition"][0].as_py() << 32) + n_sequences
            yield _build_pieces_batch(pool["doc_id"], ids, lengths, windows, first_id)
            n_sequences += len(windows)

    rows = select_id_and_text(docs)
    ordered = rows if has_fixed_order else rows.sortWithinPartitions("doc_id", "text")
    return ordered.withColumn("partition", spark_partition_id()).mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def balance_windows(lengths: Sequence[int], n_windows: int) -> list[Window]:
    """Distribute pieces evenly over ``n_windows`` windows using the largest differencing method.

    Each piece starts as its own partial partition. The two with the greatest imbalance are merged,
    pairing the fullest window of one with the emptiest of the other, until one remains. A partial
    partition is a heap of its non-empty windows, so the cost of a merge scales with its smaller side.
    """
    partials = [
        (-size, piece, size, [(size, [piece])]) for piece, size in enumerate(lengths)
    ]
    heapify(partials)
    while len(partials) > 1:
        _, tie_break, left_max, left = heappop(partials)
        _, _, right_max, right = heappop(partials)
        smaller, larger = sorted((left, right), key=len)
        smaller.sort(reverse=True)
        n_empty = n_windows - len(larger)
        merged = smaller[:n_empty]
        for load, pieces in smaller[n_empty:]:
            lightest_load, lightest_pieces = heappop(larger)
            merged.append((load + lightest_load, pieces + lightest_pieces))
        for window in merged:
            heappush(larger, window)
        max_load = max(left_max, right_max, max(merged)[0])
        min_load = larger[0][0] if len(larger) == n_windows else 0
        heappush(partials, (min_load - max_load, tie_break, max_load, larger))
    return partials[0][3] if partials else []


def fill_windows(
    lengths: Sequence[int], capacity: int, most_windows: int
) -> list[Window] | None:
    """Balance pieces over an increasing number of windows until none exceeds ``capacity``.

    Returns ``None`` if a window still overflows when using ``most_windows`` windows.
    """
    fallback = balance_windows(lengths, most_windows)
    if any(load > capacity for load, _ in fallback):
        return None
    n_windows = -(-sum(lengths) // capacity)
    while n_windows < most_windows:
        windows = balance_windows(lengths, n_windows)
        overflow = sum(load - capacity for load, _ in windows if load > capacity)
        if not overflow:
            return windows
        n_windows += -(-overflow // capacity)
    return fallback


def _plan_packing(
    doc_tokens: np.ndarray, capacity: int, most_padding: float
) -> tuple[np.ndarray, list[list[int]]]:
    """Return a pool's piece lengths in document order, and the piece indices of each sequence."""
    n_full, remainders = np.divmod(doc_tokens, capacity)
    min_windows = -(-int(doc_tokens.sum()) // capacity)
    remainder_budget = min_windows + int(min_windows * most_padding) - int(n_full.sum())
    max_length = capacity
    # The loop terminates because single-token pieces always fit in the minimum number of windows.
    while True:
        doc_idx, position = enumerate_runs(n_full + -(-remainders // max_length))
        remainder_pos = position - n_full[doc_idx]
        tokens_left = remainders[doc_idx] - remainder_pos * max_length
        lengths = np.where(
            remainder_pos < 0, capacity, np.minimum(max_length, tokens_left)
        )
        remainder_pieces = np.flatnonzero(remainder_pos >= 0)
        windows = fill_windows(
            lengths[remainder_pieces].tolist(), capacity, remainder_budget
        )
        if windows is not None:
            full_windows = np.flatnonzero(remainder_pos < 0)[:, None].tolist()
            return lengths, full_windows + [
                remainder_pieces[sorted(pieces)].tolist() for _, pieces in windows
            ]
        max_length //= 2


def _build_pieces_batch(
    doc_ids: pa.Array,
    ids: RaggedArray,
    lengths: np.ndarray,
    windows: list[list[int]],
    first_id: int,
) -> pa.RecordBatch:
    pieces = RaggedArray.of_lengths(ids.values, lengths)
    doc_idx = np.searchsorted(ids.offsets, pieces.starts, side="right") - 1
    order = np.fromiter(chain.from_iterable(windows), np.int64)
    window_idx, position = enumerate_runs(np.fromiter(map(len, windows), np.int64))
    pool_offsets = np.cumsum(lengths[order]) - lengths[order]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx[order]),
            "start": (pieces.starts - ids.starts[doc_idx])[order],
            "length": lengths[order],
            "doc_tokens": ids.lengths[doc_idx[order]],
            "sequence_id": first_id + window_idx,
            "offset": pool_offsets - pool_offsets[np.arange(len(order)) - position],
            "ids": pieces.to_binary().take(order),
        }
    )
