"""Per-worker cache of token ids for previously encoded words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_EMPTY_BINARY_ARRAY = pa.array([], pa.binary())


class WordCache:
    """Caches words and their packed token ids in Arrow arrays, using a quarter of a dict's memory.

    Once it exceeds ``most_bytes``, everything except the initial ``words`` and ``ids`` is evicted.
    """

    def __init__(
        self,
        most_bytes: int,
        words: pa.Array = _EMPTY_BINARY_ARRAY,
        ids: pa.Array = _EMPTY_BINARY_ARRAY,
    ):
        self._most_bytes = most_bytes
        self._batches = [pa.record_batch({"word": words, "ids": ids})]

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return token ids for ``words``, which must be distinct, calling ``encode`` on misses."""
        if sum(batch.nbytes for batch in self._batches) > self._most_bytes:
            del self._batches[1:]
        cached = pa.Table.from_batches(self._batches)
        indices = pc.index_in(cached["word"], words)
        hit_indices = np.asarray(indices.drop_null(), np.int64)
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        id_arrays = cached["ids"].filter(indices.is_valid()).chunks
        if len(new_words := words.filter(is_miss)):
            id_arrays.append(encode(new_words))
            self._batches.append(
                pa.record_batch({"word": new_words, "ids": id_arrays[-1]})
            )
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, np.flatnonzero(is_miss)])] = np.arange(
            len(words)
        )
        return pa.concat_arrays([_EMPTY_BINARY_ARRAY, *id_arrays]).take(order)
