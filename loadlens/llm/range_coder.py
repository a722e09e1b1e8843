"""An adaptive, context-mixing range coder for one block of token ids.

Each id is coded with a mixture of three models: the frequencies of all ids so far (order 0), a
prediction from the previous id (order 1), and a prediction from the previous two ids (order 2).
The mixture weights are also learned, and depend on how accurate the two predictions have been.
Every block starts from an empty model, so blocks can be decoded independently.

A block is split into *lanes* that advance in lockstep and share the model, each with its own coder
state. One step thus codes thousands of ids in a few vectorized operations, using integer arithmetic.
"""

from __future__ import annotations

import struct

import numpy as np

MAX_VOCAB_SIZE = 2**19

_LANE_LENGTH = 512
_WEIGHT_BITS, _FREQUENCY_BITS = 10, 20
_TOTAL_BITS = _WEIGHT_BITS + _FREQUENCY_BITS
_PAIR_SLOTS, _PAIR_MULTIPLIER = 2**18, 40503
_TRUST_BITS = 4
_MOST_TRUST = 15
_TRUST_PER_HIT = 6
_WORD_MODULUS = 2**32

# Token count and vocabulary size. The per-lane word counts and the code words follow the header.
_HEADER_FORMAT = "<II"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def compress(ids: np.ndarray) -> bytes:
    """Range-encode a non-empty array of token ids, all below ``MAX_VOCAB_SIZE``."""
    vocab_size = int(ids.max()) + 1
    if vocab_size > MAX_VOCAB_SIZE:
        raise ValueError(f"token ids must be below {MAX_VOCAB_SIZE}")
    n_lanes, n_steps = _lane_shape(len(ids))
    padded = np.zeros(n_lanes * n_steps, np.int32)
    padded[: len(ids)] = ids

    model = _MixtureModel(vocab_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    carry = np.zeros(n_lanes, bool)
    words = np.empty((n_steps + 2, n_lanes), np.uint32)
    carries = np.zeros(words.shape, bool)
    is_emitted = np.ones(words.shape, bool)
    for step, step_ids in enumerate(
        np.ascontiguousarray(padded.reshape(n_lanes, n_steps).T)
    ):
        start, size = model.advance(step_ids)
        scale = width >> _TOTAL_BITS
        low_delta = scale * start
        low += low_delta
        carry |= low < low_delta
        width = scale * size
        needs_renorm = width < _WORD_MODULUS
        words[step], carries[step], is_emitted[step] = low >> 32, carry, needs_renorm
        shift = needs_renorm * np.uint64(32)
        low <<= shift
        width <<= shift
        carry &= ~needs_renorm
    words[-2], carries[-2], words[-1] = low >> 32, carry, low

    indices = np.flatnonzero(is_emitted.T)
    code_words = _propagate_carries(
        words.T.ravel()[indices], carries.T.ravel()[indices]
    )
    word_counts = is_emitted.sum(axis=0).astype("<u2")
    header = struct.pack(_HEADER_FORMAT, len(ids), vocab_size)
    return header + word_counts.tobytes() + code_words.astype("<u4").tobytes()


def decompress(data: bytes) -> np.ndarray:
    """Decode the output of :func:`compress` back into token ids."""
    n_tokens, vocab_size = struct.unpack_from(_HEADER_FORMAT, data)
    n_lanes, n_steps = _lane_shape(n_tokens)
    word_counts = np.frombuffer(data, "<u2", n_lanes, _HEADER_BYTES).astype(np.int64)
    words = np.frombuffer(data, "<u4", offset=_HEADER_BYTES + 2 * n_lanes).copy()
    cursor = np.cumsum(word_counts) - word_counts + 2

    model = _MixtureModel(vocab_size, n_lanes)
    code_offset = words[cursor - 2].astype(np.uint64) << 32 | words[cursor - 1]
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    decoded = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in decoded:
        scale = width >> _TOTAL_BITS
        step_ids[:] = model.ids_at((code_offset // scale).astype(np.int32))
        start, size = model.advance(step_ids)
        code_offset -= scale * start
        width = scale * size
        needs_renorm = width < _WORD_MODULUS
        shift = needs_renorm * np.uint64(32)
        code_offset = (
            code_offset << shift | words.take(cursor, mode="clip") * needs_renorm
        )
        width <<= shift
        cursor += needs_renorm
    return decoded.T.ravel()[:n_tokens].view(np.uint32)


class _MixtureModel:
    """Per-lane probability distribution of the next id, as integer intervals out of 2^30.

    Intervals are ordered by id and sized by weighted frequency. The intervals of the two predicted
    ids begin with a bonus, the weight of their order. Arrays with two rows are for orders 1 and 2.
    """

    def __init__(self, vocab_size: int, n_lanes: int) -> None:
        self._alphabet = vocab_size
        self._id_counts = np.ones(vocab_size, np.int64)
        self._successors = np.zeros(vocab_size + _PAIR_SLOTS, np.int32)
        self._contexts = np.repeat([[0], [vocab_size]], n_lanes, axis=1)
        # Hit counts per order, keyed by each prediction's confidence and whether the two agree.
        self._credits = np.tile([8, 1, 1], (2 << 2 * _TRUST_BITS, 1))
        self._recent_ids: list[np.ndarray] = []
        self._recent_credits: list[np.ndarray] = []
        self._step = 0
        self._reweigh()
        self._predict()

    def ids_at(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each point (an inverse CDF lookup)."""
        if self._id_of_slot is None:
            self._id_of_slot = np.arange(self._alphabet, dtype=np.int32).repeat(
                self._frequencies
            )
        bonus_starts = self._weight * _take_unchecked(self._starts, self._guesses)
        is_swapped = self._guesses[1] < self._guesses[0]
        bonus_starts[0] += self._bonuses[1] * is_swapped
        bonus_starts[1] += self._bonuses[0] * ~is_swapped
        bonus_below = np.minimum(np.maximum(points - bonus_starts, 0), self._bonuses)
        slots = ((points - bonus_below[0] - bonus_below[1]) / self._weight).astype(
            np.intp
        )
        return self._id_of_slot.take(slots, mode="clip")

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size for ``ids``, and update the model for the next step."""
        is_hit = self._guesses == ids
        bonus_below = self._bonuses * (self._guesses < ids)
        hit_bonus = self._bonuses * is_hit
        indices = ids.astype(np.intp)
        start = (
            self._weight * _take_unchecked(self._starts, indices)
            + bonus_below[0]
            + bonus_below[1]
        )
        size = (
            self._weight * _take_unchecked(self._frequencies, indices)
            + hit_bonus[0]
            + hit_bonus[1]
        )

        self._learn_successors(ids, is_hit)
        self._step += 1
        if self._step <= _LANE_LENGTH // 2:
            self._recent_ids.append(indices)
            highest_hit_order = np.maximum(is_hit[0], is_hit[1] * np.uint8(2))
            self._recent_credits.append(self._situations * 3 + highest_hit_order)
            if self._step.bit_count() == 1:
                self._reweigh()
        pair_hashes = self._contexts[0] * _PAIR_MULTIPLIER + indices
        self._contexts[0], self._contexts[1] = indices, self._alphabet + (
            pair_hashes & _PAIR_SLOTS - 1
        )
        self._predict()
        return start.astype(np.uint64), size.astype(np.uint64)

    def _predict(self) -> None:
        entries = _take_unchecked(self._successors, self._contexts)
        self._guesses, self._trust = entries >> _TRUST_BITS, entries & _MOST_TRUST
        packed_confidence = self._trust[0] << _TRUST_BITS | self._trust[1]
        predictions_agree = self._guesses[0] == self._guesses[1]
        self._situations = (packed_confidence * 2 + predictions_agree).astype(np.intp)
        weights = _take_unchecked(self._weights, self._situations)
        self._weight, self._bonuses = weights[0], weights[1:] << _FREQUENCY_BITS

    def _learn_successors(self, ids: np.ndarray, is_hit: np.ndarray) -> None:
        """Raise confidence on a hit and decrement it on a miss. Below zero, predict the observed id."""
        confidence = np.minimum(
            self._trust + is_hit * np.int32(_TRUST_PER_HIT + 1) - 1, _MOST_TRUST
        )
        predictions = self._guesses + (ids - self._guesses) * (confidence < 0)
        entries = predictions << _TRUST_BITS | np.maximum(confidence, 0)
        # When several lanes share a context, the last write wins.
        self._successors[self._contexts.ravel()] = entries.ravel()

    def _reweigh(self) -> None:
        """Recompute frequencies and weights. Called each time the number of ids seen doubles."""
        if self._recent_ids:
            ids = np.concatenate(self._recent_ids)
            hit_indices = np.concatenate(self._recent_credits)
            self._id_counts += 64 * np.bincount(ids, minlength=self._alphabet)
            self._credits += np.bincount(
                hit_indices, minlength=self._credits.size
            ).reshape(-1, 3)
            self._recent_ids, self._recent_credits = [], []
        self._frequencies = _quantize_counts(self._id_counts, _FREQUENCY_BITS)
        self._starts = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._weights = np.ascontiguousarray(
            _quantize_counts(self._credits, _WEIGHT_BITS).T
        )
        self._id_of_slot = None


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather entries at indices known to be valid. Skipping the bounds check halves the run time."""
    return table.take(indices, axis=-1, mode="wrap")


def _quantize_counts(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale counts along the last axis so that each is at least 1 and they sum to at most 2^bits."""
    budget = 2**bits - counts.shape[-1]
    return (1 + counts * budget // counts.sum(axis=-1, keepdims=True)).astype(np.int32)


def _lane_shape(n_tokens: int) -> tuple[int, int]:
    n_lanes = -(-n_tokens // _LANE_LENGTH)
    return n_lanes, -(-n_tokens // n_lanes)


def _propagate_carries(words: np.ndarray, carries: np.ndarray) -> np.ndarray:
    """Add each carry to the preceding word. Each lane's code is below 1, so no carry crosses lanes."""
    target_indices = np.flatnonzero(carries) - 1
    while len(target_indices):
        words[target_indices] += 1
        target_indices = target_indices[words[target_indices] == 0] - 1
    return words
