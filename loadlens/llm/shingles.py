"""Vectorized word hashing, shingling and MinHash signatures for batches of texts.

Texts are split on ASCII whitespace, and A to Z are lowercased. Each word or shingle is represented
by a 64-bit hash.
"""

from __future__ import annotations

import numpy as np

from loadlens.llm.batches import RaggedArray, enumerate_runs

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def deterministic_random_values(count: int) -> np.ndarray:
    """Return pseudorandom 64-bit integers that are the same on every machine and NumPy version."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA)


def ascii_lowercase(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters A to Z in a byte array."""
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)


def word_hashes(texts: RaggedArray) -> RaggedArray:
    """Return the word hashes of each text, in order."""
    data = texts.values
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    hashes = _span_hashes(ascii_lowercase(data), starts, lengths)
    return RaggedArray(hashes, np.searchsorted(starts, texts.offsets))


def shingle_sets(words: RaggedArray, shingle_size: int) -> RaggedArray:
    """Return each text's sorted, distinct shingle hashes. A shorter, non-empty text has just one."""
    lengths = words.lengths
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], shingle_size - 1), 0)
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * _GOLDEN_GAMMA + padded[offset : offset + len(hashes)]
    shingle_counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    text_index, position = enumerate_runs(shingle_counts)
    shingle_hashes = mix64(
        hashes[words.starts[text_index] + text_index * (shingle_size - 1) + position]
    )
    return _deduplicate_rows(RaggedArray.of_lengths(shingle_hashes, shingle_counts))


def min_hashes(sets: RaggedArray, n_permutations: int) -> np.ndarray:
    """Compute each set's MinHash signature, with one column per random permutation.

    Each permutation is ``a * x + b`` modulo 2^64 on 32-bit keys, a strongly universal family. Two
    sets match in a column with probability equal to their Jaccard similarity. Empty sets get zeros.
    """
    is_nonempty = sets.lengths > 0
    starts = sets.starts[is_nonempty]
    keys = sets.values >> 32
    min_values = np.zeros((n_permutations, len(sets)), np.uint64)
    permuted = np.empty_like(keys)
    for row, (multiplier, increment) in zip(
        min_values,
        deterministic_random_values(2 * n_permutations).reshape(n_permutations, 2),
    ):
        np.multiply(keys, multiplier | 1, out=permuted)
        permuted += increment
        row[is_nonempty] = np.minimum.reduceat(permuted, starts)
    return mix64(np.ascontiguousarray(min_values.T))


def _span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte span in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    chunk_counts = (lengths + 7) >> 3
    span_index, chunk_index = enumerate_runs(chunk_counts)
    remaining_bytes = lengths[span_index] - 8 * chunk_index
    excess_bits = (np.maximum(8 - remaining_bytes, 0) * 8).view(np.uint64)
    chunks = uint64_windows[starts[span_index] + 8 * chunk_index] << excess_bits
    chunk_hashes = mix64(chunks + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA)
    return np.diff(
        np.cumsum(chunk_hashes)[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0)
    )


def _deduplicate_rows(rows: RaggedArray) -> RaggedArray:
    for row in rows:
        row.sort()
    is_first = np.ones(len(rows.values) + 1, bool)
    is_first[1:-1] = rows.values[1:] != rows.values[:-1]
    is_first[rows.offsets] = True
    return RaggedArray.of_lengths(rows.values[is_first[:-1]], rows.sums(is_first[:-1]))
