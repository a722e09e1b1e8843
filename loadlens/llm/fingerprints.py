"""MinHash fingerprints: short strings that can be stored and compared without the original texts.

A fingerprint holds 16 bits of the minimum shingle hash for each of 128 universal hash functions. It
depends only on the text's shingle set, so identical texts have identical fingerprints across runs.
Texts are never truncated, and a text with fewer words than the shingle width forms one shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    lit,
    sequence,
    substring,
    unhex,
)

from loadlens.llm.batches import split_text_batches
from loadlens.llm.buckets import SIGNATURE_LENGTH, LshIndex
from loadlens.llm.expressions import bind_once
from loadlens.llm.linking import link_documents, compute_shingles
from loadlens.llm.shingles import deterministic_random_values, min_hashes, mix64

_SYMBOL_TYPE, _SYMBOL_BYTES = "<u2", 2


def fingerprint(text: Column | str, shingle_width: int = 5) -> Column:
    """Return a text's hex-encoded fingerprint, or all zeros if the text is null or has no words."""

    @arrow_udf("string")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        batches = split_text_batches([pa.record_batch({"text": texts})])
        hashes = (
            min_hashes(compute_shingles(batch["text"], shingle_width), SIGNATURE_LENGTH)
            for batch in batches
        )
        signatures = (
            signature for matrix in hashes for signature in matrix.astype(_SYMBOL_TYPE)
        )
        return pa.array(
            [signature.tobytes().hex() for signature in signatures], pa.string()
        )

    return fingerprint_texts(text)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of positions at which two fingerprints match, or null if either is null.

    This estimates the Jaccard similarity of the shingle sets with a standard error below 0.045.
    """
    starts = sequence(lit(1), lit(SIGNATURE_LENGTH * _SYMBOL_BYTES), lit(_SYMBOL_BYTES))

    def match_fraction(pair: Column) -> Column:
        def matches_at(start: Column) -> Column:
            left_hash, right_hash = (
                substring(pair[side], start, _SYMBOL_BYTES) for side in (0, 1)
            )
            return (left_hash == right_hash).cast("int")

        return (
            aggregate(starts, lit(0), lambda count, start: count + matches_at(start))
            / SIGNATURE_LENGTH
        )

    return bind_once(array(unhex(left), unhex(right)), match_fraction)


def cluster_documents(
    docs: DataFrame,
    shingle_width: int = 5,
    threshold_percent: int = 80,
    band_values: int = 5,
) -> DataFrame:
    """Cluster near-duplicate documents, returning each row's ``doc_id`` and ``class_id``.

    ``class_id`` is the smallest ID in the document's connected component of matches. Documents
    match if their fingerprints share a band of ``band_values`` hashes and the Jaccard similarity of
    their full shingle sets is at least ``threshold_percent``. With the defaults, the false negative
    rate for a pair exactly at the threshold is about 1 in 20,000. A text with no words matches
    nothing. Duplicate rows are preserved, a cluster with only null IDs has a null ``class_id``,
    extra columns are ignored, and empty input yields no rows.
    """
    linked_docs = link_documents(
        docs, build_band_index(band_values), shingle_width, threshold_percent
    )
    return linked_docs.select("origin.doc_id", col("leader.doc_id").alias("class_id"))


def build_band_index(band_values: int) -> LshIndex:
    """Build an LSH index in which fingerprints share a bucket key if an entire band matches."""
    if not 1 <= band_values <= SIGNATURE_LENGTH:
        raise ValueError(f"band_values must be from 1 to {SIGNATURE_LENGTH}")
    num_bands = SIGNATURE_LENGTH // band_values

    def hash_bands(signatures: np.ndarray) -> np.ndarray:
        hashes = deterministic_random_values(num_bands)
        for offset in range(band_values):
            hashes = mix64(
                hashes + signatures[:, offset : num_bands * band_values : band_values]
            )
        return hashes

    return LshIndex(_SYMBOL_TYPE, hash_bands)
