"""Near-duplicate removal using a multi-index Hamming join of b-bit MinHash signatures.

A signature keeps 8 bits of each of 128 MinHash values and is split into 16 chunks of 8 symbols.
By the pigeonhole principle, signatures that differ in fewer than 16 * (e + 1) symbols have a chunk
with at most e mismatches. Each chunk is indexed once for every way to mask e of its symbols, so all
such pairs are guaranteed to share a bucket. Allowing one mismatch covers Hamming distances up to
31, while a similarity of 0.8 gives an average distance of 26. More distant pairs that share a
bucket are also verified, so the false negative rate is about 1 in 70,000 at a similarity of exactly
0.8, and about 1 in 30 million at 0.85.

Each document is represented by its distinct shingles of ``width`` words, after ASCII lowercasing; a
shorter document yields one shingle. Texts are never truncated. A text that is null or has no words
has an empty set and matches nothing. Rows that share a ``doc_id`` are each compared by their own
text. A row with a null id represents a cluster only if no member has an id. Empty input produces
empty output.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from loadlens.execution import materialize
from loadlens.llm.buckets import SIGNATURE_LENGTH, LshIndex
from loadlens.llm.linking import link_documents, origin, split_by_bitmap_filter
from loadlens.llm.shingles import deterministic_random_values, mix64
from loadlens.operators.joins import look_up

_SYMBOLS_PER_CHUNK = 8
_NUM_CHUNKS = SIGNATURE_LENGTH // _SYMBOLS_PER_CHUNK


def find_duplicate_clusters(
    docs: DataFrame, width: int = 5, least_percent: int = 80, sure_distance: int = 31
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Documents are linked if their Jaccard similarity is at least ``least_percent`` percent.
    ``component_id`` is the smallest id in the connected component, and rows with that id are kept.
    Signatures within Hamming distance ``sure_distance`` are always compared; increase it for
    thresholds below 80 percent. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    doc_id = col("origin.doc_id")
    component_id = col("leader.doc_id")
    return link_documents(
        docs, build_hamming_index(sure_distance), width, least_percent
    ).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_duplicates(
    docs: DataFrame, width: int = 5, least_percent: int = 80, sure_distance: int = 31
) -> DataFrame:
    """Keep one row per cluster from :func:`find_duplicate_clusters`, with all columns unchanged.

    The row with the smallest id is kept, and only once if it is repeated. Rows that the bitmap
    filter shows are neither dropped nor repeated bypass the shuffle.
    """
    clusters = link_documents(
        docs, build_hamming_index(sure_distance), width, least_percent
    )
    is_leader = (col("origin") == col("leader")).alias("stays")
    counts = clusters.groupBy("origin", is_leader).count()
    affected = materialize(
        counts.filter(~col("stays") | (col("count") > 1)).drop("count")
    )
    rows = docs.select(origin().alias("origin"), struct("*").alias("row"))
    candidates, unaffected = split_by_bitmap_filter(rows, affected)
    retained = look_up(
        candidates, affected.filter(~col("stays")), ["origin"], "left_anti"
    )
    return unaffected.union(retained.dropDuplicates(["origin"])).select("row.*")


def build_hamming_index(sure_distance: int) -> LshIndex:
    """Build an index in which signatures within Hamming distance ``sure_distance`` share a key."""
    max_mismatches = sure_distance // _NUM_CHUNKS
    if not 0 <= max_mismatches < _SYMBOLS_PER_CHUNK:
        raise ValueError(f"sure_distance must be from 0 to {SIGNATURE_LENGTH - 1}")
    masked_positions = combinations(range(_SYMBOLS_PER_CHUNK), max_mismatches)
    masks = ~np.array(
        [sum(0xFF << 8 * pos for pos in combo) for combo in masked_positions], np.uint64
    )
    salts = deterministic_random_values(_NUM_CHUNKS * len(masks)).reshape(
        _NUM_CHUNKS, len(masks)
    )

    def compute_bucket_keys(signatures: np.ndarray) -> np.ndarray:
        chunks = signatures.view("<u8")
        return mix64((chunks[:, :, None] & masks) + salts).reshape(len(signatures), -1)

    return LshIndex("u1", compute_bucket_keys)
