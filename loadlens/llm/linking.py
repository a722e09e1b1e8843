"""Cluster documents with similar shingle sets using an LSH index over MinHash signatures.

Documents with identical sets are collapsed into one *node* before any comparison. Nodes that share
an LSH bucket are candidates, and every edge is verified against the full sets. Only the texts of
candidate nodes are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from loadlens.execution import materialize, materialize_with_cleanup
from loadlens.llm import buckets, components, crowds
from loadlens.llm.batches import RaggedArray, rows_to_binary, split_text_batches
from loadlens.llm.shingles import min_hashes, shingle_sets, word_hashes
from loadlens.operators.joins import look_up

_ORIGIN_TYPE = "struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>"
_BITMAP_WORDS = 2**20
_FIRST_QUOTA = 4


def origin() -> Column:
    """Return a key that identifies a row's document. Keys sort by ``doc_id``, with nulls last."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def compute_shingles(texts: pa.Array, width: int) -> RaggedArray:
    return shingle_sets(word_hashes(RaggedArray.from_binary(texts)), width)


def link_documents(
    docs: DataFrame, index: buckets.LshIndex, width: int, least_percent: int
) -> DataFrame:
    """Return each row's ``origin``, ``n_shingles`` and ``leader``, its cluster's minimum origin."""
    if width < 1 or not 0 < least_percent <= 100:
        raise ValueError("width must be positive, and least_percent from 1 to 100")
    build_clusters = partial(_assign_clusters, docs, index, width, least_percent)
    return materialize_with_cleanup(docs.sparkSession, build_clusters)


def split_by_bitmap_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``keys_df`` on ``origin``.

    ``rows`` is not shuffled: the filter is a broadcast bitmap of at most ``_BITMAP_WORDS`` rows,
    regardless of corpus size. The fuller it is, the more false positives it leaves to an exact join.
    """
    word = pmod(xxhash64("origin"), lit(_BITMAP_WORDS)).alias("word")
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash("origin"), lit(64))
    )
    bitmap = keys_df.groupBy(word).agg(bit_or(bit).alias("bits"))
    joined = rows.select("*", word).join(broadcast(bitmap), "word", "left")
    is_set = zeroifnull("bits").bitwiseAND(bit) != 0
    return joined.filter(is_set).select(*rows.columns), joined.filter(~is_set).select(
        *rows.columns
    )


def _assign_clusters(
    docs: DataFrame, index: buckets.LshIndex, width: int, least_percent: int
) -> DataFrame:
    signatures = materialize(_compute_signatures(docs, index, width))
    nodes = materialize(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("origin").alias("origin"), first("signature").alias("signature"))
        .withColumn("node", monotonically_increasing_id())
    )
    forest = _build_component_forest(docs, nodes, index, width, least_percent)
    node_roots = components.replace_with_roots(nodes.drop("signature"), forest, "node")
    leaders = node_roots.groupBy("node").agg(F.min("origin").alias("leader"))
    clusters = look_up(node_roots, leaders, ["node"]).select("digest", "leader")
    return look_up(signatures, clusters, ["digest"], "left").select(
        "origin", "n_shingles", coalesce("leader", "origin").alias("leader")
    )


def _build_component_forest(
    docs: DataFrame,
    nodes: DataFrame,
    index: buckets.LshIndex,
    width: int,
    least_percent: int,
) -> DataFrame:
    shared_buckets = materialize(buckets.find_shared_buckets(nodes, index))
    candidates = nodes.join(
        shared_buckets.select("node").distinct(), "node", "left_semi"
    )
    sets = materialize(
        _load_shingle_sets(
            docs, materialize(candidates.select("node", "origin")), width
        )
    )

    hub_edges = _confirmed(
        buckets.generate_hub_pairs(shared_buckets), sets, least_percent
    )
    forest = components.compress_paths(hub_edges.toDF("node", "parent"))

    def assign_groups(members: DataFrame) -> DataFrame:
        singletons = members.withColumn("group", col("node"))
        return materialize(components.replace_with_roots(singletons, forest, "group"))

    # Reprocess each bucket with a larger quota until none of its pairs is deferred.
    mixed_buckets = crowds.split_skewed_buckets(
        assign_groups(shared_buckets), sets, least_percent
    )
    pending, quota = mixed_buckets, _FIRST_QUOTA
    while True:
        members = assign_groups(pending)
        pairs = materialize(
            buckets.generate_remaining_pairs(members, sets, least_percent, quota)
        )
        edges = _confirmed(pairs.select("one", "other").distinct(), sets, least_percent)
        forest = components.merge_components(forest, edges)
        pending_keys = pairs.select(col("unsettled").alias("key")).dropna()
        if pending_keys.isEmpty():
            return forest
        pending = look_up(mixed_buckets, pending_keys.distinct(), ["key"], "left_semi")
        quota = 4 * quota


def _compute_signatures(
    docs: DataFrame, index: buckets.LshIndex, width: int
) -> DataFrame:
    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = compute_shingles(batch["text"], width)
            signatures = min_hashes(sets, buckets.SIGNATURE_LENGTH).astype(
                index.symbol_type
            )
            yield pa.record_batch(
                {
                    "origin": batch["origin"],
                    "n_shingles": sets.lengths,
                    "digest": [
                        hashlib.blake2b(shingles, digest_size=16).digest()
                        for shingles in sets
                    ],
                    "signature": rows_to_binary(signatures),
                }
            )

    schema = (
        f"origin {_ORIGIN_TYPE}, n_shingles bigint, digest binary, signature binary"
    )
    return docs.select(origin().alias("origin"), "text").mapInArrow(
        minhash_batches, schema
    )


def _load_shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Rescan the documents to compute the full ``shingles`` of the given nodes."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = compute_shingles(batch["text"], width)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "size": sets.lengths,
                    "parity": list(map(buckets.parity, sets)),
                    "shingles": RaggedArray(
                        sets.values.view(np.int64), sets.offsets
                    ).to_lists(),
                }
            )

    texts, _ = split_by_bitmap_filter(
        docs.select(origin().alias("origin"), "text"), nodes
    )
    node_texts = texts.dropDuplicates(["origin"]).join(nodes, "origin").drop("origin")
    schema = "node bigint, size bigint, parity binary, shingles array<bigint>"
    return node_texts.mapInArrow(shingle_batches, schema)


def _confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Return the (``one``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""
    for side in ("one", "other"):
        pairs = look_up(
            pairs, sets.select("node", "shingles").toDF(side, f"{side}_set"), [side]
        )
    intersection_size = size(array_intersect("one_set", "other_set")).cast("bigint")
    total_size = size("one_set").cast("bigint") + size("other_set")
    # Rearranged Jaccard test, using union size = total_size - intersection_size.
    is_similar = (100 + least_percent) * intersection_size >= least_percent * total_size
    return pairs.filter(is_similar).select("one", "other")
