"""Generate near-duplicate candidate pairs from the LSH buckets of MinHash signatures.

A skewed bucket may hold a third of the corpus, so its pairs are never fully enumerated. Each member
is first compared with one central *hub*, which connects a cluster of near duplicates with one check
per member. Only members that remain in different groups are then compared, in tiles of bounded
size, and each task emits only the most likely pairs. These usually merge the groups, making the
other comparisons unnecessary. Buckets with many such members are first split by
:mod:`loadlens.llm.crowds`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    mode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from loadlens.execution import get_shuffle_partitions
from loadlens.llm.batches import RaggedArray, enumerate_runs
from loadlens.operators.joins import look_up

SIGNATURE_LENGTH = 128

_NODES_PER_SHARD = 8192
_TILE_SIDE = 512
_NO_NODE = -1


@dataclass(frozen=True)
class LshIndex:
    """Defines how signatures are stored and assigned to LSH buckets.

    A signature has ``SIGNATURE_LENGTH`` MinHash values truncated to ``symbol_type``. ``keys`` maps
    a matrix with one signature per row to a matrix of their 64-bit bucket keys.
    """

    symbol_type: str
    keys: Callable[[np.ndarray], np.ndarray]

    def signatures(self, serialized: pa.Array) -> np.ndarray:
        return RaggedArray.from_binary(serialized, self.symbol_type).values.reshape(
            -1, SIGNATURE_LENGTH
        )


def find_shared_buckets(nodes: DataFrame, index: LshIndex) -> DataFrame:
    """Return ``key`` and ``node`` for each bucket key of a ``signature`` that nodes have in common.

    Nearly all keys are unique, so they are packed into arrays and shuffled by shard. A key that
    repeats within a batch is already known to be shared. To avoid skew from hot keys, its members
    are spread evenly across shards and the key's own shard receives only a marker.
    """
    num_shards = max(
        4 * get_shuffle_partitions(nodes.sparkSession),
        nodes.count() // _NODES_PER_SHARD,
    )

    def shard_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = index.keys(index.signatures(batch["signature"])).view(np.int64)
            node_ids = np.repeat(batch["node"].to_numpy(), keys.shape[1])
            keys = keys.ravel()
            is_dup = _duplicate_mask(keys)
            shared_keys = keys[is_dup]
            markers = np.unique(keys[is_dup])
            yield _build_shard_batch(
                shared_keys,
                node_ids[is_dup],
                node_ids[is_dup] % num_shards,
                is_shared=True,
            )
            unique_keys = np.concatenate([keys[~is_dup], markers])
            unique_key_nodes = np.concatenate(
                [node_ids[~is_dup], np.full(len(markers), _NO_NODE)]
            )
            yield _build_shard_batch(
                unique_keys, unique_key_nodes, unique_keys % num_shards, is_shared=False
            )

    def filter_shared_keys(shard: pa.Table) -> pa.Table:
        keys = RaggedArray.from_lists(shard["keys"])
        node_ids = RaggedArray.from_lists(shard["nodes"])
        known_shared = np.repeat(np.asarray(shard["is_shared"]), keys.lengths)
        mask = (known_shared | _duplicate_mask(keys.values)) & (
            node_ids.values != _NO_NODE
        )
        return pa.table({"key": keys.values[mask], "node": node_ids.values[mask]})

    schema = "shard bigint, is_shared boolean, keys array<bigint>, nodes array<bigint>"
    sharded = nodes.select("node", "signature").mapInArrow(shard_keys, schema)
    return sharded.groupBy("shard").applyInArrow(
        filter_shared_keys, "key bigint, node bigint"
    )


def generate_hub_pairs(buckets: DataFrame) -> DataFrame:
    """Return at most one pair per node (``one``), with its buckets' most frequent hub (``other``).

    A bucket's hub is the member whose buckets have the largest total size, which is the most
    central text of a cluster. A hub outranks the other members, so the pairs form a forest.
    """
    with_sizes = look_up(buckets, buckets.groupBy("key").count(), ["key"])
    node_scores = with_sizes.groupBy("node").agg(
        F.sum("count").alias("company"), collect_list("key").alias("keys")
    )
    hubs = (
        node_scores.select(
            explode("keys").alias("key"), struct("company", "node").alias("rank")
        )
        .groupBy("key")
        .agg(F.max("rank")["node"].alias("leader"))
    )
    non_hubs = look_up(buckets, hubs, ["key"]).filter(col("node") != col("leader"))
    return (
        non_hubs.groupBy("node")
        .agg(mode("leader", deterministic=True))
        .toDF("one", "other")
    )


def generate_remaining_pairs(
    members: DataFrame, sketches: DataFrame, min_similarity_percent: int, quota: int
) -> DataFrame:
    """Return candidate pairs (``one``, ``other``) that share a bucket but are in different groups.

    ``members`` has ``key``, ``node``, ``group`` and ``is_guest``; two guests need not be compared.
    ``sketches`` has the ``size`` and :func:`parity` sketch of each node's set. A tile emits at most
    ``quota`` pairs per member. If it is truncated, its pairs carry the bucket key in ``unsettled``.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _compare_tiles(batch, min_similarity_percent, quota)

    entry = struct("slice", "node", "group", "size", "parity")
    tiles = (
        look_up(_assign_tiles(members), sketches, ["node"])
        .groupBy("key", "low", "high")
        .agg(collect_list(entry).alias("entries"))
    )
    return tiles.mapInArrow(
        compare_batches, "one bigint, other bigint, unsettled bigint"
    ).distinct()


def parity(hashes: np.ndarray) -> bytes:
    """Build a set's parity sketch: four to eight bits per element, each element flipping one bit.

    The Hamming distance between two sketches is a lower bound, usually tight, on the size of the
    sets' symmetric difference. It prunes nearly all pairs just below a similarity threshold, with
    no false negatives.
    """
    num_bits = max(64, 1 << (4 * len(hashes) - 1).bit_length())
    flip_counts = np.bincount(
        (hashes & num_bits - 1).astype(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    order = np.argsort(keys)
    same_as_next = np.flatnonzero(np.diff(keys[order]) == 0)
    is_dup = np.zeros(len(keys), bool)
    is_dup[order[same_as_next]] = is_dup[order[same_as_next + 1]] = True
    return is_dup


def _build_shard_batch(
    keys: np.ndarray, nodes: np.ndarray, shard_ids: np.ndarray, is_shared: bool
) -> pa.RecordBatch:
    order = np.argsort(shard_ids)
    unique_shards, counts = np.unique(shard_ids, return_counts=True)
    return pa.record_batch(
        {
            "shard": unique_shards,
            "is_shared": np.full(len(unique_shards), is_shared),
            "keys": RaggedArray.of_lengths(keys[order], counts).to_lists(),
            "nodes": RaggedArray.of_lengths(nodes[order], counts).to_lists(),
        }
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Split buckets with multiple sides into slices and assign members to tiles (slice pairs).

    A ``side`` is one group, or all guests together. The largest (``main``) side need not be compared
    with itself, so the work scales with the number of ``outsiders``, the members of other sides.
    Their slices are numbered first, and a small bucket is a single slice. Buckets with identical
    members are deduplicated.
    """
    members = members.withColumn("side", when(~col("is_guest"), col("group")))
    side_stats = members.groupBy("key", "side").agg(
        count("*").alias("count"), bit_xor(xxhash64("node", "is_guest")).alias("roster")
    )
    mixed_buckets = (
        side_stats.groupBy("key")
        .agg(
            F.max(struct("count", "side")).alias("main"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            bit_xor("roster").alias("roster"),
        )
        .filter(col("outsiders") > 0)
        .groupBy("main", "outsiders", "roster")
        .agg(F.min("key").alias("key"))
    )
    is_small = col("outsiders") + col("main.count") <= _TILE_SIDE
    outsider_slices = ceil(col("outsiders") / _TILE_SIDE)
    main_slices = when(is_small, 0).otherwise(ceil(col("main.count") / _TILE_SIDE))
    is_outsider = is_small | ~col("side").eqNullSafe(col("main.side"))
    node_hash = xxhash64("node")
    slice_id = when(is_outsider, pmod(node_hash, outsider_slices)).otherwise(
        outsider_slices + pmod(node_hash, main_slices)
    )
    partner_ids = sequence(
        lit(0),
        when(is_outsider, outsider_slices + main_slices).otherwise(outsider_slices) - 1,
    )
    assignments = look_up(members, mixed_buckets, ["key"]).select(
        "key",
        "node",
        "group",
        slice_id.alias("slice"),
        explode(partner_ids).alias("partner"),
    )
    low = least("slice", "partner")
    high = greatest("slice", "partner")
    return assignments.select(
        "key", "node", "group", "slice", low.alias("low"), high.alias("high")
    )


def _compare_tiles(
    tiles: pa.RecordBatch, min_percent: int, quota: int
) -> Iterator[pa.RecordBatch]:
    entries = pa.RecordBatch.from_struct_array(pc.list_flatten(tiles["entries"]))
    slices, nodes, groups, sizes = (
        np.asarray(column) for column in entries.columns[:4]
    )
    parities = RaggedArray.from_binary(entries["parity"], np.uint64)
    lengths = parities.lengths
    counts = np.asarray(pc.list_value_length(tiles["entries"]))
    rows_by_tile = RaggedArray.of_lengths(np.arange(len(entries)), counts)

    tile_keys = (np.asarray(tiles[name]) for name in ("key", "low", "high"))
    for rows, key, low, high in zip(rows_by_tile, *tile_keys):
        left = rows[slices[rows] == low]
        right = rows[slices[rows] == high]
        group_predicate = np.less if low == high else np.not_equal
        left_indices, right_indices = np.nonzero(
            group_predicate.outer(groups[left], groups[right])
        )
        one = left[left_indices]
        other = right[right_indices]

        distances = _parity_distances(parities, lengths, one, other)
        total_sizes = sizes[one] + sizes[other]
        selected = np.flatnonzero(
            distances * (100 + min_percent) <= total_sizes * (100 - min_percent)
        )
        if is_truncated := len(selected) > quota * len(rows):
            selected = selected[np.argsort(distances[selected] / total_sizes[selected])]
            selected = selected[
                np.minimum(
                    _cumulative_counts(one[selected]),
                    _cumulative_counts(other[selected]),
                )
                < quota
            ]
        if len(selected):
            pairs = np.sort([nodes[one[selected]], nodes[other[selected]]], axis=0)
            truncated_keys = pa.repeat(
                pa.scalar(key if is_truncated else None, pa.int64()), len(selected)
            )
            yield pa.record_batch(
                {"one": pairs[0], "other": pairs[1], "unsettled": truncated_keys}
            )


def _cumulative_counts(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    prior_counts = np.empty(len(values), np.int64)
    counts = np.unique(values, return_counts=True)[1]
    prior_counts[np.argsort(values, kind="stable")] = enumerate_runs(counts)[1]
    return prior_counts


def _parity_distances(
    parities: RaggedArray, lengths: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return each pair's Hamming distance, XOR-folding the longer sketch to the shorter length."""
    distances = np.zeros(len(one), np.int64)
    min_lengths = np.minimum(lengths[one], lengths[other])
    for length in set(min_lengths.tolist()):
        pairs = np.flatnonzero(min_lengths == length)
        rows, inverse = np.unique([one[pairs], other[pairs]], return_inverse=True)
        sketches = (
            parities.values[parities.offsets[row] : parities.offsets[row + 1]]
            for row in rows
        )
        folded = np.array(
            [np.bitwise_xor.reduce(sketch.reshape(-1, length)) for sketch in sketches]
        )
        inverse = inverse.reshape(2, -1)
        chunk_size = max(1, 2**16 // length)
        for start in range(0, len(pairs), chunk_size):
            left, right = inverse[:, start : start + chunk_size]
            bit_counts = np.bitwise_count(folded[left] ^ folded[right])
            distances[pairs[start : start + chunk_size]] = bit_counts.sum(axis=1)
    return distances
