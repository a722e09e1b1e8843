"""Split skewed buckets, in which many texts are close to a cluster but do not belong to it.

Comparing every such outsider with every cluster member would be quadratic in the cluster size.
Instead, the nodes in skewed buckets are re-bucketed by their rarest shingles and their set sizes,
following the prefix and positional filters of Xiao et al. (2008). No pair that meets the threshold
is lost, and each outsider is compared only with the few nodes that differ in the same way.

Shingles are sorted by ascending frequency. The intersection of two sets lies entirely within their
suffixes starting at the first shared shingle. The suffix length at a shingle therefore bounds the
size of the largest set that can first match there.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loadlens.execution import materialize
from loadlens.operators.joins import look_up

# A bucket with at most this many nodes outside its largest group needs only a bounded number of
# comparisons per member.
_OUTSIDER_THRESHOLD = 64

# Maximum ratio between the sizes of two sets in the same size class.
_SIZE_CLASS_RATIO = 1.005


def split_skewed_buckets(
    members: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return replacement buckets for ``members`` as ``key``, ``node`` and ``is_guest`` rows.

    ``members`` has ``key``, ``node`` and ``group`` columns, and ``shingle_sets`` has each node's
    ``shingles`` and their ``size``. Similar nodes from different groups that shared an input bucket
    also share an output bucket, in which ``is_guest`` is false for at least one of them. Buckets
    containing a single group are dropped.
    """
    outsider_counts = materialize(
        members.groupBy("key", "group")
        .count()
        .groupBy("key")
        .agg((F.sum("count") - F.max("count")).alias("outsiders"))
        .filter(col("outsiders") > 0)
    )
    is_skewed = col("outsiders") > _OUTSIDER_THRESHOLD
    multi_group_buckets = look_up(members, outsider_counts, ["key"])
    unskewed_buckets = multi_group_buckets.filter(~is_skewed).select(
        "key", "node", lit(False).alias("is_guest")
    )
    if outsider_counts.filter(is_skewed).isEmpty():
        return unskewed_buckets
    skewed_nodes = materialize(
        multi_group_buckets.filter(is_skewed).select("node", "group").distinct()
    )
    prefixes = materialize(
        _prefix_shingles(skewed_nodes.join(shingle_sets, "node"), threshold_percent)
    )
    return materialize(
        unskewed_buckets.unionByName(_bucket_by_shingle_and_size(prefixes))
    )


def _prefix_shingles(nodes: DataFrame, threshold_percent: int) -> DataFrame:
    """Return each ``shingle`` that could be the first one a node shares with a matching set.

    ``largest_partner`` is an upper bound on the size of that set.
    """
    node_shingles = nodes.select(
        "node", "group", "size", explode("shingles").alias("shingle")
    )
    cross_group_shingles = (
        node_shingles.groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            (F.min("group") < F.max("group")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    suffix_length = (F.size("ordered") - col("place")).cast("bigint")
    size = col("size")
    return (
        look_up(node_shingles, cross_group_shingles, ["shingle"])
        .groupBy("node", "group", "size")
        .agg(
            sort_array(collect_list(struct("holders", "shingle"))).shingle.alias(
                "ordered"
            )
        )
        .select("*", posexplode("ordered").alias("place", "shingle"))
        .filter(100 * suffix_length >= threshold_percent * size)
        .select(
            *("shingle", "node", "group", size),
            floor(log(size) / math.log(_SIZE_CLASS_RATIO)).alias("own_class"),
            (
                floor((100 + threshold_percent) * suffix_length / threshold_percent)
                - size
            ).alias("largest_partner"),
        )
    )


def _bucket_by_shingle_and_size(prefixes: DataFrame) -> DataFrame:
    """Bucket candidate pairs by their first shared shingle and the smaller set's size class.

    The smaller set is indexed in the bucket (the host), and the larger one probes it (the guest).
    """
    is_indexable = col("largest_partner") >= col("size")
    bucket_stats = struct(
        F.min("size").alias("least_size"),
        F.max("largest_partner").alias("largest_partner"),
        when(F.min("group") == F.max("group"), F.min("group")).alias("only_group"),
    )
    buckets = prefixes.filter(is_indexable).groupBy(
        "shingle", col("own_class").alias("class")
    )
    is_indexed = is_indexable & (col("class") == col("own_class"))
    is_candidate = (
        (col("hosts.least_size") <= least("size", "largest_partner"))
        & (col("hosts.largest_partner") >= col("size"))
        & ~col("hosts.only_group").eqNullSafe(col("group"))
    )
    return (
        look_up(prefixes, buckets.agg(bucket_stats.alias("hosts")), ["shingle"])
        .filter(is_indexed | is_candidate)
        .select(
            xxhash64("shingle", "class").alias("key"),
            "node",
            (~is_indexed).alias("is_guest"),
        )
    )
