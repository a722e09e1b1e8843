"""PCA whitening of embeddings: project onto the principal components and scale to unit variance.

Spark sums the vectors, and then the outer products of the centred vectors, over all rows. Only
those sums are shuffled or collected, and their size depends only on the dimension. The components
are computed by :mod:`loadlens.llm.contour_eigen`.

A vector is *valid* if it is non-empty, has no null or non-finite elements, and has the most common
length among such vectors (ties go to the greater length). Invalid vectors are excluded from fitting
and whitened to null. Rows are not deduplicated. Zero-variance directions are dropped, so an empty
table, a single vector or identical vectors produce no components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)
from pyspark.sql.types import IntegralType

from loadlens.llm.contour_eigen import leading_eigenpairs


@dataclass(frozen=True)
class Moments:
    """The ``count``, per-dimension ``sums`` and ``covariance`` of a set of vectors.

    Integer sums are exact. The covariance is the population covariance (divided by ``count``).
    """

    count: int
    sums: tuple[int | float, ...]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])


@dataclass(frozen=True)
class Whitener:
    """Unit-length principal ``components`` as columns, with ``variances`` in descending order."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    @property
    def projection(self) -> np.ndarray:
        """The matrix that whitens centred row vectors."""
        return self.components / np.sqrt(self.variances)


def is_complete(vector: Column) -> Column:
    """Check that a vector is non-empty and all its elements are finite. Never returns null.

    Spark orders NaN above every other value, so the upper bound also rejects NaN.
    """
    in_range = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    # array_contains returns null when there is no match and the array contains a null.
    has_no_nulls = ~array_contains(vector.cast("array<double>"), math.inf)
    return coalesce(in_range & has_no_nulls, lit(False))


def fit_whitener(df: DataFrame, vector: Column, n_components: int = 8) -> Whitener:
    """Fit a whitener on all valid vectors, keeping up to ``n_components`` principal components."""
    if n_components < 1:
        raise ValueError("at least one component is needed")
    moments = measure(df, vector)
    return Whitener(moments, *leading_eigenpairs(moments.covariance, n_components))


def whiten(vector: Column, whitener: Whitener) -> Column:
    """Return a vector's whitened coordinates, one per component."""
    mean = whitener.moments.mean
    projection = whitener.projection

    @arrow_udf("array<double>")
    def whiten_vectors(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = _filter_valid_vectors(vectors, len(mean))
        offsets = np.cumsum(
            np.append(0, is_valid) * projection.shape[1], dtype=np.int32
        )
        values = ((matrix - mean) @ projection).ravel()
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))

    return whiten_vectors(vector)


def identity_error(df: DataFrame, vector: Column, whitener: Whitener) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    The covariance is computed from ``df``, so on new data this measures drift.
    """
    mean = whitener.moments.mean
    projection = whitener.projection
    if not projection.size:
        return 0.0
    covariance = _covariance(df.select(vector.alias("vector")), mean, projection)
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def measure(df: DataFrame, vector: Column) -> Moments:
    """Compute the moments of all valid vectors. Two passes preserve precision for a large mean."""
    vectors = df.select(vector.alias("vector"))
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    modal_length_stats = (
        vectors.filter(is_complete(col("vector")))
        .select(
            size("vector").alias("length"), posexplode("vector").alias("place", "entry")
        )
        .groupBy("length", "place")
        .agg(
            F.count("*").alias("count"),
            _split_sum(col("entry"), is_integral).alias("parts"),
        )
        .groupBy("length", "count")
        .agg(sort_array(collect_list(struct("place", "parts")))["parts"].alias("sums"))
        .orderBy(desc("count"), desc("length"))
        .first()
    )
    if modal_length_stats is None:
        return Moments(0, (), np.zeros((0, 0)))
    count = modal_length_stats["count"]
    sums = tuple(high * 2**20 + low for high, low in modal_length_stats["sums"])
    return Moments(
        count, sums, _covariance(vectors, np.array([total / count for total in sums]))
    )


def scaled_squared_distance(vector: Column, moments: Moments) -> Column:
    """Return an integer vector's squared distance from the mean, scaled by the count squared.

    The result is exact, or null on bigint overflow.
    """
    count = lit(moments.count).cast("bigint")
    sums = lit(list(map(str, moments.sums))).try_cast("array<bigint>")
    diffs = zip_with(
        vector, sums, lambda x, sum_: try_subtract(try_multiply(count, x), sum_)
    )
    zero = lit(0).cast("bigint")
    return aggregate(
        diffs, zero, lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )


def _split_sum(element: Column, is_integral: bool) -> Column:
    """Sum as a high part (multiples of 2^20) and a low part, so integer sums can exceed bigint."""
    if not is_integral:
        return array(lit(0.0), F.sum(element.cast("double")))
    element = element.cast("bigint")
    return array(F.sum(shiftright(element, 20)), F.sum(element.bitwiseAND(2**20 - 1)))


def _covariance(
    vectors: DataFrame, centre: np.ndarray, projection: np.ndarray | None = None
) -> np.ndarray:
    """Compute the covariance of the valid vectors, or of their projections.

    Outer products are summed after subtracting ``centre``. Prepending a constant 1 to each vector
    makes the same products also yield the count and the residual mean.
    """
    gram_size = 1 + (len(centre) if projection is None else projection.shape[1])

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((gram_size, gram_size))
        for batch in batches:
            centred = _filter_valid_vectors(batch["vector"], len(centre))[1] - centre
            centred = centred if projection is None else centred @ projection
            augmented = np.column_stack([np.ones(len(centred)), centred])
            gram += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "product": gram.ravel()[flat_indices]}
        )

    partial_sums = vectors.mapInArrow(sum_outer_products, "cell bigint, product double")
    totals = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    gram = np.zeros((gram_size, gram_size))
    gram.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy()
    means = (gram + np.triu(gram, 1).T) / max(gram[0, 0], 1)
    return means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])


def _filter_valid_vectors(
    vectors: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors with ``length`` finite elements, and a matrix of those rows."""
    is_valid = np.asarray(pc.list_value_length(vectors).fill_null(0)) == (length or -1)
    elements = np.asarray(pc.list_flatten(vectors.filter(is_valid)), dtype=np.float64)
    matrix = elements.reshape(is_valid.sum(), length)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]
