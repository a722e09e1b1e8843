"""Score document quality with a factorization machine over words, structure and metadata.

The model captures pairwise feature interactions. For example, it can learn that low vocabulary
diversity is bad in a short text but normal in a long one, or that a word's effect depends on the
metadata.

A null text is treated as empty and scored normally, as are rows with null metadata. Texts are never
truncated. Rows are scored independently, so duplicates get the same score. Empty input produces
empty output.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    rint,
    xxhash64,
)
from pyspark.sql.types import NumericType

from loadlens.llm.batches import RaggedArray, enumerate_runs, split_text_batches
from loadlens.llm.factorization_machine import FactorizationMachine, SparseRows
from loadlens.llm.shingles import shingle_sets, word_hashes
from loadlens.operators.joins import look_up

# Byte classes whose relative frequency in a text is used as a feature.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:?",
    b"!#$%&*+<=>@^_|~",
    b" \t",
    b"\n",
)

# Feature index layout: the bias and text statistics, then hashed metadata, then hashed words.
_NUM_RAMPS = 8
_FIRST_METADATA = 2**7
_FIRST_WORD = 2**12
_FEATURES = 2**17


@dataclass(frozen=True)
class QualityModel:
    machine: FactorizationMachine
    metadata: tuple[str, ...]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = (),
    most_docs: int = 8000,
    most_bytes: int = 2**26,
    rank: int = 4,
    steps: int = 400,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from ``text`` and ``metadata_cols``.

    Labels are joined on ``doc_id``. The model is fitted to a hash-based sample of at most
    ``most_docs`` distinct labeled documents and ``most_bytes`` of text in total. Null labels are
    skipped, and conflicting labels are averaged. Numeric metadata is bucketed by order of magnitude.
    If there are no labels, every score is 0.5.
    """
    metadata_features = _metadata_features(docs, metadata_cols)
    sample_key = xxhash64("text", metadata_features).alias("draw")
    inputs = docs.select("doc_id", "text", metadata_features.alias("tags"), sample_key)
    sample = _sample_labels(inputs, labels, most_docs, most_bytes)
    examples = (
        inputs.drop("doc_id").join(broadcast(sample), "draw").dropDuplicates(["draw"])
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            rows = _extract_features(batch)
            lists = [
                RaggedArray(array, rows.offsets).to_lists()
                for array in (rows.features, rows.values)
            ]
            names = ["draw", "label", "features", "values"]
            yield pa.record_batch([batch["draw"], batch["label"], *lists], names)

    schema = "draw bigint, label double, features array<int>, values array<float>"
    machine = _fit_machine(examples.mapInArrow(featurize, schema), rank, steps)
    # The Arrow allocators would otherwise retain the sample's memory for the life of the process.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return QualityModel(machine, tuple(metadata_cols))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column with the predicted probability of label 1."""
    return docs.withColumn("score", _score_column(docs, model))


def filter_documents(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    return docs.filter(_score_column(docs, model) >= min_score)


def _fit_machine(examples: DataFrame, rank: int, steps: int) -> FactorizationMachine:
    table = examples.toArrow().sort_by("draw")
    features = RaggedArray.from_lists(table["features"])
    values = RaggedArray.from_lists(table["values"])
    rows = SparseRows(features.values, values.values, features.offsets)
    return FactorizationMachine.fit(
        rows, np.asarray(table["label"]), _FEATURES, rank, steps
    )


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    machine = model.machine

    @arrow_udf("double")
    def score(texts: pa.Array, metadata_features: pa.Array) -> pa.Array:
        batches = split_text_batches(
            [pa.record_batch({"text": texts, "tags": metadata_features})]
        )
        scores = [machine.probabilities(_extract_features(batch)) for batch in batches]
        return pa.array(np.concatenate([[], *scores]))

    return score("text", _metadata_features(docs, model.metadata))


def _sample_labels(
    inputs: DataFrame, labels: DataFrame, most_docs: int, most_bytes: int
) -> DataFrame:
    """Return the sample key (``draw``) and ``label`` of at most ``most_docs`` training examples."""
    mean_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    size = coalesce(octet_length("text"), lit(0)).alias("size")
    doc_sizes = inputs.select("doc_id", "draw", size).filter(col("size") <= most_bytes)
    return (
        look_up(doc_sizes, mean_labels, ["doc_id"])
        .groupBy("draw", "size")
        .agg(avg("label").alias("label"))
        .orderBy("draw")
        .limit(most_docs)
        .withColumn("total", F.sum("size").over(Window.orderBy("draw")))
        .filter(col("total") <= most_bytes)
        .select("draw", "label")
    )


def _metadata_features(docs: DataFrame, metadata_cols: Sequence[str]) -> Column:
    def hash_feature(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = rint(asinh(value))
        hashed = F.hash(lit(name), value.cast("string"))
        return _FIRST_METADATA + pmod(hashed, lit(_FIRST_WORD - _FIRST_METADATA))

    return F.array(*map(hash_feature, metadata_cols)).cast("array<int>")


def _extract_features(batch: pa.RecordBatch) -> SparseRows:
    texts = RaggedArray.from_binary(batch["text"])
    words = word_hashes(texts)
    vocabulary = shingle_sets(words, 1)

    # Piecewise-linear encoding of each statistic lets the model learn a nonlinear response.
    statistics = _compute_text_statistics(texts, words, vocabulary.lengths)
    ramps = np.clip(statistics[:, :, None] * _NUM_RAMPS - np.arange(_NUM_RAMPS), 0, 1)
    dense = np.column_stack([np.ones(len(texts)), ramps.reshape(len(texts), -1)])
    dense_rows, dense_features = np.nonzero(dense)

    metadata = RaggedArray.from_lists(batch["tags"])
    word_rows = enumerate_runs(vocabulary.lengths)[0]
    word_buckets = (vocabulary.values >> 32) * (_FEATURES - _FIRST_WORD) >> 32
    word_values = np.maximum(vocabulary.lengths, 1) ** -0.5

    rows = np.concatenate([dense_rows, enumerate_runs(metadata.lengths)[0], word_rows])
    features = [
        dense_features,
        metadata.values,
        _FIRST_WORD + word_buckets.view(np.int64),
    ]
    values = [
        dense[dense_rows, dense_features],
        np.ones(len(metadata.values)),
        word_values[word_rows],
    ]
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        np.concatenate(features, dtype=np.int32)[order],
        np.concatenate(values, dtype=np.float32)[order],
        np.concatenate([[0], np.cumsum(np.bincount(rows))]),
    )


def _compute_text_statistics(
    texts: RaggedArray, words: RaggedArray, n_distinct: np.ndarray
) -> np.ndarray:
    """Compute length, repetition and byte-class statistics for each text, scaled from 0 to 1."""
    class_by_byte = bytearray(256)
    for class_id, members in enumerate(_BYTE_CLASSES, 1):
        for byte in members:
            class_by_byte[byte] = class_id
    class_ids = np.frombuffer(texts.values.tobytes().translate(class_by_byte), np.uint8)
    n_bytes = np.maximum(texts.lengths, 1)
    n_words = words.lengths
    n_trigrams = np.maximum(n_words - 2, n_words > 0)
    ratios = [
        *(
            texts.sums(class_ids == class_id) / n_bytes
            for class_id in range(1, len(_BYTE_CLASSES) + 1)
        ),
        (n_words - n_distinct) / np.maximum(n_words, 1),
        (n_trigrams - shingle_sets(words, 3).lengths) / np.maximum(n_trigrams, 1),
    ]
    return np.column_stack([np.log2(1 + n_words) / 16, *np.sqrt(ratios)])
