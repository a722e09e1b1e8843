"""Production operator settings shared by the jobs and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    crc32,
    floor,
    greatest,
    transform,
)

from loadlens.execution import with_costly_column
from loadlens.llm import packing, quality_classifier, whitening
from loadlens.llm.batches import limit_arrow_batch_size
from loadlens.llm.tables import fold, read_corpus_table
from loadlens.llm.tokenizing import resolve_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
STORED_END_ID = 2
PACKED_END_ID = 0
MIN_QUALITY_SCORE = 0.3

# Quantization scale and zero point. Embeddings are whitened in fixed point so that sums are exact.
FIXED_POINT_SCALE = 1024
FIXED_POINT_OFFSET = 100_000


def train_corpus_quality_model(
    spark: SparkSession, source: str
) -> quality_classifier.QualityModel:
    """Train the quality classifier on a source's labels, excluding the held-out fold."""
    docs, labels = (
        read_corpus_table(spark, source, name) for name in ("documents", "labels")
    )
    return quality_classifier.train_quality_model(
        docs, labels.filter(fold(5) != 0), ["n_chars"]
    )


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack a stored table into 1,024-token sequences and return the pieces with ids and checksums."""
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = packing.pack_documents(
        docs, tokenizer_path, PACKED_END_ID, has_fixed_order=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quantize_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and fixed-point ``vector`` of each finite, in-range embedding."""

    def quantize(value: Column) -> Column:
        return floor(value * FIXED_POINT_SCALE) + FIXED_POINT_OFFSET

    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    is_valid = whitening.is_complete(col("embedding")) & (
        max_abs < 2**62 / FIXED_POINT_SCALE
    )
    quantized = with_costly_column(
        embeddings.filter(is_valid), "vector", transform("embedding", quantize)
    )
    return quantized.select("vec_id", "vector")
