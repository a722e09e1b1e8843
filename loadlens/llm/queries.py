"""Jobs that each apply one corpus operator to a full table using its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    get,
    lit,
    posexplode,
    sha2,
    size,
)

from loadlens.execution import materialize
from loadlens.llm import (
    bpe,
    byte_bpe,
    conversations,
    fingerprints,
    language,
    near_duplicates,
    quality_classifier,
    quality_rules,
    secret_scan,
    token_files,
    warc,
    whitening,
)
from loadlens.llm.production import (
    BYTE_RANKS,
    MIN_QUALITY_SCORE,
    STORED_END_ID,
    WORD_TOKENIZER,
    train_corpus_quality_model,
    quantize_embeddings,
    build_packed_pieces,
)
from loadlens.llm.secret_examples import generate_synthetic_findings
from loadlens.llm.tables import fold, read_corpus_table
from loadlens.llm.tokenizing import resolve_tokenizer_path
from loadlens.storage import create_scratch_location


def find_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's credential spans and redacted text."""
    forest = secret_scan.train_secret_filter(generate_synthetic_findings(spark))
    scanned = secret_scan.scan_secrets(
        read_corpus_table(spark, source, "documents"), forest
    )
    n_secrets = size("secrets").cast("bigint").alias("n_secrets")
    return scanned.select("doc_id", "n_candidates", n_secrets, "secrets", "redacted")


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    docs = read_corpus_table(spark, source, "documents")
    model = language.train_language_model(docs.filter(fold(4) != 2))
    held_out = fold(4).eqNullSafe(2).alias("held_out")
    return language.identify_language(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def store_token_ids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and summarize each document."""
    output_dir = output or create_scratch_location(spark).path
    docs = read_corpus_table(spark, source, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(docs, output_dir, tokenizer_path, STORED_END_ID)
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def encode_and_decode(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, source, "documents")
    return bpe.round_trip(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and summarize each record."""
    output_dir = output or create_scratch_location(spark).path
    warc.write_pages(read_corpus_table(spark, source, "pages"), output_dir)
    return warc.read_pages(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pack_sequences(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return the pieces with their checksums."""
    return build_packed_pieces(
        read_corpus_table(spark, source, "documents"), tokenizer_dir
    ).drop("ids")


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents at 0.8 Jaccard similarity of four-word shingles, keeping one per cluster."""
    return near_duplicates.find_duplicate_clusters(
        read_corpus_table(spark, source, "documents"), width=4
    )


def fingerprint_matches(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents whose fingerprints share a band, verifying matches against their shingles."""
    return fingerprints.cluster_documents(read_corpus_table(spark, source, "documents"))


def apply_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each document's quality metrics against thresholds for its language and source."""
    return quality_rules.evaluate_documents(
        read_corpus_table(spark, source, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "exceeded",
    )


def score_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    docs = read_corpus_table(spark, source, "documents")
    return quality_classifier.score_documents(
        docs, train_corpus_quality_model(spark, source)
    ).select(
        "doc_id",
        fold(5).eqNullSafe(0).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def encode_bytes_and_decode(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded bytes."""
    docs = read_corpus_table(spark, source, "documents")
    return byte_bpe.round_trip(
        docs, resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repair_turns(spark: SparkSession, source: str) -> DataFrame:
    """Rewrite each conversation as alternating user and assistant turns at minimum edit cost."""
    turns = read_corpus_table(spark, source, "conversations")
    return conversations.explode_repaired_turns(
        materialize(conversations.repair_conversations(turns))
    )


def whiten_embeddings(
    spark: SparkSession, source: str, n_components: int = 8
) -> DataFrame:
    """Return each embedding's whitened coordinate on each of the leading principal components.

    Each row also includes ``n``, the number of vectors fitted; ``deviation``, the vector's squared
    distance from their mean times ``n`` squared (null on bigint overflow); ``explained``, the
    component's explained variance ratio; and the ``identity_error`` of the full result's covariance.
    Invalid vectors and zero-variance components produce no rows.
    """
    quantized = quantize_embeddings(read_corpus_table(spark, source, "embeddings"))
    vector = col("vector")
    whitener = whitening.fit_whitener(quantized, vector, n_components)
    explained_variance = lit(whitener.explained.tolist()).cast("array<double>")
    projected = quantized.select(
        "vec_id",
        whitening.scaled_squared_distance(vector, whitener.moments).alias("deviation"),
        whitening.whiten(vector, whitener).alias("coordinates"),
    )
    return projected.select(
        "*", posexplode("coordinates").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(whitener.moments.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        get(explained_variance, "place").alias("explained"),
        lit(whitening.identity_error(quantized, vector, whitener)).alias(
            "identity_error"
        ),
    )
