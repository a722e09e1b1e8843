"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the source directory. Its result
is materialized as Parquet in the shared directory, so losing an executor recomputes at most part
of one stage. All stages except the last preserve their input columns.

The first stage drops null, empty and very short texts, although every stage accepts them. Nulls in
other columns pass through, long texts are not truncated, duplicate rows are deduplicated, and empty
input yields no sequences. Thresholds are inclusive, and ties between duplicates go to the smallest
id. Extra columns pass through a stage regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.execution import materialize_with_cleanup
from loadlens.llm import (
    near_duplicates,
    production,
    quality_classifier,
    quality_rules,
    secret_scan,
)
from loadlens.llm.batches import limit_arrow_batch_size
from loadlens.llm.secret_examples import generate_synthetic_findings
from loadlens.llm.tables import read_corpus_table


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return quality_rules.filter_documents(docs)


def drop_low_scores(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below the threshold.

    The model is trained on the source documents, because the rule-based filter leaves too few
    negative examples in ``docs``.
    """
    limit_arrow_batch_size(spark)
    model = production.train_corpus_quality_model(spark, sf_dir)
    return quality_classifier.filter_documents(
        docs, model, production.MIN_QUALITY_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80 percent of their five-word shingles."""
    limit_arrow_batch_size(spark)
    return near_duplicates.drop_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` for modified texts."""
    model = secret_scan.train_secret_filter(generate_synthetic_findings(spark))
    return secret_scan.redact_secrets(docs, model)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into pieces and pack them into 1,024-token sequences."""
    return production.build_packed_pieces(docs)


STAGES = [
    ("quality_rules", drop_rule_breakers),
    ("quality_classifier", drop_low_scores),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source ``documents`` table and return the packed pieces.

    Each intermediate table is deleted once the next one is written, so at most two exist at a time.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage_fn) = stages
        return materialize_with_cleanup(
            spark, lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
