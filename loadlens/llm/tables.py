"""Corpus table schemas and readers. A *source* folder has a ``NAME.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from loadlens.sources.tables import table_location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a corpus table with its fixed schema, ignoring any extra columns in the files."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_location(spark, source, table_name).path
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that most operators expect."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def fold(n_folds: int) -> Column:
    """Assign each row to one of ``n_folds`` folds by hashing ``doc_id``. A null id gives null."""
    return crc32(col("doc_id").cast("string")) % n_folds
