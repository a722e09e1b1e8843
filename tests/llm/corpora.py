"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadlens.llm.production import BYTE_TOKENIZER, WORD_TOKENIZER
from loadlens.llm.tables import SCHEMAS
from loadlens.llm.tokenizing import resolve_tokenizer_path

WORD_BPE = resolve_tokenizer_path(WORD_TOKENIZER)
BYTE_BPE = resolve_tokenizer_path(BYTE_TOKENIZER)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's 3.14, isn't it?  THEY'LL see\r\n\r\n  \n",
    "ΟΔΥΣΣΕΥΣ İstanbul straße é Å ǅ",
    "日本語のテキスト　と 😀     x\x1c y\x85 z\x00",
    "a\n\n<|endoftext|>b <|startoftext|>  <|ENDOFTEXT|><|endof",
    "ab" * 3000,
]


def prose(
    seed: int, num_words: int, syllables: str = "an ble de er ing ly nt on re st th ou"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with up to three partitions, padding short rows with nulls."""
    names = [column.split()[0] for column in schema.split(", ")]
    rows = [(*row, *[None] * len(names)) for row in rows]
    columns = {name: [row[index] for row in rows] for index, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema).coalesce(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create documents from (id, text, language, source) rows, with extra columns set to "mine"."""
    docs = table(spark, SCHEMAS["documents"], rows)
    return docs.select("*", *(lit("mine").alias(name) for name in extra_columns))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering unusual and very long texts, a duplicate row, a reused ID and a null ID."""
    id_edge_cases = [
        (100, "said twice"),
        (100, "said twice"),
        (100, "same id"),
        (None, "no id"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), (-5, prose(0, 60_000)), *id_edge_cases]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def cluster_by_brute_force(texts: list[str | None], shingle_size: int) -> list[int]:
    """Label each text with the lowest index in its connected component (Jaccard >= 0.8)."""
    shingle_sets, labels = [build_shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            low, high = sorted((labels[i], labels[j]))
            if (
                low != high
                and left
                and 9 * len(left & right) >= 4 * (len(left) + len(right))
            ):
                labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts() -> list[str]:
    """Return variants around the threshold, an edit chain, duplicates and texts sharing a passage."""
    base = prose(1, 200)
    passage = prose(2, 80)
    chain = [prose(3, 150)]
    for step in range(20):
        chain.append(replace_random_words(chain[-1], 1000 + step, 2))
    texts = [
        *(replace_random_words(base, seed, seed % 9) for seed in range(250)),
        *chain,
        *(f"{passage} {prose(seed, 5 + seed % 40)}" for seed in range(10, 90)),
        *(prose(seed, 50) for seed in range(100, 140)),
        base.upper(),
    ]
    random.Random(0).shuffle(texts)
    return texts
