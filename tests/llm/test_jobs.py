from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from loadlens.catalog import get_package_jobs
from loadlens.cli import main
from loadlens.llm import queries
from tests.comparing import assert_rows
from tests.llm.corpora import WORD_BPE


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def library_ids(small) -> dict[int, list[int]]:
    docs = pq.read_table(f"{small}/documents.parquet").sort_by("doc_id").to_pylist()
    reference = Tokenizer.from_file(WORD_BPE)
    return {doc["doc_id"]: reference.encode(doc["text"] or "").ids for doc in docs}


def test_id_and_text_digests_match_reference_tokenizer(spark, small, library_ids):
    reference = Tokenizer.from_file(WORD_BPE)
    expected = []
    for doc_id, ids in library_ids.items():
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc_id, len(ids), *digests))
    result_df = queries.encode_and_decode(spark, small)
    assert_rows(result_df, "doc_id n_tokens ids_sha256 decoded_sha256", expected)


def test_cli_writes_token_files(spark, small, library_ids, tmp_path):
    expected, offset = [], 0
    for doc_id, ids in library_ids.items():
        expected.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    options = ["--output", f"{tmp_path}/ids", "--save", f"{tmp_path}/listing"]
    assert main(["store_token_ids", small, *options], get_package_jobs("llm")) == 0
    manifest_df = spark.read.parquet(f"{tmp_path}/listing")
    assert_rows(manifest_df, "doc_id start n_tokens ids_crc32", expected)
