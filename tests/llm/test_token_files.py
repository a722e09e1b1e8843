from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from loadlens.llm import range_coder
from loadlens.llm.token_files import read_token_files, write_token_files
from tests.comparing import assert_same_rows
from tests.llm.corpora import WORD_BPE, documents, make_edge_case_rows, prose


def bits_per_id(ids) -> float:
    ids = np.asarray(ids, np.uint32)
    compressed = range_coder.compress(ids)
    assert range_coder.decompress(compressed).tolist() == ids.tolist()
    return 8 * len(compressed) / len(ids)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.integers(0, 3) | st.integers(0, range_coder.MAX_VOCAB_SIZE - 1), min_size=1
    )
)
def test_arbitrary_ids_round_trip(ids):
    bits_per_id(ids)


def test_each_lane_matches_arbitrary_precision_scalar_coder():
    lanes = np.random.default_rng(0).zipf(1.3, (3, 400)).astype(np.int32) % 5000
    model = range_coder._MixtureModel(int(lanes.max()) + 1, len(lanes))
    intervals = np.array([model.advance(column) for column in lanes.T]).transpose(
        2, 0, 1
    )
    expected = []
    for lane in intervals.tolist():
        low, width, n_words = 0, 2**64 - 1, 2
        for start, size in lane:
            low = low + (width >> 30) * start
            width = (width >> 30) * size
            if width < 2**32:
                low = low << 32
                width = width << 32
                n_words = n_words + 1
        expected += np.frombuffer(low.to_bytes(4 * n_words, "big"), ">u4").tolist()
    assert (
        range_coder.compress(lanes.ravel())[8 + 2 * 3 :]
        == np.array(expected, "<u4").tobytes()
    )


def test_each_model_order_improves_compression():
    rng, count = np.random.default_rng(0), 200_001
    assert bits_per_id(rng.integers(50_000, size=count)) < 19
    assert bits_per_id(rng.integers(16, size=count) * 3000) < 4.5
    assert bits_per_id(np.arange(count) % 251) < 1
    # Each id has four possible successors, so predicting the next one requires the previous two ids.
    second_order_pattern = [0, 0, 1, 0, 2, 0, 3, 1, 1, 2, 1, 3, 2, 2, 3, 3, 4]
    assert bits_per_id(np.resize(second_order_pattern, count)) < 0.6


def test_round_trip_when_all_lanes_encode_same_unseen_id():
    bits_per_id(np.arange(50_000) % 512)


def test_carry_propagates_through_saturated_words():
    words = np.array([1, 2**32 - 1, 2**32 - 1, 7], np.uint32)
    carries = np.array([0, 0, 0, 1], bool)
    assert range_coder._propagate_carries(words, carries).tolist() == [2, 0, 0, 7]


def test_rejects_out_of_range_id():
    with pytest.raises(ValueError, match="below"):
        range_coder.compress(np.array([range_coder.MAX_VOCAB_SIZE]))


def test_edge_case_rows_round_trip_in_order_and_orphan_shards_are_ignored(
    spark, tmp_path
):
    rows = [
        *((doc_id, prose(doc_id, 90)) for doc_id in range(240, 200, -1)),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows, "start", "ids", "shard")
    manifest_df = write_token_files(
        docs_df, str(tmp_path), WORD_BPE, end_id=2, block_bytes=9000
    )
    assert manifest_df.count() > 3
    (tmp_path / "shard-000000-lost.ids").write_bytes(b"left by a lost executor")

    stored_rows = read_token_files(spark, str(tmp_path)).collect()
    stored_rows.sort(key=lambda row: row.start)
    tokenizer = Tokenizer.from_file(WORD_BPE)
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows],
        [(doc_id, [*tokenizer.encode(text or "").ids, 2]) for doc_id, text in rows],
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [None, *sorted(doc_ids[1:])]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]


def test_rejects_corrupt_block_and_existing_output(spark, tmp_path):
    docs_df = documents(spark, [(1, prose(1, 100))])
    write_token_files(docs_df, str(tmp_path), WORD_BPE, end_id=2)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), WORD_BPE, end_id=2)

    shard = max(tmp_path.glob("*.ids"), key=lambda path: path.stat().st_size)
    content = bytearray(shard.read_bytes())
    content[-20] ^= 1
    shard.write_bytes(content)
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), WORD_BPE, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
