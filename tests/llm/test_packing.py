from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadlens.llm.packing import balance_windows, fill_windows, pack_documents
from loadlens.llm.queries import pack_sequences
from tests.llm.corpora import BYTE_BPE, documents, make_edge_case_rows, prose


def get_sequence_token_counts(segments) -> list[int]:
    """Return the token count of each sequence, asserting that its segments are contiguous."""
    token_counts = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset == token_counts[segment.sequence_id]
            and len(segment.ids) == 4 * segment.length > 0
        )
        token_counts[segment.sequence_id] += segment.length
    return list(token_counts.values())


def test_karmarkar_karp_matches_textbook_partitions():
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


def test_window_count_increases_until_segments_fit():
    assert len(fill_windows([8, 7, 6, 5, 4], capacity=16, most_windows=9)) == 2
    assert len(fill_windows([8, 7, 6, 5, 4], capacity=15, most_windows=9)) == 3
    assert fill_windows([8, 7, 6, 5, 4], capacity=15, most_windows=2) is None


@given(st.lists(st.integers(1, 50), min_size=6), st.integers(1, 6))
def test_segments_are_assigned_once_and_imbalance_is_at_most_one_segment(
    lengths, count
):
    windows = balance_windows(lengths, count)
    assert sorted(segment for _, segments in windows for segment in segments) == list(
        range(len(lengths))
    )
    assert all(
        load == sum(lengths[segment] for segment in segments)
        for load, segments in windows
    )
    assert len(windows) == count and max(windows)[0] - min(windows)[0] <= max(lengths)


@pytest.mark.parametrize("count", [2, 3, 7])
def test_window_loads_match_naive_karmarkar_karp(count):
    for lengths in np.random.default_rng(count).integers(1, 10**12, (20, 30)).tolist():
        partials = [[0] * (count - 1) + [length] for length in lengths]
        while len(partials) > 1:
            *partials, left, right = sorted(
                partials, key=lambda loads: loads[-1] - loads[0]
            )
            partials.append(sorted(map(sum, zip(left, reversed(right)))))
        assert (
            sorted(load for load, _ in balance_windows(lengths, count)) == partials[0]
        )


def test_job_checksums_match_reference_tokenizer(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    reference = Tokenizer.from_file(BYTE_BPE)
    ids = {
        doc["doc_id"]: np.array([*reference.encode(doc["text"]).ids, 0], "<u4")
        for doc in docs
    }
    segments = pack_sequences(spark, str(data_root / "sf0.001")).collect()
    assert sum(segment.length for segment in segments) == sum(map(len, ids.values()))
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.doc_id][segment.start :][: segment.length]
        )


def test_every_token_of_edge_case_rows_is_packed_exactly_once(spark):
    docs = documents(spark, make_edge_case_rows(), "offset", "ids", "length")
    segments = pack_documents(
        docs, BYTE_BPE, end_id=0, capacity=64, pool_bytes=5000
    ).collect()
    assert max(get_sequence_token_counts(segments)) == 64

    reference = Tokenizer.from_file(BYTE_BPE)
    actual = Counter()
    expected = Counter()
    for segment in segments:
        indexed_ids = enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
        actual.update(
            (segment.doc_id, segment.doc_tokens, *entry) for entry in indexed_ids
        )
    for doc_id, text in make_edge_case_rows():
        ids = [*reference.encode(text or "").ids, 0]
        expected.update((doc_id, len(ids), *entry) for entry in enumerate(ids))
    assert actual == expected


def test_documents_are_split_only_to_avoid_excess_padding(spark):
    def compute_packing_stats(tokens_per_doc: int) -> tuple[int, float]:
        docs = documents(
            spark, [(n, " the" * (tokens_per_doc - 1)) for n in range(400)]
        ).coalesce(1)
        segments = pack_documents(docs, BYTE_BPE, end_id=0).collect()
        return len(segments), 1 - np.mean(get_sequence_token_counts(segments)) / 1024

    assert compute_packing_stats(256) == (400, 0)
    num_segments, padding_ratio = compute_packing_stats(600)
    assert num_segments > 400 and padding_ratio < 0.015


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n, prose(n, 7 * n)) for n in range(60)]
    layouts = defaultdict(set)
    for step in (1, -1):
        docs = documents(spark, rows[::step]).coalesce(1)
        layouts[step].update(
            pack_documents(docs, BYTE_BPE, end_id=0).drop("ids").collect()
        )
    assert layouts[1] == layouts[-1]


def test_sequence_ids_remain_unique_after_coalesce(spark):
    docs = documents(spark, [(n, prose(n, 50)) for n in range(30)])
    assert (
        len(
            get_sequence_token_counts(
                pack_documents(docs, BYTE_BPE, end_id=0).coalesce(1).collect()
            )
        )
        >= 3
    )


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, []), BYTE_BPE, end_id=0).collect() == []
