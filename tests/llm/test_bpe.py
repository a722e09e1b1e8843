from __future__ import annotations

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadlens.llm import bpe, tokenizing
from tests.comparing import assert_rows
from tests.llm.corpora import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    documents,
    make_edge_case_rows,
    prose,
    table,
)

TEXT_FRAGMENTS = [*"aZé1'.<|> \n\t  ̸́\x1cΣ", "'s", " the", " é", "<|endoftext|>", "  "]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
    max_size=4,
)


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE], ids=["words", "bytes"])
def pair(request):
    return bpe.BpeCodec(
        tokenizing.read_tokenizer_definition(request.param)
    ), Tokenizer.from_file(request.param)


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_encode_and_decode_match_reference_tokenizer(pair, texts):
    codec, reference = pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids, False) for token_ids in expected
    ]


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE], ids=["words", "bytes"])
def chunked(request, spark):
    return tokenizing.library_encoder_factory(
        spark, request.param
    )(), Tokenizer.from_file(request.param)


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_chunked_encoding_matches_reference_tokenizer(chunked, texts):
    encoder, reference = chunked
    ids = [row.tolist() for row in encoder.encode(pa.array(texts, pa.string()))]
    assert ids == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_decoding_unknown_ids_and_partial_characters_matches_reference(pair):
    codec, reference = pair
    id_lists = [[10**6, 300, 60_000, 301], [127], [10**6], []]
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        reference.decode(token_ids, False) for token_ids in id_lists
    ]


def test_merges_apply_by_rank_then_position_and_skip_stale_entries():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11), (1, 23): (3, 123)}
    assert bpe.merge_symbols([1, 2, 3], merges) == [123]
    assert bpe.merge_symbols([1, 1, 1], merges) == [11, 1]
    assert bpe.merge_symbols([], merges) == []


def test_cache_eviction_does_not_change_ids(pair, monkeypatch):
    codec, reference = pair
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 1000)
    for text in (prose(1, 200), prose(2, 200)):
        assert codec.encode(pa.array([text])).to_pylist() == [
            reference.encode(text).ids
        ]


def test_context_dependent_tokenizer_encodes_whole_texts():
    definition = json.loads(tokenizing.read_tokenizer_definition(BYTE_BPE))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    codec, reference = (
        factory(json.dumps(definition))
        for factory in (bpe.BpeCodec, Tokenizer.from_str)
    )
    expected = [reference.encode(text or "").ids for text in EDGE_CASE_TEXTS]
    assert codec.encode(pa.array(EDGE_CASE_TEXTS)).to_pylist() == expected


def test_rejects_unsupported_options():
    definition = json.loads(tokenizing.read_tokenizer_definition(BYTE_BPE))
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeCodec(json.dumps(definition))


def test_byte_level_bpe_round_trips_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows(), "ids", "decoded")
    expected = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    assert_rows(
        bpe.decode(bpe.encode(docs, BYTE_BPE), BYTE_BPE), "doc_id text", expected
    )
    assert_rows(bpe.round_trip(docs, BYTE_BPE), "doc_id decoded", expected)


def test_handles_null_ids_and_empty_input(spark):
    ids_df = table(spark, "doc_id bigint, ids array<int>", [(1, None), (2, [0])])
    assert_rows(bpe.decode(ids_df, WORD_BPE), "doc_id text", [(1, ""), (2, "!")])
    assert bpe.round_trip(documents(spark, []), WORD_BPE).collect() == []
