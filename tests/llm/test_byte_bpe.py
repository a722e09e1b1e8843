from __future__ import annotations

import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from loadlens.llm import byte_bpe, queries
from loadlens.llm.production import BYTE_RANKS
from loadlens.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_edge_case_rows, prose

RANKS_PATH = resolve_tokenizer_path(BYTE_RANKS)


def load_tiktoken_encoding(
    path: str, pattern: str = byte_bpe.WORD_PATTERN
) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def write_rank_file(directory: Path, tokens: list[bytes]) -> str:
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    (directory / "own.tiktoken").write_bytes(b"".join(lines))
    return str(directory / "own.tiktoken")


def encode_texts(
    codec: byte_bpe.ByteBpeCodec, texts: list[str | None]
) -> list[list[int]]:
    return [row.tolist() for row in codec.encode(pa.array(texts, pa.string()))]


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    return load_tiktoken_encoding(RANKS_PATH)


@pytest.fixture(scope="module")
def coder():
    with byte_bpe.ByteBpeCodec(byte_bpe.read_vocabulary(RANKS_PATH)) as codec:
        yield codec


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.text() | st.text("ab '\n\t1é日s") | st.sampled_from(EDGE_CASE_TEXTS),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(coder, library, texts):
    assert encode_texts(coder, texts) == [
        library.encode_ordinary(text or "") for text in texts
    ]
    decoded = coder.decode(coder.encode(pa.array(texts, pa.string())))
    assert decoded.to_pylist() == [(text or "").encode() for text in texts]


def test_unicode_pre_tokenization_matches_tiktoken(tmp_path):
    # With these ranks, adjacent characters merge only if they belong to the same word.
    single_bytes = [bytes([byte]) for byte in range(256)]
    byte_pairs = [
        prefix + byte for prefix in (b"a", b"1", b"!") for byte in single_bytes
    ]
    path = write_rank_file(tmp_path, single_bytes + byte_pairs)
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    with byte_bpe.ByteBpeCodec(byte_bpe.read_vocabulary(path)) as codec:
        for prefix in "a1!":
            text = "".join(f"{prefix}{chr(code_point)}" for code_point in code_points)
            chunks = [text[start : start + 200] for start in range(0, len(text), 200)]
            assert encode_texts(codec, chunks) == list(
                map(load_tiktoken_encoding(path).encode_ordinary, chunks)
            )


def test_very_long_words(coder, library):
    rng = random.Random(0)
    words = ["a" * 20_001, " " * 20_000, "ha" * 9000, "=-" * 5000 + "=" * 999]
    words += [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("acgt", "etaoinshrdlu", "日本語")
    ]
    assert encode_texts(coder, words) == list(map(library.encode_ordinary, words))


@pytest.mark.parametrize("seed", range(3))
def test_encoding_with_shuffled_ranks_matches_tiktoken(tmp_path, seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)})
    tokens += [bytes([byte]) for byte in range(256)]
    rng.shuffle(tokens)
    path = write_rank_file(tmp_path, tokens)
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(500)]
    vocabulary = byte_bpe.read_vocabulary(path)
    assert not vocabulary.ranks_never_fall
    with byte_bpe.ByteBpeCodec(vocabulary, r"(\w)+") as codec:
        assert encode_texts(codec, texts) == list(
            map(load_tiktoken_encoding(path, r"(\w)+").encode_ordinary, texts)
        )


def test_cache_eviction_does_not_change_ids(library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 0)
    with byte_bpe.ByteBpeCodec(byte_bpe.read_vocabulary(RANKS_PATH)) as codec:
        for text in (prose(1, 500), prose(2, 500), prose(1, 500)):
            assert encode_texts(codec, [text]) == [library.encode_ordinary(text)]


def test_edge_case_rows_round_trip_without_shuffle(spark, library):
    docs = documents(spark, make_edge_case_rows(), "ids", "decoded")
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    round_trip_df = byte_bpe.round_trip(docs, RANKS_PATH)
    expected = [
        (doc_id, library.encode_ordinary(text), text.encode()) for doc_id, text in texts
    ]
    assert_rows(round_trip_df, "doc_id ids decoded", expected)
    assert (
        "Exchange" not in round_trip_df._jdf.queryExecution().executedPlan().toString()
    )
    decoded_df = byte_bpe.decode(byte_bpe.encode(docs, RANKS_PATH), RANKS_PATH)
    assert_rows(
        decoded_df,
        "doc_id decoded",
        [(doc_id, text.encode()) for doc_id, text in texts],
    )


def test_unknown_ids_decode_to_null(spark, library):
    partial_char_id = library.encode_single_token(b"\xc3")
    rows = [(1, None), (2, []), (3, [5, None]), (4, [5, 2**40]), (5, [partial_char_id])]
    decoded_df = byte_bpe.decode(
        spark.createDataFrame(rows, "doc_id int, ids array<bigint>"), RANKS_PATH
    )
    assert_rows(
        decoded_df,
        "doc_id decoded",
        [(1, b""), (2, b""), (3, None), (4, None), (5, b"\xc3")],
    )


def test_handles_empty_input_and_rejects_incomplete_rank_file(spark, tmp_path):
    assert byte_bpe.round_trip(documents(spark, []), RANKS_PATH).collect() == []
    with pytest.raises(ValueError, match="single byte"):
        byte_bpe.read_vocabulary(write_rank_file(tmp_path, [b"a"]))


def test_job_digests_match_tiktoken(spark, data_root, library):
    expected = []
    for doc in pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist():
        ids = library.encode_ordinary(doc["text"] or "")
        payloads = ",".join(map(str, ids)).encode(), library.decode_bytes(ids)
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((doc["doc_id"], len(ids), *digests))
    result_df = queries.encode_bytes_and_decode(spark, str(data_root / "sf0.001"))
    assert_rows(result_df, "doc_id n_tokens ids_sha256 decoded_sha256", expected)
