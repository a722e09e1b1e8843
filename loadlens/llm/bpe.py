"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

Merging and decoding are implemented here. Only the configured normalizer and pre-tokenizer come
from the ``tokenizers`` library, because their output depends on its Unicode tables.

Each input row produces one output row, including duplicates and rows with a null ``doc_id``. A null
text or id list is treated as empty, texts are never truncated, and other columns are ignored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from loadlens.llm.batches import RaggedArray, cache_per_worker, split_text_batches
from loadlens.llm.tables import select_id_and_text
from loadlens.llm.tokenizing import (
    TOKENIZING_SLICE_BYTES,
    ChunkedEncoder,
    read_tokenizer_definition,
)

# Maps a pair of token ids to (merge rank, merged token id).
Merges = Mapping[tuple[int, int], tuple[int, int]]

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode ``text`` and return ``doc_id`` and token ``ids``. No special tokens are added."""
    get_codec = _make_codec_factory(docs, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, TOKENIZING_SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": get_codec().encode(batch["text"])}
            )

    return select_id_and_text(docs).mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the decoded ``text``, keeping special tokens and skipping unknown ids."""
    get_codec = _make_codec_factory(encoded, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    return encoded.select("doc_id", "ids").mapInArrow(
        decode_batches, "doc_id bigint, text string"
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``decoded`` text in one pass, to detect lossy tokenization."""
    get_codec = _make_codec_factory(docs, tokenizer_path)

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, TOKENIZING_SLICE_BYTES):
            ids = get_codec().encode(batch["text"])
            decoded = get_codec().decode(ids)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "decoded": decoded}
            )

    schema = "doc_id bigint, ids array<int>, decoded string"
    return select_id_and_text(docs).mapInArrow(round_trip_batches, schema)


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost on ties, until no merge applies.

    Symbols are stored in a doubly linked list and candidate merges in a heap with lazy deletion:
    an entry whose symbols have changed is skipped when popped. A word of n symbols therefore takes
    O(n log n) time.
    """
    get_merge = merges.get
    heap = [
        (merge, left)
        for left, merge in enumerate(map(get_merge, zip(symbols, symbols[1:])))
        if merge is not None
    ]
    heapify(heap)
    # A single sentinel terminates both ends of the list, as index -1 and as the last index.
    symbols = [*symbols, None]
    prev_links = list(range(-1, len(symbols) - 1))
    next_links = list(range(1, len(symbols) + 1))
    while heap:
        merge, left = heappop(heap)
        right = next_links[left]
        if get_merge((symbols[left], symbols[right])) != merge:
            continue
        merged = symbols[left] = merge[1]
        symbols[right] = None
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        if merge := get_merge((symbols[prev_index], merged)):
            heappush(heap, (merge, prev_index))
        if merge := get_merge((merged, symbols[next_index])):
            heappush(heap, (merge, left))
    return [symbol for symbol in symbols if symbol is not None]


class BpeCodec:
    """Encodes and decodes Arrow arrays within a task."""

    def __init__(self, definition: str) -> None:
        config = _validate_definition(json.loads(definition))
        model = config["model"]
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (self._ids[left], self._ids[right]): (rank, self._ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        empty_model_config = {**config, "model": {**model, "vocab": {}, "merges": []}}
        preprocessor = Tokenizer.from_str(
            json.dumps({**empty_model_config, "added_tokens": []})
        )
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer
        self._encoder = ChunkedEncoder(config, self._ids_of)

        self._decodes_bytes = config["decoder"] is not None
        self._spellings = _spellings({**self._ids, **self._added}, self._decodes_bytes)

    def encode(self, texts: pa.Array) -> pa.Array:
        ids = self._encoder.encode(texts)
        return RaggedArray(ids.values.view(np.int32), ids.offsets).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode ids to text, joining tokens as bytes for a ByteLevel decoder, else with spaces."""
        ids = RaggedArray.from_lists(id_lists)
        unknown_index = len(self._spellings) - 1
        indices = np.where(
            (ids.values >= 0) & (ids.values < unknown_index), ids.values, unknown_index
        )
        tokens = self._spellings.take(indices.astype(np.int32, copy=False))
        counts = ids.sums(np.asarray(tokens.is_valid()))
        token_lists = RaggedArray.of_lengths(tokens.drop_null(), counts).to_lists()
        if not self._decodes_bytes:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _ids_of(self, text: str) -> list[int]:
        ids = []
        for segment in self._added_pattern.split(text):
            if segment in self._added:
                ids.append(self._added[segment])
                continue
            for word in self._words(segment):
                symbols = map(self._ids.get, [*word[:-1], word[-1] + self._word_end])
                ids += merge_symbols(
                    [symbol for symbol in symbols if symbol is not None], self._merges
                )
        return ids

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]


def _make_codec_factory(df: DataFrame, tokenizer_path: str) -> Callable[[], BpeCodec]:
    definition = read_tokenizer_definition(tokenizer_path)
    _validate_definition(json.loads(definition))
    return cache_per_worker(df.sparkSession, BpeCodec, definition)


def _validate_definition(definition: dict) -> dict:
    model = definition["model"]
    decoder = definition["decoder"]
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    if model["type"] != "BPE":
        unsupported.append(f"a {model['type']} model")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        if any(token[option] for token in definition["added_tokens"]):
            unsupported.append(f"added tokens with {option}")
    if unsupported:
        raise ValueError(
            f"this tokenizer needs what is not supported: {', '.join(unsupported)}"
        )
    return definition


def _spellings(vocab: Mapping[str, int], byte_level: bool) -> pa.Array:
    """Build the lookup table from token id to bytes, with a trailing null for unknown ids."""
    # Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte.update(
        {chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)}
    )

    id_to_bytes: list[bytes | None] = [None] * (max(vocab.values()) + 2)
    for token, token_id in vocab.items():
        is_bytes = byte_level and all(char in char_to_byte for char in token)
        id_to_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_bytes else token.encode()
        )
    return pa.array(id_to_bytes, pa.binary())
