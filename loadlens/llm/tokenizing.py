"""Tokenize texts using a per-worker cache of previously tokenized words.

Texts are split into *chunks* at boundaries where the tokenizer would split them anyway. A text's
token ids are the concatenated ids of its chunks, and nearly all chunks are cache hits.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from loadlens.llm.batches import RaggedArray, cache_per_worker
from loadlens.llm.word_memory import WordCache

ID_TYPE = np.dtype("<u4")

# Larger slices have proportionally fewer distinct chunks.
TOKENIZING_SLICE_BYTES = 2**22

_MEMORY_BYTES = 32 * 2**20

# Latin, Greek and Cyrillic, whose letters never merge with their neighbours when normalised.
_ALPHABET_CODE_POINTS = range(0x530)

# Tokenizer pipeline steps that are known not to depend on context across chunk boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LOCAL_STEPS = (
    *_WORD_SPLITTERS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
)
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_LETTER = 1
_SPACE = 2
_ENDS_LETTERS = 4
_ENDS_SPACE = 8


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def library_encoder_factory(
    spark: SparkSession, path: str
) -> Callable[[], ChunkedEncoder]:
    """Return a factory that gives tasks an encoder matching ``tokenizers`` for this file."""
    return cache_per_worker(
        spark, _build_library_encoder, read_tokenizer_definition(path)
    )


class ChunkedEncoder:
    """Encodes texts chunk by chunk with a bounded cache, calling ``encode_chunk`` on cache misses.

    Texts are encoded whole if any tokenizer step might depend on context across chunk boundaries.
    """

    def __init__(
        self, definition: dict, encode_chunk: Callable[[str], list[int]]
    ) -> None:
        self._roles = (
            _classify_bytes(definition) if _is_word_local(definition) else bytes(256)
        )
        self._encode_chunk = encode_chunk
        self._memory = WordCache(_MEMORY_BYTES)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids, adding no special tokens. Nulls are treated as empty."""
        texts = RaggedArray.from_binary(texts)
        boundaries = self._edges(texts)
        chunks = RaggedArray(texts.values, boundaries).to_binary().dictionary_encode()
        distinct_chunk_ids = self._memory.look_up(chunks.dictionary, self._encode_new)
        ids = RaggedArray.from_binary(distinct_chunk_ids.take(chunks.indices), ID_TYPE)
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _edges(self, texts: RaggedArray) -> np.ndarray:
        """Find chunk boundaries: after a run of letters, and at the whitespace before a word."""
        byte_flags = np.frombuffer(
            texts.values.tobytes().translate(self._roles), np.uint8
        )
        run_ends = byte_flags[:-1] & (byte_flags[1:] // _ENDS_LETTERS)
        is_boundary = np.zeros(len(byte_flags) + 1, bool)
        is_boundary[:-2] = (run_ends & _SPACE) > 0
        # Don't split at a text's last byte: the following word belongs to the next text.
        is_boundary[texts.offsets - 1] = False
        is_boundary[1:-1] |= (run_ends & _LETTER) > 0
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_new(self, chunks: pa.Array) -> pa.Array:
        texts = (chunk.decode("utf-8", "replace") for chunk in _as_bytes(chunks))
        ids = (array("I", self._encode_chunk(text)) for text in texts)
        return pa.array([chunk_ids.tobytes() for chunk_ids in ids], pa.binary())


def _build_library_encoder(definition: str) -> ChunkedEncoder:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    letters, spaces = _spellings(tokenizer) if _is_word_local(config) else ({}, {})
    word_pattern = (
        f"[{''.join(spaces)}]?[{''.join(letters)}]+" if letters and spaces else "(?!)"
    )
    is_plain_word = re.compile(word_pattern).fullmatch
    char_map = str.maketrans(letters | spaces)
    tokenize = tokenizer.model.tokenize

    def encode_chunk(chunk: str) -> list[int]:
        # Fast path: plain words skip the normalizer and pre-tokenizer, which dominate the runtime.
        if is_plain_word(chunk):
            return [token.id for token in tokenize(chunk.translate(char_map))]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return ChunkedEncoder(config, encode_chunk)


def _spellings(tokenizer: Tokenizer) -> tuple[dict[str, str], dict[str, str]]:
    """Map word-internal letters and leading spaces to their normalised, pre-tokenized forms."""

    def map_characters(
        characters: Iterable[str], prefix: str
    ) -> Iterator[tuple[str, str]]:
        for character in characters:
            text = f"{prefix}{character}a"
            if tokenizer.normalizer is not None:
                text = tokenizer.normalizer.normalize_str(text)
            (word, _), *extra_words = tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if not extra_words:
                yield character, word[len(prefix) : -1]

    letters = filter(str.isalpha, map(chr, _ALPHABET_CODE_POINTS))
    return dict(map_characters(letters, prefix="a")), dict(
        map_characters(" \n", prefix="")
    )


def _as_bytes(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _is_word_local(definition: dict) -> bool:
    steps = [
        step
        for stage, steps_key in (
            ("normalizer", "normalizers"),
            ("pre_tokenizer", "pretokenizers"),
        )
        if definition[stage]
        for step in definition[stage].get(steps_key, [definition[stage]])
    ]

    def matches_any(step: dict, specs: Sequence[dict]) -> bool:
        return any(spec.items() <= step.items() for spec in specs)

    # Collapsing whitespace has no effect when the splitter discards it anyway.
    safe_steps = (
        (*_WORD_LOCAL_STEPS, _WHITESPACE_NORMALIZER)
        if _WORD_SPLITTERS[1] in steps
        else _WORD_LOCAL_STEPS
    )
    added_tokens = definition["added_tokens"]
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        any(matches_any(step, _WORD_SPLITTERS) for step in steps)
        and all(matches_any(step, safe_steps) for step in steps)
        and not any(token[option] for token in added_tokens for option in options)
        and not any(re.search(r"\s|^\w+$", token["content"]) for token in added_tokens)
    )


def _classify_bytes(definition: dict) -> bytes:
    """Build a lookup table of flags for the run types each byte belongs to or always terminates.

    A chunk boundary must not fall inside an added token or in the whitespace before one.
    """
    added_tokens = [token["content"].encode() for token in definition["added_tokens"]]
    letters = set(string.ascii_letters.encode())
    added_token_bytes = set(b"".join(added_tokens))
    bytes_by_flag = {
        _LETTER: letters,
        _SPACE: set(string.whitespace.encode()),
        _ENDS_LETTERS: set(range(128)) - letters - added_token_bytes,
        _ENDS_SPACE: set(range(256))
        - set(_WHITESPACE_LEAD_BYTES)
        - {token[0] for token in added_tokens},
    }
    return bytes(
        sum(flag for flag in bytes_by_flag if byte in bytes_by_flag[flag])
        for byte in range(256)
    )
