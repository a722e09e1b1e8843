"""Byte-level BPE using a ``.tiktoken`` rank file, run as DuckDB queries within each partition.

A regex pre-tokenizes each text into *words*. Words missing from the worker's cache are expanded to
one row per byte. A recursive query joins adjacent rows with the merge table and merges each word's
leftmost lowest-rank pair until no merge applies. Decoding is an ordered aggregation. No shuffle is
needed, and the ids match those of the ``tiktoken`` library.

A null text is treated as empty and has no ids, and special tokens are treated as ordinary text.
Texts and words are never truncated. Each row is processed independently, including duplicates and
rows with a null ``doc_id``. Other columns are ignored, and empty input produces no rows.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, transform

from loadlens.llm.batches import (
    RaggedArray,
    enumerate_runs,
    rows_to_binary,
    split_text_batches,
)
from loadlens.llm.tables import select_id_and_text
from loadlens.llm.word_memory import WordCache

# The pre-tokenization pattern used to train the public rank files.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of the letters and numbers added after Unicode 16. The `regex` package recognizes
# them, but `tiktoken` treats them as unassigned, so they are masked before the pattern is applied.
_NEWER_UNICODE_RANGES = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_PATTERN = "[%s]" % regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
)
_UNASSIGNED_CHAR = "\uffff"

_SLICE_BYTES = 2**22
_REMEMBERED_BYTES = 48 * 2**20
_IDS_PER_QUERY = 2**18

# Each row is a token covering the byte range [start, stop). If merge ranks never decrease, later
# iterations would merge the other occurrences of the lowest-rank pair from left to right, so they
# are all merged in one iteration. Where occurrences overlap, as in "aaaa", every second one merges.
_MERGE_SQL = """
WITH RECURSIVE state (word, start, stop, token, is_final) AS (
    SELECT word, start, start + 1, token, false FROM spelt
    UNION ALL (
        WITH open AS NOT MATERIALIZED (SELECT * FROM state WHERE NOT is_final),
        pairs AS MATERIALIZED (
            SELECT head.word, head.start, tail.start AS middle, tail.stop, merges.rank
            FROM open AS head
            JOIN open AS tail ON tail.start = head.stop AND tail.word = head.word
            JOIN merges ON merges.head = head.token AND merges.tail = tail.token
        ),
        best AS MATERIALIZED (SELECT word, min(rank) AS rank FROM pairs GROUP BY word),
        numbered AS (
            SELECT *, row_number() OVER (PARTITION BY word ORDER BY start) AS turn,
                lag(middle) OVER (PARTITION BY word ORDER BY start) = start AS is_overlapping
            FROM pairs SEMI JOIN best USING (word, rank)
        ),
        chosen AS MATERIALIZED (
            SELECT * FROM numbered
            QUALIFY turn = 1 OR $ranks_never_fall AND turn % 2 = max(
                CASE WHEN is_overlapping THEN 0 ELSE turn END
            ) OVER (PARTITION BY word ORDER BY start) % 2
        )
        SELECT open.word, open.start, coalesce(chosen.stop, open.stop),
            coalesce(chosen.rank, open.token), best.word IS NULL
        FROM open
        ANTI JOIN chosen AS absorbed ON absorbed.middle = open.start
        LEFT JOIN chosen ON chosen.start = open.start
        LEFT JOIN best ON best.word = open.word
    )
)
SELECT start, token FROM state WHERE is_final ORDER BY start
"""

# string_agg doesn't support binary values, so tokens are concatenated as hex strings.
_DECODE_SQL = """
SELECT row, count(*) AS known, unhex(string_agg(spelling, '' ORDER BY place)) AS decoded
FROM placed JOIN spellings USING (token)
GROUP BY row
"""


@dataclass(frozen=True)
class Vocabulary:
    """The parsed rank file that is broadcast to tasks. Its size is independent of the corpus.

    ``merges`` maps each ``head`` and ``tail`` pair to the merged token's ``rank``. ``bridges`` holds
    the two-byte tokens and every byte trigram that occurs within a token, packed as integers.
    """

    tokens: pa.Array
    ranks: np.ndarray
    merges: pa.Table
    byte_ranks: np.ndarray
    bridges: tuple[np.ndarray, np.ndarray]
    ranks_never_fall: bool = False

    def new_memory(self) -> WordCache:
        """Create a word cache seeded with the tokens, since a word that is a token is never split."""
        return WordCache(
            _REMEMBERED_BYTES, self.tokens, rows_to_binary(self.ranks[:, None])
        )


def encode(docs: DataFrame, ranks_path: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """Encode each row's ``text`` and return ``doc_id`` and token ``ids``."""
    return _encode_documents(docs, ranks_path, pattern, with_decoded=False)


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = WORD_PATTERN
) -> DataFrame:
    """Return the output of :func:`encode` plus the ``decoded`` bytes, computed in one pass."""
    return _encode_documents(docs, ranks_path, pattern, with_decoded=True)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and the ``decoded`` bytes.

    A null or empty list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    broadcast = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ByteBpeCodec(broadcast.value) as codec:
            for batch in filter(len, batches):
                decoded = codec.decode(RaggedArray.from_lists(batch["ids"]))
                yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = transform("ids", lambda token_id: coalesce(token_id.try_cast("int"), lit(-1)))
    input_df = encoded.select(col("doc_id").cast("bigint"), ids.alias("ids"))
    return input_df.mapInArrow(decode_batches, "doc_id bigint, decoded binary")


def read_vocabulary(ranks_path: str) -> Vocabulary:
    """Parse a file with a base64 token and its rank per line. All 256 bytes must be tokens."""
    lines = (
        line.split()
        for line in Path(ranks_path).read_bytes().splitlines()
        if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_path} lacks a rank for some single byte")
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    head, tail, merged = np.array(merges, np.int32).reshape(-1, 3).T
    trigrams = {token[i : i + 3] for token in ranks for i in range(len(token) - 2)}
    bigrams = {token for token in ranks if len(token) == 2}
    full_vocab = Vocabulary(
        pa.array(ranks.keys(), pa.binary()),
        np.fromiter(ranks.values(), np.int32),
        pa.table({"head": head, "tail": tail, "rank": merged}),
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        (_bytes_to_ints(bigrams), _bytes_to_ints(trigrams)),
    )

    # If every token is reachable through merges ranked after their inputs, no other merge is used.
    head, tail = (
        np.where(np.isin(part, full_vocab.byte_ranks), -1, part)
        for part in (head, tail)
    )
    monotonic_vocab = replace(
        full_vocab, merges=full_vocab.merges.filter(merged > np.maximum(head, tail))
    )
    with ByteBpeCodec(monotonic_vocab) as codec:
        all_reachable = (
            codec.contract(RaggedArray.from_binary(full_vocab.tokens)).lengths.max()
            == 1
        )
    return (
        replace(monotonic_vocab, ranks_never_fall=True) if all_reachable else full_vocab
    )


class ByteBpeCodec:
    """Per-partition codec backed by in-process DuckDB and a bounded cache of encoded words."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        pattern: str = WORD_PATTERN,
        cache: WordCache | None = None,
    ) -> None:
        self._vocabulary = vocabulary
        self._pattern = regex.compile(pattern)
        self._memory = cache or vocabulary.new_memory()
        # Use a single thread, since Spark already runs a task on every core.
        self._database = duckdb.connect(config={"threads": 1})
        self._database.from_arrow(vocabulary.merges).create("merges")
        tokens = pa.table({"token": vocabulary.ranks, "bytes": vocabulary.tokens})
        hex_tokens = self._database.from_arrow(tokens).select(
            "token, hex(bytes) AS spelling"
        )
        hex_tokens.create("spellings")

    def __enter__(self) -> ByteBpeCodec:
        return self

    def __exit__(self, *_: object) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        texts = texts.fill_null("")
        masked_texts = pc.replace_substring_regex(
            texts, _NEWER_UNICODE_PATTERN, _UNASSIGNED_CHAR
        )
        words_per_text = list(
            map(self._words, texts.to_pylist(), masked_texts.to_pylist())
        )
        words = pa.concat_arrays(words_per_text).dictionary_encode()
        packed_ids = self._memory.look_up(
            words.dictionary,
            lambda misses: self.contract(RaggedArray.from_binary(misses)).to_binary(),
        )
        ids = RaggedArray.from_binary(packed_ids.take(words.indices), np.int32)
        return RaggedArray(
            ids.values, ids.offsets[np.cumsum([0, *map(len, words_per_text)])]
        )

    def contract(self, words: RaggedArray) -> RaggedArray:
        """Apply BPE merges to each word's bytes until none applies, and return the token ids."""
        byte_tokens = {
            "word": np.cumsum(self._begins_word(words), dtype=np.int32),
            "start": np.arange(len(words.values), dtype=np.int32),
            "token": self._vocabulary.byte_ranks[words.values],
        }
        self._database.register("spelt", pa.table(byte_tokens))
        params = {"ranks_never_fall": self._vocabulary.ranks_never_fall}
        result = self._database.execute(_MERGE_SQL, params).fetchnumpy()
        return RaggedArray(
            result["token"], np.searchsorted(result["start"], words.offsets)
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to bytes, or to null if it contains an unknown id."""
        chunk_starts = np.flatnonzero(
            np.diff(ids.starts // _IDS_PER_QUERY, prepend=-1)
        ).tolist()
        spans = (
            ids.offsets[start : end + 1]
            for start, end in pairwise([*chunk_starts, len(ids)])
        )
        chunks = (
            RaggedArray(ids.values[span[0] : span[-1]], span - span[0])
            for span in spans
        )
        return pa.concat_arrays([self._decode_at_once(chunk) for chunk in chunks])

    def _decode_at_once(self, ids: RaggedArray) -> pa.Array:
        row_ids, positions = (
            indices.astype(np.int32) for indices in enumerate_runs(ids.lengths)
        )
        token_table = pa.table(
            {"row": row_ids, "place": positions, "token": ids.values}
        )
        result = (
            self._database.register("placed", token_table)
            .sql(_DECODE_SQL)
            .to_arrow_table()
        )
        result = result.take(
            pc.index_in(np.arange(len(ids), dtype=np.int32), result["row"])
        )
        all_ids_known = pc.equal(result["known"].fill_null(0), ids.lengths)
        decoded = result["decoded"].cast(pa.binary()).fill_null(b"")
        return pc.if_else(all_ids_known, decoded, None).combine_chunks()

    def _words(self, text: str, masked_text: str) -> pa.Array:
        if text == masked_text and not self._pattern.groups:
            return pa.array(self._pattern.findall(text, concurrent=False), pa.binary())
        spans = (slice(*match.span()) for match in self._pattern.finditer(masked_text))
        return pa.array([text[span] for span in spans], pa.binary())

    def _begins_word(self, words: RaggedArray) -> np.ndarray:
        """Mark word starts, also splitting at boundaries no token spans to keep long words cheap."""
        data, (bigrams, trigrams) = (
            words.values.astype(np.int32),
            self._vocabulary.bridges,
        )
        byte_pairs = data[:-1] << 8 | data[1:]
        is_known_trigram = np.isin(
            byte_pairs[:-1] << 8 | data[2:], trigrams, kind="table"
        )
        is_spanned = np.zeros(len(data) + 1, bool)
        is_spanned[1:-1] = np.isin(byte_pairs, bigrams, kind="table")
        is_spanned[1:-2] |= is_known_trigram
        is_spanned[2:-1] |= is_known_trigram
        is_spanned[words.offsets] = False
        return ~is_spanned[:-1]


def _encode_documents(
    docs: DataFrame, ranks_path: str, pattern: str, with_decoded: bool
) -> DataFrame:
    # Workers reuse broadcast values across tasks, so the word cache stays warm.
    vocabulary = read_vocabulary(ranks_path)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, pattern, vocabulary.new_memory())
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ByteBpeCodec(*broadcast.value) as codec:
            for batch in split_text_batches(batches, _SLICE_BYTES):
                ids = codec.encode(batch["text"])
                decoded = {"decoded": codec.decode(ids)} if with_decoded else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": ids.to_lists(), **decoded}
                )

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def _bytes_to_ints(ngrams: set[bytes]) -> np.ndarray:
    return np.array([int.from_bytes(ngram, "big") for ngram in ngrams], np.int32)
