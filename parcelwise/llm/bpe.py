"""Byte-level byte-pair encoding and decoding as column functions.

Text is split into pre-tokens, which are encoded in two steps. A vectorised minimal perfect hash lookup resolves the
pre-tokens that match a vocabulary entry exactly. The rest are merged using a linked list of their bytes and a min-heap
of adjacent pairs ordered by rank, so even a very long pre-token takes O(n log n) steps.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from parcelwise.llm.arrays import sizes_to_offsets
from parcelwise.llm.perfect_hash import PerfectHash
from parcelwise.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from parcelwise.llm.tasks import make_arrow_udf, map_texts, share
from parcelwise.llm.texts import Texts, make_struct_array

DEFAULT_VOCABULARY = "byte_bpe_50k"
MAX_VOCABULARY = 2_000_000
CACHED_PIECES = 600_000
MAX_CACHED_PIECE_LENGTH = 40


def vocabulary_file(name: str = DEFAULT_VOCABULARY, folder: str | None = None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


class Tokenizer:
    """A BPE tokenizer whose vocabulary is shared with the executors. It must contain all 256 single-byte tokens."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if len(ranks) > MAX_VOCABULARY or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                f"A vocabulary needs every single byte, and may have up to {MAX_VOCABULARY} tokens"
            )
        self._vocabulary = share(spark, Vocabulary(ranks, pattern))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        name: str = DEFAULT_VOCABULARY,
        folder: str | None = None,
    ) -> Tokenizer:
        """Load `<name>.tiktoken` (one base64 token and rank per line) from `folder`, defaulting to $TOKENIZER_DIR."""
        lines = vocabulary_file(name, folder).read_bytes().splitlines()
        entries = (line.split() for line in lines if line.strip())
        return cls(
            spark, {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without truncation or special tokens. Null or empty text yields no tokens.

        Rows are encoded independently, so other columns, duplicate rows and empty tables need no special handling.
        """
        vocabulary = self._vocabulary
        return map_texts(
            text, lambda chunk: vocabulary.value.encode(chunk), "array<int>"
        )

    def count(self, text: Column | str) -> Column:
        """Count the tokens that `encode` produces."""
        vocabulary = self._vocabulary
        return map_texts(
            text, lambda chunk: vocabulary.value.encode(chunk).value_lengths(), "int"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
        vocabulary = self._vocabulary

        def decode_batch(batch: pa.Array) -> Iterator[pa.Array]:
            yield vocabulary.value.decode(batch)

        return make_arrow_udf(decode_batch, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single Python worker, returning a struct of token `ids` and `decoded` bytes."""
        vocabulary = self._vocabulary

        def encode_and_decode(chunk: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode(chunk)
            return make_struct_array(ids=ids, decoded=vocabulary.value.decode(ids))

        return map_texts(text, encode_and_decode, "ids array<int>, decoded binary")


class Vocabulary:
    """Encoding and decoding state for a Python worker, with a bounded cache of merged pre-tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._ranks = dict(ranks)
        self._whole = PerfectHash(ranks)
        self._tokens = pa.array(list(ranks), pa.binary())
        self._ids = pa.array(list(ranks.values()), pa.int32())
        self._splitter = PreTokenizer(pattern)
        self._merged: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = self._splitter.split(texts)
        dict_encoded = pieces.values.dictionary_encode()
        ids = Texts.of(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        ).joined(pieces.offsets.to_numpy())
        return pa.ListArray.from_arrays(
            (ids.offsets // 4).astype(np.int32), ids.data.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(pc.index_in(ids.flatten(), self._ids))
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()).astype(
            np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, packed into bytes as 32-bit integers."""
        exact_ids = self._whole.lookup(pieces)
        needs_merge = pa.array(exact_ids < 0)
        get_cached = self._merged.get
        merged_ids = [
            get_cached(piece) or self._merge(piece)
            for piece in pieces.filter(needs_merge).to_numpy(False)
        ]
        packed_exact_ids = Texts(
            exact_ids.view(np.uint8), 4 * np.arange(len(exact_ids) + 1)
        ).to_arrow()
        return pc.replace_with_mask(
            packed_exact_ids, needs_merge, pa.array(merged_ids, pa.binary())
        )

    def _merge(self, piece: bytes) -> bytes:
        packed = array("i", merge_bytes(piece, self._ranks.get)).tobytes()
        if len(self._merged) >= CACHED_PIECES:
            self._merged.clear()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self._merged[piece] = packed
        return packed


def merge_bytes(piece: bytes, get_rank: Callable[[bytes], int | None]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair has a rank. Returns the token ranks."""
    size = len(piece)
    # Each token is identified by its start offset. Once merged into its left neighbour, its next pointer is `size`.
    next_offsets = list(range(1, size + 2))
    prev_offsets = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_offsets[start]
        if next_offsets[middle] != end:
            continue
        next_offsets[start], next_offsets[middle], prev_offsets[end] = end, size, start
        if start and (rank := get_rank(piece[prev_offsets[start] : end])) is not None:
            heappush(heap, (rank, prev_offsets[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_offsets[end]])) is not None
        ):
            heappush(heap, (rank, start, next_offsets[end]))
    ranks, start = [], 0
    while start < size:
        ranks.append(get_rank(piece[start : next_offsets[start]]))
        start = next_offsets[start]
    return ranks
