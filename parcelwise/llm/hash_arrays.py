"""A read-only lookup table from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

The leading bits of a hash select a segment, which is small enough to be counted in memory. There are few distinct rows
of counts, so each segment deduplicates them and an entry is one 64-bit word: the hash, with its row's rank in the low
bits (Pauls and Klein, "Faster and Smaller N-Gram Language Models", 2011). A file stores many segments as one sorted
array, followed by their rows and a row index, so a lookup loops over few files regardless of table size. All workers on
a machine share the mapped pages, which stay off the heap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from parcelwise.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct_hashes,
    mix64,
    assign_hash_ranges,
    run_offsets,
)
from parcelwise.sources.storage import HadoopPath

MAX_RANK_BITS = 14
SHIPPING_SETTING = "spark.parcelwise.ngrams.maxShippedBytes"
MAX_SHIPPED_BYTES = 128 << 30


@dataclass
class HashArrays:
    """A table in the directory `uri`: rows of `width` counts, in `2**segment_bits` segments and `2**file_bits` files."""

    uri: str
    segment_bits: int
    file_bits: int
    width: int
    _mapped: dict = field(default_factory=dict, repr=False, compare=False)

    @property
    def segments(self) -> int:
        return 1 << self.segment_bits

    @property
    def segments_per_file(self) -> int:
        return self.segments >> self.file_bits

    @property
    def is_mounted(self) -> bool:
        return self.uri.startswith("file:")

    def segment_of(self, hashes: np.ndarray) -> np.ndarray:
        return assign_hash_ranges(hashes, self.segments)

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows of counts and the row index of each hash. Missing hashes map to row 0, which is all zeros."""
        distinct, _, inverse = distinct_hashes(hashes)
        file_ids = assign_hash_ranges(distinct, 1 << self.file_bits)
        shifted_hashes = distinct << self.file_bits
        offsets = run_offsets(file_ids).tolist()
        present = np.zeros(len(distinct), bool)
        matched_rows = [np.zeros((1, self.width), np.uint64)]
        for start, end in zip(offsets, offsets[1:]):
            entries, rows, index = self._open(int(file_ids[start]))
            if len(entries):
                rank_bits, row_offsets = index.take(
                    assign_hash_ranges(
                        shifted_hashes[start:end], self.segments_per_file
                    ),
                    axis=1,
                )
                keys = shifted_hashes[start:end] >> rank_bits << rank_bits
                positions = np.searchsorted(entries, keys)
                ranks = entries.take(positions, mode="clip") ^ keys
                present[start:end] = is_match = ranks >> rank_bits == 0
                row_offsets += np.where(rank_bits, ranks, positions.view(np.uint64))
                matched_rows.append(
                    rows.take(row_offsets[is_match].view(np.int64), axis=0)
                )
        return np.concatenate(matched_rows), (present.cumsum() * present)[inverse]

    def _open(self, file_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if file_id not in self._mapped:
            directory = Path(unquote(urlparse(self.uri).path))
            (file,) = Path(
                directory if self.is_mounted else SparkFiles.get(directory.name),
                f"file={file_id}",
            ).glob("part-*")
            with pa.memory_map(str(file)) as mapping:
                words = np.frombuffer(mapping.read_buffer(), "<u8", mapping.size() // 8)
            entries, rows, index, _ = np.split(
                words, [int(words[-1]), -1 - 2 * self.segments_per_file, -1]
            )
            self._mapped[file_id] = (
                entries,
                rows.reshape(-1, self.width),
                index.reshape(2, -1),
            )
        return self._mapped[file_id]


class FileBuilder:
    """Serialise one table file from its segments, which must be added in order."""

    def __init__(self, table: HashArrays):
        self._file_bits = table.file_bits
        self._entries, self._rows, self._index = 0, [], []

    def add(self, hashes: np.ndarray, rows: np.ndarray) -> bytes:
        """Add a segment and return its encoded entries. `hashes` must be sorted and distinct.

        If there are too many distinct rows to encode by rank, rows are addressed by position instead.
        """
        _, first_indices, ranks = distinct_hashes(hash_rows(rows))
        entries = hashes << self._file_bits
        rank_bits = len(first_indices).bit_length()
        row_offset = sum(map(len, self._rows))
        if rank_bits <= MAX_RANK_BITS:
            entries = entries >> rank_bits << rank_bits | ranks.astype(np.uint64)
            rows = rows[first_indices]
        else:
            rank_bits = 0
            row_offset = (row_offset - self._entries) % 2**64
        self._entries += len(entries)
        self._rows.append(rows.astype("<u8"))
        self._index.append((rank_bits, row_offset))
        return np.asarray(entries, "<u8").tobytes()

    def close(self) -> Iterator[bytes]:
        for part in (*self._rows, *zip(*self._index), [self._entries]):
            yield np.asarray(part, "<u8").tobytes()


def ensure_memory_mappable(spark: SparkSession, *tables: HashArrays) -> None:
    """Distribute tables in remote storage to each executor's local disk so that workers can memory-map them."""
    remote_uris = [table.uri for table in tables if not table.is_mounted]
    total_bytes = sum(HadoopPath(spark, unquote(uri)).size() for uri in remote_uris)
    if total_bytes > int(spark.conf.get(SHIPPING_SETTING, str(MAX_SHIPPED_BYTES))):
        raise ValueError(
            f"Each executor would get {total_bytes} bytes: mount the model's folder or raise {SHIPPING_SETTING}"
        )
    for uri in remote_uris:
        spark.sparkContext.addFile(uri, recursive=True)


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of unsigned integers."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = extend_hashes(hashes, column)
    return hashes


def extend_hashes(hashes: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Return the row hashes extended with one more column."""
    return mix64(hashes + (column + 1) * GOLDEN_RATIO_64)
