"""Compute n-gram counts and Kneser-Ney smoothing statistics for a corpus, stored as sorted hash arrays.

Each order takes one scan of the texts and one shuffle; the unigram scan also assigns word ids. Counts are
pre-aggregated per chunk of texts before the shuffle and partitioned by the hash of the whole n-gram, so frequent
words and contexts do not cause skew.

Smoothing also needs the number of distinct words that precede and follow each n-gram. If no longer n-gram were
repeated, both would equal its raw count. Orders are therefore processed from highest to lowest, and only repeated
n-grams, a small minority, emit corrections for their prefix and suffix. No pruning is applied.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from parcelwise.llm.arrays import (
    expand_ranges,
    sizes_to_offsets,
    assign_hash_ranges,
    run_offsets,
    sort_hashes,
)
from parcelwise.llm.hash_arrays import (
    FileBuilder,
    HashArrays,
    ensure_memory_mappable,
    hash_rows,
)
from parcelwise.llm.tasks import limit_arrow_batch_size, iter_text_chunks, encode_utf8
from parcelwise.llm.texts import Texts
from parcelwise.llm.varints import decode_varints, encode_varints
from parcelwise.operators.partitioning import group_batches_by_key
from parcelwise.sources.storage import HadoopPath
from parcelwise.workspace import short_lived_shuffles

CHUNK_BYTES = 3 << 20
TEXT_BYTES_PER_SEGMENT = 3 << 20
# Each task builds one file. Once this count is reached, prefer larger files, since every file adds lookup overhead.
TARGET_FILE_COUNT = 256
FEWEST_SEGMENTS_PER_FILE = 8
MOST_SEGMENTS_PER_FILE = 256

UNKNOWN, BEGIN, END, FIRST_WORD = range(4)

# Column indices of the per-n-gram statistics. The adjusted count is the number of distinct preceding words, or the raw
# count at the highest order and at the start of a text. An n-gram's followers are the (n+1)-grams it is a prefix of.
(
    COUNT,
    ADJUSTED_SHORTFALL,  # COUNT minus the adjusted count
    FOLLOWERS_SHORTFALL,  # COUNT minus the sum of the followers' adjusted counts
    ONCE_SHORTFALL,  # COUNT minus the number of followers with an adjusted count of 1
    TWICE,  # number of followers with an adjusted count of 2
    OFTEN,  # number of followers with an adjusted count of 3 or more
) = STATISTICS = range(6)

# Per-order totals: the number of n-grams with adjusted count 1, 2, 3, 4 and 5+, then the adjusted and raw count sums.
SUMMARY_FIELDS = ("n1", "n2", "n3", "n4", "more", "adjusted", "count")

_BLOCK_SCHEMA = "segment long, width long, rows binary"
_SIDE_OUTPUT_SCHEMA = ", ".join(
    [_BLOCK_SCHEMA, *(f"{name} long" for name in SUMMARY_FIELDS)]
)

# Reduces a segment's blocks to its hashes, its rows and side outputs for later steps (more blocks or a summary).
_SegmentFinaliser = Callable[
    [HashArrays, int, Iterator[pa.RecordBatch]],
    tuple[np.ndarray, np.ndarray, list[pa.RecordBatch]],
]


def count_ngrams(
    docs: DataFrame,
    order: int,
    folder: HadoopPath,
    text_bytes_per_segment: int = TEXT_BYTES_PER_SEGMENT,
) -> tuple[HashArrays, list[HashArrays], list[dict[str, int]]]:
    """Write the vocabulary and one table per order to `folder`, and return them with each order's `SUMMARY_FIELDS`."""
    limit_arrow_batch_size(spark := docs.sparkSession)
    texts = docs.select(coalesce(encode_utf8("text"), lit(b"")).alias("text"))
    total_bytes, n_docs = texts.agg(
        F.sum(octet_length("text") + 4), F.count("*")
    ).first()
    segment_bits = ((total_bytes or 0) // text_bytes_per_segment).bit_length()
    build_table = partial(
        _build_table,
        folder,
        segment_bits,
        choose_file_bits(segment_bits, spark.sparkContext.defaultParallelism),
    )

    def map_to_blocks(build_blocks: Callable[[pa.Array], pa.RecordBatch]) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                build_blocks(chunk)
                for batch in batches
                for chunk in iter_text_chunks(batch["text"], CHUNK_BYTES)
            )

        return texts.mapInArrow(process_partition, _BLOCK_SCHEMA)

    tables, summaries = [], []
    with short_lived_shuffles(spark), ExitStack() as stack:
        partial_counts = map_to_blocks(partial(_build_word_blocks, 1 << segment_bits))
        vocabulary, word_counts = stack.enter_context(
            build_table("words", 1, partial_counts, partial(_assign_word_ids, n_docs))
        )
        ensure_memory_mappable(spark, vocabulary)
        corrections = word_counts.limit(0)
        for n in range(order, 0, -1):
            partial_counts = (
                map_to_blocks(partial(_build_ngram_blocks, vocabulary, n))
                if n > 1
                else word_counts.drop(*SUMMARY_FIELDS)
            )
            blocks, width = partial_counts.union(corrections.drop(*SUMMARY_FIELDS)), (
                1 if n == order else len(STATISTICS)
            )
            table, corrections = stack.enter_context(
                build_table(f"{n}-grams", width, blocks, partial(_store_ngrams, n))
            )
            tables.insert(0, table)
            summaries.insert(
                0,
                corrections.agg(*(F.sum(name).alias(name) for name in SUMMARY_FIELDS))
                .first()
                .asDict(),
            )
    return vocabulary, tables, summaries


def choose_file_bits(segment_bits: int, cores: int) -> int:
    segments = 1 << segment_bits
    target_files = min(
        max(cores, segments // FEWEST_SEGMENTS_PER_FILE), TARGET_FILE_COUNT, segments
    )
    return (max(target_files, segments // MOST_SEGMENTS_PER_FILE) - 1).bit_length()


def tokenise(
    vocabulary: HashArrays, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text into words and wrap it in `BEGIN` and `END` tokens.

    Returns the distinct word ids, each token's index into those ids, and the token offsets of the texts.
    """
    words = Texts.of(texts).ascii_lower().words()
    offsets = sizes_to_offsets(words.counts + 2)
    word_ids, word_indices = vocabulary.lookup(hash_rows(words.hashes()[:, None]))
    token_indices = np.full(offsets[-1], len(word_ids) + 1)
    token_indices[offsets[:-1]] = len(word_ids)
    token_indices[expand_ranges(offsets[:-1] + 1, words.counts)] = word_indices
    return (
        np.append(word_ids, np.array([BEGIN, END], np.uint64)),
        token_indices,
        offsets,
    )


@contextmanager
def _build_table(
    folder: HadoopPath,
    segment_bits: int,
    file_bits: int,
    name: str,
    width: int,
    blocks: DataFrame,
    finish: _SegmentFinaliser,
) -> Iterator[tuple[HashArrays, DataFrame]]:
    """Write a table and yield it with its segments' side outputs, which are deleted when the context exits.

    Both go through Spark's text writer, so they work on any storage Spark supports and tolerate task retries.
    """
    spark = blocks.sparkSession
    name = f"{name}-{uuid.uuid4().hex}"
    table = HashArrays(
        (folder / f"{name}/kind={name}").uri, segment_bits, file_bits, width
    )
    placeholder_blocks = spark.range(table.segments, numPartitions=1).select(
        "id", lit(1), lit(b"")
    )
    file_id = (col("segment") / table.segments_per_file).cast("int")
    partitioned = (
        blocks.filter(col("segment").isNotNull())
        .union(placeholder_blocks)
        .repartitionById(1 << file_bits, file_id)
    )
    lines = partitioned.sortWithinPartitions("segment").mapInArrow(
        partial(_build_file, table, finish),
        f"{_SIDE_OUTPUT_SCHEMA}, file long, line_number long, line binary",
    )
    side_output_json = to_json(struct(*lines.columns[:-3]))
    kind = when(isnull("line"), "notes").otherwise(name).alias("kind")
    lines = lines.select(
        kind,
        "file",
        "line_number",
        coalesce(col("line").cast("string"), side_output_json).alias("value"),
    )
    sorted_lines = lines.sortWithinPartitions("kind", "file", "line_number").drop(
        "line_number"
    )
    sorted_lines.write.partitionBy("kind", "file").text(
        str(folder / name), compression="none"
    )
    side_output_path = folder / f"{name}/kind=notes"
    try:
        yield table, spark.read.json(
            str(side_output_path), _SIDE_OUTPUT_SCHEMA, recursiveFileLookup=True
        )
    finally:
        side_output_path.remove()


def _build_file(
    table: HashArrays, finish: _SegmentFinaliser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield side outputs and the file's bytes, split into lines at existing line feeds that the text writer restores."""
    int_fields = dict.fromkeys([*SUMMARY_FIELDS, "file", "line_number"], pa.int64())
    fields = {
        "segment": pa.int64(),
        "width": pa.int64(),
        "rows": pa.binary(),
        **int_fields,
        "line": pa.binary(),
    }
    builder = FileBuilder(table)
    line_numbers = count()
    remainder = b""

    def align_to_schema(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {
            name: pa.nulls(len(batch), dtype) for name, dtype in fields.items()
        } | {"file": [file_id] * len(batch)}
        return pa.record_batch(columns | dict(zip(batch.schema.names, batch.columns)))

    for segment, blocks in group_batches_by_key(batches, "segment"):
        file_id, index_in_file = divmod(segment, table.segments_per_file)
        hashes, rows, side_outputs = finish(table, segment, blocks)
        yield from map(align_to_schema, filter(len, side_outputs))
        footer = (
            chain(builder.close(), [b"\n"])
            if index_in_file == table.segments_per_file - 1
            else ()
        )
        for chunk in chain([builder.add(hashes, rows)], footer):
            line, newline, remainder = (remainder + chunk).rpartition(b"\n")
            if newline:
                yield align_to_schema(
                    pa.record_batch(
                        {"line_number": [next(line_numbers)], "line": [line]}
                    )
                )


def _build_word_blocks(segments: int, texts: pa.Array) -> pa.RecordBatch:
    hashes, counts = np.unique(
        Texts.of(texts).ascii_lower().words().hashes(), return_counts=True
    )
    return _aggregate_into_blocks(
        segments, np.column_stack([hashes, counts.astype(np.uint64)]), 1
    )


def _assign_word_ids(
    documents: int,
    vocabulary: HashArrays,
    segment: int,
    batches: Iterator[pa.RecordBatch],
) -> tuple:
    """Assign ids to a segment's words, with their total count and counts by id as side outputs.

    Frequent words get small ids, which take fewer bytes to shuffle.
    """
    hashes, rows = _merge_blocks(batches, 1, 2)
    ranks = np.argsort(np.argsort(~rows[:, 1], kind="stable"))
    rows[:, 0] = FIRST_WORD + ranks * vocabulary.segments + segment
    if segment == 0 and documents:
        rows = np.vstack(
            [rows, np.array([[BEGIN, documents], [END, documents]], np.uint64)]
        )
    total = pa.record_batch({"count": [int(rows[:, 1].sum())]})
    return (
        hashes,
        rows[: len(hashes), :1],
        [total, _aggregate_into_blocks(vocabulary.segments, rows, 1)],
    )


def _build_ngram_blocks(
    vocabulary: HashArrays, n: int, texts: pa.Array
) -> pa.RecordBatch:
    distinct_ids, token_indices, offsets = tokenise(vocabulary, texts)
    ids = distinct_ids.take(token_indices)
    starts = expand_ranges(offsets[:-1], np.maximum(np.diff(offsets) - n + 1, 0))
    columns = [ids[shift:].take(starts) for shift in range(n)]
    return _aggregate_into_blocks(
        vocabulary.segments,
        np.column_stack([*columns, np.ones(len(starts), np.uint64)]),
        n,
    )


def _store_ngrams(
    n: int, table: HashArrays, segment: int, batches: Iterator[pa.RecordBatch]
) -> tuple:
    """Merge a segment's n-gram counts, with its summary and the corrections for order `n - 1` as side outputs."""
    hashes, rows = _merge_blocks(batches, n, n + table.width)
    counts = rows[:, n + COUNT]
    adjusted = counts - rows[:, n + ADJUSTED_SHORTFALL] if table.width > 1 else counts
    is_predicted = rows[:, n - 1] != BEGIN
    counts_of_counts = np.bincount(
        np.minimum(adjusted[is_predicted], 5).view(np.int64), minlength=6
    )[1:]
    totals = [
        *counts_of_counts,
        adjusted[is_predicted].sum(),
        counts[is_predicted].sum(),
    ]
    summary = pa.record_batch(
        {name: [int(total)] for name, total in zip(SUMMARY_FIELDS, totals)}
    )
    if n == 1:
        return hashes, rows[:, n:], [summary]
    repeated = np.flatnonzero(counts > 1)
    ngrams = rows[repeated, :n]
    counts = counts[repeated]
    adjusted = adjusted[repeated]
    zeros = np.zeros_like(counts)
    suffix_columns = [ngrams[:, 1:], zeros, counts - 1]
    prefix_columns = [
        ngrams[:, :-1],
        zeros,
        zeros,
        counts - adjusted,
        counts - (adjusted == 1),
        adjusted == 2,
        adjusted > 2,
    ]
    corrections = (
        _aggregate_into_blocks(table.segments, np.column_stack(columns), n - 1)
        for columns in (suffix_columns, prefix_columns)
    )
    return hashes, rows[:, n:], [summary, *corrections]


def _aggregate_into_blocks(segments: int, rows: np.ndarray, n: int) -> pa.RecordBatch:
    """Sum rows (`n` word ids, then a prefix of the statistics) by n-gram and pack them into one block per segment."""
    hashes, rows = _summed(rows, n)
    segment_ids = assign_hash_ranges(hashes, segments)
    width = rows.shape[1]
    offsets = run_offsets(segment_ids)
    packed = encode_varints(rows.ravel()).joined(offsets * width).to_arrow()
    return pa.record_batch(
        {
            "segment": segment_ids[offsets[:-1]],
            "width": np.full(len(packed), width),
            "rows": packed,
        }
    )


def _merge_blocks(
    batches: Iterator[pa.RecordBatch], n: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum all blocks by n-gram, one batch at a time so that memory scales with the number of distinct n-grams."""
    hashes = np.zeros(0, np.uint64)
    totals = np.zeros((0, width), np.uint64)
    for batch in batches:
        widths, parts = batch["width"].to_numpy(), [totals]
        for block_width in np.unique(widths):
            parts.append(
                decode_varints(
                    Texts.of(batch["rows"].filter(widths == block_width)).data
                ).reshape(-1, block_width)
            )
        offsets = sizes_to_offsets([len(part) for part in parts])
        rows = np.zeros((offsets[-1], width), np.uint64)
        for part, start in zip(parts, offsets):
            rows[start : start + len(part), : part.shape[1]] = part
        hashes, totals = _summed(rows, n)
    return hashes, totals


def _summed(rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by n-gram and sum the remaining columns. Return the sorted hashes and the aggregated rows."""
    hashes, sort_order = sort_hashes(hash_rows(rows[:, :n]))
    rows = rows.take(sort_order, axis=0)
    last_indices = run_offsets(hashes)[1:] - 1
    for column in rows.T[n:]:
        np.cumsum(column, out=column)
    totals = rows.take(last_indices, axis=0)
    totals[1:, n:] -= totals[:-1, n:].copy()
    return hashes[last_indices], totals
