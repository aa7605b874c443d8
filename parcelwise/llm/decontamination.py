"""Detect and remove corpus passages that overlap a benchmark's test items.

The hashes of the benchmark's word windows (n-grams) are broadcast, so the corpus is scanned without a shuffle.
Every hash match is verified word by word.
"""

from __future__ import annotations

import uuid
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    col,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from parcelwise.llm.arrays import (
    expand_ranges,
    find_in_sorted,
    merge_ranges,
    sizes_to_offsets,
    assign_hash_ranges,
    run_hashes,
)
from parcelwise.llm.tasks import map_texts, share, encode_utf8, with_struct_fields
from parcelwise.llm.texts import SPANS_TYPE, Spans, Texts, make_struct_array
from parcelwise.workspace import IterationCheckpoint, materialise

# Matches letters, digits and all non-ASCII characters. Assumes A to Z have been lowercased.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
MAX_BROADCAST_BYTES = 16 << 20
WINDOWS_PER_PASSAGE = 1_000
FILTER_CELLS_PER_WINDOW = 16

# A run of matched words: its byte range, and its word range from `first` (inclusive) to `next` (exclusive).
_RUN_SCHEMA = "struct<start: long, end: long, first: long, next: long>"
_SCAN_SCHEMA = f"n_words long, runs array<{_RUN_SCHEMA}>, item_ids array<string>"
_SCAN_COLUMN = f"_scanned_{uuid.uuid4().hex}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    one_in: int = 20,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its `text` and the `benchmark` (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is `window`
    consecutive words of an item, or the whole item if it is shorter. The new columns replace any with the same names:
    `n_words`; `n_hit`, the number of words in a matching window; their byte `spans`; the `item_ids` of those windows,
    as sorted strings; and `contaminated`, true if at least one in `one_in` words is matched.

    Texts are not truncated, and null text has no words. Rows are evaluated independently, so null ids and duplicate
    rows are allowed. Items that share an id are listed once; an item with a null id matches but is not listed. An
    empty benchmark matches nothing. A benchmark with more than `max_broadcast_bytes` of text is split into shards of
    that size, and the corpus is scanned once per shard.
    """
    return with_struct_fields(
        *_compute_overlap(docs, benchmark, window, one_in, max_broadcast_bytes)
    ).drop(_SCAN_COLUMN)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving the columns unchanged."""
    scanned, overlap = _compute_overlap(
        docs, benchmark, window, one_in, MAX_BROADCAST_BYTES
    )
    return scanned.filter(~overlap["contaminated"]).drop(_SCAN_COLUMN)


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Remove the spans found by `find_contamination` from `text`, keeping all rows. Null text stays null."""
    scanned, overlap = _compute_overlap(docs, benchmark, window, 1, MAX_BROADCAST_BYTES)
    text_bytes = encode_utf8("text")
    starts = array_prepend(overlap["spans"]["end"], lit(0).cast("long"))
    ends = array_append(overlap["spans"]["start"], F.length(text_bytes).cast("long"))
    clean_parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(text_bytes, start + 1, end - start).cast("string"),
    )
    return scanned.withColumn(
        "text", when(text_bytes.isNotNull(), array_join(clean_parts, ""))
    ).drop(_SCAN_COLUMN)


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, one_in: int, max_bytes: int
) -> tuple[DataFrame, Column]:
    """Return `docs` with a temporary scan column, and a struct of overlap metrics derived from that column."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    scanned = None
    scan = col(_SCAN_COLUMN)
    checkpoint = IterationCheckpoint()
    for shard in _split_for_broadcast(
        materialise(_split_into_passages(benchmark, window)), max_bytes
    ):
        shard_scan = _build_scan_column(shard, window)
        if scanned is None:
            scanned = docs.withColumn(_SCAN_COLUMN, shard_scan)
        else:
            combined = checkpoint.store(scanned).withColumn(
                _SCAN_COLUMN, array(scan, shard_scan)
            )
            scanned = combined.withColumn(_SCAN_COLUMN, _merge_scans(scan))
    n_hit = aggregate(
        scan["runs"],
        lit(0).cast("long"),
        lambda total, run: total + run["next"] - run["first"],
    )
    return scanned, struct(
        scan["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        transform(scan["runs"], lambda run: run.dropFields("first", "next"))
        .cast(SPANS_TYPE)
        .alias("spans"),
        sort_array(array_distinct(scan["item_ids"])).alias("item_ids"),
        ((n_hit > 0) & (one_in * n_hit >= scan["n_words"])).alias("contaminated"),
    )


def _split_into_passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Split benchmark items into passages of bounded length. Passages overlap so that no window is lost."""
    words = regexp_extract_all("text", lit(rf"[A-Z{WORD_CHARACTER}]+"), 0)
    items = benchmark.select(
        col("item_id").cast("string"), words.alias("words")
    ).filter(F.size("words") > 0)
    starts = sequence(
        lit(1), greatest(F.size("words") - window + 1, lit(1)), lit(WINDOWS_PER_PASSAGE)
    )
    passage = array_join(
        F.slice("words", col("start"), WINDOWS_PER_PASSAGE + window - 1), " "
    )
    return (
        items.withColumn("start", explode(starts))
        .select("item_id", passage.alias("text"))
        .distinct()
    )


def _split_for_broadcast(passages: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition passages into shards, each verified to be at most `max_bytes` excluding its longest passage."""
    size = octet_length(concat_ws(" ", "item_id", "text"))
    n_shards = 1
    while True:
        shard = pmod(xxhash64("item_id", "text"), lit(n_shards))
        sizes = passages.groupBy(shard).agg((F.sum(size) - F.max(size)).alias("size"))
        largest_size = sizes.agg(F.max("size")).first()[0] or 0
        if largest_size <= max_bytes:
            return [passages.filter(shard == shard_id) for shard_id in range(n_shards)]
        n_shards = n_shards * largest_size // max_bytes + 1


def _build_scan_column(passages: DataFrame, window: int) -> Column:
    broadcast_index = share(
        passages.sparkSession, WindowIndex(passages.toArrow(), window)
    )
    return map_texts(
        "text", lambda chunk: broadcast_index.value.scan(chunk), _SCAN_SCHEMA
    )


def _merge_scans(scans: Column) -> Column:
    """Merge an array of scan results for the same text into one result."""

    def merge_run(runs: Column, run: Column) -> Column:
        last = try_element_at(runs, lit(-1))
        merged = last.withField("end", greatest(last["end"], run["end"]))
        merged = merged.withField("next", greatest(last["next"], run["next"]))
        extended = array_append(F.slice(runs, 1, F.size(runs) - 1), merged)
        return when(run["first"] <= last["next"], extended).otherwise(
            array_append(runs, run)
        )

    runs = aggregate(
        sort_array(flatten(scans["runs"])),
        array().cast(f"array<{_RUN_SCHEMA}>"),
        merge_run,
    )
    item_ids = flatten(scans["item_ids"])
    return struct(
        scans[0]["n_words"].alias("n_words"),
        runs.alias("runs"),
        item_ids.alias("item_ids"),
    )


class WindowIndex:
    """A sorted hash index of the distinct windows in a set of passages, with their word positions and source items."""

    def __init__(self, passages: pa.Table, window: int):
        words = _extract_normalised_words(passages["text"])
        sizes = np.minimum(words.counts, window)
        self._lengths = np.unique(sizes).tolist()
        passage_ids = np.repeat(np.arange(len(passages)), words.counts - sizes + 1)
        starts = expand_ranges(words.bounds[:-1], words.counts - sizes + 1)
        sizes = sizes[passage_ids]
        self._words = words.contents()
        # Retry with the next seed if two different windows have a hash collision.
        for self._seed in count():
            hashes = run_hashes(words.hashes(self._seed), starts, sizes)
            self._hashes, first_indices, window_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            self._starts = starts[first_indices].astype(np.int32)
            self._sizes = sizes[first_indices].astype(np.int32)
            if self._verified(self._words, starts, sizes, window_ids).all():
                break
        self._filter = np.zeros(
            FILTER_CELLS_PER_WINDOW * len(first_indices) + 2**16, bool
        )
        self._filter[assign_hash_ranges(self._hashes, len(self._filter))] = True
        self._item_ids = passages["item_id"].combine_chunks()
        self._holders = passage_ids[np.argsort(window_ids)].astype(np.int32)
        self._holder_offsets = sizes_to_offsets(np.bincount(window_ids)).astype(
            np.int32
        )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = _extract_normalised_words(texts)
        starts, window_ids = self._occurrences(words)
        run_starts, run_ends = merge_ranges(
            starts, starts + self._sizes[window_ids], words.bounds
        )
        runs = words.texts.spans(words.starts[run_starts], words.ends[run_ends - 1])
        text_offsets = words.bounds[runs.owners]
        return make_struct_array(
            n_words=words.counts,
            runs=runs.to_arrow(
                first=run_starts - text_offsets, next=run_ends - text_offsets
            ),
            item_ids=self._items(window_ids, np.searchsorted(starts, words.bounds)),
        )

    def _occurrences(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and window id of every match, sorted by position."""
        hashes = words.hashes(self._seed)
        matches = [np.zeros((2, 0), np.int64)]
        for length in self._lengths:
            starts = words.window_starts(length)
            keys = run_hashes(hashes, starts, length)
            candidates = np.flatnonzero(
                self._filter[assign_hash_ranges(keys, len(self._filter))]
            )
            found, window_ids = find_in_sorted(self._hashes, keys[candidates])
            if len(found):
                starts = starts[candidates[found]]
                is_match = self._verified(
                    words.contents(), starts, np.full(len(starts), length), window_ids
                )
                matches.append(np.array([starts[is_match], window_ids[is_match]]))
        starts, window_ids = np.hstack(matches)
        order = np.argsort(starts)
        return starts[order], window_ids[order]

    def _verified(
        self,
        words: pa.Array,
        starts: np.ndarray,
        sizes: np.ndarray,
        window_ids: np.ndarray,
    ) -> np.ndarray:
        is_match = sizes == self._sizes[window_ids]
        for offset in range(sizes.max(initial=0)):
            active = np.flatnonzero(is_match & (sizes > offset))
            is_match[active] = pc.equal(
                words.take(starts[active] + offset),
                self._words.take(self._starts[window_ids[active]] + offset),
            )
        return is_match

    def _items(self, window_ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """For each text, return the ids of the benchmark items that contain its matched windows."""
        item_ids = [[]] * (len(bounds) - 1)
        for text_index in np.flatnonzero(np.diff(bounds)):
            matched_windows = np.unique(
                window_ids[bounds[text_index] : bounds[text_index + 1]]
            )
            starts = self._holder_offsets[matched_windows]
            ends = self._holder_offsets[matched_windows + 1]
            passage_ids = np.unique(self._holders[expand_ranges(starts, ends - starts)])
            item_ids[text_index] = (
                self._item_ids.take(passage_ids).drop_null().to_pylist()
            )
        return pa.array(item_ids, pa.list_(pa.string()))


def _extract_normalised_words(texts: pa.Array) -> Spans:
    return Texts.of(texts).ascii_lower().words(WORD_CHARACTER)
