"""Deduplicate long byte substrings using longest previous factor arrays, keeping the first occurrence.

A single suffix array would be many times the size of the corpus, so suffixes are partitioned into blocks that can be
sorted independently. A window is a substring of `length` bytes, and its anchor is the minimum hash among its
substrings of a third of that length (a minimizer: Roberts et al., 2004). Identical windows have identical anchors, so:

1. Windows whose anchor is unique in the corpus have no duplicates and are skipped.
2. Each run of the remaining windows forms one piece of text. Pieces are deduplicated by fingerprint, and only the
   earliest is shuffled to the block selected by its anchor. If the pieces of a very common anchor would skew their
   block, they are split into single windows and redistributed across all blocks.
3. Each block sorts the suffixes of its pieces. Those whose longest previous factor is shorter than `length` are first
   occurrences, and only these are sent back to their shards.
4. Every window from step 2 that was not sent back is a duplicate and is removed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from parcelwise.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_ranges,
    merge_ranges,
    mix64,
    assign_hash_ranges,
    run_offsets,
)
from parcelwise.llm.shards import (
    MAX_COUNT,
    PACKED_SCHEMA,
    SHARD_BYTES,
    Shard,
    ShardedCorpus,
    count_occurrences,
    pack_records,
    build_records,
    unpack_records,
)
from parcelwise.llm.suffix_array import longest_previous_factors
from parcelwise.llm.texts import SPANS_TYPE, Texts
from parcelwise.operators.joins import with_group_totals

BLOCKS_PER_SHARD = 16
COMMON_ANCHOR_THRESHOLD = 1_000

# A run of consecutive windows in a shard that share an anchor.
_RUN_DTYPE = np.dtype(
    [("start", "<i4"), ("windows", "<i2"), ("block", "<i4"), ("common", "?")]
)
# A candidate for the first occurrence of a piece of text. `last` marks a null id, which sorts last.
_CANDIDATE_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("last", "?"), ("doc_id", "<i8"), ("run", _RUN_DTYPE)]
)
_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFF)


def deduplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = SHARD_BYTES,
    common_anchor: int = COMMON_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start offset. Matching uses the original input, and matches may
    overlap but never cross documents. Returns one row per input row: `doc_id`, `n_bytes`, the maximal `removed` byte
    spans and the `kept` bytes, which are binary because a removal can split a multi-byte character.

    Null text is treated as empty, and texts are never truncated. Null ids sort last. Rows that share an id are
    separate documents in an order determined by their texts, so one of two identical rows counts as the duplicate.
    Empty input gives empty output, and columns other than `doc_id` and `text` are ignored. `shard_bytes` and
    `common_anchor` affect only partitioning. The hash collision probability is about 1e-14 per piece, regardless of
    corpus size.
    """
    if not 8 <= length <= 1_000:
        raise ValueError("length must be from 8 to 1,000 bytes")
    corpus = ShardedCorpus(docs, shard_bytes)
    blocks = corpus.count * BLOCKS_PER_SHARD
    anchors = corpus.repeats(None, partial(_compute_anchor_keys, length))
    find_runs = partial(
        _find_repeated_runs, length, blocks, min(common_anchor, MAX_COUNT)
    )
    runs = corpus.deal(corpus.visit(anchors, find_runs, PACKED_SCHEMA))
    earliest = corpus.deal(
        corpus.consult(
            runs,
            partial(_emit_candidates, length, corpus.count),
            _select_earliest_candidates,
        )
    )

    schema = "target long, piece binary, doc_id long, shard long, start long"
    rare, common = (
        corpus.visit(earliest, partial(_pieces, length, is_common), schema)
        for is_common in (False, True)
    )
    pieces = corpus.deal(
        rare.unionByName(_split_skewed_blocks(common, length, blocks, common_anchor))
    )
    first_occurrences = pieces.groupBy("target").applyInArrow(
        lambda block: _find_first_occurrences(length, block), PACKED_SCHEMA
    )

    signed_runs = runs.withColumn("sign", lit(1)).unionByName(
        first_occurrences.withColumn("sign", lit(-1))
    )
    return corpus.results(
        signed_runs,
        partial(_remove_duplicate_windows, length),
        f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary",
    )


def _find_anchored_runs(
    texts: Texts, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each run of windows that share their leftmost minimizer."""
    lanes = texts.lanes()
    anchor_size = 8 * max(length // 24, 1)
    batch_results = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)]
    for batch_start in range(0, len(texts.data) - length + 1, _WINDOW_BATCH_SIZE):
        num_windows = min(
            _WINDOW_BATCH_SIZE, len(texts.data) - length + 1 - batch_start
        )
        mixed = mix64(
            lanes[batch_start : batch_start + num_windows + length - 8].copy()
        )
        hashes = mixed[: num_windows + length - anchor_size].copy()
        for offset in range(8, anchor_size, 8):
            hashes *= GOLDEN_RATIO_64
            hashes += mixed[offset : offset + len(hashes)]
        # Pack the position into the low bits so that the sliding minimum, computed by doubling, also locates the anchor.
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        while step := min(len(hashes) - len(minima) + 1, len(minima) - num_windows):
            minima = np.minimum(minima[:-step], minima[step:])
        runs = run_offsets(minima)
        positions = (minima[runs[:-1]] & _POSITION_MASK).astype(np.int64)
        batch_results.append(
            (
                batch_start + runs[:-1],
                batch_start + runs[1:],
                batch_start + positions,
                hashes[positions],
            )
        )
    starts, ends, positions, anchors = map(np.concatenate, zip(*batch_results))
    # The texts were scanned as one buffer, so clip each run to the windows within its anchor's document.
    doc_idx = np.searchsorted(texts.offsets, positions, side="right") - 1
    starts = np.maximum(starts, texts.offsets[doc_idx])
    num_windows = np.minimum(ends, texts.offsets[doc_idx + 1] - length + 1) - starts
    return (
        starts[num_windows > 0],
        num_windows[num_windows > 0],
        mix64(anchors[num_windows > 0]),
    )


def _compute_anchor_keys(
    length: int, shard: Shard, _: None
) -> tuple[np.ndarray, np.ndarray]:
    _, _, anchors = _find_anchored_runs(shard.texts, length)
    return anchors, anchors


def _find_repeated_runs(
    length: int, blocks: int, common_anchor: int, shard: Shard, repeats: pa.Table
) -> pa.Table:
    starts, num_windows, anchors = _find_anchored_runs(shard.texts, length)
    counts = count_occurrences(repeats, anchors)
    runs = build_records(
        _RUN_DTYPE,
        starts,
        num_windows,
        assign_hash_ranges(anchors, blocks),
        counts >= common_anchor,
    )[counts > 1]
    return pack_records(np.full(len(runs), shard.number), runs)


def _emit_candidates(
    length: int, groups: int, shard: Shard, notes: pa.Table
) -> pa.Table:
    """Emit the shard's earliest run for each distinct piece. `notes` packs the runs in one row, sorted by position."""
    runs, _ = unpack_records(notes, _RUN_DTYPE)
    fingerprints, first_idx = np.unique(
        shard.texts.range_hashes(*_get_run_extents(runs, length)), return_index=True
    )
    runs = runs[first_idx]
    ids = shard.ids_at(runs["start"])
    routing_hashes = shard.texts.range_hashes(*_get_run_extents(runs, length), seed=1)
    return pack_records(
        assign_hash_ranges(routing_hashes, groups),
        build_records(
            _CANDIDATE_DTYPE, fingerprints, ids.is_null(), ids.fill_null(0), runs
        ),
    )


def _select_earliest_candidates(sent: pa.Table) -> pa.Table:
    candidates, sizes = unpack_records(sent, _CANDIDATE_DTYPE)
    senders = np.repeat(sent["sender"].to_numpy(), sizes)
    order = np.lexsort(
        (senders, candidates["doc_id"], candidates["last"], candidates["fingerprint"])
    )
    earliest_idx = order[run_offsets(candidates["fingerprint"][order])[:-1]]
    return pack_records(senders[earliest_idx], candidates["run"][earliest_idx])


def _get_run_extents(runs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and byte length of the text covered by each run."""
    return runs["start"].astype(np.int64), runs["windows"].astype(np.int64) + length - 1


def _pieces(length: int, common: bool, shard: Shard, notes: pa.Table) -> pa.Table:
    runs, _ = unpack_records(notes, _RUN_DTYPE)
    runs = runs[runs["common"] == common]
    starts, sizes = _get_run_extents(runs, length)
    return pa.table(
        {
            "target": runs["block"].astype(np.int64),
            "piece": shard.texts.excerpts(starts, sizes).to_arrow(),
            "doc_id": shard.ids_at(starts),
            "shard": np.full(len(runs), shard.number),
            "start": starts,
        }
    )


def _split_skewed_blocks(
    pieces: DataFrame, length: int, blocks: int, skew_threshold: int
) -> DataFrame:
    """Split blocks with more than `skew_threshold` pieces into distinct windows, and redistribute those by hash."""
    flagged = with_group_totals(
        pieces, ["target"], "piece", (count("*") > skew_threshold).alias("crowded")
    )
    size = when(col("crowded"), length).otherwise(F.length("piece"))
    slices = flagged.withColumn(
        "skipped", explode(sequence(lit(0), F.length("piece") - size))
    )
    slices = slices.withColumns(
        {
            "piece": substring("piece", slices.skipped + 1, size),
            "start": slices.start + slices.skipped,
        }
    )
    target = when(col("crowded"), pmod(xxhash64("piece"), lit(blocks))).otherwise(
        col("target")
    )
    earliest = F.min(struct(isnull("doc_id"), "doc_id", "shard", "start")).alias(
        "place"
    )
    distinct = slices.groupBy(target.alias("target"), "piece").agg(earliest)
    return distinct.select(
        "target", "piece", "place.doc_id", "place.shard", "place.start"
    )


def _find_first_occurrences(length: int, block: pa.Table) -> pa.Table:
    block = block.sort_by(
        [(name, "ascending") for name in ("doc_id", "shard", "start")]
    )
    pieces = Texts.of(block["piece"])
    starts = expand_ranges(pieces.offsets[:-1], pieces.sizes - length + 1)
    starts = starts[longest_previous_factors(pieces, starts, length) < length]
    starts, ends = merge_ranges(starts, starts + 1, pieces.offsets)
    piece_idx = np.searchsorted(pieces.offsets, starts, side="right") - 1
    shard_offsets = (
        block["start"].to_numpy()[piece_idx] + starts - pieces.offsets[piece_idx]
    )
    return pack_records(
        block["shard"].to_numpy()[piece_idx],
        build_records(_RUN_DTYPE, shard_offsets, ends - starts, 0, False),
    )


def _remove_duplicate_windows(length: int, shard: Shard, notes: pa.Table) -> pa.Table:
    """Remove windows that are in a repeated run (sign 1) but not in a run of first occurrences (sign -1)."""
    runs, sizes = unpack_records(notes, _RUN_DTYPE)
    signs = np.repeat(notes["sign"].to_numpy(), sizes)
    bounds, bound_idx = np.unique(
        np.append(runs["start"], runs["start"] + runs["windows"]), return_inverse=True
    )
    dup_idx = np.flatnonzero(np.bincount(bound_idx, np.append(signs, -signs)).cumsum())
    removed = shard.texts.spans(
        *merge_ranges(
            bounds[dup_idx], bounds[dup_idx + 1] + length - 1, shard.texts.offsets
        )
    )
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_bytes": shard.texts.sizes,
            "removed": removed.to_arrow(),
            "kept": removed.cut_out().to_arrow(),
        }
    )
