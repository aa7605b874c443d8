"""Remove all occurrences of repeated passages using difference-cover anchors.

A difference cover is a set of residues whose differences give every residue modulo a period (Burkhardt and Kärkkäinen,
"Fast Lightweight Suffix Array Construction and Checking", 2003). Any two word positions can therefore be shifted onto
the cover by the same offset, which is less than the period. So two identical windows contain an identical anchor of
`window - period + 1` words, at the same offset and starting at a cover position in each document.

Only these anchors are hashed and counted across the corpus: 5 in 21 positions by default. Each repeated anchor is then
extended left and right to the full windows that contain it. Extensions are matched by fingerprint, so the cost is
linear rather than quadratic in the number of occurrences of a passage.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from parcelwise.llm.arrays import expand_ranges, merge_ranges, run_hashes
from parcelwise.llm.shards import SHARD_BYTES, Shard, ShardedCorpus, count_occurrences
from parcelwise.llm.texts import SPANS_TYPE, Spans

MAX_PERIOD = 31


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, period: int = 21, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including those within one
    document, and matching uses the original input. Returns one row per input row: `doc_id`, `n_words`, `n_removed`,
    the `removed` byte spans and the remaining `text`, with all other whitespace preserved.

    Null text is treated as empty, and texts are never truncated. Ids are only passed through, so they may be null or
    non-unique, and identical rows count as separate occurrences. Empty input gives empty output, and columns other
    than `doc_id` and `text` are ignored. `period` and `shard_bytes` affect only performance. The hash collision
    probability is about 1e-13 per window, regardless of corpus size.
    """
    if not 1 <= period <= min(window, MAX_PERIOD):
        raise ValueError(
            f"period must be from 1 to the window, and at most {MAX_PERIOD}"
        )
    cover = np.isin(np.arange(period), find_difference_cover(period))
    corpus = ShardedCorpus(docs, shard_bytes)
    anchors = corpus.repeats(None, partial(_compute_anchor_keys, window, cover))
    windows = corpus.repeats(anchors, partial(_compute_extension_keys, window, cover))
    schema = (
        f"doc_id long, n_words long, n_removed long, removed {SPANS_TYPE}, text binary"
    )
    repeats = anchors.withColumn("of_anchors", lit(True)).union(
        windows.withColumn("of_anchors", lit(False))
    )
    return corpus.results(
        repeats, partial(_remove_repeated_windows, window, cover), schema
    ).withColumn("text", col("text").cast("string"))


def find_difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose pairwise differences give every residue modulo `period`."""
    candidates = (
        (0, *others)
        for size in count()
        for others in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _select_anchors(
    window: int, cover: np.ndarray, words: Spans, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of each anchor."""
    anchor_size = window - len(cover) + 1
    positions = expand_ranges(0, np.maximum(words.counts - anchor_size + 1, 0))
    starts = words.window_starts(anchor_size)[cover[positions % len(cover)]]
    return starts, run_hashes(hashes, starts, anchor_size)


def _compute_anchor_keys(
    window: int, cover: np.ndarray, shard: Shard, _: None
) -> tuple[np.ndarray, np.ndarray]:
    words = shard.texts.words()
    _, keys = _select_anchors(window, cover, words, words.hashes())
    return keys, keys


def _find_anchor_extensions(
    window: int, cover: np.ndarray, words: Spans, hashes: np.ndarray, repeats: pa.Table
) -> np.ndarray:
    """Return the starting word index of each window containing a repeated anchor. Only these windows are hashed."""
    anchors, keys = _select_anchors(window, cover, words, hashes)
    repeated_anchors = anchors[count_occurrences(repeats, keys) > 1]
    doc_idx = np.searchsorted(words.bounds, repeated_anchors, side="right") - 1
    first = np.maximum(repeated_anchors - len(cover) + 1, words.bounds[doc_idx])
    last = np.minimum(repeated_anchors, words.bounds[doc_idx + 1] - window)
    first, end = merge_ranges(
        first[first <= last], last[first <= last] + 1, words.bounds
    )
    return expand_ranges(first, end - first)


def _compute_extension_keys(
    window: int, cover: np.ndarray, shard: Shard, repeats: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return two independent hashes of each extension."""
    words = shard.texts.words()
    hashes = words.hashes()
    starts = _find_anchor_extensions(window, cover, words, hashes, repeats)
    return run_hashes(hashes, starts, window), run_hashes(
        hashes, starts, window, seed=1
    )


def _remove_repeated_windows(
    window: int, cover: np.ndarray, shard: Shard, repeats: pa.Table
) -> pa.Table:
    words = shard.texts.words()
    is_anchor = repeats["of_anchors"].to_numpy()
    hashes = words.hashes()
    starts = _find_anchor_extensions(
        window, cover, words, hashes, repeats.filter(is_anchor)
    )
    starts = starts[
        count_occurrences(
            repeats.filter(~is_anchor), run_hashes(hashes, starts, window)
        )
        > 1
    ]
    first, end = merge_ranges(starts, starts + window, words.bounds)
    removed = shard.texts.spans(words.starts[first], words.ends[end - 1])
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_words": words.counts,
            "n_removed": removed.totals(end - first),
            "removed": removed.to_arrow(),
            "text": removed.cut_out().to_arrow(),
        }
    )
