"""Find which candidate groups contain a match for each query vector, checking all groups in one pass.

A bounded number of candidates is broadcast: small groups in full, plus a sample of representatives from each large
group. Most queries that match a group also match one of its representatives, so only the (query, large group) pairs
left unresolved by that pass are shuffled and searched against the full group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, explode, lit, pmod, size, xxhash64

from parcelwise.functions.bitmaps import bitmap_agg, bitmap_union_agg, word_count
from parcelwise.operators.similarity.blocks import Batches, Block
from parcelwise.operators.similarity.goals import AnyMatch
from parcelwise.operators.similarity.metrics import Metric
from parcelwise.operators.similarity.pages import Page
from parcelwise.operators.similarity.routing import SearchLimits
from parcelwise.operators.similarity.search import any_match
from parcelwise.operators.similarity.vectors import COLUMNS, collect_block
from parcelwise.workspace import materialise

MAX_BROADCAST_VECTORS = 200_000
# Each extra representative resolves fewer queries, but every unresolved query must still be checked against it.
MAX_GROUP_REPRESENTATIVES = 2_048
INITIAL_PROBES = 8


def find_matching_groups(
    queries: DataFrame,
    candidates: DataFrame,
    groups: int,
    metric: Metric,
    threshold: float,
) -> DataFrame:
    """Return each query `id` with a score strictly above `threshold`, and a `groups` bitmap of the groups it matches.

    A candidate's `scope` is its zero-based group index. The result is exact whichever representatives are sampled.
    """
    goal = AnyMatch(metric, threshold)
    sizes = np.zeros(groups, np.int64)
    for group, group_size in candidates.groupBy("scope").count().collect():
        sizes[group] = group_size
    quota = max_min_fair_quota(sizes, MAX_BROADCAST_VECTORS)
    is_large = sizes > quota
    has_match = exists("groups", lambda word: word != 0)
    if not is_large.any():
        return (
            _probe_groups(goal, queries, collect_block(candidates), is_large)
            .filter(has_match)
            .drop("open")
        )

    group_size = lit(sizes)[col("scope").cast("int")]
    sample_size = min(quota, MAX_GROUP_REPRESENTATIVES)
    small_groups = candidates.filter(group_size <= quota)
    large_groups = candidates.filter(group_size > quota)
    representatives = large_groups.filter(
        pmod(xxhash64("scope", "id"), group_size) < sample_size
    ).limit(sample_size * int(is_large.sum()))
    probed = materialise(
        _probe_groups(
            goal, queries, collect_block(small_groups.union(representatives)), is_large
        )
    )
    unresolved = queries.join(probed.filter(size("open") > 0), "id").withColumn(
        "scope", explode("open")
    )
    remaining_matches = any_match(
        materialise(unresolved.select(*COLUMNS)), large_groups, metric, threshold
    )
    remaining_bitmaps = remaining_matches.groupBy("id").agg(
        bitmap_agg("scope", groups).alias("groups")
    )
    all_bitmaps = probed.filter(has_match).drop("open").union(remaining_bitmaps)
    return all_bitmaps.groupBy("id").agg(
        bitmap_union_agg("groups", groups).alias("groups")
    )


def max_min_fair_quota(sizes: np.ndarray, capacity: int) -> int:
    """Return the largest per-group quota that fits `capacity`, redistributing what small groups leave unused."""
    sorted_sizes = np.sort(sizes)
    quotas = (capacity - (sorted_sizes.cumsum() - sorted_sizes)) // np.arange(
        len(sorted_sizes), 0, -1
    )
    return int(quotas.max(initial=0))


def _probe_groups(
    goal: AnyMatch, queries: DataFrame, members: Block, is_sampled: np.ndarray
) -> DataFrame:
    """Return each query's bitmap of `groups` matched in `members`, and its unmatched sampled groups as `open`."""
    # Build the pages on the driver so that each task holds only one copy of the members.
    unscoped = members._replace(scope=np.zeros_like(members.scope))
    pages = {
        group: Page.of(
            unscoped.take(members.scope == group), goal.metric, SearchLimits.zone_rows
        )
        for group in np.unique(members.scope)
    }

    def probe_batches(batches: Batches) -> Batches:
        for batch in batches:
            block = Block.from_arrow(batch).grouped()
            bits = np.zeros((block.size, 64 * word_count(len(is_sampled))), bool)
            for group, page in pages.items():
                bits[:, group] = _compute_match_mask(goal, block, page)
            words = np.packbits(bits, axis=1, bitorder="little").view("<i8")
            bitmaps = pa.ListArray.from_arrays(
                np.arange(block.size + 1) * words.shape[1], words.ravel()
            )
            rows, unmatched = np.nonzero(is_sampled & ~bits[:, : len(is_sampled)])
            unresolved = pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(block.size + 1)), unmatched.copy()
            )
            yield pa.record_batch(
                {"id": block.id, "groups": bitmaps, "open": unresolved}
            )

    return queries.select(*COLUMNS).mapInArrow(
        probe_batches, "id long, groups array<long>, open array<long>"
    )


def _compute_match_mask(goal: AnyMatch, queries: Block, page: Page) -> np.ndarray:
    """Return a mask of the queries that have a match in `page`.

    Most queries that match a group match nearly all its members, so a few are probed before computing any bounds.
    """
    matched = (
        goal.metric.scores(queries, page.parts[0].take(slice(INITIAL_PROBES)))
        > goal.above
    ).any(axis=1)
    if (unmatched := queries.take(~matched)).size:
        matched[~matched] = goal.matches_in(unmatched, goal.floors(unmatched), page)
    return matched
