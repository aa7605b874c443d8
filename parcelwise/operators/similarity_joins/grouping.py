"""Partition vectors into conflict-free groups, no two of which can be merged without a conflict.

All vectors start in one group. A search finds the groups with conflicts and samples the conflicting members of each.
The sample is recursively bisected around its highest-scoring pair until no subset has a conflict, and the same splits
are applied to all members in one pass. The next search checks the new groups, so sampling affects how quickly this
converges but not correctness.

Compatible groups (those with no conflict between them) are then merged until no such pair remains. Every choice is
based on scores and ids, so the result is deterministic for a given set of vectors.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from parcelwise.functions.bitmaps import has_bit, bitmap_union_agg
from parcelwise.operators.joins import broadcast_if_small
from parcelwise.operators.partitioning import task_count
from parcelwise.operators.ranking import number_rows, top_per_group
from parcelwise.operators.similarity.blocks import Batches, Block
from parcelwise.operators.similarity.metrics import Metric
from parcelwise.operators.similarity.routing import SearchLimits
from parcelwise.operators.similarity.search import any_match, best_matches
from parcelwise.operators.similarity.vectors import (
    COLUMNS,
    assign_representatives,
    distinct_vectors,
)
from parcelwise.operators.similarity_joins.group_matches import find_matching_groups
from parcelwise.workspace import IterationCheckpoint, materialise, scratch_tables

SCOUTS_PER_GROUP = 256
MEMBERS_PER_LOT = 20_000
MAX_PAIRS_IN_TASK = 2_000_000


def assign_conflict_free_groups(
    vectors: DataFrame,
    metric: Metric,
    threshold: float,
    sizes: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the `id` and `group` of every vector.

    Two vectors conflict if they score strictly above `threshold`. Duplicates must not conflict with each other.
    """
    bisected = _bisect_until_conflict_free(
        distinct_vectors(vectors).select(*COLUMNS), metric, threshold, sizes
    )
    part_numbers = broadcast_if_small(
        number_rows(bisected.select("scope").distinct(), [], ["scope"], "number")
    )
    # `scope` now holds the vector's part: the zero-based index of its group after bisection.
    parts = materialise(
        bisected.join(part_numbers, "scope")
        .withColumn("scope", col("number") - 1)
        .select(*COLUMNS)
    )
    members = parts.select("id", col("scope").alias("part"))
    num_parts = part_numbers.count() or 1
    conflicts = find_matching_groups(
        parts.withColumn("scope", lit(0).cast("long")),
        parts,
        num_parts,
        metric,
        threshold,
    )
    conflicts = (
        members.join(conflicts, "id", "left")
        .groupBy("part")
        .agg(bitmap_union_agg("groups", num_parts).alias("groups"))
    )
    pairs = conflicts.withColumn("one", explode(sequence(lit(0), "part")))
    compatible_pairs = pairs.filter(
        expr("one < part") & ~has_bit("groups", "one")
    ).select("one", col("part").alias("other"))
    groups = _merge(
        members.select("part", col("part").alias("group")).distinct(), compatible_pairs
    )
    labels = members.join(broadcast_if_small(groups), "part").withColumnRenamed(
        "id", "delegate"
    )
    return (
        assign_representatives(vectors).join(labels, "delegate").select("id", "group")
    )


def _bisect_until_conflict_free(
    vectors: DataFrame, metric: Metric, threshold: float, sizes: SearchLimits
) -> DataFrame:
    """Split groups until none contains a conflict.

    Each sampled vector's highest-scoring match is added to the sample, so every iteration separates at least one
    conflicting pair in each remaining group.
    """
    conflict_free = []
    with scratch_tables() as persist_result:
        while True:
            vectors = materialise(vectors)
            conflicting = any_match(vectors, vectors, metric, threshold, sizes)
            seeds = top_per_group(
                conflicting, ["scope"], [xxhash64("id"), "id"], SCOUTS_PER_GROUP
            )
            seeds = materialise(vectors.join(seeds, "id", "left_semi"))
            conflict_free.append(vectors.join(seeds, "scope", "left_anti"))
            if seeds.isEmpty():
                return persist_result(reduce(DataFrame.unionByName, conflict_free))
            top_conflicts = best_matches(
                seeds, vectors, metric, 1, exclude_self=False, sizes=sizes
            )
            samples = vectors.join(
                top_conflicts.select(explode(array("id", "match_id")).alias("id")),
                "id",
                "left_semi",
            )
            vectors = _split_groups_by_samples(
                vectors, materialise(samples), metric, threshold
            )


def _split_groups_by_samples(
    vectors: DataFrame, samples: DataFrame, metric: Metric, threshold: float
) -> DataFrame:
    """Split the groups that have samples and return their vectors with new scopes.

    Large groups are salted into buckets (`lot`), and the group's samples are replicated to every bucket.
    """
    all_bucket_counts = vectors.groupBy("scope").agg(
        ceil(count("*") / MEMBERS_PER_LOT).alias("lots")
    )
    bucket_counts = broadcast_if_small(
        all_bucket_counts.join(samples, "scope", "left_semi")
    )
    salted_members = vectors.join(bucket_counts, "scope").withColumn(
        "lot", pmod(xxhash64("id"), "lots")
    )
    replicated_samples = samples.join(bucket_counts, "scope").withColumn(
        "lot", explode(expr("sequence(0L, lots - 1)"))
    )
    num_partitions = task_count(vectors.sparkSession, vectors.count())
    keys = ("scope", "lot")
    left, right = (
        df.select(*COLUMNS, "lot").repartition(num_partitions, *keys).groupBy(*keys)
        for df in (salted_members, replicated_samples)
    )
    schema = vectors.select(*COLUMNS).schema
    return left.cogroup(right).applyInArrow(
        lambda member_table, sample_table: _bisect_group(
            metric, threshold, member_table, sample_table
        ),
        schema,
    )


def _bisect_group(
    metric: Metric, threshold: float, member_table: pa.Table, sample_table: pa.Table
) -> pa.Table:
    """Recursively bisect a group, assigning each vector to the pivot it scores lower against.

    Each resulting subgroup uses its lowest sample id as its scope.
    """
    members, samples = (
        Block.from_arrow(*table.sort_by("id").combine_chunks().to_batches())
        for table in (member_table, sample_table)
    )
    fill_nan = partial(np.nan_to_num, nan=-np.inf)
    sample_scores = fill_nan(metric.scores(samples, samples))
    scopes = np.empty_like(members.id)
    stack = [
        (np.arange(samples.size), np.flatnonzero(~np.isin(members.id, samples.id)))
    ]
    while stack:
        sample_rows, member_rows = stack.pop()
        scores = sample_scores[np.ix_(sample_rows, sample_rows)]
        if scores.max() <= threshold:
            scopes[member_rows] = scopes[
                np.isin(members.id, samples.id[sample_rows])
            ] = samples.id[sample_rows[0]]
            continue
        pivots = samples.take(
            sample_rows[list(divmod(scores.argmax(), len(sample_rows)))]
        )
        sample_sides, member_sides = (
            (
                fill_nan(metric.scores(block.take(rows), pivots)).argmin(axis=1)
                if len(rows)
                else rows
            )
            for block, rows in ((samples, sample_rows), (members, member_rows))
        )
        stack += [
            (sample_rows[sample_sides == side], member_rows[member_sides == side])
            for side in (0, 1)
        ]
    return (
        member_table.sort_by("id")
        .select(COLUMNS)
        .set_column(COLUMNS.index("scope"), "scope", pa.array(scopes))
    )


def _merge(groups: DataFrame, compatible_pairs: DataFrame) -> DataFrame:
    """Map each `part` to its final `group`, given the pairs of non-conflicting groups (`one` < `other`).

    Groups are merged pairwise until the remaining compatible pairs fit in a single task.
    """
    checkpoint = IterationCheckpoint()
    while (
        compatible_pairs := checkpoint.store(compatible_pairs)
    ).count() > MAX_PAIRS_IN_TASK:
        # Merge a pair only if it has the lowest hash among the pairs of both its groups.
        pair = struct(xxhash64("one", "other"), "one", "other").alias("pair")
        endpoints = compatible_pairs.select(
            explode(array("one", "other")).alias("group"), pair
        )
        selected_pairs = (
            endpoints.groupBy("group")
            .agg(F.min("pair").alias("pair"))
            .groupBy("pair")
            .count()
            .filter("count = 2")
        )
        merge_mapping = materialise(
            selected_pairs.select(explode(array("pair.one", "pair.other")), "pair.one")
        )
        groups = _relabel_merged_groups(groups, "group", merge_mapping).select(
            "part", "group"
        )
        relabelled_pairs = _relabel_merged_groups(
            _relabel_merged_groups(compatible_pairs, "one", merge_mapping),
            "other",
            merge_mapping,
        ).filter("one <> other")
        # Two merged groups remain compatible only if every pair of their source groups was compatible.
        compatible_pairs = (
            relabelled_pairs.groupBy(
                least("one", "other").alias("one"),
                greatest("one", "other").alias("other"),
            )
            .agg(
                (count("*") == F.max(col("one_pieces") * col("other_pieces"))).alias(
                    "whole"
                )
            )
            .filter("whole")
            .drop("whole")
        )
    merge_mapping = materialise(
        compatible_pairs.coalesce(1).mapInArrow(
            _merge_first_fit, "group long, into long"
        )
    )
    return _relabel_merged_groups(groups, "group", merge_mapping).select(
        "part", "group"
    )


def _merge_first_fit(batches: Batches) -> Batches:
    """Merge each group into the first fully compatible cluster, starting a new one only if it conflicts with all."""
    pairs = [
        np.column_stack([batch["one"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
        if len(batch)
    ]
    if not pairs:
        return
    groups, edges = np.unique(np.concatenate(pairs), return_inverse=True)
    edges = edges[np.argsort(edges[:, 1])]
    cluster_ids = np.arange(len(groups))
    sizes = np.ones(len(groups), np.int64)
    for group_edges in np.split(edges, np.flatnonzero(np.diff(edges[:, 1])) + 1):
        clusters, compatible_counts = np.unique(
            cluster_ids[group_edges[:, 0]], return_counts=True
        )
        for target in clusters[compatible_counts == sizes[clusters]][:1]:
            cluster_ids[group_edges[0, 1]] = target
            sizes[target] += 1
    yield pa.record_batch({"group": groups, "into": groups[cluster_ids]})


def _relabel_merged_groups(
    df: DataFrame, column: str, merge_mapping: DataFrame
) -> DataFrame:
    """Replace the group ids in `column` with their merged ids, and add the source group count as `<column>_pieces`."""
    source_count = when(col("into").isNull(), 1).otherwise(2)
    joined = df.join(merge_mapping.toDF(column, "into"), column, "left")
    return joined.withColumns(
        {column: coalesce("into", column), f"{column}_pieces": source_count}
    ).drop("into")
