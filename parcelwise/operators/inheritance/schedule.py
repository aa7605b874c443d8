"""Partition the nodes of a large graph into stages and windows, using only its edges.

Components that fit in a window all run in the same stage. A giant component (one that does not fit) is split at its
median child id, and the lower half is scheduled before the upper half. Each half keeps only its internal edges, so it
quickly breaks into smaller components: a neighbour graph whose ids are uncorrelated with similarity needs about the
same number of stages at any size. Only a chain needs one stage per window that it fills.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    pmod,
    when,
    zeroifnull,
)

from parcelwise.operators.components import connected_components
from parcelwise.operators.joins import broadcast_if_small
from parcelwise.workspace import materialise, scratch_tables

# Components up to this fraction of a window share windows. Enough fit in each one for hashing to balance the load.
SMALL_SHARE = 1 / 16
UNCUT = -1


def build_schedule(edges: DataFrame, window_edges: int, cut_giants: bool) -> DataFrame:
    """Assign a `stage` and `window` to each `node` of the materialised `edges`.

    Every edge either stays within one window or leads to a later stage. A node with no edge in its own stage has a null
    window. If `cut_giants` is false, giant components are assigned the stage `UNCUT`.
    """
    num_shared_windows = 4 * edges.count() // window_edges + 1
    nodes = edges.select(
        explode(array("heir", "source")).alias("node"),
        lit(0).cast("long").alias("stage"),
    )
    nodes = nodes.distinct()
    active_edges = edges.select("heir", "source").toDF("node", "other")
    assignments = []
    with scratch_tables() as keep:
        for level in count():
            node_components = materialise(
                nodes.join(connected_components(active_edges), "node", "left")
            )
            active_edges = materialise(
                active_edges.join(node_components.drop("stage"), "node")
            )
            edge_counts = active_edges.groupBy("component").count()
            large_components = broadcast_if_small(
                edge_counts.filter(col("count") > window_edges * SMALL_SHARE)
            )
            fits_window = zeroifnull("count") <= window_edges
            is_small = isnull("count") & isnotnull("component")
            window = when(
                is_small, pmod(F.hash("component"), num_shared_windows)
            ).otherwise(col("component"))
            scheduled = node_components.join(
                large_components, "component", "left"
            ).filter(fits_window | (not cut_giants))
            assignments.append(
                scheduled.select(
                    "node", when(fits_window, col("stage")).otherwise(UNCUT), window
                )
            )
            if (
                not cut_giants
                or (oversized := large_components.filter(~fits_window)).isEmpty()
            ):
                return keep(
                    reduce(DataFrame.union, assignments).toDF("node", "stage", "window")
                )
            medians = (
                active_edges.join(oversized, "component")
                .groupBy("component")
                .agg(percentile_approx("node", 0.5))
            )
            cuts = broadcast_if_small(medians.toDF("component", "cut"))
            # Each level of splitting determines one more bit of the stage number.
            stage_bit = when(col("node") >= col("cut"), 1 << 62 - level).otherwise(0)
            nodes = node_components.join(cuts, "component").select(
                "node", (col("stage") + stage_bit).alias("stage")
            )
            active_edges = (
                active_edges.join(cuts, "component")
                .filter("node < cut OR other >= cut")
                .select("node", "other")
            )
