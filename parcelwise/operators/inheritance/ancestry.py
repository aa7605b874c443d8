"""Count each node's ancestors without materialising every (node, ancestor) pair.

Each node is propagated as one bit of a 64-bit mask. On a deep graph that still produces one row per 64 pairs, so such a
graph is first decomposed into paths. A descendant of a node on a path also descends from all earlier nodes on it, so
one position per path counts them (Jagadish, "A Compression Technique to Materialize Transitive Closure", 1990). A node
then has one row per long path that it descends from, and bitmasks only for ancestors that are not on a long path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    max_by,
    monotonically_increasing_id,
    struct,
)

from parcelwise.operators.inheritance.rules import PropagationRule
from parcelwise.operators.inheritance.settle import WINDOW_EDGES, pass_down
from parcelwise.operators.joins import with_group_totals
from parcelwise.workspace import materialise, scratch_tables

# A shorter path would encode fewer nodes than a 64-bit mask does.
LONG_PATH = 64

_DEPTH_RULE = PropagationRule({"depth": "max"}, lambda lib, depth: (depth + 1,))
_TIP_RULE = PropagationRule({"tip": "max"})
_REACHABILITY_RULE = PropagationRule({"bits": "bit_or", "place": "max"})


def count_ancestors(
    nodes: DataFrame, edges: DataFrame, window_edges: int = WINDOW_EDGES
) -> DataFrame:
    """Return each `node`, its number of distinct `ancestors`, and its `depth` (hops in its longest ancestor chain).

    Both inputs must be materialised, and `edges` (`heir`, `source` < `heir`) may only reference `nodes`. Each node
    needs a unique, non-negative `seat`, used as its bit index. The choice of index affects only performance, which is
    best when nodes with the same children have adjacent indices.
    """
    with scratch_tables() as keep:
        depths = pass_down(
            nodes.selectExpr("node", "0L AS item", "0L AS depth"),
            edges,
            _DEPTH_RULE,
            window_edges,
        )
        nodes = materialise(nodes.join(depths.drop("item"), "node"))
        labels = nodes.selectExpr(
            "node",
            "seat div 64 AS item",
            "shiftleft(1L, int(seat % 64)) AS bits",
            "0L AS place",
        )
        if not nodes.filter(col("depth") + 1 >= LONG_PATH).isEmpty():
            path_labels = _find_long_paths(nodes, edges, window_edges).selectExpr(
                "node", "~tip", "0L", "place"
            )
            labels = labels.join(path_labels, "node", "left_anti").union(path_labels)
        labels_by_node = pass_down(
            labels, edges, _REACHABILITY_RULE, window_edges
        ).groupBy("node")
        counts = labels_by_node.agg(
            (F.sum(bit_count("bits") + col("place")) - 1).alias("ancestors")
        )
        return keep(counts.join(nodes.select("node", "depth"), "node"))


def _find_long_paths(
    nodes: DataFrame, edges: DataFrame, window_edges: int
) -> DataFrame:
    """Return each `node` on a long path, with its path id (`tip`) and 1-based position from the path's start (`place`).

    Linking every node to its deepest parent gives a forest, where nodes with the same deepest descendant form a path.
    """
    parents = edges.join(nodes.withColumnRenamed("node", "source"), "source")
    forest = parents.groupBy("heir").agg(
        max_by("source", struct("depth", "source")).alias("source")
    )
    # Bitwise complement reverses the id order, so path ids can be propagated from child to parent.
    reversed_edges = materialise(
        forest.selectExpr("~source AS heir", "~heir AS source")
    )
    by_depth = materialise(
        nodes.orderBy("depth", "node").withColumn("tip", monotonically_increasing_id())
    )
    path_ids = pass_down(
        by_depth.selectExpr("~node AS node", "0L AS item", "tip"),
        reversed_edges,
        _TIP_RULE,
        window_edges,
    )
    path_nodes = materialise(
        nodes.join(path_ids.selectExpr("~node AS node", "tip"), "node")
    )
    paths = with_group_totals(
        path_nodes,
        ["tip"],
        "node",
        F.min("depth").alias("top"),
        count("*").alias("length"),
    )
    return materialise(
        paths.filter(col("length") >= LONG_PATH).selectExpr(
            "node", "tip", "depth - top + 1 AS place"
        )
    )
