"""Find each node's lowest inherited items by pointer doubling.

Taking the lowest items of a union is idempotent and order-independent, so a node may merge an ancestor's list at any
time. In every pass it merges the changed lists of its parents and the list of one pointer's target, and that pointer
then jumps twice as far (Wyllie, "The Complexity of Parallel Computations", 1979). Once all pointers are exhausted, each
node resets its pointer to its deepest parent. A chain or tree therefore needs about log2(depth) passes, and no graph
needs more passes than its items need hops. The only state kept between passes has one row per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    lit,
    max_by,
    size,
    sort_array,
    struct,
)

from parcelwise.operators.ranking import top_per_group
from parcelwise.workspace import IterationCheckpoint


def propagate_lowest_by_doubling(
    messages: DataFrame, edges: DataFrame, count: int
) -> DataFrame:
    """Return (`node`, `item`) rows with the `count` lowest items sent to each node or any of its ancestors.

    `messages` must be distinct and `edges` must be materialised.
    """
    own_items = top_per_group(messages, ["node"], ["item"], count).select(
        "node", "item"
    )
    endpoints = edges.select(explode(array("heir", "source")), lit(None))
    lists = (
        own_items.union(endpoints)
        .groupBy("node")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    checkpoint = IterationCheckpoint()
    pointer_count = 0
    lists = checkpoint.store(
        lists.withColumns({"changed": size("items") > 0, "depth": lit(0).cast("long")})
    )
    while True:
        lists = checkpoint.store(
            _one_pass(lists, edges, count, doubling=pointer_count > 0)
        )
        changed_count, pointer_count = lists.agg(
            count_if("changed"), F.count("pointer")
        ).first()
        if not changed_count:
            return lists.select("node", explode("items").alias("item"))


def _one_pass(
    lists: DataFrame, edges: DataFrame, count: int, doubling: bool
) -> DataFrame:
    """Run one pass. `depth` accumulates the hops a pointer has jumped, ending as the length of the path followed."""
    parents = lists.withColumnRenamed("node", "source")
    edges = edges.select(col("heir").alias("node"), "source")
    if doubling:
        pointer_edges = lists.select("node", col("pointer").alias("source"))
        pointers = pointer_edges.join(parents, "source").select(
            "node", "items", "pointer", "depth"
        )
    else:
        deepest_parent = max_by("source", struct("depth", "source")).alias("pointer")
        pointers = (
            edges.join(parents, "source")
            .groupBy("node")
            .agg(deepest_parent, lit(1).alias("depth"))
        )
    current = lists.select(
        "node",
        "items",
        col("items").alias("before"),
        (col("depth") * int(doubling)).alias("depth"),
    )
    parent_updates = edges.join(parents.filter("changed"), "source").select(
        "node", "items"
    )
    lowest_items = F.slice(
        sort_array(array_distinct(flatten(collect_list("items")))), 1, count
    )
    return (
        current.unionByName(pointers, allowMissingColumns=True)
        .unionByName(parent_updates, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            lowest_items.alias("items"),
            (lowest_items != F.max("before")).alias("changed"),
            F.sum("depth").alias("depth"),
            F.max("pointer").alias("pointer"),
        )
    )
