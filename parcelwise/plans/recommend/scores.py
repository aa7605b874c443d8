"""Candidate scoring and top-N selection that avoids joining targets to every property of a hub.

A **hub** is a neighbour with a very large number of properties. Properties held by the same hubs with the same weights
form an **equivalence class** (`kind`). They have the same score for a given target, unless a non-hub neighbour also
contributes one of them, directly or through propagation. So only one representative per class is propagated, and only
the **overlapping** properties, which also have non-hub contributions, are scored individually.

As in the threshold algorithm (Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2001), hub
holdings are probed for the overlapping properties, and otherwise scanned by class in descending score order until no
remaining class can reach the top N.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    rank,
    sequence,
    sha2,
    sort_array,
    struct,
)

from parcelwise.functions.numbers import rounded_mean
from parcelwise.operators.inheritance.rules import PropagationRule
from parcelwise.operators.inheritance.settle import pass_down
from parcelwise.operators.joins import with_group_totals
from parcelwise.operators.ranking import number_rows
from parcelwise.stages import run_concurrently
from parcelwise.workspace import materialise

NEIGHBOUR_KEY = ["batch", "neighbour_id"]

# A target propagates its rounded score as the weight of a single holder.
MEAN_SCORE_RULE = PropagationRule(
    {"total": "sum", "holders": "sum"},
    lambda lib, total, holders: (lib.rint(total / holders), 1),
)


def by_score() -> list[Column]:
    return [desc("score"), desc("holders"), asc("id_props")]


def find_top_candidates(
    neighbours: DataFrame,
    holdings: DataFrame,
    hubs: DataFrame,
    edges: DataFrame,
    count: int,
) -> DataFrame:
    """Return propagated (`node`, `item`, `total`, `holders`) rows that include each node's top `count` by score.

    `neighbours` provides each target's node id (`seat`), the materialised `holdings` provide each neighbour's weights,
    and `edges` defines the propagation graph. Ranking follows `by_score`.
    """
    non_hub_candidates = _build_candidates(
        neighbours, holdings.join(hubs, NEIGHBOUR_KEY, "left_anti"), "id_props"
    )
    hub_holdings = holdings.join(hubs, NEIGHBOUR_KEY, "left_semi")
    class_members = _group_equivalent_properties(hub_holdings)
    representatives = hub_holdings.join(
        class_members.filter("number = 1"), ["batch", "id_props"]
    )
    hub_candidates = materialise(
        MEAN_SCORE_RULE.merged(_build_candidates(neighbours, representatives, "kind"))
    )
    class_totals, non_hub_pairs = run_concurrently(
        edges.sparkSession,
        lambda: materialise(
            pass_down(hub_candidates, edges, MEAN_SCORE_RULE).withColumnRenamed(
                "item", "kind"
            )
        ),
        lambda: pass_down(non_hub_candidates, edges, PropagationRule({})),
    )
    class_members = class_members.withColumnRenamed("id_props", "item")
    nodes = neighbours.select("batch", col("seat").alias("node")).distinct()
    overlap = materialise(
        non_hub_pairs.join(nodes, "node")
        .join(class_members, ["batch", "item"])
        .select("node", "item", "kind")
    )
    direct_candidates = overlap.join(
        hub_candidates.withColumnRenamed("item", "kind"), ["node", "kind"]
    ).drop("kind")
    candidates = non_hub_candidates.unionByName(direct_candidates).unionByName(
        _get_hub_only_candidates(overlap, class_totals, edges)
    )
    return pass_down(candidates, edges, MEAN_SCORE_RULE).unionByName(
        _get_top_hub_only_properties(class_totals, class_members, overlap, count)
    )


def _build_candidates(
    neighbours: DataFrame, holdings: DataFrame, item_column: str
) -> DataFrame:
    joined = neighbours.join(holdings, NEIGHBOUR_KEY)
    return joined.selectExpr(
        "seat AS node", f"{item_column} AS item", "weight AS total", "1L AS holders"
    )


def _group_equivalent_properties(hub_holdings: DataFrame) -> DataFrame:
    """Return each (`batch`, `id_props`) with its class (`kind`), the class `size`, and its row `number` in it by id."""
    holder_weights = sort_array(collect_list(struct(*NEIGHBOUR_KEY, "weight")))
    items = hub_holdings.groupBy("batch", "id_props").agg(
        sha2(holder_weights.cast("string"), 256).alias("held")
    )
    items = materialise(items.withColumn("label", monotonically_increasing_id()))
    grouped = with_group_totals(
        items,
        ["held"],
        "label",
        F.min("label").alias("kind"),
        F.count("*").alias("size"),
    )
    return number_rows(grouped.drop("held", "label"), ["kind"], ["id_props"], "number")


def _get_hub_only_candidates(
    overlap: DataFrame, class_totals: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return overlapping properties inherited from source nodes that get them only from hubs, at their class score."""
    source_items = overlap.withColumnRenamed("node", "heir").join(
        edges.withColumnRenamed("source", "node"), "heir"
    )
    hub_only_items = source_items.join(overlap, ["node", "item"], "left_anti").join(
        class_totals, ["node", "kind"]
    )
    return hub_only_items.select(
        col("heir").alias("node"),
        "item",
        _score().alias("total"),
        lit(1).alias("holders"),
    )


def _get_top_hub_only_properties(
    class_totals: DataFrame, class_members: DataFrame, overlap: DataFrame, count: int
) -> DataFrame:
    """Return the lowest hub-only property ids from each node's top `count` classes that have any, including ties."""
    overlap_counts = overlap.groupBy("node", "kind").agg(F.count("*").alias("taken"))
    sized_classes = class_totals.join(
        class_members.filter("number = 1").select("kind", "size"), "kind"
    )
    eligible_classes = (
        sized_classes.join(overlap_counts, ["node", "kind"], "left")
        .fillna(0, "taken")
        .filter("taken < size")
    )
    class_rank = rank().over(
        Window.partitionBy("node").orderBy(_score().desc(), desc("holders"))
    )
    row_numbers = explode(sequence(lit(1), least("size", col("taken") + count)))
    top_positions = (
        eligible_classes.withColumn("place", class_rank)
        .filter(col("place") <= count)
        .withColumn("number", row_numbers)
    )
    top_items = top_positions.join(
        class_members.select("kind", "number", "item"), ["kind", "number"]
    )
    return top_items.join(overlap, ["node", "item"], "left_anti").select(
        "node", "item", "total", "holders"
    )


def _score() -> Column:
    return rounded_mean(col("total"), col("holders"))
