"""Propagate messages through a graph of any size in few passes, without rewriting rows pending for a later pass."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
)

from parcelwise.operators.inheritance.doubling import propagate_lowest_by_doubling
from parcelwise.operators.inheritance.rules import PropagationRule
from parcelwise.operators.inheritance.schedule import UNCUT, build_schedule
from parcelwise.operators.inheritance.windows import through_windows
from parcelwise.operators.joins import broadcast_if_small
from parcelwise.operators.partitioning import MAX_ROWS_PER_TASK, task_count
from parcelwise.workspace import materialise, scratch_tables

WINDOW_EDGES = 1_000_000


class EdgeOrderError(RuntimeError):
    """Raised when some edges do not lead to a higher node id, so a topological order is not guaranteed."""


def pass_down(
    messages: DataFrame,
    edges: DataFrame,
    rule: PropagationRule,
    window_edges: int = WINDOW_EDGES,
) -> DataFrame:
    """Propagate `messages` (`node`, `item` and the rule's values) along `edges` (`heir`, `source` < `heir`).

    All components that fit in a window are processed in one pass. Giant components use pointer doubling if the rule
    only keeps the lowest items. Any other rule may depend on every hop, so they are split into stages instead.
    """
    edge_count, invalid_count = edges.agg(
        count("*"), count_if(col("source") >= col("heir"))
    ).first()
    if invalid_count:
        raise EdgeOrderError(
            f"Inheritance cannot settle: {invalid_count} edges do not lead to a higher node"
        )
    messages = rule.merged(messages)
    if edge_count <= window_edges:
        return _propagate_single_window(materialise(messages), edges, rule)
    use_doubling = rule.lowest is not None and not rule.merge
    with scratch_tables() as keep:
        edges = materialise(edges.select("heir", "source"))
        schedule = build_schedule(edges, window_edges, cut_giants=not use_doubling)
        messages = messages.join(schedule, "node", "left").fillna(0, "stage")
        edges = edges.join(schedule.toDF("source", "stage", "window"), "source")
        edges = edges.join(schedule.toDF("heir", "heir_stage", "heir_window"), "heir")
        messages, edges = materialise(messages, partition_by="stage"), materialise(
            edges, partition_by="stage"
        )
        is_uncut = col("stage") == UNCUT
        results = _propagate_by_stage(messages, edges.filter(~is_uncut), rule, keep)
        if use_doubling and not edges.filter(is_uncut).isEmpty():
            results.append(
                keep(
                    propagate_lowest_by_doubling(
                        messages.filter(is_uncut), edges.filter(is_uncut), rule.lowest
                    )
                )
            )
    return reduce(DataFrame.unionByName, results)


def _propagate_single_window(
    messages: DataFrame, edges: DataFrame, rule: PropagationRule
) -> DataFrame:
    num_tasks = task_count(messages.sparkSession, messages.count())
    nodes = broadcast(edges.select(explode(array("source", "heir")).alias("node")))
    window_columns = {"window": lit(0), "shares": lit(num_tasks)}
    connected_messages = messages.join(nodes, "node", "left_semi").withColumns(
        window_columns
    )
    finalised = through_windows(
        connected_messages, edges.withColumns(window_columns), rule, num_tasks
    )
    return rule.kept(finalised.unionByName(messages.join(nodes, "node", "left_anti")))


def _propagate_by_stage(
    messages: DataFrame,
    edges: DataFrame,
    rule: PropagationRule,
    keep: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Return each stage's finalised rows. Messages to later stages are written once, partitioned by target stage."""
    stage_pairs = set(edges.select("stage", "heir_stage").distinct().collect())
    inputs_by_stage = {
        stage: [messages]
        for stage in sorted({0, *(stage for pair in stage_pairs for stage in pair)})
    }
    results = []
    for stage, inputs in inputs_by_stage.items():
        incoming, out_edges = (
            frame.filter(col("stage") == stage)
            for frame in (reduce(DataFrame.unionByName, inputs), edges)
        )
        results.append(
            keep(
                _propagate_stage(incoming, out_edges.filter("heir_stage = stage"), rule)
            )
        )
        if target_stages := [
            target for source, target in stage_pairs if source == stage < target
        ]:
            cross_edges = out_edges.filter("heir_stage > stage").select(
                "source", "heir", "heir_stage", "heir_window"
            )
            outgoing = rule.offered(
                results[-1], cross_edges.toDF("source", "heir", "stage", "window")
            )
            outgoing = materialise(
                rule.merged(outgoing, "stage", "window"), partition_by="stage"
            )
            for target in target_stages:
                inputs_by_stage[target].append(outgoing)
    return results


def _propagate_stage(
    messages: DataFrame, edges: DataFrame, rule: PropagationRule
) -> DataFrame:
    """Propagate one stage, replicating each window once per task's worth of messages so copies grow only with those."""
    by_window = messages.dropna(subset="window").groupBy("window")
    shard_counts = broadcast_if_small(
        by_window.agg(ceil(count("*") / MAX_ROWS_PER_TASK).alias("shares"))
    )
    num_tasks = shard_counts.agg(F.sum("shares")).first()[0] or 1
    finalised = through_windows(
        messages.join(shard_counts, "window"),
        edges.join(shard_counts, "window"),
        rule,
        num_tasks,
    )
    return rule.kept(
        finalised.unionByName(rule.merged(messages.filter(col("window").isNull())))
    )
