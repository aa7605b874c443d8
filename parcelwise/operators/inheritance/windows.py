"""Propagate messages within windows: subgraphs whose edges a task holds in memory while it streams the items."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from parcelwise.operators.inheritance.rules import MERGE_FUNCTIONS, PropagationRule
from parcelwise.operators.partitioning import group_batches_by_key

# Items are processed in chunks small enough that a task holds at most this many rows, even if they reach every node.
MAX_ROWS_IN_FLIGHT = 50_000_000
BATCH_ROWS = 10_000


def through_windows(
    offers: DataFrame, edges: DataFrame, rule: PropagationRule, tasks: int
) -> DataFrame:
    """Propagate the messages in `offers` within each window and return the finalised rows.

    Both inputs need the columns `window` and `shares`, the number of shards (at most `tasks`) for that window's items.
    """
    sharded = offers.select(
        "window",
        "node",
        "item",
        *rule.merge,
        pmod(F.hash("item"), "shares").alias("share"),
    )
    # Edges are encoded as rows with a null item, so every task reads its copy of a window before the first item.
    all_shards = explode(sequence(lit(0), col("shares") - 1)).alias("share")
    replicated_edges = edges.select(
        "window", col("source").alias("node"), "heir", all_shards
    )
    partition_id = pmod(F.hash("window").cast("long") + col("share"), tasks).cast("int")
    combined = sharded.unionByName(
        replicated_edges, allowMissingColumns=True
    ).repartitionById(tasks, partition_id)
    schema = ", ".join(f"{name} long" for name in ("node", "item", *rule.merge))
    return (
        combined.drop("share")
        .sortWithinPartitions("window", "item")
        .mapInArrow(partial(_propagate_windows, rule), schema)
    )


def _propagate_windows(
    rule: PropagationRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, window_batches in group_batches_by_key(batches, "window"):
        yield from _propagate_items(rule, window_batches)


def _propagate_items(
    rule: PropagationRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = ["node", "item", *rule.merge]
    edges, window, pending = [], None, np.empty((0, len(columns)), np.int64)
    for batch in chain(batches, [None]):
        complete = pending
        if batch is not None:
            edge_count = batch["item"].null_count
            edges.append(_to_matrix(batch[:edge_count], ["node", "heir"]))
            rows = np.concatenate([pending, _to_matrix(batch[edge_count:], columns)])
            # The last item may have more rows in the next batch.
            complete, pending = np.split(
                rows, [np.searchsorted(rows[:, 1], rows[-1, 1]) if len(rows) else 0]
            )
        if len(complete):
            window = window or _Window(np.concatenate(edges), rule)
            max_items = max(MAX_ROWS_IN_FLIGHT // len(window.nodes), 1)
            chunk_size = (
                len(complete) if rule.lowest and rule.lowest <= max_items else max_items
            )
            for messages in np.split(
                complete,
                np.unique(complete[:, 1], return_index=True)[1][chunk_size::chunk_size],
            ):
                yield from (
                    pa.record_batch(list(part.T), names=columns)
                    for part in _coalesce_parts(window.settle(messages))
                )


def _coalesce_parts(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine small arrays into larger ones, since a deep window yields too few rows per level to justify a batch."""
    buffer, row_count = [], 0
    for part in parts:
        buffer.append(part)
        if (row_count := row_count + len(part)) >= BATCH_ROWS:
            yield np.concatenate(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield np.concatenate(buffer)


def _to_matrix(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in columns]).astype(
        np.int64
    )


class _Window:
    """A task's in-memory graph for one window. Rows are held in matrices with columns node, item and the rule's values.

    Items must arrive in ascending order. Once a node has `rule.lowest` items, neither it nor its children accept any
    more, so no edge carries more than that many items, regardless of the input size.
    """

    def __init__(self, edges: np.ndarray, rule: PropagationRule):
        self._rule = rule
        self.nodes = np.unique(edges)
        parents, self._heirs = np.searchsorted(
            self.nodes, edges[np.argsort(edges[:, 0])]
        ).T
        self._first_heir = np.searchsorted(parents, np.arange(len(self.nodes) + 1))
        depth = [0] * len(self.nodes)
        for parent, child in zip(parents.tolist(), self._heirs.tolist()):
            depth[child] = max(depth[child], depth[parent] + 1)
        self._depth = np.array(depth)
        self._taken = np.zeros(len(self.nodes), np.int64)

    def settle(self, offers: np.ndarray) -> Iterator[np.ndarray]:
        """Yield finalised rows one depth at a time, since a node only receives messages from shallower nodes."""
        offers[:, 0] = np.searchsorted(self.nodes, offers[:, 0])
        pending, depth_heap = {}, []
        while True:
            for depth, rows in self._by_depth(offers):
                if depth not in pending:
                    heapq.heappush(depth_heap, depth)
                pending.setdefault(depth, []).append(rows)
            if not depth_heap:
                return
            finalised = self._merged(
                np.concatenate(pending.pop(heapq.heappop(depth_heap)))
            )
            offers = self._offered(finalised)
            finalised[:, 0] = self.nodes[finalised[:, 0]]
            yield finalised

    def _by_depth(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        depth = self._depth[rows[:, 0]]
        order = np.argsort(depth)
        unique_depths, starts = np.unique(depth[order], return_index=True)
        return zip(unique_depths.tolist(), np.split(rows[order], starts[1:]))

    def _merged(self, rows: np.ndarray) -> np.ndarray:
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        starts = np.flatnonzero(
            np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]
        )
        merged = rows[starts]
        for column, op in enumerate(self._rule.merge.values(), start=2):
            merged[:, column] = MERGE_FUNCTIONS[op][1].reduceat(rows[:, column], starts)
        if self._rule.lowest is None:
            return merged
        nodes = merged[:, 0]
        accepted = merged[
            self._taken[nodes] + np.arange(len(nodes)) - np.searchsorted(nodes, nodes)
            < self._rule.lowest
        ]
        np.add.at(self._taken, accepted[:, 0], 1)
        return accepted

    def _offered(self, finalised: np.ndarray) -> np.ndarray:
        outgoing = finalised.copy()
        for column, values in enumerate(
            self._rule.hand_on(np, *finalised[:, 2:].T), start=2
        ):
            outgoing[:, column] = values
        offsets = self._first_heir[finalised[:, 0]]
        fanout = self._first_heir[finalised[:, 0] + 1] - offsets
        messages = np.repeat(outgoing, fanout, axis=0)
        messages[:, 0] = self._heirs[
            np.repeat(offsets - (np.cumsum(fanout) - fanout), fanout)
            + np.arange(len(messages))
        ]
        return messages
