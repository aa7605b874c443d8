"""Route each query to the candidate pages that could contain its matches.

If either table is small it is broadcast, and the other is scanned once. Otherwise both are sorted together and split
into runs. A run's candidates form a page, which its queries search first to get an initial score threshold (`floor`).
Each query is then shuffled only to the other pages whose bounds (zone) could reach that threshold. While there are too
many zones to broadcast, they are grouped into the branches of an index tree that the queries traverse. A page or branch
is sent to Python once per bounded bucket of queries (`party`), which spreads a hot node over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from parcelwise.operators.joins import broadcast_if_small
from parcelwise.operators.partitioning import task_count
from parcelwise.operators.similarity.blocks import (
    Batches,
    Block,
    even_slices,
    pack,
    unpack,
)
from parcelwise.operators.similarity.layouts import Layout, sort_key
from parcelwise.operators.similarity.metrics import Zones
from parcelwise.operators.similarity.pages import SearchTask, Page, empty_result_batch
from parcelwise.operators.similarity.vectors import COLUMNS
from parcelwise.workspace import materialise

# A node is a page or a branch. Its summary holds its zone and one sample vector.
_NODE_SCHEMA = pa.schema({"content": pa.binary(), "summary": pa.binary()})

# A visit routes a block of `size` queries to a node. Rows with a null node hold search results instead.
_VISIT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["node", "home", "size"], pa.int64()),
        **dict.fromkeys(["queries", "floors", "answers"], pa.binary()),
    }
)


@dataclass(frozen=True)
class SearchLimits:
    """Limits on broadcast size and data held per task. They affect performance only, never results."""

    broadcast_rows: int = 4096
    held_rows: int = 32_768
    run_rows: int = 10_000
    party_rows: int = 10_000
    zone_rows: int = 128
    root_nodes: int = 1024
    branch_nodes: int = 128


class _Branch(NamedTuple):
    """The ids and summaries of a branch's child nodes."""

    nodes: np.ndarray
    zones: Zones
    examples: Block

    @classmethod
    def of(cls, node_ids: Sequence[int], summaries: Sequence[bytes]) -> _Branch:
        zones, examples = zip(*map(unpack, summaries))
        return cls(
            np.array(node_ids),
            Zones.concat(zones),
            Block(*map(np.concatenate, zip(*examples))),
        )

    def in_scopes_of(self, queries: Block) -> _Branch:
        mask = (self.zones.low["scope"] <= queries.scope.max()) & (
            self.zones.high["scope"] >= queries.scope.min()
        )
        return _Branch(
            self.nodes[mask], self.zones.take(mask), self.examples.take(mask)
        )


def broadcast_queries(
    errand: SearchTask,
    queries: Block,
    candidates: DataFrame,
    sizes: SearchLimits,
    sort_fn: Callable[[Block], Block] = Block.grouped,
) -> DataFrame:
    """Broadcast a small block of queries and search each partition of the candidates with it."""

    def search_partition(batches: Batches) -> Batches:
        floors = errand.floors(queries)
        for batch in batches:
            page = Page.of(
                sort_fn(Block.from_arrow(batch)), errand.metric, sizes.zone_rows
            )
            yield errand.search(queries, floors, page)

    streamed = candidates if queries.size else candidates.limit(0)
    return streamed.select(*COLUMNS).mapInArrow(
        search_partition, from_arrow_schema(errand.schema)
    )


def broadcast_candidates(
    errand: SearchTask, queries: DataFrame, candidates: Block, sizes: SearchLimits
) -> DataFrame:
    """Broadcast a small block of candidates and search it as a single page in each task."""

    def search_partition(batches: Batches) -> Batches:
        page = None
        for batch in batches:
            page = page or Page.of(candidates, errand.metric, sizes.zone_rows)
            block = Block.from_arrow(batch).grouped()
            yield errand.search(block, errand.floors(block), page)

    streamed = queries if candidates.size else queries.limit(0)
    return streamed.select(*COLUMNS).mapInArrow(
        search_partition, from_arrow_schema(errand.schema)
    )


def route(
    errand: SearchTask,
    queries: DataFrame,
    candidates: DataFrame,
    rows: int,
    layout: Layout,
    sizes: SearchLimits,
) -> DataFrame:
    """Run the search over two tables with at most `rows` rows in total. `queries` may include a `floor` column."""
    num_partitions = task_count(queries.sparkSession, rows)
    sorted_df = _range_partition_and_sort(queries, candidates, layout, num_partitions)
    runs = sorted_df.mapInArrow(
        partial(_pack_runs, errand, sizes), from_arrow_schema(_run_schema(errand))
    )
    runs = materialise(runs.withColumn("node", monotonically_increasing_id()))
    results = runs.select(inline("answers"))
    levels = [
        runs.where(col("summary").isNotNull()).select("node", *_NODE_SCHEMA.names)
    ]
    while levels[-1].count() > sizes.root_nodes:
        levels.append(_build_parent_level(levels[-1], sizes))
    top_nodes = levels[-1].drop("content").collect()
    if not top_nodes:
        return results
    root = _Branch.of(
        [row.node for row in top_nodes], [row.summary for row in top_nodes]
    )
    visits = _distribute_query_blocks(runs, num_partitions).mapInArrow(
        partial(_route_from_root, errand, root), from_arrow_schema(_VISIT_SCHEMA)
    )
    while True:
        visits, nodes = materialise(visits), levels.pop()
        routing_results = visits.where(col("node").isNull()).select("answers")
        results = results.unionByName(
            routing_results.mapInArrow(
                _unpack_results, from_arrow_schema(errand.schema)
            )
        )
        visits = visits.where(col("node").isNotNull())
        if not levels:
            visits = (
                visits.where(col("node") != col("home"))
                if errand.starts_at_home
                else visits
            )
            return results.unionByName(
                _cogroup_visits(
                    visits,
                    nodes,
                    partial(_search_page, errand),
                    errand.schema,
                    num_partitions,
                    sizes,
                )
            )
        visits = _cogroup_visits(
            visits,
            nodes,
            partial(_descend, errand),
            _VISIT_SCHEMA,
            num_partitions,
            sizes,
        )


def with_local_floors(
    errand: SearchTask,
    queries: DataFrame,
    candidates: DataFrame,
    rows: int,
    layout: Layout,
    sizes: SearchLimits,
) -> DataFrame:
    """Return the queries with a score threshold, `floor`, computed from the candidates in the same run."""

    def compute_floors(batches: Batches) -> Batches:
        for run in _runs(batches, sizes):
            run_queries, run_candidates, floors = _split_run(errand, run)
            if run_queries.size and run_candidates.size:
                errand.search(
                    run_queries,
                    floors,
                    Page.of(run_candidates, errand.metric, sizes.zone_rows),
                )
            # Leave a margin: the match that set the floor must be found again, and its score may round differently.
            yield run.filter(run["is_query"]).select(COLUMNS).append_column(
                "floor", pa.array(floors - 2e-9)
            )

    sorted_df = _range_partition_and_sort(
        queries, candidates, layout, task_count(queries.sparkSession, rows)
    )
    return sorted_df.mapInArrow(
        compute_floors, sorted_df.select(*COLUMNS, "floor").schema
    )


def _distribute_query_blocks(runs: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition query blocks by the sum of the partition id and row offset in their run id, to balance load."""
    blocks = runs.where(col("queries").isNotNull()).select(
        col("node").alias("home"), "queries", "floors"
    )
    return blocks.repartitionById(
        num_partitions, expr("int(shiftright(home, 33) + home % shiftleft(1L, 33))")
    )


def _cogroup_visits(
    visits: DataFrame,
    nodes: DataFrame,
    process_fn: Callable,
    schema: pa.Schema,
    num_partitions: int,
    sizes: SearchLimits,
) -> DataFrame:
    """Salt visits into buckets of about `party_rows` queries and pass each, with its node's content, to `process_fn`."""
    counts_by_node = visits.groupBy("node").agg(
        ceil(F.sum("size") / sizes.party_rows).alias("parties")
    )
    bucket_counts = broadcast_if_small(counts_by_node)
    group_keys = ["node", "party"]
    salted_visits = visits.join(bucket_counts, "node").withColumn(
        "party", pmod(xxhash64("node", "home"), "parties")
    )
    replicas = nodes.select("node", "content").join(bucket_counts, "node")
    replicas = replicas.withColumn(
        "party", explode(sequence(lit(0), col("parties") - 1))
    )
    salted_visits, replicas = (
        df.drop("parties").repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (salted_visits, replicas)
    )

    def process_bucket(party: pa.Table, node: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            process_fn(party, node["content"][0].as_py()) if party.num_rows else [],
            schema,
        )

    return salted_visits.cogroup(replicas).applyInArrow(
        process_bucket, from_arrow_schema(schema)
    )


def _range_partition_and_sort(
    queries: DataFrame, candidates: DataFrame, layout: Layout, num_partitions: int
) -> DataFrame:
    floor = col("floor") if "floor" in queries.columns else lit(-np.inf)
    combined = queries.select(
        *COLUMNS, floor.alias("floor"), lit(True).alias("is_query")
    )
    combined = combined.union(candidates.select(*COLUMNS, lit(-np.inf), lit(False)))
    sort_cols = ("scope", "layout", "id", "is_query")
    keyed = combined.withColumn("layout", sort_key(layout))
    return (
        keyed.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("layout")
    )


def _run_schema(errand: SearchTask) -> pa.Schema:
    results_field = pa.field("answers", pa.list_(pa.struct(errand.schema)))
    return pa.schema(
        [
            *_NODE_SCHEMA,
            _VISIT_SCHEMA.field("queries"),
            _VISIT_SCHEMA.field("floors"),
            results_field,
        ]
    )


def _runs(batches: Batches, sizes: SearchLimits) -> Batches:
    return (
        batch[rows]
        for batch in batches
        for rows in even_slices(len(batch), sizes.run_rows)
    )


def _split_run(
    errand: SearchTask, run: pa.RecordBatch
) -> tuple[Block, Block, np.ndarray]:
    """Split a run into its queries, its candidates and the queries' initial score thresholds."""
    block = Block.from_arrow(run)
    is_query = run["is_query"].to_numpy(zero_copy_only=False)
    queries = block.take(is_query)
    return (
        queries,
        block.take(~is_query),
        np.maximum(errand.floors(queries), run["floor"].to_numpy()[is_query]),
    )


def _pack_runs(errand: SearchTask, sizes: SearchLimits, batches: Batches) -> Batches:
    return (
        _pack_run(errand, sizes, *_split_run(errand, run))
        for run in _runs(batches, sizes)
    )


def _pack_run(
    errand: SearchTask,
    sizes: SearchLimits,
    queries: Block,
    candidates: Block,
    floors: np.ndarray,
) -> pa.RecordBatch:
    node_values, query_values, results = (
        [None] * 2,
        [None] * 2,
        empty_result_batch(errand),
    )
    if candidates.size:
        page = Page.of(candidates, errand.metric, sizes.zone_rows)
        node_values = [page.to_bytes(), _pack_summary(page.zones, candidates)]
    if queries.size:
        if candidates.size and errand.starts_at_home:
            results = errand.search(queries, floors, page)
        query_values = [queries.to_bytes(), floors.tobytes()]
    nested_results = pa.ListArray.from_arrays(
        [0, results.num_rows], results.to_struct_array()
    )
    return pa.record_batch(
        [*([value] for value in node_values + query_values), nested_results],
        schema=_run_schema(errand),
    )


def _build_parent_level(nodes: DataFrame, sizes: SearchLimits) -> DataFrame:
    """Build the tree level above `nodes`. Ids increase in sort order, and a branch takes the id of its first child."""

    def build_branches(batches: Batches) -> Batches:
        for batch in batches:
            for rows in even_slices(batch.num_rows, sizes.branch_nodes):
                ids, summaries = batch[rows].to_pydict().values()
                branch = _Branch.of(ids, summaries)
                values = [
                    ids[0],
                    pack((ids, summaries)),
                    _pack_summary(branch.zones, branch.examples),
                ]
                yield pa.record_batch(
                    [[value] for value in values], names=["node", *_NODE_SCHEMA.names]
                )

    num_partitions = -(-nodes.count() // sizes.branch_nodes**2)
    sorted_nodes = (
        nodes.drop("content")
        .repartitionByRange(num_partitions, "node")
        .sortWithinPartitions("node")
    )
    return materialise(sorted_nodes.mapInArrow(build_branches, nodes.schema))


def _pack_summary(zones: Zones, members: Block) -> bytes:
    return pack((tuple(zones.merged()), tuple(members.take([members.size // 2]))))


def _route_from_root(errand: SearchTask, root: _Branch, batches: Batches) -> Batches:
    return (
        routed_batch
        for visit in _rows(batches)
        for routed_batch in _route_to_children(errand, visit, root)
    )


def _descend(errand: SearchTask, party: pa.Table, branch: bytes) -> Batches:
    return _route_from_root(errand, _Branch.of(*unpack(branch)), party.to_batches())


def _route_to_children(errand: SearchTask, visit: dict, branch: _Branch) -> Batches:
    """Route a block of queries to the relevant children of a branch."""
    queries, floors = _get_active_queries(visit)
    if not queries.size or not (branch := branch.in_scopes_of(queries)).nodes.size:
        return
    routing_mask, results = errand.route(queries, floors, branch.zones, branch.examples)
    if results.num_rows:
        yield pa.RecordBatch.from_pylist([{"answers": pack(results)}], _VISIT_SCHEMA)
    for node, mask in zip(branch.nodes, routing_mask.T):
        if mask.any():
            payload = {
                "size": mask.sum(),
                "queries": queries.take(mask).to_bytes(),
                "floors": floors[mask].tobytes(),
            }
            yield pa.RecordBatch.from_pylist(
                [{"node": node, "home": visit["home"], **payload}], _VISIT_SCHEMA
            )


def _search_page(errand: SearchTask, party: pa.Table, page: bytes) -> Batches:
    unpacked = (
        (*queries, floors)
        for queries, floors in map(_get_active_queries, _rows(party.to_batches()))
    )
    *columns, floors = map(np.concatenate, zip(*unpacked))
    yield errand.search(Block(*columns), floors, Page.from_bytes(page))


def _unpack_results(batches: Batches) -> Batches:
    return (unpack(row["answers"]) for row in _rows(batches))


def _get_active_queries(visit: dict) -> tuple[Block, np.ndarray]:
    """Return a visit's queries and score thresholds, excluding finished queries (those with a threshold of +inf)."""
    floors = np.frombuffer(visit["floors"])
    return (
        Block.from_bytes(visit["queries"]).take(floors < np.inf),
        floors[floors < np.inf],
    )


def _rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )
