"""Count and rank within set unions, without joining every item of a huge set to each of its many owners.

A **hub** is a set that is both large and selected by many owners. Items in the same hubs with the same values form an
equivalence class, or **kind**, represented by its smallest item. The **bulk** table has one row per owner and kind.
Only owner-item pairs that come from a non-hub set, or that the caller marks, are listed explicitly in **singles**.
Those also covered by a bulk row form the **overlap**, which is subtracted from that row to avoid double counting.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    call_function,
    col,
    explode,
    lit,
    sequence,
    xxhash64,
    zeroifnull,
)

from parcelwise.operators.joins import (
    broadcast_if_small,
    flag_members,
    salted_join,
    with_group_totals,
)
from parcelwise.operators.ranking import number_rows, top_per_group
from parcelwise.workspace import materialise

# A non-hub set produces at most HUB_ITEMS pairs per owner or at most HUB_OWNERS pairs per item.
HUB_ITEMS, HUB_OWNERS = 2_000, 32

_PAIR_COLUMNS = ["owner", "item"]


@dataclass(frozen=True)
class Hubs:
    """Materialised tables for the hub sets. `kinds` maps each hub item to its `kind` and that kind's `size`."""

    kinds: DataFrame
    bulk: DataFrame
    overlap: DataFrame


@dataclass(frozen=True)
class SetUnions:
    """The union of each owner's sets. If `hubs` is None, `singles` contains every owner-item pair."""

    singles: DataFrame
    hubs: Hubs | None

    @classmethod
    def of(
        cls,
        owner_sets: DataFrame,
        set_items: DataFrame,
        agg_funcs: Mapping[str, str] | None = None,
        marked: DataFrame | None = None,
        spread: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
    ) -> SetUnions:
        """Build the union of each owner's sets from `owner_sets` (`owner`, `set`) and `set_items` (`set`, `item`).

        Both inputs must have unique pairs and no nulls. Their other columns are values: `agg_funcs` maps each to the
        aggregate (`sum`, `min` or `max`) that combines all rows for an owner and item. `marked` holds the distinct
        (`owner`, `item`) pairs to flag. `spread` may propagate pairs between owners, but must treat all items alike.
        """
        aggs = [
            call_function(func_name, col(name)).alias(name)
            for name, func_name in (agg_funcs or {}).items()
        ]

        def merge_pairs(pairs: DataFrame) -> DataFrame:
            return (
                pairs.groupBy(*_PAIR_COLUMNS).agg(*aggs)
                if aggs
                else pairs.select(*_PAIR_COLUMNS).distinct()
            )

        set_items = materialise(set_items)
        hubs = broadcast_if_small(
            _find_large_sets(set_items, HUB_ITEMS).join(
                _find_large_sets(owner_sets, HUB_OWNERS), "set"
            )
        )
        non_hub_pairs = spread(
            merge_pairs(
                salted_join(
                    set_items.join(hubs, "set", "left_anti"), owner_sets, "set", "item"
                )
            )
        )
        marked = (
            non_hub_pairs.select(*_PAIR_COLUMNS).limit(0) if marked is None else marked
        )
        if hubs.isEmpty():
            return cls(flag_members(non_hub_pairs, marked, "marked"), None)

        non_hub_pairs = materialise(non_hub_pairs)
        in_hubs = set_items.join(hubs, "set", "left_semi")
        kinds = _kinds(in_hubs)
        representatives = materialise(
            in_hubs.join(kinds.filter("item = kind"), "item", "left_semi")
        )
        bulk = spread(
            merge_pairs(salted_join(owner_sets, representatives, "set", "owner"))
        )
        bulk = materialise(bulk.withColumnRenamed("item", "kind"))
        explicit_pairs = (
            non_hub_pairs.select(*_PAIR_COLUMNS)
            .unionByName(marked)
            .join(kinds.drop("size"), "item")
            .distinct()
        )
        overlap = materialise(
            salted_join(explicit_pairs, bulk, ["owner", "kind"], "item")
        )
        singles = merge_pairs(non_hub_pairs.unionByName(overlap.drop("kind")))
        return cls(flag_members(singles, marked, "marked"), Hubs(kinds, bulk, overlap))

    def unmarked(self) -> SetUnions:
        """Return materialised unions that exclude the marked pairs."""
        return replace(self, singles=materialise(self.singles.filter("NOT marked")))

    def lots(self) -> DataFrame:
        """Return rows of `owner`, the value columns and `marked`, weighted by a positive count of distinct `items`."""
        singles = self.singles.drop("item").withColumn("items", lit(1).cast("long"))
        if not self.hubs:
            return singles
        sizes = self.hubs.kinds.filter("item = kind").drop("item")
        overlap_counts = self.hubs.overlap.groupBy("owner", "kind").count()
        counts = salted_join(self.hubs.bulk, sizes, "kind", "owner").join(
            overlap_counts, ["owner", "kind"], "left"
        )
        remaining = counts.withColumns(
            {"marked": lit(False), "items": col("size") - zeroifnull("count")}
        )
        return singles.union(remaining.filter("items > 0").select(*singles.columns))

    def owner_counts(self) -> DataFrame:
        """Return the number of `owners` for each `item` that appears in at least one union."""
        counts = self.singles.select("item", lit(1).alias("count"))
        if self.hubs:
            bulk_counts = salted_join(
                self.hubs.kinds,
                materialise(self.hubs.bulk.groupBy("kind").count()),
                "kind",
                "item",
            )
            counts = counts.union(bulk_counts.select("item", "count")).union(
                self.hubs.overlap.select("item", lit(-1))
            )
        return (
            counts.groupBy("item")
            .agg(F.sum("count").alias("owners"))
            .filter("owners > 0")
        )

    def best_owners(self, order: Sequence[Column], k: int) -> DataFrame:
        """Return each item's top `k` owners and their `rank`, sorted by `order` on the values, then by lowest owner.

        Owners are ranked once per kind. Each item reads only the top `k` ranks, plus one per overlap row it may skip.
        """
        order = [*order, "owner"]
        candidates = self.singles.drop("marked")
        if self.hubs:
            kinds = self.hubs.kinds
            bulk = self.hubs.bulk
            overlap = self.hubs.overlap
            ranked_owners = materialise(number_rows(bulk, ["kind"], order, "place"))
            overlap_counts = kinds.join(overlap.groupBy("item").count(), "item", "left")
            ranks = explode(sequence(lit(1), zeroifnull("count") + k)).alias("place")
            top_owners = salted_join(
                overlap_counts.select("item", "kind", ranks),
                ranked_owners,
                ["kind", "place"],
                "item",
            )
            candidates = candidates.union(
                top_owners.join(overlap, _PAIR_COLUMNS, "left_anti").select(
                    *candidates.columns
                )
            )
        return top_per_group(candidates, ["item"], order, k)


def _find_large_sets(rows: DataFrame, count: int) -> DataFrame:
    return rows.groupBy("set").count().filter(col("count") > count).select("set")


def _kinds(in_hubs: DataFrame) -> DataFrame:
    """Group items by a 128-bit hash of their hubs and values, which keeps rows small for items in many hubs."""
    hash_columns = in_hubs.drop("item").columns
    signature = array(
        *(bit_xor(xxhash64(lit(seed), *hash_columns)) for seed in range(2))
    )
    item_signatures = materialise(
        in_hubs.groupBy("item").agg(signature.alias("signature"))
    )
    aggs = F.min("item").alias("kind"), F.count("*").alias("size")
    return materialise(
        with_group_totals(item_signatures, ["signature"], "item", *aggs).drop(
            "signature"
        )
    )
