"""Rules for aggregating messages at a node and propagating the result to its children."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit

from parcelwise.operators.ranking import top_per_group

MERGE_FUNCTIONS = {
    "sum": (F.sum, np.add),
    "max": (F.max, np.maximum),
    "bit_or": (bit_or, np.bitwise_or),
}


@dataclass(frozen=True)
class PropagationRule:
    """Defines how a row's integer values are aggregated and propagated.

    `merge` maps each value column to `sum`, `max` or `bit_or`. `hand_on(lib, *values)` returns the values that a
    finalised row sends to the node's children; `lib` is NumPy or Spark's functions module, matching the values. If
    `lowest` is set, a node keeps only that many of its lowest items, which is all its children need to compute theirs.
    """

    merge: Mapping[str, str]
    hand_on: Callable[..., tuple] = lambda lib, *values: values
    lowest: int | None = None

    def merged(self, messages: DataFrame, *keys: str) -> DataFrame:
        """Aggregate messages to one row per `node`, `item` and any additional `keys`."""
        aggregates = [
            MERGE_FUNCTIONS[op][0](name).cast("long").alias(name)
            for name, op in self.merge.items()
        ]
        keys = ("node", "item", *keys)
        return (
            messages.groupBy(*keys).agg(*aggregates)
            if aggregates
            else messages.select(*keys).distinct()
        )

    def offered(self, finalised: DataFrame, edges: DataFrame) -> DataFrame:
        """Return the messages that finalised rows send along `edges`, including any extra edge columns."""
        values = self.hand_on(F, *map(col, self.merge))
        outgoing = finalised.withColumns(
            {name: lit(value).cast("long") for name, value in zip(self.merge, values)}
        )
        joined = outgoing.withColumnRenamed("node", "source").join(edges, "source")
        return joined.drop("source").withColumnRenamed("heir", "node")

    def kept(self, finalised: DataFrame) -> DataFrame:
        return (
            finalised
            if self.lowest is None
            else top_per_group(finalised, ["node"], ["item"], self.lowest).drop("rank")
        )
