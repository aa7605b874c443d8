"""Surrogate keys for exports that have string ids or should be ordered by file position instead of by id.

The recommender processes targets, lists candidates and breaks ties by ascending integer id. These exports are therefore
assigned integer surrogate keys in the required order, and the original ids are restored in the final suggestions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id, when

from parcelwise.plans.recommend.book import COLUMNS_READ
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently
from parcelwise.workspace import materialise

ID_ORDERS = ("number", "text", "file")

_KEYS = {"accounts": "id_accs", "properties": "id_props", "opportunities": "id_deals"}


class Renumbering:
    """A run's input `tables`, with surrogate keys ordered by string id (`text`) or row position (`file`)."""

    def __init__(self, source: Tables, order: str, requests_table: str):
        if order not in ID_ORDERS[1:]:
            raise ValueError(
                f"id_order must be one of {', '.join(ID_ORDERS)}, not {order!r}"
            )
        text_tables = source.with_text_ids()
        columns_by_table = COLUMNS_READ | {requests_table: ["id_accs"]}
        readers = (
            partial(text_tables.read, name, columns)
            for name, columns in columns_by_table.items()
        )
        inputs = dict(zip(columns_by_table, run_concurrently(source.spark, *readers)))
        # Key assignment scans a table twice and encoding scans it again, so materialise these tables to parse them once.
        inputs |= zip(
            _KEYS,
            run_concurrently(
                source.spark, *(partial(materialise, inputs[table]) for table in _KEYS)
            ),
        )
        key_tasks = (
            partial(
                _assign_surrogate_keys,
                text_tables,
                table,
                inputs[table].select(key),
                order,
            )
            for table, key in _KEYS.items()
        )
        self._numbers = dict(
            zip(_KEYS.values(), run_concurrently(source.spark, *key_tasks))
        )
        encoded = run_concurrently(
            source.spark, *(partial(self._encode, df) for df in inputs.values())
        )
        self.tables = source.replacing(**dict(zip(inputs, encoded)))

    def restore(self, df: DataFrame) -> DataFrame:
        """Replace surrogate keys with the original ids."""
        for key in self._keys_in(df):
            lookup = self._numbers[key].toDF("_text", key)
            df = df.join(lookup, key).withColumn(key, col("_text")).select(*df.columns)
        return df

    def _encode(self, df: DataFrame) -> DataFrame:
        """Replace ids with surrogate keys. Orphaned foreign keys become -1, so they stay non-null but match nothing."""
        for key in self._keys_in(df):
            surrogate_key = when(col(key).isNotNull(), coalesce("_number", lit(-1)))
            df = (
                df.join(self._numbers[key], key, "left")
                .withColumn(key, surrogate_key)
                .select(*df.columns)
            )
        return materialise(df)

    def _keys_in(self, df: DataFrame) -> list[str]:
        return [key for key in self._numbers if key in df.columns]


def _assign_surrogate_keys(
    tables: Tables, table: str, keys: DataFrame, order: str
) -> DataFrame:
    (key,) = keys.columns
    if order == "file":
        sorted_keys = tables.keys_in_file_order(table, key, "_place").orderBy("_place")
    else:
        sorted_keys = keys.orderBy(key)
    return materialise(
        sorted_keys.select(key, monotonically_increasing_id().alias("_number"))
    )
