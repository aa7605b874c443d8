"""Approximate nearest neighbour search over whole tables, using a fixed number of comparisons per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.operators.similarity.metrics import Correlation
from parcelwise.operators.similarity.search import approximate_matches
from parcelwise.plans.catalogue import materialise_catalogue
from parcelwise.plans.matching.accounts import NEIGHBOURS, AccountVectorSpace
from parcelwise.plans.matching.properties import MATCHES, PropertyVectorSpace
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently

# Each row is compared with RUN_ROWS others in each of NUM_SORT_ORDERS sort orders. More orders improve recall.
NUM_SORT_ORDERS = 12
RUN_ROWS = 64


def approx_account_neighbours(
    spark: SparkSession, data_dir: str, orders: int = NUM_SORT_ORDERS
) -> DataFrame:
    """Find ten approximate nearest neighbours for every account. The returned similarities are exact."""
    space = AccountVectorSpace(Tables(spark, data_dir))
    matches = approximate_matches(
        space.vectors, Correlation(space.indicators), NEIGHBOURS, orders, RUN_ROWS
    )
    return matches.toDF("id_accs", "neighbour_id", "rank", "similarity")


def approx_similar_properties(
    spark: SparkSession, data_dir: str, orders: int = NUM_SORT_ORDERS
) -> DataFrame:
    """Find three approximate nearest neighbours for every catalogue property. The returned similarities are exact."""
    tables = Tables(spark, data_dir)
    space, catalogue = run_concurrently(
        spark,
        lambda: PropertyVectorSpace.of(tables),
        lambda: materialise_catalogue(tables),
    )
    vectors = space.vectors_of(catalogue)
    matches = approximate_matches(
        vectors, Correlation(space.indicators), MATCHES, orders, RUN_ROWS
    )
    return matches.toDF("id_props", "similar_id", "rank", "similarity")
