"""Small vector tables and brute-force pairwise scores computed on dense, one-hot encoded vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parcelwise.operators.similarity.vectors import vector_table
from parcelwise.workspace import materialise

NUMERIC_COLUMNS = ["flag", "a", "b", "c", "d"]
CATEGORICAL_COLUMNS = ["kind", "place"]


def generate_edge_case_features(
    num_rows: int, seed: int = 0, gaps: float = 0.04
) -> pd.DataFrame:
    """Generate clustered feature rows, with `gaps` as the missing-value rate.

    A third of the rows are duplicates of one row, and a few are constant or entirely null.
    """
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(0, 4, num_rows)
    values = np.clip(
        rng.random((4, 5))[cluster_ids] + rng.normal(0, 0.04, (num_rows, 5)), 0, 1
    )
    features = pd.DataFrame(values, columns=NUMERIC_COLUMNS).round({"flag": 0})
    features["kind"] = np.array(["x", "y", "X", "x"])[cluster_ids]
    features["place"] = rng.choice(["x", "north", "south"], num_rows, p=[0.8, 0.1, 0.1])
    features = features.mask(rng.random(features.shape) < gaps)
    features.iloc[: num_rows // 3] = features.iloc[-1]
    features.iloc[:2] = [0, 0, 0, 0, 0, None, None]
    if gaps:
        features.iloc[2] = [np.nan] * 5 + [None, None]
        features.iloc[3] = [np.nan] * 5 + ["x", None]
    return features.set_axis(pd.Index(rng.permutation(num_rows) * 7 - 500, name="key"))


def one_hot_encode(features: pd.DataFrame) -> pd.DataFrame:
    return pd.get_dummies(features, columns=CATEGORICAL_COLUMNS, dtype=float)


def indicator_count(features: pd.DataFrame) -> int:
    return int(features[CATEGORICAL_COLUMNS].nunique().sum())


def as_vectors(
    spark: SparkSession,
    features: pd.DataFrame,
    categories: list[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    df = spark.createDataFrame(pa.Table.from_pandas(features.reset_index()))
    return materialise(
        vector_table(df, "key", NUMERIC_COLUMNS, categories).repartition(3)
    )


def correlations(features: pd.DataFrame) -> pd.DataFrame:
    return one_hot_encode(features).T.corr().round(9)


def distances(features: pd.DataFrame) -> pd.DataFrame:
    values = one_hot_encode(features).to_numpy()
    distance_matrix = np.sqrt(np.nansum((values[:, None] - values) ** 2, axis=2))
    return pd.DataFrame(distance_matrix, features.index, features.index).round(9)


def top_k_matches(
    scores: pd.DataFrame, k: int, exclude_self: bool = True
) -> list[tuple]:
    """Return (id, match, rank, score) for the top k scores in each row, breaking ties by lowest id."""
    matches = []
    for key, row in scores.sort_index().iterrows():
        candidates = [
            (-score, match)
            for match, score in row.dropna().items()
            if match != key or not exclude_self
        ]
        matches += [
            (key, match, rank, -score)
            for rank, (score, match) in enumerate(sorted(candidates)[:k], start=1)
        ]
    return sorted(matches)
