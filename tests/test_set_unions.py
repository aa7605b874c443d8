"""Set unions that keep hub sets aggregated must give the same counts and ranks as the exploded pairs."""

from __future__ import annotations

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from parcelwise.operators import set_unions
from parcelwise.operators.set_unions import SetUnions
from parcelwise.plans.recommend.stages import prospects_per_property
from parcelwise.plans.reports.evaluation import (
    neighbour_count_sweep,
    veto_threshold_sweep,
)
from parcelwise.plans.reports.explanations import recommendation_counts
from parcelwise.workspace import materialise
from tests.support import assert_same_table, run_reference_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def example(spark) -> tuple[SetUnions, dict, set]:
    """Return unions of three hubs and many small sets, each pair's min rank and total weight, and the marked pairs."""
    rng = random.Random(5)
    items_by_set = {hub: rng.sample(range(400), 250) for hub in (-1, -2, -3)}
    items_by_set |= {
        set_id: [0, *rng.sample(range(380, 440), 4)] for set_id in range(30)
    }
    weights = {
        (set_id, item): rng.choice([1, 1, 1, 2])
        for set_id, items in items_by_set.items()
        for item in items
    }
    sets_by_owner = [
        [*rng.sample(range(30), owner % 3), *rng.sample([-1, -2, -3], owner % 4)]
        for owner in range(60)
    ]
    selections = [
        (owner, set_id, rng.randrange(9))
        for owner, set_ids in enumerate(sets_by_owner)
        for set_id in set_ids
    ]
    marked = {(rng.randrange(62), rng.randrange(450)) for _ in range(500)}
    pairs = {}
    for owner, set_id, rank in selections:
        for item in items_by_set[set_id]:
            min_rank, weight = pairs.get((owner, item), (rank, 0))
            pairs[owner, item] = min(min_rank, rank), weight + weights[set_id, item]

    def make_df(rows, schema: str):
        return materialise(spark.createDataFrame(list(rows), schema).coalesce(1))

    with patch.multiple(set_unions, HUB_ITEMS=100, HUB_OWNERS=5):
        unions = SetUnions.of(
            make_df(selections, "owner long, set long, nearest int"),
            make_df(
                ((*pair, weight) for pair, weight in weights.items()),
                "set long, item long, weight long",
            ),
            {"nearest": "min", "weight": "sum"},
            make_df(marked, "owner long, item long"),
        )
    return unions, pairs, marked


def test_aggregation_counts_each_pair_once_in_far_fewer_rows(example):
    unions, pairs, marked = example
    aggregated_rows = unions.lots().collect()
    pair_counts = Counter()
    for row in aggregated_rows:
        pair_counts[row.owner, row.nearest, row.weight, row.marked] += row["items"]
    assert pair_counts == Counter(
        (pair[0], *values, pair in marked) for pair, values in pairs.items()
    )
    assert (
        min(row["items"] for row in aggregated_rows) > 0
        and len(aggregated_rows) < len(pairs) / 5
    )


def test_owner_counts_and_ranks_exclude_marked_pairs(example):
    unions, pairs, marked = example
    unions = unions.unmarked()
    unmarked_weights = {
        pair: weight for pair, (_, weight) in pairs.items() if pair not in marked
    }
    assert dict(unions.owner_counts().collect()) == Counter(
        item for _, item in unmarked_weights
    )
    ranks, expected = Counter(), []
    for (owner, item), weight in sorted(
        unmarked_weights.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranks[item] += 1
        expected += [(item, ranks[item], owner, weight)] * (ranks[item] <= 4)
    top_owners_df = unions.best_owners([desc("weight")], 4)
    assert collect_sorted_rows(
        top_owners_df.select("item", "rank", "owner", "weight")
    ) == sorted(expected)


def test_large_set_shared_by_all_owners_yields_one_row_per_owner(spark):
    selections_df = spark.range(100_000).selectExpr("id AS owner", "0L AS set")
    aggregated_df = SetUnions.of(
        selections_df, spark.range(100_000).selectExpr("0L AS set", "id AS item")
    ).lots()
    assert tuple(aggregated_df.agg(count("*"), F.sum("items")).first()) == (
        100_000,
        10**10,
    )


def test_reports_match_reference_sql_when_neighbours_are_hubs(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    jobs = [
        recommendation_counts,
        neighbour_count_sweep,
        veto_threshold_sweep,
        prospects_per_property,
    ]
    with patch.multiple(
        set_unions, HUB_ITEMS=4, HUB_OWNERS=2
    ), ThreadPoolExecutor() as pool:
        with patch.object(set_unions, "_kinds", wraps=set_unions._kinds) as kinds_spy:
            list(
                pool.map(
                    lambda job: assert_same_table(
                        job(spark, data_dir), run_reference_sql(data_dir, job.__name__)
                    ),
                    jobs,
                )
            )
    assert kinds_spy.call_count == len(jobs)
