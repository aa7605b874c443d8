"""Top-k results computed without the full join must match those ranked from the full join."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from parcelwise.plans.recommend.listings import find_top_prospects
from parcelwise.plans.recommend.scores import find_top_candidates
from parcelwise.workspace import materialise
from tests.support import collect_sorted_rows
from tests.test_graphs import propagate_brute_force


def test_top_candidates_match_brute_force_and_prune_most_hub_holdings(spark):
    rng = random.Random(2)
    weights = [11] * 6 + [21, 21, 31]
    items_by_holder = {hub: rng.sample(range(3_000), 2_000) for hub in (-1, -2)}
    items_by_holder |= {holder: rng.sample(range(60), 5) for holder in range(30)}
    holdings = [
        (0, holder, item, rng.choice(weights))
        for holder, items in items_by_holder.items()
        for item in items
    ]
    neighbours = {
        node: [*rng.sample(range(30), 2), *rng.sample([-1, -2], node % 5 // 2)]
        for node in range(40)
    }
    edges = sorted(
        {(node, rng.randrange(node)) for node in range(1, 40) for _ in range(node % 3)}
    )
    direct_scores = [
        (node, item, weight, 1)
        for node in neighbours
        for _, holder, item, weight in holdings
        if holder in neighbours[node]
    ]
    all_scores = propagate_brute_force(direct_scores, edges)

    rows_by_schema = {
        "batch long, neighbour_id long, seat long": [
            (0, holder, node) for node in neighbours for holder in neighbours[node]
        ],
        "batch long, neighbour_id long, id_props long, weight long": holdings,
        "batch long, neighbour_id long": [(0, -1), (0, -2)],
        "heir long, source long": edges,
    }
    input_dfs = (
        materialise(spark.createDataFrame(rows, schema).coalesce(1))
        for schema, rows in rows_by_schema.items()
    )
    actual = collect_sorted_rows(find_top_candidates(*input_dfs, count=6))

    def get_top_k_per_node(rows: list[tuple]) -> dict:
        ranked = sorted(
            rows, key=lambda row: (-round(row[2] / row[3]), -row[3], row[1])
        )
        return {
            node: [row for row in ranked if row[0] == node][:6] for node in neighbours
        }

    assert (
        get_top_k_per_node(actual) == get_top_k_per_node(all_scores)
        and set(actual) <= set(all_scores)
        and len(actual) < len(all_scores) / 20
    )


def test_top_prospects_match_brute_force_ranking(spark):
    rng = random.Random(3)
    purchase_counts = Counter(
        (rng.randrange(60), int(rng.expovariate(0.4))) for _ in range(900)
    )
    matches = [
        (listing, match, rng.choice([0.7, 0.8]))
        for listing in range(40)
        for match in rng.sample(range(14), rng.randint(1, 3))
    ]
    stats_by_listing, expected = defaultdict(dict), []
    for listing, match, similarity in matches:
        for account in (
            account for account, property_id in purchase_counts if property_id == match
        ):
            max_similarity, purchases = stats_by_listing[listing].get(account, (0, 0))
            stats_by_listing[listing][account] = (
                max(max_similarity, similarity),
                purchases + purchase_counts[account, match],
            )
    for listing, stats in stats_by_listing.items():
        ranked = sorted(
            stats, key=lambda account: (-stats[account][0], -stats[account][1], account)
        )
        expected += [
            (listing, account, rank, *stats[account])
            for rank, account in enumerate(ranked[:3], 1)
        ]
    holdings = [(*pair, purchases) for pair, purchases in purchase_counts.items()]
    actual_df = find_top_prospects(
        spark.createDataFrame(
            matches, "id_props long, similar_id long, similarity double"
        ),
        spark.createDataFrame(
            holdings, "id_accs long, similar_id long, purchases long"
        ),
        count=3,
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)
