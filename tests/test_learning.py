"""Test that ML jobs beat simple baselines on held-out data without leaking that data into training."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from parcelwise.definitions import build_definition_sql
from parcelwise.operators.joins import flag_members
from parcelwise.plans.learning.candidates import (
    select_lists_by_expected_f1,
    candidate_probabilities,
    choose_list_length_per_account,
    learned_candidate_ranking,
)
from parcelwise.plans.learning.factors import TRAINING_CUTOFF, factor_recommendations
from parcelwise.plans.learning.sale_amount import learned_sale_amount
from parcelwise.plans.learning.segments import account_segments
from parcelwise.plans.recommend.book import RecommendationContext
from parcelwise.plans.recommend.recommender import Recommender
from parcelwise.plans.recommend.settings import Settings
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    connect_duckdb,
    run_reference_sql,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def area_under_curve(probabilities: pd.Series, labels: pd.Series) -> float:
    return (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()


def test_segment_inertia_is_competitive_with_investor_type_baseline(
    spark, data_dir, tmp_path
):
    features = (
        run_reference_sql(data_dir, "account_features")
        .to_pandas()
        .pivot(index="id_accs", columns="feature")["value"]
    )
    features = features.fillna(features.mean())
    assignments = (
        account_segments(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("id_accs")
        .loc[features.index]
    )
    centroids = features.groupby(assignments.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    types = (
        connect_duckdb(data_dir)
        .sql("FROM accounts")
        .df()
        .set_index("id_accs")
        .investor_type
    )
    type_means = features.groupby(
        types.where(types.isin(types.value_counts().index[:7]), "rest")
    ).transform("mean")

    stored_centroids = pd.read_parquet(f"{tmp_path}/segment_means").pivot(
        index="segment", columns="feature"
    )["mean"]
    assert len(centroids) == 8 and list(stored_centroids.columns) == list(
        centroids.columns
    )
    np.testing.assert_allclose(stored_centroids, centroids, atol=1e-9)
    np.testing.assert_allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.segment],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.99
    assert (assignments.distance**2).sum() <= 1.1 * (
        (features - type_means) ** 2
    ).to_numpy().sum()


def test_sale_amount_model_beats_property_type_mean_baseline(spark, data_dir, tmp_path):
    predictions = learned_sale_amount(spark, data_dir, str(tmp_path)).toPandas()
    predictions = predictions.merge(
        run_reference_sql(data_dir, "property_categories").to_pandas(), how="outer"
    )
    train = predictions[predictions.role == "train"]
    test = predictions[predictions.role == "test"]
    baseline = test.property_type_1.map(
        np.log(train.actual).groupby(train.property_type_1).mean()
    )

    def compute_log_rmse(log_estimate):
        return np.sqrt(((log_estimate - np.log(test.actual)) ** 2).mean())

    assert (predictions.estimate > 0).all()
    assert compute_log_rmse(np.log(test.estimate)) <= 0.5 * compute_log_rmse(baseline)
    assert PipelineModel.load(f"{tmp_path}/sale_amount_model").stages


def test_sale_amount_model_ignores_test_labels_and_price_derived_columns(
    spark, tmp_path
):
    rows = [
        row | {"building_tax_expenses": row["id_props"] + 0.5}
        for row in generate_edge_case_tables(seed=2)["properties"]
    ]
    altered = [dict(row) for row in rows]
    for row in altered:
        for name in [
            "price_per_unit",
            "building_tax_expenses",
            *["sale_amount__c"] * (row["id_props"] % 5 == 0),
        ]:
            row[name] = row[name] and row[name] * (2 + row["id_props"] % 9)
    original_predictions, altered_predictions = (
        learned_sale_amount(spark, write_tables(tmp_path / name, properties=table))
        .orderBy("id_props")
        .toPandas()
        for name, table in (("original", rows), ("altered", altered))
    )
    assert (
        np.isfinite(original_predictions.estimate).all()
        and (original_predictions.estimate > 0).all()
    )
    np.testing.assert_allclose(
        original_predictions.estimate, altered_predictions.estimate, rtol=1e-6
    )


def test_factor_model_recommends_top_dot_products_and_beats_popularity(
    spark, data_dir, tmp_path
):
    recommendations = factor_recommendations(spark, data_dir, str(tmp_path)).toArrow()
    connection = connect_duckdb(data_dir)
    connection.register("found", recommendations)
    connection.sql(build_definition_sql("all_weights")).create("pairs")
    connection.sql(f"""CREATE TABLE bought AS
            SELECT DISTINCT id_accs, id_props AS id_prop, received_at < '2024-01-01 00:00:00+00' AS early
            FROM account_properties SEMI JOIN pairs USING (id_accs, id_props);
            CREATE TABLE eligible AS
            FROM (SELECT id_accs, id_props AS id_prop, list_dot_product(a.factors::DOUBLE[], p.factors) AS score
                  FROM '{tmp_path}/account_factors/*.parquet' a, '{tmp_path}/property_factors/*.parquet' p)
            JOIN (SELECT id_prop, count(*) AS holders FROM bought WHERE early GROUP BY 1) USING (id_prop)
            ANTI JOIN (FROM bought WHERE early) USING (id_accs, id_prop)""")

    def build_top_k_sql(sort_column: str) -> str:
        return f"FROM eligible QUALIFY row_number() OVER (PARTITION BY id_accs ORDER BY {sort_column} DESC, id_prop) <= 6"

    def count_hits(suggestions_sql: str) -> int:
        return len(
            connection.sql(
                f"FROM ({suggestions_sql}) SEMI JOIN bought USING (id_accs, id_prop)"
            )
        )

    scores = [
        connection.sql(f"SELECT id_accs, score FROM ({subquery}) ORDER BY ALL").df()
        for subquery in (
            "FROM found SEMI JOIN eligible USING (id_accs, id_prop)",
            build_top_k_sql("score"),
        )
    ]
    pd.testing.assert_frame_equal(*scores, atol=1e-8, check_exact=False)
    assert len(recommendations) == 6 * len(
        connection.sql("SELECT DISTINCT id_accs FROM bought WHERE early")
    )
    assert count_hits("FROM found") >= 2 * count_hits(build_top_k_sql("holders"))


def test_purchases_from_training_cutoff_onward_do_not_affect_factors(spark, tmp_path):
    tables = generate_edge_case_tables(seed=6)
    train_rows = [
        row
        for row in tables["account_properties"]
        if row["received_at"] < TRAINING_CUTOFF
    ]
    holdout_rows = [
        row | {"id_props": next_row["id_props"], "received_at": TRAINING_CUTOFF}
        for row, next_row in zip(train_rows, train_rows[1:])
    ]
    for name, purchases in (
        ("with", train_rows + holdout_rows),
        ("without", train_rows),
    ):
        data_dir = write_tables(
            tmp_path / name, **tables | {"account_properties": purchases}
        )
        factor_recommendations(spark, data_dir, data_dir)
    for table in ("account_factors", "property_factors"):
        with_holdout, without_holdout = (
            collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{name}/{table}"))
            for name in ("with", "without")
        )
        assert with_holdout and [key for key, _ in with_holdout] == [
            key for key, _ in without_holdout
        ]
        np.testing.assert_allclose(
            [factors for _, factors in with_holdout],
            [factors for _, factors in without_holdout],
            atol=1e-5,
        )


def test_candidate_probabilities_have_high_auc_and_are_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = learned_candidate_ranking(spark, data_dir).toPandas()
    predictions = predictions.merge(
        run_reference_sql(data_dir, "withheld_holdings").to_pandas(), how="left"
    )
    labels = predictions.hit.notna()
    ranked = predictions.sort_values(
        ["probability", "id_props"], ascending=[False, True]
    )
    assert area_under_curve(predictions.probability, labels) >= 0.8
    assert predictions.probability.mean() == pytest.approx(labels.mean(), rel=0.25)
    assert (ranked.groupby("id_accs").cumcount() + 1 == ranked["rank"]).all()


def test_candidate_model_generalises_to_accounts_not_used_for_feature_selection(
    spark, data_dir
):
    tables = Tables(spark, data_dir)
    unseen_targets = tables.read("campaign_targets").join(
        tables.read("targets"), "id_accs", "left_anti"
    )
    recommender = Recommender(
        RecommendationContext(tables), unseen_targets, Settings(veto="none")
    )
    predictions = flag_members(
        candidate_probabilities(recommender, Outputs(spark)),
        recommender.withheld,
        "held",
    ).toPandas()
    assert (
        predictions.held.sum() >= 200
        and area_under_curve(predictions.probability, predictions.held) >= 0.75
    )


def test_target_holdings_do_not_leak_into_probabilities(spark, tmp_path):
    tables = generate_edge_case_tables(seed=6)
    target_ids = {row["id_accs"] for row in tables["targets"]}
    non_target_holdings = [
        row for row in tables["account_properties"] if row["id_accs"] not in target_ids
    ]
    data_dirs = [
        write_tables(tmp_path / "with", **tables),
        write_tables(
            tmp_path / "without", **tables | {"account_properties": non_target_holdings}
        ),
    ]
    with_holdings, without_holdings = (
        learned_candidate_ranking(spark, path).orderBy("id_accs", "id_props").toPandas()
        for path in data_dirs
    )
    candidates = (
        run_reference_sql(data_dirs[0], "neighbour_scores")
        .to_pandas()
        .sort_values(["id_accs", "id_props"])
    )
    assert (
        with_holdings.iloc[:, :3].to_numpy().tolist()
        == candidates.iloc[:, :3].to_numpy().tolist()
    )
    np.testing.assert_allclose(
        with_holdings.probability, without_holdings.probability, atol=1e-6
    )


def test_list_is_truncated_where_probabilities_drop(spark):
    probabilities_by_account = {1: [0.9, 0.8, 0.05, 0.01], 2: [0.5] * 30, 3: [0.001]}
    rows = [
        (account, key, prob)
        for account, probs in probabilities_by_account.items()
        for key, prob in enumerate(probs)
    ]
    lists = select_lists_by_expected_f1(
        spark.createDataFrame(rows, "id_accs long, id_props long, probability double")
    )
    expected = [
        (account, key + 1, key, length)
        for account, length in ((1, 2), (2, 30), (3, 1))
        for key in range(length)
    ]
    assert (
        collect_sorted_rows(lists.select("id_accs", "rank", "id_props", "list_length"))
        == expected
    )


def test_per_account_list_lengths_beat_top_six_baseline_on_f1(
    spark, data_dir, tmp_path
):
    lengths = choose_list_length_per_account(spark, data_dir, str(tmp_path)).collect()
    ground_truth = {
        (row["id_accs"], row["id_props"])
        for row in run_reference_sql(data_dir, "withheld_holdings").to_pylist()
    }
    recommended = {
        (row.id_accs, row.id_prop)
        for row in spark.read.parquet(f"{tmp_path}/chosen_lists").collect()
    }
    assert len(lengths) == len(run_reference_sql(data_dir, "known_targets"))
    assert {row.id_accs: row.list_length for row in lengths} == Counter(
        account for account, _ in recommended
    )
    f1 = 2 * len(recommended & ground_truth) / (len(recommended) + len(ground_truth))
    assert f1 > max(run_reference_sql(data_dir, "holdout_quality")["f1"].to_pylist())


@pytest.mark.parametrize(
    "job",
    [
        account_segments,
        learned_sale_amount,
        factor_recommendations,
        choose_list_length_per_account,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


@pytest.mark.parametrize("accounts", [1, 3])
def test_fewer_accounts_than_segments(spark, tmp_path, accounts):
    data_dir = write_tables(
        tmp_path,
        accounts=generate_edge_case_tables(seed=6)["accounts"][1 : 1 + accounts],
    )
    assert [row.distance for row in account_segments(spark, data_dir).collect()] == [
        0
    ] * accounts
