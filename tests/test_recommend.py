"""Test recommender settings and outputs on a hand-computed example, plus the variants that have no SQL definition."""

from __future__ import annotations

import csv
import re
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from parcelwise import cli
from parcelwise.definitions import build_definition_sql
from parcelwise.operators import joins
from parcelwise.operators.similarity_joins import group_matches
from parcelwise.plans.exports import serve_exports
from parcelwise.plans.learning.candidates import learned_candidate_ranking
from parcelwise.plans.matching.accounts import split_targets_into_batches
from parcelwise.plans.recommend import campaigns, recommender
from parcelwise.plans.recommend.book import RecommendationContext
from parcelwise.plans.recommend.everyone import build_all_suggestions
from parcelwise.plans.recommend.jobs import (
    recommend_by_score,
    recommend_per_target_veto,
    recommend_properties,
)
from parcelwise.plans.recommend.recommender import Recommender
from parcelwise.plans.recommend.refresh import (
    IncrementalRecommender,
    SearchSnapshot,
    refresh_recommendations,
)
from parcelwise.plans.recommend.settings import Settings
from parcelwise.plans.reports.backtest import backtest_recommendations
from parcelwise.plans.reports.evaluation import (
    neighbour_count_sweep,
    suggestion_count_sweep,
    veto_threshold_sweep,
)
from parcelwise.sources.csv_files import write_csv
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.schemas import ACCOUNT_FLAGS, ID_COLUMNS, JOB_INPUTS
from parcelwise.sources.tables import Tables
from tests.support import (
    DEFAULT_PROPERTY,
    assert_same_table,
    connect_duckdb,
    run_reference_sql,
    collect_sorted_rows,
    write_tables,
)

# With two neighbours each, target 1 matches accounts 10 and 20 (similarity 1 and 0.82), and target 2 matches target 1 and
# account 10 (0.65). The only pair below 0.6 is account 20 and target 2. Target 3 has no neighbours, and 4 is an unknown ID.
FLAGS = {1: "1111100000", 2: "0011100000", 10: "1111100000", 20: "1111110000", 3: ""}
HOLDINGS = [(10, 101), (10, 103), (10, 103), (20, 102), (20, 103), (1, 101), (1, 104)]
LINKED = [101, 102, 102, 103, 103, 104]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        accounts=[
            dict(zip(ACCOUNT_FLAGS, (bit == "1" for bit in bits)), id_accs=key)
            for key, bits in FLAGS.items()
        ],
        properties=[DEFAULT_PROPERTY | {"id_props": key} for key in set(LINKED)],
        opportunities=[{"id_deals": 1}],
        account_properties=[
            {"id_accs": account_id, "id_props": property_id}
            for account_id, property_id in HOLDINGS
        ],
        deal_properties=[
            {"id": link_id, "id_deals": 1, "id_props": key}
            for link_id, key in enumerate(LINKED)
        ],
        targets=[{"id_accs": key} for key in (1, 2, 2, 3, 4, None)],
    )


@pytest.fixture(scope="module")
def book(spark, worked_dir) -> RecommendationContext:
    return RecommendationContext(Tables(spark, worked_dir))


def run(context: RecommendationContext, **settings) -> Recommender:
    return Recommender(
        context,
        context.tables.read("targets"),
        Settings(neighbours=2, threshold=0.6, **settings),
    )


def read_csv_rows(folder: Path) -> list[dict]:
    return [
        row
        for path in sorted(folder.glob("*.csv"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]


@pytest.mark.parametrize(
    "settings, first, second",
    [
        ({}, [101], [101]),
        ({"veto": "none"}, [101, 102, 103], [101, 102, 103]),
        ({"veto": "none", "inherit": False}, [101, 102, 103], [101, 103]),
        ({"veto": "per_target"}, [101, 102, 103], [101]),
        ({"veto": "per_target", "order": "score"}, [103, 101, 102], [101]),
        ({"veto": "none", "list_length": 2}, [101, 102], [101, 102]),
        ({"veto": "none", "list_length": 2, "order": "score"}, [103, 101], [103, 101]),
    ],
)
def test_suggestions_respect_settings(book, settings, first, second):
    rows = run(book, **settings).suggestions.orderBy("rank").collect()
    suggestions_by_target = {
        target: [row.id_props for row in rows if row.id_accs == target]
        for target in (1, 2, 3, 4)
    }
    assert suggestions_by_target == {1: first, 2: second, 3: [102, 103], 4: []}


def test_scores_propagate_as_rounded_weights(book):
    scores = collect_sorted_rows(
        run(book, veto="none").candidates.select(
            "id_accs", "id_props", "holders", "score"
        )
    )
    assert scores[:3] == [(1, 101, 1, 11), (1, 102, 1, 11), (1, 103, 2, 16)]
    assert scores[3:] == [(2, 101, 2, 11), (2, 102, 1, 11), (2, 103, 2, 18)]


def test_skewed_account_is_salted_without_relying_on_aqe(
    spark, worked_dir, book, monkeypatch, capsys
):
    session = spark.newSession()
    expected = collect_sorted_rows(run(book).neighbour_holdings)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    holdings = run(
        RecommendationContext(Tables(session, worked_dir))
    ).neighbour_holdings
    holdings.explain()
    plan = capsys.readouterr().out
    assert re.search(r"SortMergeJoin \[neighbour_id#\w+, _salt", plan)
    assert not re.search(r"hashpartitioning\(neighbour_id#\w+, \d+\)", plan)
    assert collect_sorted_rows(holdings) == expected


def test_sweeps_match_hand_computed_results(spark, worked_dir):
    """Target 1 holds 101 and 104. Targets 1 and 2 both have candidates 101 to 103, of which 103 scores highest."""
    by_length = (
        suggestion_count_sweep(spark, worked_dir)
        .filter("k <= 2")
        .select("ordering", "k", "suggestions", "hits")
    )
    assert collect_sorted_rows(by_length.filter("ordering = 'catalogue'")) == [
        ("catalogue", 1, 4, 1),
        ("catalogue", 2, 6, 1),
    ]
    assert collect_sorted_rows(by_length.filter("ordering = 'score'")) == [
        ("score", 1, 4, 0),
        ("score", 2, 6, 1),
    ]
    by_count = (
        neighbour_count_sweep(spark, worked_dir)
        .filter("n <= 5")
        .select("n", "candidates", "hits", "served")
    )
    assert collect_sorted_rows(by_count) == [(1, 2, 1, 1), (2, 5, 1, 2), (5, 6, 1, 2)]
    by_threshold = veto_threshold_sweep(spark, worked_dir).filter(
        "threshold_pct BETWEEN 53 AND 70"
    )
    assert collect_sorted_rows(by_threshold) == [
        (53, 0, 0, 4, 6, 2),
        (60, 1, 2, 2, 2, 2),
        (70, 4, 3, 1, 0, 0),
    ]


def test_model_is_saved_with_single_class_labels(spark, worked_dir, tmp_path):
    tables = {
        name: connect_duckdb(worked_dir)
        .sql(f"FROM {name}")
        .to_arrow_table()
        .to_pylist()
        for name in JOB_INPUTS
    }
    tables["account_properties"] = [
        {"id_accs": 10, "id_props": 101},
        {"id_accs": 20, "id_props": 102},
    ]
    ranked = learned_candidate_ranking(
        spark, write_tables(tmp_path, **tables), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(ranked.select("probability").distinct()) == [(0,)]
    assert PipelineModel.load(f"{tmp_path}/out/candidate_model").stages


def test_backtest_matches_full_run_on_each_historical_snapshot(
    spark, data_root, empty_dir, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    expected_metrics = []
    expected_suggestions = []
    purchases = connect_duckdb(data_dir).sql("FROM account_properties").df()
    purchases["year"] = purchases.received_at.dt.tz_convert("UTC").dt.year
    first_years = purchases.groupby(["id_accs", "id_props"]).year.min().to_dict()
    for year in sorted(set(purchases.year))[1:]:
        connection = connect_duckdb(data_dir)
        for table in ("account_properties", "deal_properties"):
            snapshot = connection.sql(
                f"FROM {table} WHERE received_at < '{year}-01-01 00:00:00+00'"
            ).to_arrow_table()
            connection.from_arrow(snapshot).create_view(table)
        definition_names = (
            "known_targets",
            "property_catalogue",
            "surviving_catalogue",
            "propagated_scores",
            "fallback_properties",
        )
        key_sets = (
            {row[0] for row in connection.sql(build_definition_sql(name)).fetchall()}
            for name in definition_names
        )
        targets, catalogue, eligible, scored_targets, popular = key_sets
        recommended = set(
            connection.sql(build_definition_sql("recommend_properties")).fetchall()
        )
        new_purchases = (
            pair for pair, first_year in first_years.items() if first_year == year
        )
        ground_truth = {
            (account, key)
            for account, key in new_purchases
            if account in targets and key in catalogue
        }
        already_owned, hits = sum(
            first_years.get(pair, year) < year for pair in recommended
        ), len(recommended & ground_truth)
        counts = (
            *map(len, (catalogue, eligible, scored_targets, recommended)),
            already_owned,
            len(ground_truth),
            hits,
        )
        precision_recall = (
            hits / len(pairs) if pairs else None
            for pairs in (recommended, ground_truth)
        )
        expected_metrics.append(
            (
                year,
                *counts,
                sum(key in popular for _, key in ground_truth),
                *precision_recall,
            )
        )
        expected_suggestions += [(year, *pair) for pair in recommended]
    assert (
        collect_sorted_rows(backtest_recommendations(spark, data_dir, str(tmp_path)))
        == expected_metrics
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/backtest_suggestions").drop("source")
    ) == sorted(expected_suggestions)
    assert (
        collect_sorted_rows(backtest_recommendations(spark, empty_dir, str(tmp_path)))
        == []
    )


@pytest.mark.parametrize(
    "settings",
    [{"veto": "some"}, {"neighbours": 0}, {"threshold": 53}, {"fallback_length": -1}],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Settings(**settings)


def test_cli_reads_csv_and_rerun_overwrites_output(spark, worked_dir, tmp_path):
    for name in JOB_INPUTS:
        write_csv(
            Tables(spark, worked_dir).read(name).drop("received_at"),
            f"{tmp_path}/in/{name}.csv",
        )
    command = [
        "recommend",
        "--input",
        f"{tmp_path}/in",
        "--output",
        f"{tmp_path}/out",
        "--neighbours",
        "2",
    ]
    assert cli.main([*command, "--veto", "none"]) == 0
    assert len(read_csv_rows(tmp_path / "out/suggestions")) == 8
    assert cli.main([*command, "--threshold", "0.6", "--fallback-length", "1"]) == 0
    assert sorted(read_csv_rows(tmp_path / "out/suggestions"), key=str) == [
        {"id_accs": "1", "id_prop": "101"},
        {"id_accs": "2", "id_prop": "101"},
        {"id_accs": "3", "id_prop": "102"},
    ]


@pytest.mark.parametrize(
    "id_order, name",
    [("text", "id {:04}".format), ("file", lambda key: f"id {999 - key}")],
)
def test_string_ids_follow_lexicographic_or_file_order(
    spark, worked_dir, tmp_path, id_order, name
):
    for table in JOB_INPUTS:
        rows = (
            connect_duckdb(worked_dir)
            .sql(f"FROM {table} ORDER BY 1")
            .to_arrow_table()
            .to_pylist()
        )
        with (tmp_path / f"{table}.csv").open("w", newline="") as file:
            writer = csv.DictWriter(file, list(rows[0]))
            writer.writeheader()
            writer.writerows(
                row | {key: name(row[key]) for key in ID_COLUMNS if row.get(key)}
                for row in rows
            )
    settings = Settings(neighbours=2, veto="none", list_length=2, fallback_length=1)
    actual = recommend_properties(
        spark, str(tmp_path), settings=settings, id_order=id_order
    )
    expected = [(1, 101), (1, 102), (2, 101), (2, 102), (3, 102)]
    assert collect_sorted_rows(actual) == sorted(
        (name(account_id), name(property_id)) for account_id, property_id in expected
    )


def test_cli_writes_single_file_when_requested(spark, worked_dir, tmp_path):
    options = ["--neighbours", "2", "--threshold", "0.6", "--single-file"]
    assert (
        cli.main(
            ["recommend", "--input", worked_dir, "--output", str(tmp_path), *options]
        )
        == 0
    )
    assert (tmp_path / "suggestions.csv").read_text().split() == [
        "id_accs,id_prop",
        "1,101",
        "2,101",
        "3,102",
        "3,103",
    ]


def test_serve_exports_adds_nearest_properties(spark, worked_dir):
    settings = Settings(
        neighbours=2,
        veto="none",
        list_length=1,
        similar_per_suggestion=1,
        similar_by="distance",
    )
    paths = {name: f"{worked_dir}/{name}.parquet" for name in JOB_INPUTS}
    suggestions = serve_exports(spark, paths, settings=settings).filter("id_accs = '1'")
    assert collect_sorted_rows(suggestions) == [
        ("1", "101", "neighbour"),
        ("1", "102", "similar"),
    ]


def test_cli_lists_and_runs_jobs_and_reports_missing_input(
    spark, worked_dir, tmp_path, capsys
):
    assert cli.main(["jobs"]) == 0
    assert "known_targets" in capsys.readouterr().out
    assert (
        cli.main(
            ["run", "known_targets", "--input", worked_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/results/known_targets")
    ) == [(1,), (2,), (3,)]
    assert (
        cli.main(
            ["recommend", "--input", f"{tmp_path}/nowhere", "--output", str(tmp_path)]
        )
        == 1
    )
    assert "is missing" in capsys.readouterr().err


@pytest.mark.parametrize("hub_rows, hub_book", [(0, 2), (200, 12)])
def test_hub_pooling_does_not_change_suggestions(spark, data_root, hub_rows, hub_book):
    data_dir = str(data_root / "sf0.001")
    actual = build_all_suggestions(
        RecommendationContext(Tables(spark, data_dir)),
        hub_rows=hub_rows,
        hub_book=hub_book,
    )
    assert_same_table(actual, run_reference_sql(data_dir, "recommend_all_accounts"))


def test_per_target_veto_searches_beyond_initial_candidates(
    spark, data_root, monkeypatch
):
    data_dir = str(data_root / "sf0.001")
    monkeypatch.setattr(recommender, "FIRST_TRIES_PER_SUGGESTION", 1)
    assert_same_table(
        recommend_per_target_veto(spark, data_dir),
        run_reference_sql(data_dir, "recommend_per_target_veto"),
    )


def test_treating_neighbours_as_hubs_does_not_change_scores(
    spark, data_root, monkeypatch
):
    data_dir = str(data_root / "sf0.01")
    monkeypatch.setattr(recommender, "HUB_PROPERTIES", 4)
    assert_same_table(
        recommend_by_score(spark, data_dir),
        run_reference_sql(data_dir, "recommend_by_score"),
    )


@pytest.mark.parametrize("max_broadcast_vectors", [10_000, 1_000, 0])
def test_many_batches_in_one_run_apply_vetoes_independently(
    spark, book, monkeypatch, max_broadcast_vectors
):
    monkeypatch.setattr(group_matches, "MAX_BROADCAST_VECTORS", max_broadcast_vectors)
    requests = spark.range(1_000).selectExpr(
        "id AS batch", "explode(array(1, if(id % 7 = 0, 2, 4))) AS id_accs"
    )
    suggestions = Recommender(
        book, requests, Settings(neighbours=1, threshold=0.6), batches=1_000
    ).suggestions
    expected = [
        (batch, key)
        for batch in range(1_000)
        for key in ([101, 103] if batch % 7 else [101])
    ]
    assert (
        collect_sorted_rows(
            suggestions.filter("id_accs = 1").select("batch", "id_props")
        )
        == expected
    )


def test_campaigns_resume_after_interruption(spark, awkward_dir, tmp_path, monkeypatch):
    original_publish, published = Outputs.publish, []

    def fail_on_sixth_campaign(outputs, name, staged):
        if name.startswith("campaigns/"):
            published.append(name)
            if len(published) == 6:
                raise InterruptedError
        return original_publish(outputs, name, staged)

    monkeypatch.setattr(Outputs, "publish", fail_on_sixth_campaign)
    with pytest.raises(InterruptedError):
        campaigns.recommend_by_campaign(
            spark, awkward_dir, str(tmp_path), campaigns_at_once=4
        )
    resumed = campaigns.recommend_by_campaign(
        spark, awkward_dir, str(tmp_path), campaigns_at_once=2
    )
    assert_same_table(resumed, run_reference_sql(awkward_dir, "recommend_by_campaign"))
    assert set(published[:4]).isdisjoint(published[4:])
    assert len(list((tmp_path / "campaigns").iterdir())) == 7


def test_refresh_logs_diff_between_two_full_runs(spark, awkward_dir, tmp_path):
    connection = connect_duckdb(awkward_dir)
    old_pairs = set(
        connection.sql(build_definition_sql("recommend_properties")).fetchall()
    )
    connection.sql(build_definition_sql("upsert_accounts")).create("merged")
    connection.sql(
        "CREATE OR REPLACE VIEW accounts AS SELECT * EXCLUDE (state, change_id) FROM merged"
    )
    new_pairs = set(
        connection.sql(build_definition_sql("recommend_properties")).fetchall()
    )
    changes = sorted(
        [(*pair, "added") for pair in new_pairs - old_pairs]
        + [(*pair, "withdrawn") for pair in old_pairs - new_pairs]
    )

    actions = collect_sorted_rows(
        refresh_recommendations(spark, awkward_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(refresh_recommendations(spark, awkward_dir, str(tmp_path)))
        == actions
    )
    outputs = Outputs(spark, str(tmp_path))
    assert changes and actions == sorted(
        changes + [(*pair, "kept") for pair in old_pairs & new_pairs]
    )
    assert collect_sorted_rows(outputs.read_table("suggestion_list")) == sorted(
        new_pairs
    )
    assert collect_sorted_rows(outputs.read_table("suggestion_changes")) == changes


def test_incremental_refresh_searches_only_affected_targets_and_matches_full_run(
    spark, data_root, tmp_path
):
    tables = Tables(spark, str(data_root / "sf0.01"))
    outputs = Outputs(spark, str(tmp_path))
    accounts = tables.read("accounts")
    targets = tables.read("targets")
    bucket = pmod(F.hash("id_accs"), 250)
    initial_run = Recommender(
        RecommendationContext(tables.replacing(accounts=accounts.filter(bucket != 0))),
        targets.filter(bucket != 1),
    )
    flipped = when(bucket.isin(2, 3), ~col("is_listed")).otherwise(col("is_listed"))
    context = RecommendationContext(
        tables.replacing(
            accounts=accounts.filter(bucket != 4).withColumn("is_listed", flipped)
        )
    )
    context.accounts.fit = initial_run.book.accounts.fit
    outputs.write_together(
        "account_searches", **SearchSnapshot.of(initial_run)._asdict()
    )
    incremental_run = IncrementalRecommender(
        context, targets, SearchSnapshot.stored(outputs)
    )
    full_run = Recommender(context, targets)
    assert 0 < incremental_run.affected.count() < full_run.targets.count() / 2
    assert collect_sorted_rows(incremental_run.nearest) == collect_sorted_rows(
        full_run.nearest
    ) and collect_sorted_rows(incremental_run.unlike) == collect_sorted_rows(
        full_run.unlike
    )
    assert (
        IncrementalRecommender(
            context, targets, SearchSnapshot.stored(outputs), Settings(neighbours=3)
        ).changed
        is None
    )


def test_batches_have_no_internal_conflicts_and_conflict_pairwise(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    connection = connect_duckdb(data_dir)
    connection.register(
        "batches", split_targets_into_batches(spark, data_dir).toArrow()
    )
    connection.sql(build_definition_sql("account_similarity")).create("pairs")
    conflicting_batches = connection.sql(
        """SELECT DISTINCT a.batch_id, b.batch_id
           FROM pairs JOIN batches a USING (id_accs) JOIN batches b ON b.id_accs = other_id WHERE similarity < 0.53"""
    ).fetchall()
    batch_stats = connection.sql(
        "SELECT batch_id, batch_size, min(id_accs), count(*) FROM batches GROUP BY ALL"
    ).fetchall()
    expected_targets = connection.sql(
        "SELECT id_accs FROM accounts SEMI JOIN campaign_targets USING (id_accs)"
    ).fetchall()
    assert sorted(connection.sql("SELECT id_accs FROM batches").fetchall()) == sorted(
        expected_targets
    )
    assert all(row[:2] == row[2:] for row in batch_stats)
    assert set(conflicting_batches) == {
        (left[0], right[0])
        for left in batch_stats
        for right in batch_stats
        if left != right
    }
