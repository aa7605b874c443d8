"""Predict the probability that a target holds each candidate, and choose its recommendation list length.

The targets' own holdings must not be used for training, so the model is trained on proxy accounts: neighbours of a
target that are not targets themselves. They resemble the targets, their candidates are generated in the same way, and
their holdings provide the labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log1p,
    struct,
)

from parcelwise.operators.joins import (
    flag_members,
    salted_join,
    skewed_join,
    with_group_totals,
)
from parcelwise.operators.ranking import number_rows, running_totals
from parcelwise.plans.recommend.book import ACCOUNT_PROPERTY_KEY
from parcelwise.plans.recommend.jobs import SUGGESTION_KEY, to_output_schema
from parcelwise.plans.recommend.recommender import Recommender
from parcelwise.plans.recommend.stages import build_default_recommender
from parcelwise.sources.outputs import Outputs
from parcelwise.workspace import materialise

# Features of each (account, candidate) pair. All are log-transformed before being passed to the model.
SIGNALS = (
    "holders",  # number of neighbours that hold the property
    "mean_weight",  # their mean holding weight, based on purchase count
    "best_rank",  # rank of the nearest of those neighbours
    "closest_gap",  # 1 minus that neighbour's similarity, multiplied by 10,000
    "smallest_book",  # smallest portfolio size among those neighbours
    "other_holders",  # total holders of the property, excluding the account itself
    "freq",  # the property's deal link count
    "stated_properties",  # property count reported by the account
    "twins",  # number of neighbours with similarity 1, which were selected by the ID tie-break alone
)

REGULARISATION = 1e-4
MAX_ITERATIONS = 30


def learned_candidate_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each target's candidates by the predicted probability that it holds them, and save the model."""
    predictions = candidate_probabilities(
        build_default_recommender(spark, data_dir), Outputs(spark, output_dir)
    )
    ranked = number_rows(
        predictions.withColumn("doubt", -col("probability")),
        ["id_accs"],
        ["doubt", "id_props"],
        "rank",
    )
    return ranked.select(
        *ACCOUNT_PROPERTY_KEY, "holders", "probability", col("rank").cast("int")
    )


def choose_list_length_per_account(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Choose each target's list length, with no upper limit, to maximise expected F1 under the predicted probabilities.

    Returns each target's `list_length`, the list's `expected_hits` and `expected_f1`, and its number of `candidates`.
    Targets without candidates get the fallback list and null expected metrics. Writes the lists to `chosen_lists`.
    """
    recommender = build_default_recommender(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    selected = materialise(
        select_lists_by_expected_f1(
            materialise(candidate_probabilities(recommender, outputs))
        )
    )
    fallback_targets = recommender.targets.join(selected, "id_accs", "left_anti")
    lists = selected.unionByName(
        recommender.book.offer_popular(
            fallback_targets, recommender.settings.fallback_length
        ),
        allowMissingColumns=True,
    )
    outputs.write_table(
        "chosen_lists",
        to_output_schema(lists).select(*SUGGESTION_KEY, "rank", "probability"),
    )
    cutoff_rows = recommender.targets.join(
        selected.filter(col("rank") == col("list_length")), "id_accs", "left"
    )
    return cutoff_rows.fillna(
        {"candidates": 0, "list_length": recommender.fallback_length()}
    ).select(
        "id_accs",
        col("list_length").cast("int"),
        "candidates",
        "expected_hits",
        "expected_f1",
    )


def select_lists_by_expected_f1(predictions: DataFrame) -> DataFrame:
    """Select each account's top k candidates, where k maximises 2 * expected hits / (k + expected holdings).

    Each row has its `rank`, the `expected_hits` and `expected_f1` at that rank, and k as `list_length`.
    """
    order_by = [desc("probability"), "id_props"]
    sum_exprs = {"rank": lit(1), "expected_hits": col("probability")}
    ranked = materialise(
        running_totals(predictions, ["id_accs"], order_by, **sum_exprs)
    )
    account_totals = F.max("rank").alias("candidates"), F.max("expected_hits").alias(
        "holdings"
    )
    expected_f1 = 2 * col("expected_hits") / (col("rank") + col("holdings"))
    scored = with_group_totals(
        ranked, ["id_accs"], "id_props", *account_totals
    ).withColumn("expected_f1", expected_f1)
    best_length = F.min(struct(-col("expected_f1"), "rank"))["rank"].alias(
        "list_length"
    )
    return with_group_totals(scored, ["id_accs"], "id_props", best_length).filter(
        col("rank") <= col("list_length")
    )


def candidate_probabilities(recommender: Recommender, outputs: Outputs) -> DataFrame:
    """Return the pairs in `recommender.neighbour_scores` with their `holders` and predicted `probability`."""
    recommender.prepare("neighbours", "vetoed", "weights")
    account_space = recommender.book.accounts
    weights = materialise(recommender.weights)
    proxy_accounts = recommender.neighbours.filter(
        col("neighbour_seat").isNull()
    ).select(col("neighbour_id").alias("id_accs"))
    neighbours = recommender.neighbours.unionByName(
        account_space.neighbours(account_space.vectors_of(proxy_accounts)),
        allowMissingColumns=True,
    )
    features = materialise(
        _build_candidate_features(
            recommender,
            neighbours.withColumn("is_target", col("seat").isNotNull()),
            weights,
        )
    )
    training_df = features.filter(~col("is_target"))
    inference_df = features.filter("is_target")
    if training_df.isEmpty():
        return inference_df.select(
            *ACCOUNT_PROPERTY_KEY, "holders", lit(0.0).alias("probability")
        )
    classifier = LogisticRegression(
        family="binomial", regParam=REGULARISATION, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    assembler = VectorAssembler(
        inputCols=[f"log_{name}" for name in SIGNALS], outputCol="features"
    )
    model = Pipeline(stages=[assembler, classifier]).fit(training_df)
    outputs.write_model("candidate_model", model)
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(inference_df).select(
        *ACCOUNT_PROPERTY_KEY, "holders", probability
    )


def _build_candidate_features(
    recommender: Recommender, neighbours: DataFrame, weights: DataFrame
) -> DataFrame:
    """Build the `SIGNALS` for each account in `neighbours` and candidate, with `label` 1 if the account holds it."""
    portfolio_sizes = weights.groupBy(col("id_accs").alias("neighbour_id")).agg(
        count("*").alias("book")
    )
    neighbours = materialise(
        skewed_join(neighbours, portfolio_sizes, "neighbour_id", "left")
    )
    eligible_holdings = weights.join(
        recommender.surviving_catalogue.select("id_props", "freq"), "id_props"
    )
    holder_counts = eligible_holdings.groupBy("id_props", "freq").agg(
        count("*").alias("all_holders")
    )
    reported_counts = recommender.book.accounts.table.select(
        "id_accs", col("number_of_properties").alias("stated_properties")
    )
    exact_match_counts = neighbours.groupBy("id_accs").agg(
        count_if(col("similarity") >= 1).alias("twins")
    )
    candidates = (
        salted_join(
            eligible_holdings.withColumnRenamed("id_accs", "neighbour_id"),
            neighbours,
            "neighbour_id",
            "id_props",
        )
        .groupBy(*ACCOUNT_PROPERTY_KEY, "is_target")
        .agg(
            count("*").alias("holders"),
            avg("weight").alias("mean_weight"),
            F.min("rank").alias("best_rank"),
            ((1 - F.max("similarity")) * 10_000).alias("closest_gap"),
            F.min("book").alias("smallest_book"),
        )
    )
    return (
        skewed_join(
            flag_members(candidates, weights.select(*ACCOUNT_PROPERTY_KEY), "held"),
            holder_counts,
            "id_props",
        )
        .join(exact_match_counts.join(reported_counts, "id_accs"), "id_accs")
        .withColumn("label", col("held").cast("double"))
        # Exclude a proxy account's own holding from the count to avoid label leakage.
        .withColumn("other_holders", col("all_holders") - col("label"))
        .withColumns({f"log_{name}": log1p(greatest(name, lit(0))) for name in SIGNALS})
    )
