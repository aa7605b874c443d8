"""Resumable per-campaign recommendation runs, each with its own output folder."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from parcelwise.plans.recommend.book import RecommendationContext
from parcelwise.plans.recommend.jobs import SUGGESTION_KEY, to_output_schema
from parcelwise.plans.recommend.recommender import Recommender
from parcelwise.sources.csv_files import write_csv
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from parcelwise.workspace import materialise

# Number of campaigns per pass over the accounts and purchases. A smaller value loses less work if interrupted.
CAMPAIGN_BATCH_SIZE = 1_024

COMPLETED_TABLE = "completed_campaigns"
_COMPLETED_SCHEMA = pa.schema({"campaign": pa.string(), "folder": pa.string()})
_CSV_SCHEMA = "id_accs long, id_prop long, source string"


def make_folder_name(campaign: str) -> str:
    """Build a unique, filesystem-safe folder name from a slug and a hash of the campaign name."""
    slug = re.sub(r"[^a-z0-9]+", "-", campaign.lower())[:40]
    return f"{slug}-{hashlib.sha256(campaign.encode()).hexdigest()[:24]}"


def recommend_by_campaign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaigns_at_once: int = CAMPAIGN_BATCH_SIZE,
) -> DataFrame:
    """Run the recommender with each campaign as a separate batch, writing CSV to `campaigns/folder=<name>`.

    The `completed_campaigns` table tracks finished campaigns and their folders. A rerun with the same output
    folder keeps their results and processes only the remaining campaigns.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    context = RecommendationContext(tables)
    requests = tables.read("campaign_targets", ["campaign", "id_accs"]).filter(
        col("campaign").isNotNull()
    )
    campaigns = materialise(requests.select("campaign").distinct())
    completed = spark.createDataFrame(_COMPLETED_SCHEMA.empty_table())
    if outputs.current(COMPLETED_TABLE):
        completed = outputs.read_table(COMPLETED_TABLE)
    while (
        pending := campaigns.join(completed, "campaign", "left_anti")
        .orderBy("campaign")
        .take(campaigns_at_once)
    ):
        newly_completed = _publish_campaigns(
            context, requests, [row.campaign for row in pending], outputs
        )
        completed = outputs.write_table(
            COMPLETED_TABLE, completed.unionByName(newly_completed)
        )
    folders = outputs.members("campaigns")
    published = outputs.read_group(
        "campaigns", folders, "folder", _CSV_SCHEMA, format="csv", header=True
    )
    return published.join(completed, "folder").select(
        "campaign", *SUGGESTION_KEY, "source"
    )


def _publish_campaigns(
    context: RecommendationContext,
    requests: DataFrame,
    campaigns: Sequence[str],
    outputs: Outputs,
) -> DataFrame:
    """Publish an output folder for each of `campaigns` and return their rows for `completed_campaigns`."""
    folders = [make_folder_name(campaign) for campaign in campaigns]
    batches = pa.table(
        {"batch": range(len(campaigns)), "campaign": campaigns, "folder": folders}
    )
    batches = broadcast(outputs.spark.createDataFrame(batches))
    recommender = Recommender(
        context, requests.join(batches, "campaign"), batches=len(campaigns)
    )
    suggestions = to_output_schema(recommender.suggestions).join(batches, "batch")
    staging_dir = outputs.staging_folder()
    write_csv(
        suggestions.select(*SUGGESTION_KEY, "source", "folder"),
        str(staging_dir),
        partition_by=["folder"],
    )
    for folder in folders:
        partition_dir = staging_dir / f"folder={folder}"
        if not partition_dir.exists():
            (partition_dir / "empty.csv").write_text(
                ",".join([*SUGGESTION_KEY, "source"]) + "\n"
            )
        outputs.publish(f"campaigns/folder={folder}", partition_dir)
    return outputs.spark.createDataFrame(
        pa.table([campaigns, folders], schema=_COMPLETED_SCHEMA)
    ).coalesce(1)
