"""Streaming job that serves recommendations for campaign requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from parcelwise.operators.joins import flag_members
from parcelwise.plans.recommend.everyone import SUGGESTION_TABLE, recommend_all_accounts
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from parcelwise.streaming.sinks import (
    FILES_PER_BATCH,
    AppendTable,
    process_available_batches,
)

RESPONSE_COLUMNS = ("campaign", "id_accs", "id_prop", "rank", "score")


def stream_campaign_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Write recommendations once per requested campaign-account pair.

    Requests with a null campaign or a null or unknown account are quarantined. The first run saves suggestions for
    all accounts, so a resumed run produces the same responses.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    if outputs.current(SUGGESTION_TABLE) is None:
        recommend_all_accounts(spark, data_dir, str(outputs.folder))
    suggestions = outputs.read_table(SUGGESTION_TABLE)
    raw_requests = tables.stream("campaign_targets", files_per_batch)
    accounts = tables.read("accounts", ["id_accs"])
    # Deduplicate by campaign and account, but keep incomplete requests that have different timestamps.
    is_complete = col("campaign").isNotNull() & col("id_accs").isNotNull()
    requests = raw_requests.withColumn(
        "occasion", when(~is_complete, col("requested_at"))
    )
    requests = requests.dropDuplicates(["campaign", "id_accs", "occasion"])
    response_table = AppendTable(
        outputs,
        "answers",
        raw_requests.join(suggestions, "id_accs").select(*RESPONSE_COLUMNS).schema,
    )
    quarantine_table = AppendTable(outputs, "quarantined_requests", raw_requests.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_requests = flag_members(batch_df, accounts, "known")
        is_valid = is_complete & col("known")
        response_table.write(
            flagged_requests.filter(is_valid).join(suggestions, "id_accs"), batch_id
        )
        quarantine_table.write(flagged_requests.filter(~is_valid), batch_id)

    process_available_batches(requests, outputs, "answers", write_batch)
    return response_table.read()
