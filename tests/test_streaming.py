"""A stream's result must not depend on arrival order, on how rows fall into batches, or on a stop."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from parcelwise.sources.outputs import Outputs
from parcelwise.streaming.accounts import stream_account_features
from parcelwise.streaming.deal_links import (
    stream_clean_deal_links,
    stream_monthly_popularity,
)
from parcelwise.streaming.holdings import stream_interaction_weights
from parcelwise.streaming.requests import stream_campaign_recommendations
from parcelwise.streaming.sinks import AppendTable, UpsertTable
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    NOON,
    assert_same_table,
    run_reference_sql,
    collect_sorted_rows,
    write_rows,
    write_tables,
)


@pytest.mark.parametrize(
    "job, source",
    [
        (stream_clean_deal_links, "deal_properties"),
        (stream_monthly_popularity, "deal_properties"),
        (stream_interaction_weights, "account_properties"),
        (stream_account_features, "account_changes"),
        (stream_campaign_recommendations, "campaign_targets"),
    ],
)
def test_a_stream_resumes_after_a_stop_between_writing_and_committing(
    spark, tmp_path, monkeypatch, job, source
):
    tables = generate_edge_case_tables(seed=3)
    rows = tables.pop(source)
    random.Random(1).shuffle(rows)
    data_dir = write_tables(tmp_path / "in", **tables)
    output_dir = str(tmp_path / "out")
    for number in range(3):
        write_rows(
            tmp_path / f"in/{source}.parquet/part-{number}.parquet",
            source,
            rows[number::3],
        )
    write, batches = AppendTable.write, []

    def write_then_stop_once(table, frame, batch):
        stored = write(table, frame, batch)
        batches.append(batch)
        if batch == 1 and batches.count(1) == 1:
            raise InterruptedError
        return stored

    monkeypatch.setattr(AppendTable, "write", write_then_stop_once)
    with pytest.raises(StreamingQueryException):
        job(spark, data_dir, output_dir, files_per_batch=1)
    before_restart = len(batches)
    assert_same_table(
        job(spark, data_dir, output_dir, files_per_batch=1),
        run_reference_sql(data_dir, job.__name__),
    )
    assert set(batches[before_restart:]) == {1, 2}


def test_a_later_run_takes_in_only_what_has_arrived_since(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    changes = sorted(
        tables["account_changes"], key=lambda row: row["changed_at"], reverse=True
    )
    data_dir = write_tables(
        tmp_path / "in", **tables | {"account_changes": changes[:40]}
    )
    stream_account_features(spark, data_dir, f"{tmp_path}/out")
    write_rows(
        tmp_path / "in/account_changes.parquet/late.parquet",
        "account_changes",
        changes[30:],
    )
    result = stream_account_features(spark, data_dir, f"{tmp_path}/out")
    assert_same_table(result, run_reference_sql(data_dir, "stream_account_features"))


def test_bad_links_and_requests_are_kept_in_quarantines(spark, tmp_path):
    link = {"id_props": 5, "linked_at": NOON, "received_at": NOON}
    requests = [
        (1, "spring"),
        (1, "spring"),
        (1, None),
        (None, "spring"),
        (9, "spring"),
    ]
    data_dir = write_tables(
        tmp_path,
        accounts=[{"id_accs": 1}],
        opportunities=[{"id_deals": 1}],
        deal_properties=[
            link | {"id": key, "id_deals": deal}
            for key, deal in enumerate([1, 2, None])
        ],
        campaign_targets=[
            {"id_accs": key, "campaign": name, "requested_at": NOON}
            for key, name in requests
        ],
    )
    outputs = Outputs(spark, f"{tmp_path}/out")
    for job in (stream_clean_deal_links, stream_campaign_recommendations):
        job(spark, data_dir, str(outputs.folder))
    links = outputs.read_table("quarantined_links").select("id", "status")
    assert collect_sorted_rows(links) == [(1, "unknown_deal"), (2, "incomplete")]
    assert set(
        collect_sorted_rows(
            outputs.read_table("quarantined_requests").select("id_accs", "campaign")
        )
    ) == set(requests[2:])


def test_a_keyed_table_keeps_its_rows_across_snapshots(spark, tmp_path):
    batches = [
        [(1, "a", False), (2, "a", False), (3, "a", False)],
        [(1, "b", False), (2, None, True)],
        [(3, None, True), (4, "c", False)],
    ]
    frames = [
        spark.createDataFrame(rows, "key int, value string, deleted boolean")
        for rows in batches
    ]
    table = UpsertTable(
        Outputs(spark, str(tmp_path)),
        "rows",
        frames[0].schema,
        ["key"],
        batches_per_snapshot=2,
    )
    for batch in (0, 1, 1, 2):
        table.upsert(frames[batch], batch)
    assert collect_sorted_rows(table.read()) == [(1, "b", False), (4, "c", False)]
    assert [path.name for path in (tmp_path / "rows/snapshots").iterdir()] == [
        "batch=1"
    ]
