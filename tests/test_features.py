"""Test feature jobs and input reports against manually computed expected values."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from parcelwise import cli
from parcelwise.plans.exports import prepare_features
from parcelwise.plans.features.accounts import (
    account_features,
    apply_account_features,
    enrich_targets,
)
from parcelwise.plans.features.deals import deal_features, feature_maps
from parcelwise.plans.features.properties import screen_sparse_properties
from parcelwise.plans.learning.segments import account_segments
from parcelwise.plans.matching.properties import similar_properties_by_deals
from parcelwise.plans.reports.inputs import (
    imputation_report,
    link_integrity,
    transform_skewness,
)
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.schemas import SCHEMAS
from parcelwise.sources.tables import Tables
from parcelwise.streaming.accounts import stream_account_features
from tests.support import DEFAULT_PROPERTY, NOON, collect_sorted_rows, write_tables

LARGE_COUNT = 10_001


def links(*pairs: tuple[int, int]) -> list[dict]:
    return [
        {"id": link_id, "id_deals": deal_id, "id_props": property_id}
        for link_id, (deal_id, property_id) in enumerate(pairs)
    ]


def test_deal_features_match_expected_values(spark, tmp_path):
    deals = [
        {
            "id_deals": 1,
            "best_initial_bid": 12.0,
            "deal_update_flag": True,
            "platform": "A",
        },
        {"id_deals": 2, "best_initial_bid": float("nan"), "platform": "B"},
    ]
    deal_links = links(
        (1, 10), (1, 20), (2, 20), (1, 30), (2, 30), (2, 30), (9, 40), (1, None)
    )
    rows = collect_sorted_rows(
        deal_features(
            spark,
            write_tables(tmp_path, opportunities=deals, deal_properties=deal_links),
        )
    )
    assert {
        key: {feature: value for row_key, feature, value in rows if row_key == key}
        for key, _, _ in rows
    } == {
        10: {"id_deals": 0, "best_initial_bid": 1, "deal_update_flag": 0},
        20: {
            "id_deals": 0.5,
            "best_initial_bid": 0.25,
            "deal_update_flag": 0,
            "platform_B": 0.5,
        },
        30: {
            "id_deals": 1,
            "best_initial_bid": 0,
            "deal_update_flag": 0,
            "platform_B": 1,
        },
    }


def test_constant_bid_scales_to_zero_regardless_of_link_count(spark, tmp_path):
    deals = [{"id_deals": 1, "best_initial_bid": 0.1}]
    deal_links = links((1, 10), (1, 20), (1, 20), (1, 20))
    features = deal_features(
        spark, write_tables(tmp_path, opportunities=deals, deal_properties=deal_links)
    )
    assert collect_sorted_rows(
        features.filter("feature = 'best_initial_bid'").select("value")
    ) == [(0,), (0,)]


def test_deal_category_features_match_in_wide_and_long_format(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    entries = posexplode("features").alias("place", "feature", "value")
    wide_result, long_result = (
        collect_sorted_rows(
            feature_maps(tables, max_columns)
            .select("id_props", entries)
            .withColumn("value", F.round("value", 12))
        )
        for max_columns in (1_000, 0)
    )
    assert wide_result == long_result != []


def test_handles_high_cardinality_investor_types(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        accounts=[
            {"id_accs": key, "investor_type": f"t{key}"} for key in range(LARGE_COUNT)
        ],
        targets=[{"id_accs": 7}],
        account_changes=[
            {
                "change_id": key,
                "id_accs": key,
                "investor_type": f"t{key}",
                "deleted": False,
                "changed_at": NOON,
            }
            for key in (7, LARGE_COUNT)
        ],
    )
    assert enrich_targets(spark, data_dir).first().indicator == "investor_type_t7"
    for job in (apply_account_features, stream_account_features):
        assert collect_sorted_rows(
            job(spark, data_dir).select("id_accs", "indicator")
        ) == [(7, "investor_type_t7"), (LARGE_COUNT, None)]
    value_counts = (
        account_features(spark, data_dir).filter("id_accs = 7").groupBy("value").count()
    )
    assert collect_sorted_rows(value_counts) == [
        (None, 20),
        (0, LARGE_COUNT - 1),
        (1, 1),
    ]
    assert (
        account_segments(spark, data_dir).filter("distance <= 1").count() == LARGE_COUNT
    )


def test_handles_high_cardinality_deal_categories(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        properties=[DEFAULT_PROPERTY | {"id_props": key} for key in range(3)],
        opportunities=[
            {"id_deals": key, "deal_type": f"t{key}"} for key in range(LARGE_COUNT)
        ],
        deal_properties=links(
            (0, 0),
            *(
                (deal_id, property_id)
                for deal_id in range(1, LARGE_COUNT)
                for property_id in (1, 2)
            ),
        ),
    )
    assert collect_sorted_rows(
        similar_properties_by_deals(spark, data_dir).filter("similarity > 0")
    ) == [(1, 2, 1, 1), (2, 1, 1, 1)]


def test_valid_and_sparse_properties_are_written_to_separate_tables(spark, tmp_path):
    rows = [
        DEFAULT_PROPERTY | {"id_props": 1},
        DEFAULT_PROPERTY | {"id_props": 2, "size_sf": float("nan")},
    ]
    screen_sparse_properties(
        spark, write_tables(tmp_path, properties=rows), f"{tmp_path}/out"
    )
    for table, property_id in (("kept_properties", 1), ("dropped_properties", 2)):
        output_df = Outputs(spark, f"{tmp_path}/out").read_table(table)
        assert output_df.columns == SCHEMAS["properties"].names and [
            row.id_props for row in output_df.collect()
        ] == [property_id]


def test_input_reports_match_expected_values(spark, tmp_path):
    rates = [
        ("Office", 1, 10.0),
        ("Office", 1, None),
        ("Office", 2, 40.0),
        ("Office", 3, None),
        ("Land", 1, None),
    ]
    properties = [
        DEFAULT_PROPERTY
        | {
            "property_type_1": property_type,
            "county": f"County {county}",
            "occupancy_rate": rate,
        }
        for property_type, county, rate in [*rates, ("Other", 1, 70.0)]
    ]
    data_dir = write_tables(
        tmp_path,
        accounts=[
            {"id_accs": key, "activity_count": count}
            for key, count in enumerate([0, 0, 27, None])
        ],
        properties=[row | {"id_props": key} for key, row in enumerate(properties)],
        targets=[{"id_accs": key} for key in (0, 0, None, 9, 9, 9, 8)],
    )
    assert collect_sorted_rows(link_integrity(spark, data_dir))[-1] == (
        "targets.id_accs",
        7,
        1,
        4,
        2,
        3,
        3,
    )
    assert collect_sorted_rows(
        imputation_report(spark, data_dir)
        .filter("measure = 'occupancy_rate'")
        .drop("measure")
    ) == [
        ("Land", 0, 0, 0, 1, 0, None, 70),
        ("Office", 2, 1, 1, 0, 0, 25, 20),
        ("Other", 1, 0, 0, 0, 0, 70, 70),
    ]
    after, before = collect_sorted_rows(
        transform_skewness(spark, data_dir).filter("feature = 'activity_count'")
    )
    assert before[2:] == pytest.approx((3, 9, 162**0.5, 0.5**0.5))
    assert after[2:] == pytest.approx((3, 1, 2**0.5, 0.5**0.5))


def test_exports_support_string_ids_undeclared_columns_and_per_table_paths(
    spark, tmp_path
):
    exports = {
        "accounts": [
            {
                "id_accs": "a, b",
                "is.vip": "TRUE",
                "rate %": "2.5",
                "note": "7",
                "blank": "",
                "indicator": "3",
            },
            {
                "id_accs": "007",
                "is.vip": "false",
                "rate %": "inf",
                "note": "1d",
                "blank": "NA",
                "indicator": "4",
            },
        ],
        "properties": [
            DEFAULT_PROPERTY | {"id_props": "é", "age": "-40", "owner": "x"},
            DEFAULT_PROPERTY | {"id_props": "sparse", "age": "1", "owner": ""},
        ],
        "opportunities": [
            {"id_deals": "d", "closedate": "31 décembre 2020", "yield": "0"}
        ],
        "deal_properties": [{"id_deals": "d", "id_props": "é"}],
    }
    paths = {name: f"{tmp_path}/{index}.txt" for index, name in enumerate(exports)}
    for name, rows in exports.items():
        with open(paths[name], "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(
                file, list(dict.fromkeys([*rows[0], *SCHEMAS[name].names]))
            )
            writer.writeheader()
            writer.writerows(rows)
    values = {
        (key, feature): value
        for _, key, feature, value in prepare_features(spark, paths).collect()
    }
    feature_names = ("is.vip", "rate %", "blank", "indicator")
    assert [
        [values[key, name] for name in feature_names] for key in ("a, b", "007")
    ] == [[1, 2.5, None, 3], [0, None, None, 4]]
    assert (
        values["é", "age"],
        values["d", "yield"],
        values["d", "closedate_month"],
    ) == (-40, 0, 1)
    assert not {("007", "note"), ("sparse", "age"), ("é", "yield")} & set(values)

    cli_args = [f"--table={name}={path}" for name, path in paths.items()]
    assert cli.main(["features", *cli_args, "--output", f"{tmp_path}/out"]) == 0
    tables = (
        "account_features",
        "property_features",
        "opportunity_features",
        "deal_features",
    )
    assert [
        spark.read.parquet(f"{tmp_path}/out/{table}").count() for table in tables
    ] == [2, 1, 1, 1]
