"""Test the table operators against hand-computed results."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, count, greatest, least, lit, timestamp_micros

from parcelwise.functions.dates import utc_date
from parcelwise.functions.numbers import log1p, log1p_abs, power
from parcelwise.operators import cleaning, encoding, imputation, scaling
from parcelwise.operators.joins import skewed_join, upsert, with_group_totals
from parcelwise.operators.ranking import number_rows, top_per_group
from parcelwise.plans.features.steps import deal_indicator_columns
from tests.support import run_reference_sql, collect_sorted_rows


def column(spark, values, data_type):
    return spark.createDataFrame([(value,) for value in values], f"x {data_type}")


def collect_column(df, name="x"):
    return [row[name] for row in df.collect()]


def test_nan_and_infinity_count_as_missing_but_empty_string_does_not(spark):
    rows = [(1, "", math.nan, 0.0), (2, None, math.inf, 0.0), (3, "a", -math.inf, None)]
    df = spark.createDataFrame(rows, "x int, t string, `a b` double, c double")
    assert collect_column(cleaning.drop_sparse_rows(df, max_missing=1)) == [1]
    assert collect_column(df.select(cleaning.missing_column_names(df).alias("x"))) == [
        "a b",
        "t,a b",
        "a b,c",
    ]


def test_project_drops_and_renames(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert cleaning.project(df, drop=["b", "absent"], rename={"c": "d"}).columns == [
        "a",
        "d",
    ]


def test_undefined_logarithms_and_powers_are_null(spark):
    df = column(spark, [-8.0, -1.0, 0.0, 8.0, None], "double")
    transformed = [
        collect_column(cleaning.transform_columns(df, {"x": f}))
        for f in (log1p, log1p_abs, power(1 / 3))
    ]
    assert transformed[0] == pytest.approx([None, None, 0, math.log(9), None])
    assert transformed[1] == pytest.approx(
        [math.log(9), math.log(2), 0, math.log(9), None]
    )
    assert transformed[2] == pytest.approx([None, None, 0, 2, None])


def test_differences_do_not_overflow_or_lose_precision(spark):
    df = spark.createDataFrame(
        [(2**62 + 1, 2**62), (2**62, -(2**62)), (1, None)], "a long, b long"
    )
    assert collect_column(cleaning.derive_differences(df, {"x": ("a", "b")})) == [
        1,
        2.0**63,
        None,
    ]


def test_extract_codes_parses_integer_suffix_or_returns_null(spark):
    expected_codes = {
        "City 00042": 42,
        "😀😀😀😀😀 -7 ": -7,
        "City 12b": None,
        "City 12.0": None,
        "City": None,
        "City 1\n": None,
    }
    assert collect_column(
        cleaning.extract_codes(column(spark, expected_codes, "string"), {"x": 5})
    ) == list(expected_codes.values())


def test_parse_dates_accepts_custom_formats(spark):
    df = column(spark, ["9.4.2023", "2023-04-09", "31.2.2023"], "string")
    parsed = cleaning.parse_dates(
        df, ["x"], [r"(?<day>\d+)\.(?<month>\d+)\.(?<year>\d{4})"]
    )
    assert collect_column(parsed) == [date(2023, 4, 9), None, None]


def test_split_dates_handles_leap_years(spark):
    df = column(spark, [date(2016, 2, 15), date(2016, 2, 29), None], "date")
    assert collect_sorted_rows(cleaning.split_dates(df, ["x"])) == [
        (None,) * 3,
        (15, 2, 2016),
        (29, 2, 2016),
    ]
    assert collect_sorted_rows(cleaning.split_dates(df, ["x"], scaled=True))[1:] == [
        (0.5, 1 / 11, 2016),
        (1, 1 / 11, 2016),
    ]


def test_utc_date_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    dates = session.range(-1, 1).select(utc_date(timestamp_micros("id")).alias("x"))
    assert collect_column(dates) == [date(1969, 12, 31), date(1970, 1, 1)]


def test_one_hot_sorts_values_and_encodes_null_as_all_zeros(spark):
    df = spark.createDataFrame(
        [("B", 10), (None, 9), ("a.b`", 9), ("b", None)], "t string, n int"
    )
    encoded = encoding.one_hot(df, ["t", "n"])
    assert encoded.columns == ["t_B", "t_a.b`", "t_b_", "n_9", "n_10"]
    assert list(map(tuple, encoded.collect())) == [
        (1, 0, 0, 0, 1),
        (0, 0, 0, 1, 0),
        (0, 1, 0, 1, 0),
        (0, 0, 1, 0, 0),
    ]


def test_one_hot_with_fitted_vocabulary_ignores_unseen_values(spark):
    vocabulary = encoding.fit_vocabulary(column(spark, ["old"], "string"), ["x"])
    assert collect_column(
        encoding.one_hot(column(spark, ["old", "new"], "string"), ["x"], vocabulary),
        "x_old",
    ) == [1, 0]


def test_collect_vocabulary_raises_above_size_limit(spark):
    with pytest.raises(ValueError, match="sparsely"):
        encoding.collect_vocabulary(
            encoding.fit_vocabulary(spark.range(5), ["id"]), limit=4
        )


def test_dense_deal_indicators_match_sparse_indicators(spark, awkward_dir):
    dense = (
        deal_indicator_columns(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .set_index("id_deals")
        .stack()
    )
    expected = run_reference_sql(awkward_dir, "deal_indicators").to_pylist()
    assert set(dense) == {0, 1}
    assert {(key, name.removesuffix("_")) for key, name in dense.index[dense == 1]} == {
        (row["id_deals"], row["feature"].removesuffix("_")) for row in expected
    }


def test_minmax_scale_maps_constant_to_lower_bound_and_keeps_nulls(spark):
    df = spark.createDataFrame(
        [(3, 1, None), (3, None, None), (3, 3, None), (3, 2, None)],
        "c int, x int, e int",
    )
    scaled = scaling.minmax_scale(df, df.columns)
    assert collect_sorted_rows(scaled) == [
        (0, None, None),
        (0, 0, None),
        (0, 0.5, None),
        (0, 1, None),
    ]
    assert collect_sorted_rows(scaling.minmax_scale(df.drop("e"), ["c", "x"], (-1, 1)))[
        1:
    ] == [(-1, -1), (-1, 0), (-1, 1)]


def test_stored_bounds_do_not_clip(spark):
    df = spark.createDataFrame([(9.0, 9.0)], "x double, c double")
    assert collect_sorted_rows(
        scaling.apply_bounds(df, {"x": scaling.Bounds(1, 5), "c": scaling.Bounds(2, 2)})
    ) == [(2, 7)]


def test_coarse_mean_includes_imputed_values_and_null_keys_are_not_grouped(spark):
    rows = [(1, 1, 10.0), (2, 1, None), (3, 2, 60.0), (4, None, 100.0), (5, None, None)]
    df = spark.createDataFrame(rows, "id int, county int, x double").withColumn(
        "kind", lit("a")
    )
    imputed = imputation.impute_hierarchical(df, ["x"], [["county", "kind"], ["kind"]])
    assert collect_column(imputed.orderBy("id")) == [10, 10, 60, 100, 45]


def test_imputed_mean_of_identical_values_is_exact(spark):
    df = column(spark, [0.1, 0.1, 0.1, None], "double")
    assert (
        collect_column(imputation.impute_from_group(df, ["x"], lit(True))) == [0.1] * 4
    )


@pytest.mark.parametrize("donor, filled", [("Other", 7), ("Nobody", None)])
def test_imputes_from_donor_group(spark, donor, filled):
    df = spark.createDataFrame(
        [("Other", 6.0), ("Other", 8.0), ("Land", None)], "kind string, x double"
    )
    assert collect_column(
        imputation.impute_from_group(df, ["x"], col("kind") == donor)
    ) == [6, 8, filled]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "id int, x string")
    changes = spark.createDataFrame([(2, None), (3, "c")], table.schema)
    merged = upsert(table, changes, "id")
    assert collect_sorted_rows(merged) == [
        (1, "a", "unchanged"),
        (2, None, "updated"),
        (3, "c", "inserted"),
    ]
    assert collect_sorted_rows(
        upsert(merged.drop("state"), changes, "id").drop("state")
    ) == collect_sorted_rows(merged.drop("state"))


def test_rows_are_numbered_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(900).select(
        (col("id") < 700).alias("hot"), (-col("id")).alias("x")
    )
    numbered = number_rows(df, ["hot"], ["x"], "n")
    assert collect_column(numbered.orderBy("x"), "n") == [
        *range(1, 201),
        *range(1, 701),
    ]


def test_top_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    top_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3
    ).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index("3, Partial")


def test_group_totals_are_added_to_every_row_of_skewed_group(spark):
    df = spark.range(1000).withColumn("group", greatest("id", lit(997)))
    totals = with_group_totals(df, ["group"], "id", count("*").alias("x"))
    assert collect_column(totals.orderBy("id")) == [998] * 998 + [1, 1]


def test_skewed_join_to_aggregate_splits_hot_key(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(20_000, numPartitions=8).withColumn("key", least("id", lit(500)))
    joined = skewed_join(df, df.groupBy("key").count(), "key")
    assert len(joined.collect()) == 20_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out
