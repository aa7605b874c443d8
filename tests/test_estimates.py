"""Compare approximate jobs with exact results, on tables large enough for the approximations to take effect."""

from __future__ import annotations

import pytest

from parcelwise.definitions import build_definition_sql
from parcelwise.plans.catalogue import materialise_catalogue
from parcelwise.plans.matching.accounts import account_neighbour_graph
from parcelwise.plans.matching.approximate import (
    approx_account_neighbours,
    approx_similar_properties,
)
from parcelwise.plans.matching.properties import PropertyVectorSpace
from parcelwise.plans.reports.estimates import (
    approx_market_reach,
    approx_measure_quantiles,
    approx_popular_properties,
)
from parcelwise.sources.schemas import PROPERTY_MEASURES
from parcelwise.sources.tables import Tables
from tests.support import connect_duckdb, run_reference_sql


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_popular_properties(spark, data_dir):
    counts = connect_duckdb(data_dir).sql(
        "SELECT id_props, count(*) FROM deal_properties WHERE id_props NOTNULL GROUP BY 1"
    )
    exact_counts = dict(counts.fetchall())
    total = sum(exact_counts.values())
    estimates = {
        row.id_props: row
        for row in approx_popular_properties(spark, data_dir).collect()
    }
    assert {
        property_id
        for property_id, freq in exact_counts.items()
        if freq >= total / 1000
    } <= set(estimates)
    for property_id, row in estimates.items():
        assert (
            exact_counts[property_id]
            >= total / 2000
            >= abs(row.estimate - exact_counts[property_id])
        )
        assert row.total == total


def test_market_reach(spark, data_dir):
    connection = connect_duckdb(data_dir)
    connection.sql(build_definition_sql("property_location_codes")).create("codes")
    exact = connection.sql(
        """SELECT market, period, count(*) AS holdings, count(DISTINCT id_accs) AS true_holders
           FROM (SELECT coalesce(market, 258) AS market, id_accs,
                        unnest([year(make_timestamp(epoch_us(acquired_at)))::VARCHAR, 'all']) AS period
                 FROM account_properties SEMI JOIN accounts USING (id_accs) JOIN codes USING (id_props)
                 WHERE acquired_at IS NOT NULL)
           GROUP BY ALL"""
    ).df()
    joined = approx_market_reach(spark, data_dir).toPandas().merge(exact, how="outer")
    assert len(joined) == len(exact)
    assert (
        (joined.holders - joined.true_holders).abs()
        <= (0.05 * joined.true_holders).clip(lower=2)
    ).all()


def test_measure_quantiles(spark, data_dir):
    properties = (
        run_reference_sql(data_dir, "finite_properties")
        .to_pandas()
        .fillna({"property_type_1": "NotDefined"})
    )
    measures = properties.melt("property_type_1", list(PROPERTY_MEASURES)).dropna()
    groups = measures.groupby(["property_type_1", "variable"])
    rows = approx_measure_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * groups.ngroups
    for row in rows:
        values = groups.get_group((row.property_type_1, row.measure))["value"]
        tolerance = 0.002 * len(values) + 1
        assert row.value_count == len(values) and (values == row.estimate).any()
        assert (
            (values < row.estimate).sum() - tolerance
            <= row.pct / 100 * len(values)
            <= (values <= row.estimate).sum() + tolerance
        )


def exact_property_matches(spark, data_dir):
    space = PropertyVectorSpace.of(Tables(spark, data_dir))
    vectors = space.vectors_of(materialise_catalogue(Tables(spark, data_dir)))
    return space.most_similar(vectors, vectors)


@pytest.mark.parametrize(
    "job, exact_job",
    [
        (approx_account_neighbours, account_neighbour_graph),
        (approx_similar_properties, exact_property_matches),
    ],
)
def test_approximate_matches_have_high_recall(spark, data_dir, job, exact_job):
    approximate = job(spark, data_dir).toPandas()
    exact = exact_job(spark, data_dir).toPandas()
    key = approximate.columns[0]
    is_true_match = (
        approximate.similarity
        >= approximate[key].map(exact.groupby(key).similarity.min()) - 1e-9
    )
    assert set(approximate[key]) == set(exact[key])
    assert is_true_match.sum() >= 0.95 * len(exact)


@pytest.mark.parametrize("job", [approx_account_neighbours, approx_similar_properties])
def test_empty_input_returns_no_approximate_matches(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
