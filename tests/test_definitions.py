"""Check that every job with a SQL definition returns the same result as that reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from parcelwise.cli import discover_jobs
from parcelwise.definitions import list_definition_names
from tests.support import assert_same_table, run_reference_sql

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name in list_definition_names()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir, empty_dir):
    """Run the selected comparisons in a thread pool, since Spark query planning dominates runtime on small tables."""
    data_dirs = {
        "generated": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def compare(name: str, tables: str) -> None:
        assert_same_table(
            JOBS[name](spark, data_dirs[tables]),
            run_reference_sql(data_dirs[tables], name),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_edge_case_tables_cover_every_pipeline_branch(awkward_dir):
    reasons = set(
        run_reference_sql(awkward_dir, "explain_recommendations")["reason"].to_pylist()
    )
    statuses = set(
        run_reference_sql(awkward_dir, "ingest_property_csv")["status"].to_pylist()
    )
    assert reasons == {"held", "inherited", "popular"}
    assert statuses == {"ok", "malformed", "bad_value"}
    assert (
        0
        < len(run_reference_sql(awkward_dir, "surviving_catalogue"))
        < len(run_reference_sql(awkward_dir, "property_catalogue"))
    )
