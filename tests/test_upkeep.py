"""Table maintenance jobs must reuse persisted state and be idempotent."""

from __future__ import annotations

import math

import pytest

from parcelwise.plans.features.accounts import apply_account_features
from parcelwise.plans.features.property_fit import PropertyFit
from parcelwise.plans.upkeep.accounts import upsert_accounts
from parcelwise.plans.upkeep.deliveries import (
    merge_deal_profile,
    merge_property_deliveries,
)
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from tests.support import (
    DEFAULT_PROPERTY,
    NOON,
    assert_same_table,
    run_reference_sql,
    collect_sorted_rows,
    write_tables,
)


@pytest.mark.parametrize(
    "job", [upsert_accounts, merge_property_deliveries, merge_deal_profile]
)
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    original_profile_files = sorted(tmp_path.glob("original_deal_profile/*"))
    assert_same_table(
        job(spark, awkward_dir, str(tmp_path)),
        run_reference_sql(awkward_dir, job.__name__),
    )
    assert sorted(tmp_path.glob("original_deal_profile/*")) == original_profile_files
    assert bool(original_profile_files) == (job is merge_deal_profile)


def test_changes_are_encoded_with_initial_fit_after_accounts_are_updated(
    spark, tmp_path
):
    def make_account(account_id: int, investor_type: str, activity_count: int) -> dict:
        return {
            "id_accs": account_id,
            "investor_type": investor_type,
            "activity_count": activity_count,
        }

    change = make_account(3, "new", 27) | {
        "change_id": 1,
        "changed_at": NOON,
        "deleted": False,
    }
    for run, accounts in enumerate(
        [
            [make_account(1, "old", 1), make_account(2, "old", 8)],
            [make_account(1, "new", 0)],
        ]
    ):
        data_dir = write_tables(
            tmp_path / str(run), accounts=accounts, account_changes=[change]
        )
        (row,) = apply_account_features(spark, data_dir, f"{tmp_path}/out").collect()
        assert (row.unseen_type, row.activity_count) == (True, pytest.approx(2))


def test_new_properties_are_encoded_with_stored_fit(spark, tmp_path):
    initial_rows = [
        {"id_props": key, "num_floors": floors, "class": "A"}
        for key, floors in ((1, 0.0), (2, 3.0))
    ]
    new_rows = [
        {"id_props": 3, "num_floors": 15.0, "class": "new"},
        {"id_props": 4, "num_floors": None, "class": "A"},
    ]
    for run, rows in enumerate([initial_rows, new_rows]):
        rows = [DEFAULT_PROPERTY | {"portfolio": True} | row for row in rows]
        tables = Tables(spark, write_tables(tmp_path / str(run), properties=rows))
        fit = PropertyFit.stored(tables, Outputs(spark, f"{tmp_path}/out"))
    encoded_rows = collect_sorted_rows(
        fit.encode(tables.read("properties")).select("id_props", "num_floors", "class")
    )
    assert encoded_rows == [
        (3, pytest.approx(2), None),
        (4, pytest.approx(math.log(2.5, 4)), "A"),
    ]
