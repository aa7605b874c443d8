from __future__ import annotations

from datetime import datetime, timezone

from parcelwise.plans.reports import backtest
from parcelwise.workspace import ADAPTIVE_BROADCAST_SETTING, BROADCAST_SETTING
from tests.support import collect_sorted_rows, write_tables


def test_evaluates_years_sequentially_with_static_auto_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    evaluate_year, events = backtest._judge, []

    def get_broadcast_thresholds() -> tuple:
        return spark.conf.get(BROADCAST_SETTING), spark.conf.get(
            ADAPTIVE_BROADCAST_SETTING, None
        )

    def spy_on_evaluation(run, purchases_df, year):
        events.append((year, *get_broadcast_thresholds()))
        result = evaluate_year(run, purchases_df, year)
        events.append((year, "finished"))
        return result

    monkeypatch.setattr(backtest, "_judge", spy_on_evaluation)
    purchases = [
        {"received_at": datetime(year, 6, 1, tzinfo=timezone.utc)}
        for year in (2020, 2021, 2022)
    ]
    initial_thresholds = get_broadcast_thresholds()
    actual = backtest.backtest_recommendations(
        spark, write_tables(tmp_path, account_properties=purchases)
    )
    assert events == [
        (2021, "-1", initial_thresholds[0]),
        (2021, "finished"),
        (2022, "-1", initial_thresholds[0]),
        (2022, "finished"),
    ]
    assert get_broadcast_thresholds() == initial_thresholds
    assert collect_sorted_rows(actual) == [
        (year, *[0] * len(backtest.COUNTS), None, None) for year in (2021, 2022)
    ]
