from __future__ import annotations

from parcelwise.plans.recommend import everyone
from tests.support import collect_sorted_rows


def test_per_portfolio_and_per_property_aggregation_give_same_totals(
    spark, monkeypatch
):
    monkeypatch.setattr(everyone, "SHORT_BOOK", 7)
    links = spark.range(12).selectExpr(
        "id AS id_accs", "explode(array((id + 1) % 12, (id + 3) % 12)) AS neighbour_id"
    )
    portfolios = spark.range(1, 10).selectExpr(
        "id AS neighbour_id", "explode(sequence(id, 2 * id - 1)) AS id_props"
    )
    weights = portfolios.selectExpr(
        "*", "1 + 10 * (1 + (neighbour_id + id_props) % 3) AS weight"
    )
    expected = collect_sorted_rows(everyone._sum_weights(links, links, weights))
    aggregate, captured_inputs = everyone._summed, []
    monkeypatch.setattr(
        everyone,
        "_summed",
        lambda candidates: captured_inputs.append(candidates) or aggregate(candidates),
    )
    assert (
        collect_sorted_rows(everyone._sum_weights_without_hubs(links, weights))
        == expected
    )
    assert collect_sorted_rows(captured_inputs[0].select("id_accs").distinct()) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
        (10,),
        (11,),
    ]
