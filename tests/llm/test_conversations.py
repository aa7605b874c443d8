"""All chat turns here are made up for the test."""

from __future__ import annotations

import random
from itertools import product

import pytest

from parcelwise.llm.conversations import (
    audit_repairs,
    repair_conversations,
    get_repaired_turns,
)
from parcelwise.llm.survivors import Transition, SurvivorPaths
from parcelwise.llm.turn_grammar import CLOSING_MOVES, MARGIN, MOVES, START
from tests.llm import plain_repair
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, add_conflicting_columns
from tests.support import collect_sorted_rows

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "-": "user"}


def make_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def make_turns_from_codes(codes) -> list[tuple]:
    texts = (
        "" if code == "-" else f"{turn}{'' if code.isupper() else '.'}"
        for turn, code in enumerate(codes)
    )
    return [
        (turn, ROLES[code.lower()], text)
        for turn, (code, text) in enumerate(zip(codes, texts))
    ]


def decoded(codes) -> tuple[int, str]:
    decoder = SurvivorPaths(START, MARGIN)
    path = [
        transition
        for step in [*map(MOVES.get, codes), CLOSING_MOVES]
        for transition in decoder.advance(step)
    ]
    return sum(transition.cost for transition in path), "".join(
        transition.label for transition in path
    )


def generate_random_turns(seed: int, length: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]

    def random_text() -> str | None:
        return (
            rng.choice(EDGE_CASE_TEXTS)
            if rng.random() < 0.2
            else f"{rng.randrange(length)}{rng.choice('.!?. ')}\n"
        )

    turns = (
        None if rng.random() < 0.05 else rng.randrange(-3, 2 * length)
        for _ in range(length)
    )
    return [(turn, rng.choice(roles), random_text()) for turn in turns]


def test_short_conversation_repairs_match_exhaustive_search():
    for codes in (
        codes for length in range(4) for codes in product(MOVES, repeat=length)
    ):
        assert (
            decoded(codes)
            == plain_repair.find_best_repair(
                make_turns_from_codes(codes), keep_all_paths=True
            )[:2]
        ), codes


@pytest.mark.parametrize("alphabet", ["suaxSUAX-", "u", "UA", "xX-", "sS-u", "uuaaU"])
def test_long_conversation_repairs_with_ties_match_reference(alphabet):
    for seed in range(40):
        codes = random.Random(seed).choices(alphabet, k=seed)
        assert (
            decoded(codes)
            == plain_repair.find_best_repair(make_turns_from_codes(codes))[:2]
        ), codes


def test_decoder_emits_edits_incrementally():
    rng = random.Random(1)
    decoder = SurvivorPaths(START, MARGIN)
    pending = 0
    max_pending = 0
    for turn in range(50_000):
        code = rng.choice("suaxSUAX-") if rng.random() < 0.25 else "ua"[turn % 2]
        pending += 1 - len(decoder.advance(MOVES[code]))
        max_pending = max(max_pending, pending)
    assert max_pending < 30


def test_ties_between_long_paths_are_broken_at_first_divergence():
    decoder = SurvivorPaths(0)
    assert decoder.advance({0: [Transition("b", 1, 0), Transition("a", 1, 1)]}) == []
    assert not any(
        decoder.advance({0: [Transition("a", 1, 0)], 1: [Transition("z", 1, 1)]})
        for _ in range(5_000)
    )
    best_path = decoder.advance(
        {0: [Transition("a", 0, 2)], 1: [Transition("z", 0, 2)]}
    )
    assert "".join(transition.label for transition in best_path) == "a" + "z" * 5_001


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hi."),
        (2, "user", "Hi."),
        (5, "user", "Hello"),
    ]
    turns_df = make_turns_df(spark, {7: [*rows, (6, "user", "So?")]})
    assert collect_sorted_rows(repair_conversations(turns_df).drop("conv_id")) == [
        (1, 1, 0, "system", "system", "Be brief.", None, "K", 0),
        (2, 1, 1, "user", "user", "Hi.", None, "K", 0),
        (3, 1, 2, "user", "user", "Hi.", "duplicate", "D", 4),
        (4, 1, 5, "user", "user", "Hello", "truncated", "D", 4),
        (5, 1, 6, "user", "assistant", "So?", None, "R", 3),
    ]
    assert [
        row[3:]
        for row in collect_sorted_rows(
            get_repaired_turns(turns_df.filter("turn <> 5 AND turn <> 6"))
        )
    ] == [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("assistant", ""),
    ]


@pytest.mark.parametrize("segment_turns", [10_000, 7, 1])
def test_edge_case_audits_match_reference_across_segment_sizes(spark, segment_turns):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    conversations = {
        seed: generate_random_turns(seed, seed % 23 + 1) for seed in range(60)
    } | {None: generate_random_turns(1, 300)}
    conversations[-1] = [(None, None, None)] * 9
    conversations[-2] = [(1, "user", prose(1, 200_000))] * 2 + [
        (1, "assistant", "Yes.")
    ] * 200
    turns_df = add_conflicting_columns(
        make_turns_df(session, conversations),
        "position",
        "conversation",
        "kind",
        "count",
        "edit",
    )
    expected = plain_repair.sort_rows(
        (conv_id, *plain_repair.audit(rows)) for conv_id, rows in conversations.items()
    )
    assert collect_sorted_rows(audit_repairs(turns_df, segment_turns)) == expected


def test_long_conversation_repair_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    edits_df = repair_conversations(
        make_turns_df(session, {1: generate_random_turns(2, 2_000)}), segment_turns=50
    )
    partition_counts = (
        edits_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 800


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_repairs(make_turns_df(spark, {})).collect()
        == get_repaired_turns(make_turns_df(spark, {})).collect()
        == []
    )
