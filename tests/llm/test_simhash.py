from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from parcelwise.llm.bit_slices import to_bit_planes, find_lanes_within_radius
from parcelwise.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
    build_table_masks,
)
from tests.llm.brute_force import leaders, simhash
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


def generate_similar_fingerprints(seed: int, count: int) -> list[int]:
    """Generate fingerprints by flipping a few bits of earlier ones, so that they form chains and clusters."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints[-30:])
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_counters_match_popcount(radius):
    fingerprints = np.array(generate_similar_fingerprints(1, 128), np.uint64)
    queries = np.repeat(fingerprints, 2)
    blocks = np.tile([0, 1], 128)
    match_indices, lanes = find_lanes_within_radius(
        to_bit_planes(fingerprints),
        queries,
        blocks,
        np.full(256, 2**64 - 1, np.uint64),
        radius,
    )
    expected = np.packbits(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius,
        bitorder="little",
    ).view("<u8")
    assert (match_indices.tolist(), lanes.tolist()) == (
        np.flatnonzero(expected).tolist(),
        expected[expected > 0].tolist(),
    )


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(10**3, 5), (10**8, 15), (10**10, 35), (10**12, 70)]
)
def test_any_four_bit_flips_leave_at_least_one_table_key_unchanged(
    fingerprints, tables
):
    masks = np.array(build_table_masks(fingerprints, 4), np.uint64)
    flips = np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in itertools.combinations(range(40, 64), 4)
        ],
        np.uint64,
    )
    assert len(masks) == tables and (flips[:, None] & masks == 0).any(axis=1).all()


@pytest.mark.parametrize("tile_size", [2_048, 8])
def test_groups_match_brute_force_with_and_without_bucket_tiling(spark, tile_size):
    fingerprints = generate_similar_fingerprints(2, 900) + [5] * 450
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    members_df = spark.createDataFrame(
        list(enumerate(signed_fingerprints)), "member long, fingerprint long"
    )
    groups_df = group_fingerprints(members_df, 4, tile_size)
    assert [row.leader for row in sorted(groups_df.collect())] == leaders(
        fingerprints, 4
    )


def test_document_fingerprints_and_groups_match_brute_force(spark):
    text = prose(1, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A\tB  C",
        "a b c d e",
        text,
        f"{text} more",
        text.upper(),
        prose(2, 30_000),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, enumerate(texts)), "fingerprint", "salt"
    )
    rows = sorted(find_near_duplicate_groups(docs_df).collect())
    assert [row.fingerprint % 2**64 for row in rows] == list(map(simhash, texts))
    assert [row.component_id for row in rows] == leaders(list(map(simhash, texts)), 4)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (prose(seed, 900) for seed in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (4, f"{text_a} more"),
        *[(4, text_b), (None, text_c)] * 2,
        (9, None),
        (8, ""),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows), "member", "row", "leader")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(4, f"{text_a} more"), (4, text_b), (None, text_c), (8, "")]
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_deduplication_shuffles_texts_once(spark, capsys):
    drop_near_duplicates(documents(spark, [(1, "a"), (2, "a")])).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", capsys.readouterr().out)) == 1


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
