from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelwise.llm.shards import pack_records, unpack_records
from parcelwise.llm.suffix_array import longest_previous_factors
from parcelwise.llm.suffix_dedup import deduplicate_substrings
from parcelwise.llm.texts import Texts
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_overlapping_texts,
    prose,
    add_conflicting_columns,
)


def collect_results(deduped_df):
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_df.collect()
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=14), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_longest_previous_factors_match_brute_force(strings, min_length):
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    match_lengths = [
        max(
            (
                len(os.path.commonprefix([suffix, previous]))
                for previous in suffixes[:i]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    factors = longest_previous_factors(
        Texts.of(pa.array(strings)), np.arange(len(suffixes)), min_length
    )
    assert factors.tolist() == [
        length if length >= min_length else 0 for length in match_lengths
    ]


@pytest.mark.parametrize(
    ("length", "division"),
    [
        (100, {}),
        (100, {"shard_bytes": 20_000, "common_anchor": 5}),
        (9, {"shard_bytes": 50_000, "common_anchor": 20}),
    ],
)
def test_matches_brute_force_regardless_of_sharding(spark, length, division):
    long_text = prose(1, 15_000)
    texts = [
        *generate_overlapping_texts(2, 120),
        *EDGE_CASE_TEXTS,
        "a" * 100,
        "a" * 101,
        "b" * 101,
        "\x00" * 300,
        long_text,
        long_text[777:] + long_text,
    ]
    rows = [(50 - 3 * i, text) for i, text in enumerate(texts)]
    assert collect_results(
        deduplicate_substrings(documents(spark, rows), length, **division)
    ) == remove_repeated_spans(rows, length)


def test_packing_preserves_record_order_per_target():
    records = np.arange(3_000)
    unpacked, _ = unpack_records(pack_records(records % 3, records), records.dtype)
    assert unpacked.tolist() == sorted(records.tolist(), key=lambda record: record % 3)


def test_match_requires_min_length_within_single_document(spark):
    text = prose(3, 60)[:200]
    rows = [
        (1, text[:60]),
        (2, text[60:120]),
        (3, text),
        (4, text[:99] + "!"),
        (5, "!" + text[:100] + "!"),
    ]
    removed_spans = dict(
        deduplicate_substrings(documents(spark, rows))
        .select("doc_id", "removed")
        .collect()
    )
    assert removed_spans == {1: [], 2: [], 3: [], 4: [], 5: [(1, 101)]}


def test_long_single_character_run_keeps_only_first_character(spark):
    deduped_df = deduplicate_substrings(documents(spark, [(1, "a" * 3_000_000)]))
    assert collect_results(deduped_df) == {1: (3_000_000, [(1, 3_000_000)], b"a")}


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = prose(4, 50)
    docs_df = add_conflicting_columns(
        documents(spark, [(None, text), (7, text), (7, text)]), "kept", "target", "hash"
    )
    actual = [
        (row.doc_id, bytes(row.kept).decode())
        for row in deduplicate_substrings(docs_df).collect()
    ]
    assert sorted(actual, key=str) == [(7, ""), (7, text), (None, "")]


def test_only_first_of_heavily_duplicated_rows_keeps_its_text(spark):
    text, other_text = prose(4, 50), prose(5, 50)
    rows = (
        [(7, text)] * 2_500
        + [(9, text), (1, other_text)]
        + [(8, other_text)] * 100
        + [(None, "short")] * 300
    )
    deduped_df = deduplicate_substrings(documents(spark, rows), shard_bytes=20_000)
    actual = Counter(
        (row.doc_id, bytes(row.kept).decode()) for row in deduped_df.collect()
    )
    assert actual == {
        (7, text): 1,
        (7, ""): 2_499,
        (9, ""): 1,
        (1, other_text): 1,
        (8, ""): 100,
        (None, "short"): 300,
    }


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []


def test_deduplication_shuffles_texts_once(spark, data_root):
    deduped_df = deduplicate_substrings(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"),
        shard_bytes=100_000,
    )
    deduped_df.collect()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1
