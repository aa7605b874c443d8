from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from parcelwise.llm import decontamination
from parcelwise.llm.decontamination import (
    WindowIndex,
    drop_contaminated,
    find_contamination,
    remove_benchmark_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_overlapping_texts,
    prose,
    add_conflicting_columns,
)

BENCHMARK_TEXT = prose(9, 13)


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def brute_force(text, items):
    def split_words(value):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (value or "").encode().lower())

    words, hits, matched_ids = split_words(text), set(), set()
    for item_id, item in items:
        item = split_words(item)
        window_size = min(len(item), 13)
        windows = {
            tuple(item[i : i + window_size])
            for i in range(len(item) - window_size + 1)
            if item
        }
        starts = [
            i
            for i in range(len(words) - window_size + 1)
            if tuple(words[i : i + window_size]) in windows
        ]
        hits |= {start + offset for start in starts for offset in range(window_size)}
        matched_ids |= {str(item_id)} if starts and item_id is not None else set()
    num_spans = sum(i - 1 not in hits for i in hits)
    return (
        len(words),
        len(hits),
        num_spans,
        sorted(matched_ids),
        bool(hits) and 20 * len(hits) >= len(words),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 24, 5_000])
def test_matches_brute_force_with_single_or_multiple_broadcasts(
    spark, max_broadcast_bytes
):
    *texts, item_a, item_b, item_c = generate_overlapping_texts(1, 60)
    long_item = prose(2, 2_500)
    items = [
        (10, item_a),
        (9, item_b.upper()),
        (9, item_c),
        (11, item_a),
        (None, BENCHMARK_TEXT),
        (3, "ÉA, Été!"),
        (4, "one"),
        (5, long_item),
    ]
    items += [(6, None), (7, "?!")]
    texts += [
        *EDGE_CASE_TEXTS,
        BENCHMARK_TEXT,
        "éa été",
        " ".join(long_item.split()[995:1008]),
        f"{long_item} {prose(3, 60_000)}",
    ]
    docs_df = add_conflicting_columns(
        documents(spark, enumerate(texts)), "n_hit", "spans", "item_id"
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, items), max_broadcast_bytes=max_broadcast_bytes
    )
    rows = [
        (row.n_words, row.n_hit, len(row.spans), row.item_ids, row.contaminated)
        for row in sorted(result_df.collect())
    ]
    assert rows == [brute_force(text, items) for text in texts]


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "run_hashes",
        lambda _, starts, length: np.zeros(len(starts), np.uint64),
    )
    index = WindowIndex(pa.table({"item_id": ["1"], "text": ["b c"]}), 13)
    assert index.scan(pa.array(["a b d", "a b c"])).field("item_ids").to_pylist() == [
        [],
        ["1"],
    ]


def test_drops_documents_at_five_percent_contamination(spark):
    rows = [
        (1, BENCHMARK_TEXT + " x" * 247),
        (2, BENCHMARK_TEXT + " x" * 248),
        (None, None),
        (3, BENCHMARK_TEXT.rpartition(" ")[0]),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows * 2), "contaminated")
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, BENCHMARK_TEXT)]))
    assert clean_df.collect() == [(*row, "clash") for row in rows[1:] * 2]


def test_removes_benchmark_spans_and_preserves_other_text(spark):
    docs_df = documents(
        spark,
        enumerate(
            [f"Été: {BENCHMARK_TEXT.upper()}.\nZ {BENCHMARK_TEXT}", "Clean.", None]
        ),
    )
    clean_df = remove_benchmark_spans(docs_df, benchmark(spark, [(1, BENCHMARK_TEXT)]))
    assert clean_df.collect() == [(0, "Été: .\nZ "), (1, "Clean."), (2, None)]


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_TEXT)])
        ).collect()
        == []
    )
    assert find_contamination(
        documents(spark, [(1, BENCHMARK_TEXT)]), benchmark(spark, [])
    ).first()[2:] == (13, 0, [], [], False)
