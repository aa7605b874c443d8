from __future__ import annotations

import base64
import os
import random
import unicodedata
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelwise.llm import bpe
from parcelwise.llm.bpe import DEFAULT_VOCABULARY, Tokenizer, Vocabulary
from parcelwise.llm.perfect_hash import PerfectHash
from parcelwise.llm.pre_tokens import CONTRACTIONS, SPLIT_PATTERN, PreTokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], f"{DEFAULT_VOCABULARY}.tiktoken")
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks, SPLIT_PATTERN)


def test_perfect_hash_is_minimal_and_rejects_unknown_keys(ranks):
    table = PerfectHash(ranks)
    keys = pa.array(list(ranks))
    assert sorted(table.slots(keys)) == list(range(len(ranks)))
    assert table.lookup(keys).tolist() == list(ranks.values())
    assert set(
        table.lookup(pa.array([b"", *(key + b"\x00\x00\x01" for key in ranks)]))
    ) == {-1}


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text() | st.text("ab's \n\t\x1c\x85\xa0 1²é!"), min_size=1, max_size=4)
)
def test_encode_matches_tiktoken_for_arbitrary_text(vocabulary, library, texts):
    assert vocabulary.encode(pa.array(texts, pa.binary())).to_pylist() == list(
        map(library, texts)
    )


def test_encode_matches_tiktoken_across_unicode_characters(vocabulary, library):
    characters = [
        chr(code) for code in range(0x40000) if unicodedata.category(chr(code)) != "Cs"
    ]
    texts = [
        "".join(f"{char}'s {char}" for char in characters[i : i + 64])
        for i in range(0, len(characters), 64)
    ]
    actual = vocabulary.encode(pa.array(texts, pa.binary())).to_pylist()
    assert [
        hex(ord(text[0])) for text, ids in zip(texts, actual) if ids != library(text)
    ] == []


def test_vectorised_split_matches_regex_for_short_texts():
    parts = [
        *(part.encode() for part in [*CONTRACTIONS, *"'lrS7!é \n\u0558"]),
        b"\xc3",
        b"",
    ]
    texts = pa.array(
        [None, *(b"".join(combination) for combination in product(parts, repeat=4))]
    )
    assert (
        PreTokenizer(SPLIT_PATTERN)
        .split(texts)
        .equals(PreTokenizer(f"(?:{SPLIT_PATTERN})").split(texts))
    )


def test_cache_eviction_does_not_change_encoding(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 5)
    assert vocabulary.encode(
        pa.array([prose(1, 300, 50)], pa.binary())
    ).to_pylist() == [library(prose(1, 300, 50))]


def test_edge_case_and_long_texts_round_trip(spark, library):
    long_word = "".join(random.Random(0).choices("etaoin", k=30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "<|endoftext|> isn't special",
        prose(2, 250_000),
        long_word,
        " " * 5_000,
    ]
    tokenizer = Tokenizer.load(spark)
    encoded_df = documents(spark, enumerate(texts)).withColumn(
        "ids", tokenizer.encode("text")
    )
    rows = sorted(
        encoded_df.select(
            "doc_id", "ids", tokenizer.count("text"), tokenizer.decode("ids")
        ).collect()
    )
    expected = [
        (library(text or ""), len(library(text or "")), (text or "").encode())
        for text in texts
    ]
    assert [tuple(row[1:]) for row in rows] == expected


def test_round_trip_handles_duplicates_conflicting_columns_and_empty_input(
    spark, library
):
    docs_df = add_conflicting_columns(
        documents(spark, [(None, "one")] * 2), "ids", "decoded"
    )
    round_trip = Tokenizer.load(spark).round_trip
    assert (
        docs_df.select("ids", round_trip("text")).collect()
        == [("clash", (library("one"), b"one"))] * 2
    )
    assert documents(spark, []).select(round_trip("text")).collect() == []


def test_invalid_token_ids_decode_to_null(spark):
    rows = list(enumerate([[64, 65], None, [64, None], [64, 50_256], [-1], []]))
    ids_df = spark.createDataFrame(rows, "n int, ids array<int>")
    decoded_df = ids_df.coalesce(1).select("n", Tokenizer.load(spark).decode("ids"))
    assert [text for _, text in sorted(decoded_df.collect())] == [
        b"ab",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_rejects_vocabulary_missing_single_byte_tokens(spark):
    with pytest.raises(ValueError, match="every single byte"):
        Tokenizer(spark, {b"a": 0})
