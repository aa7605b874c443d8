"""Compare each report with its SQL definition or a brute-force reference, using sample tables plus edge-case rows."""

from __future__ import annotations

import html
import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from parcelwise.definitions import build_definition_sql
from parcelwise.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_same_table, collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "benchmark", "embeddings"):
        table = pq.read_table(data_root / f"sf0.001/{name}.parquet")
        edge_case_rows = [
            {table.column_names[0]: -20 * i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS, 1)
        ]
        pq.write_table(
            pa.concat_tables(
                [pa.Table.from_pylist(edge_case_rows, table.schema), table]
            ),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def docs(data_dir) -> dict[str, list]:
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()


def digest(data) -> str:
    return sha256(data).hexdigest()


def held_out(docs, num_buckets: int) -> list[bool]:
    return [crc32(str(doc_id).encode()) % num_buckets == 1 for doc_id in docs["doc_id"]]


@pytest.mark.parametrize(
    "report",
    [queries.repeated_passages, queries.benchmark_overlap, queries.benchmark_matches],
)
def test_report_matches_sql_definition(spark, data_dir, report):
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    assert_same_table(
        report(spark, data_dir),
        connection.sql(build_definition_sql(report.__name__)).to_arrow_table(),
    )


def test_later_copies_match_brute_force(spark, data_dir, docs):
    reference = brute_force.remove_repeated_spans(
        zip(docs["doc_id"], docs["text"]), 100
    ).items()
    expected = [
        (doc_id, size, size - len(retained), len(spans), digest(retained))
        for doc_id, (size, spans, retained) in reference
    ]
    assert collect_sorted_rows(queries.later_copies(spark, data_dir)) == expected


def test_near_copies_match_brute_force(spark, data_dir, docs):
    fingerprints = list(map(brute_force.simhash, docs["text"]))
    component_ids = (docs["doc_id"][i] for i in brute_force.leaders(fingerprints, 4))
    expected = list(
        zip(docs["doc_id"], map("{:016x}".format, fingerprints), component_ids)
    )
    assert collect_sorted_rows(queries.near_copies(spark, data_dir)) == expected


def test_token_round_trips(spark, data_dir, docs):
    texts = [text or "" for text in docs["text"]]
    encoded = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    ).encode_batch(texts)
    assert collect_sorted_rows(queries.token_round_trips(spark, data_dir)) == [
        (
            doc_id,
            len(tokens),
            digest(np.array(tokens.ids, "<u4")),
            digest(text.encode()),
        )
        for doc_id, text, tokens in zip(docs["doc_id"], texts, encoded)
    ]


def test_adding_batch_to_token_totals_is_idempotent(spark, data_dir, docs, tmp_path):
    for _ in range(2):
        totals = queries.add_to_token_totals(
            spark, data_dir, str(tmp_path), "first"
        ).collect()
        assert {(row.source, row.lang): row.n_docs for row in totals} == Counter(
            zip(docs["source"], docs["lang"])
        )


def test_language_detection_is_accurate_on_held_out_documents(spark, data_dir, docs):
    rows = sorted(queries.document_languages(spark, data_dir).collect())
    assert [row.held_out for row in rows] == held_out(docs, 3)
    assert [row.lang_pred != "und" for row in rows] == [
        any(map(str.isalpha, text or "")) for text in docs["text"]
    ]
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, lang in zip(rows, docs["lang"])
                if row.held_out and lang
            ]
        )
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_document_likelihoods(spark, data_dir, docs):
    train_texts = [
        text
        for text, is_held_out in zip(docs["text"], held_out(docs, 5))
        if not is_held_out
    ]
    reference_model = brute_force.KneserNey(train_texts, 3)
    actual = (
        queries.document_likelihoods(spark, data_dir).toPandas().sort_values("doc_id")
    )
    assert actual.held_out.tolist() == held_out(docs, 5)
    assert set(actual.train_tokens) == {actual.n_tokens[~actual.held_out].sum()}
    metrics = actual[["n_tokens", "n_known", "base_score", "score", "perplexity"]]
    np.testing.assert_allclose(
        metrics, list(map(reference_model.figures, docs["text"])), rtol=1e-9
    )


def test_nearest_embeddings(spark, data_dir):
    table = pq.read_table(
        f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    ).drop_null()
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    nearest_ids = ids[scores.argsort(axis=1)[:, -20:]]
    expected = {
        (query, match)
        for query, matches in zip(ids, nearest_ids)
        if query % 20 == 0
        for match in matches
    }
    actual = (
        queries.nearest_embeddings(spark, data_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.98 * len(expected)


def test_page_texts_match_article_element_content(spark, data_root):
    expected = []
    for page in (
        pq.read_table(data_root / "sf0.01/pages.parquet").sort_by("page_id").to_pylist()
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert (
        collect_sorted_rows(queries.page_texts(spark, str(data_root / "sf0.01")))
        == expected
    )


def test_only_documents_with_pii_are_modified(spark, secret, data_dir, docs):
    rows = sorted(queries.pseudonymised_documents(spark, data_dir).collect())
    pii_counts = Counter()
    for row, text in zip(rows, docs["text"], strict=True):
        assert (row.text != text) == any(row[2:]) and row.n_email == (text or "").count(
            "@"
        )
        pii_counts.update(dict(zip(row.__fields__[2:], row[2:])))
    assert pii_counts["n_email"] and pii_counts["n_card"] and pii_counts["n_phone"]
