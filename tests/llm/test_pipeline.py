from __future__ import annotations

import pytest

import corpus_pipeline
from parcelwise.llm.bpe import vocabulary_file
from parcelwise.llm.pipeline_runs import depends_on, run_stages
from parcelwise.llm.pseudonyms import SECRET_SETTING, Pseudonymiser
from tests.llm.corpora import prose, add_conflicting_columns

BENCHMARK_TEXT = prose(0, 30)
# The email address and date are synthetic.
PII_TEXT = f"{prose(4, 100)} jo@example.org May 1, 1990"
ROWS = [
    (1, prose(1, 900), "en"),
    (2, prose(1, 900) + " more", "en"),
    (3, f"{prose(2, 100)} {BENCHMARK_TEXT}", "en"),
    (4, f"{prose(3, 50_000)} {BENCHMARK_TEXT}", None),
    (5, PII_TEXT, "en"),
    (5, PII_TEXT, "en"),
    (6, None, "en"),
    (7, "", None),
    (8, "12 + 30", "en"),
    (None, prose(5, 50), "en"),
]


def write_inputs(spark, input_dir, rows) -> str:
    rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in rows
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    add_conflicting_columns(
        docs_df, "row", "found", "new", "member", "score", "n_hit", "n_tokens"
    ).write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_consumes_previous_stage_output(spark, secret, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, ROWS), f"{tmp_path}/out"
    )
    *intermediate_dfs, _ = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        df.dtypes == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
        for df in intermediate_dfs
    )
    retained_ids = [
        sorted(row.doc_id or 0 for row in df.collect()) for df in intermediate_dfs
    ]
    assert retained_ids == [
        [0, 1, 2, 3, 4, 5, 5],
        [0, 1, 3, 4, 5],
        [0, 1, 4, 5],
        [0, 1, 4, 5],
    ]
    rows = {row.doc_id: row for row in result_df.collect()}
    assert (
        rows[1].text == ROWS[0][1]
        and PII_TEXT != rows[5].text == Pseudonymiser(secret).replace(PII_TEXT)[0]
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in rows.values()
    )
    assert all(
        row.n_chars == len(row.text) and row.lang == "en" for row in rows.values()
    )


def test_empty_input_returns_no_rows(spark, secret, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    def fail(*_):
        raise RuntimeError("stopped")

    def pass_through(_, docs_df, __):
        return docs_df

    input_dir = write_inputs(spark, tmp_path, ROWS[:2])
    with pytest.raises(RuntimeError, match="stopped"):
        run_stages(
            spark,
            [("first", pass_through), ("second", fail)],
            input_dir,
            f"{tmp_path}/out",
        )
    assert (
        run_stages(
            spark,
            [("first", fail), ("second", pass_through)],
            input_dir,
            f"{tmp_path}/out",
        ).count()
        == 2
    )


def test_changed_dependency_reruns_only_affected_stages(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    input_dir = write_inputs(spark, tmp_path / "first", ROWS[:2])
    executed_stages = []

    def make_stub_stage(name, stage):
        return name, depends_on(stage.dependencies)(
            lambda spark, docs_df, data_dir: executed_stages.append(name) or docs_df
        )

    def run_and_count_stages(data_dir: str = input_dir) -> int:
        executed_stages.clear()
        run_stages(
            session,
            [make_stub_stage(*stage) for stage in corpus_pipeline.STAGES],
            data_dir,
            f"{tmp_path}/out",
        )
        return len(executed_stages)

    # Both secrets are dummy test values.
    session.conf.set(SECRET_SETTING, "one")
    assert (run_and_count_stages(), run_and_count_stages()) == (5, 0)
    (tmp_path / vocabulary_file().name).write_text("another vocabulary")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    assert run_and_count_stages() == 1
    session.conf.set(SECRET_SETTING, "another")
    assert run_and_count_stages() == 2
    spark.sql("SELECT 2L AS item_id, 'more' AS text").write.parquet(
        f"{input_dir}/benchmark.parquet", "append"
    )
    assert run_and_count_stages() == 3
    assert run_and_count_stages(write_inputs(spark, tmp_path / "second", ROWS[:3])) == 5


def test_inserting_stage_invalidates_downstream_outputs(spark, data_root, tmp_path):
    filter_stage = (
        "even",
        lambda spark, docs_df, data_dir: docs_df.filter("doc_id % 2 = 0"),
    )
    parity_stage = (
        "parities",
        lambda spark, docs_df, data_dir: docs_df.selectExpr(
            "doc_id % 2 AS parity"
        ).distinct(),
    )
    io_dirs = str(data_root / "sf0.001"), str(tmp_path)
    assert run_stages(spark, [parity_stage], *io_dirs).count() == 2
    assert run_stages(spark, [filter_stage, parity_stage], *io_dirs).collect() == [(0,)]
