"""CSV files as other tools write them. Their contents are made up for the test, and awkward on purpose."""

from __future__ import annotations

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from parcelwise import cli
from parcelwise.sources.csv_files import CsvFiles
from parcelwise.sources.csv_records import CsvRecords, read_lines
from parcelwise.sources.errors import InputError
from parcelwise.sources.outputs import Outputs
from tests.support import collect_sorted_rows

SCHEMA = StructType().add("id", "long").add("file", "string").add("text", "string")


@pytest.fixture(scope="module")
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 701)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def generate_edge_case_rows(num_rows: int, fragments: list[str]) -> list[tuple]:
    rng = random.Random(num_rows)
    return [
        (
            key,
            *(
                "".join(rng.choices(fragments, k=rng.randrange(6))) or None
                for _ in "ab"
            ),
        )
        for key in range(num_rows)
    ]


def export(path: Path, rows: list[tuple], line_end: str = "\r\n") -> str:
    """Write a CSV file with a byte order mark, blank lines, minimal quoting and no trailing newline."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if text.startswith('"') or set(text) & set(",\r\n")
            else text
        )

    lines = (
        line_end * (index % 9 == 5) + ",".join(map(format_field, row))
        for index, row in enumerate(rows)
    )
    path.write_bytes(line_end.join(["id,file,text", *lines]).encode("utf-8-sig"))
    return str(path)


@pytest.mark.parametrize("line_end", ["\r\n", "\n", "\r"])
def test_parses_records_across_split_boundaries(small_splits, tmp_path, line_end):
    rows = generate_edge_case_rows(
        400,
        ['"', '"', ",", "\n", "\r\n", "\r", "é", " ", "\\", '12" pipe', '7,"a","b"\n'],
    )
    rows[200] = (
        200,
        "a field that spans whole splits",
        "1,looks like,a record\n\n" * 100,
    )
    path = export(tmp_path / "a.csv", rows, line_end)
    assert read_lines(small_splits, path).select("split").distinct().count() > 10
    loaded_rows = (
        CsvFiles(small_splits, path)
        .read(SCHEMA)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row[:3] for row in loaded_rows) == rows
    assert len({row.task for row in loaded_rows}) >= 8


def test_shuffles_only_records_at_split_boundaries(small_splits, tmp_path):
    rows = [(key, "a\nb\n\nc", "d\ne") for key in range(1_000)]
    path = export(tmp_path / "a.csv", rows)
    complete_df, fragments_df = CsvRecords(small_splits, path)._whole_and_cut()
    partial_record_count = fragments_df.select("number").distinct().count()
    assert complete_df.count() + partial_record_count == 1 + len(rows)
    assert (
        0
        < partial_record_count
        <= read_lines(small_splits, path).select("split").distinct().count()
        < len(rows) / 20
    )


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_parses_records_across_arrow_batches_when_quote_states_never_converge(
    spark, tmp_path, batch_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 997)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    # Each line of these records toggles the quote state, whether it starts inside or outside a quoted field.
    rows = [(key, "\n", None) for key in range(-300, 0)] + generate_edge_case_rows(
        120, ["x", "\n", '"', ","]
    )
    for name, file_rows in {
        "a": rows[:400],
        "b": rows[400:410],
        "c": rows[410:],
    }.items():
        export(tmp_path / f"{name}.csv", file_rows)
    numbered_df = CsvFiles(session, str(tmp_path)).read(SCHEMA, position="number")
    assert collect_sorted_rows(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize("count", [1, 300])
def test_quotes_in_unquoted_fields_are_literal_and_need_no_shuffle(
    spark, tmp_path, count, capsys
):
    rows = [
        (-1, None, '12" pipe'),
        *generate_edge_case_rows(count - 1, ['"', '""', ",", "x", " ", "\\"]),
    ]
    loaded_df = CsvFiles(spark, export(tmp_path / "a.csv", rows)).read(SCHEMA)
    loaded_df.explain()
    assert (
        collect_sorted_rows(loaded_df) == rows
        and "FileScan csv" in capsys.readouterr().out
    )


def test_numbers_records_sequentially_across_files(small_splits, tmp_path):
    rows = generate_edge_case_rows(300, ["x", "\n", '"'])[::-1]
    for name, file_rows in {"a": rows[:200], "b": [], "c": rows[200:]}.items():
        export(tmp_path / f"{name}.csv", file_rows)
    (tmp_path / "blank.csv").write_text("\n\n")
    numbered_df = CsvFiles(small_splits, str(tmp_path)).read(SCHEMA, position="number")
    assert collect_sorted_rows(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(rows, 1)
    ]


def test_rejects_unclosed_quote_spanning_many_splits(small_splits, tmp_path):
    (tmp_path / "a.csv").write_text('id,file,text\n1,a,"b\n' + "2,c,d\n" * 500)
    with pytest.raises(InputError, match="a.csv has a quote that is never closed"):
        CsvFiles(small_splits, str(tmp_path))


def test_missing_field_error_reports_record_number(spark, tmp_path):
    path = export(tmp_path / "a.csv", [(1, "two\nlines", "x"), (2, "y")])
    with pytest.raises(
        Exception, match="a.csv: record 2 does not have 3 well-formed fields"
    ):
        CsvFiles(spark, path).read(SCHEMA[:1]).collect()


def test_single_file_write_merges_parts_in_order_and_overwrites_atomically(
    small_splits, tmp_path
):
    rows = generate_edge_case_rows(500, ['"', ",", "\n", "\r\n", "é", " "])
    outputs = Outputs(small_splits, str(tmp_path))
    df = small_splits.createDataFrame(rows[::-1], SCHEMA)
    outputs.write_csv_file("one.csv", df.limit(0), SCHEMA.names, ["id"])
    with pytest.raises(Exception, match="stopped"):
        outputs.write_csv_file(
            "one.csv",
            df.filter("assert_true(id < 499, 'stopped') IS NULL"),
            ["id"],
            ["id"],
        )
    assert (tmp_path / "one.csv").read_bytes() == b"id,file,text\r\n"
    outputs.write_csv_file("one.csv", df, SCHEMA.names, ["id"])
    with (tmp_path / "one.csv").open(newline="") as file:
        assert list(csv.reader(file, strict=True)) == [
            SCHEMA.names,
            *([str(a), b or "", c or ""] for a, b, c in rows),
        ]


def test_cli_converts_csv_export(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b'note,id_accs\r\n12" pipe,9\r\n\r\n"a\r\nb",N/A\r\n,3\r\n'
    )
    assert (
        cli.main(
            ["convert", "targets", f"{tmp_path}/in.csv", f"{tmp_path}/out/targets.csv"]
        )
        == 0
    )
    assert (tmp_path / "out/targets.csv").read_bytes() == b'id_accs\r\n9\r\n""\r\n3\r\n'
