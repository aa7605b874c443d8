from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import DataType, StructType

from parcelwise.plans.upkeep.deliveries import ingest_property_csv, parse_records
from parcelwise.plans.upkeep.source_files import load_typed_tables
from parcelwise.sources.csv_files import read_csv, write_csv
from parcelwise.sources.errors import InputError
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.schemas import JOB_INPUTS, SCHEMAS
from parcelwise.sources.storage import HadoopPath
from parcelwise.sources.tables import Tables
from tests.support import collect_sorted_rows


def schema(ddl: str) -> StructType:
    return DataType.fromDDL(ddl)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        " a ",
        'say "hi", twice',
        '"',
        "back\\slash\\",
        '\\"',
        "one\ntwo",
        "one\r\ntwo",
        "cr\r",
    ]
    texts += ["#no", "😀é", " NA"]
    timestamp = datetime(2021, 3, 28, 1, 2, 3, 456789, timezone.utc)
    rows = [(text, -(2**63), 0.1 + 0.2, True, timestamp) for text in texts] + [
        (None,) * 5
    ] * 2
    df = spark.createDataFrame(
        rows, "t string, n long, x double, b boolean, at timestamp"
    )
    write_csv(df, f"{tmp_path}/all")
    write_csv(df.select("n"), f"{tmp_path}/one")
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/all", df.schema)
    ) == collect_sorted_rows(df)
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/one", schema("n long"))
    ) == collect_sorted_rows(df.select("n"))


def test_columns_are_resolved_by_name_and_duplicate_names_are_suffixed(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbfx,id,extra,id\r\ninf,1,?,2\r\n"N/A",3,?,nan\r\n1e3,NULL,?,\r\n'
    )
    loaded_df = read_csv(
        spark, f"{tmp_path}/a.csv", schema("id long, id_1 long, x double")
    )
    assert collect_sorted_rows(loaded_df) == [
        (None, None, 1000),
        (1, 2, None),
        (3, None, None),
    ]


def test_load_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "targets.csv").write_text("id_accs\n1\nabc\n")
    with pytest.raises(
        Exception, match="targets.csv: column id_accs must be bigint but holds abc"
    ):
        Tables(spark, str(tmp_path)).read("targets").collect()


# Synthetic files, deliberately corrupted for this test.
@pytest.mark.parametrize("text_ids", [False, True])
@pytest.mark.parametrize(
    "content, complaint",
    [
        pytest.param(
            'id_accs,id_props\n1,"101\n2,102\n3,103\n',
            "never closed",
            id="unclosed quote",
        ),
        pytest.param(
            'id_accs,id_props\n1,"101\n2,102\n3,"103\n', "", id="two unclosed quotes"
        ),
        pytest.param("id_accs,id_props\n1,101,999\n", "", id="long record"),
        pytest.param("id_accs,id_props\n1\n", "", id="short record"),
        pytest.param(
            "id_accs\n1\n", "lacks the column.* id_props", id="missing column"
        ),
        pytest.param(
            "id_props,id_accs\n101,1\n",
            "has the header id_props,id_accs",
            id="other order",
        ),
        pytest.param(
            "1,101\nid_accs,id_props\n", "lacks the column", id="header not first"
        ),
    ],
)
def test_load_fails_on_corrupt_second_file_and_reports_its_path(
    spark, tmp_path, content, complaint, text_ids
):
    (tmp_path / "a.csv").write_text("id_accs,id_props\n" + "7,107\n" * 20)
    (tmp_path / "b.csv").write_text(content)
    tables = Tables(spark, {"account_properties": str(tmp_path)}, text_ids)
    with pytest.raises(Exception, match=rf"/b\.csv.*{complaint}"):
        tables.read("account_properties", ["id_accs"]).collect()


def test_allows_mixed_header_quoting_and_keeps_records_equal_to_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id_accs\nid_accs\n")
    (tmp_path / "b.csv").write_bytes(b'\xef\xbb\xbf"id_accs"\r\nx\r\n')
    (tmp_path / "c.csv").write_text("")
    assert collect_sorted_rows(
        Tables(spark, {"targets": str(tmp_path)}, text_ids=True).read("targets")
    ) == [("id_accs",), ("x",)]


def test_errors_report_missing_inputs_and_columns(spark, tmp_path):
    (tmp_path / "targets.csv").write_text("account\n1\n")
    spark.range(1).write.parquet(f"{tmp_path}/deal_properties.parquet")
    tables = Tables(spark, str(tmp_path))
    with pytest.raises(InputError, match="The input accounts is missing"):
        tables.read("accounts")
    with pytest.raises(
        InputError, match="targets.csv lacks the column.* id_accs; it has: account"
    ):
        tables.read("targets")
    with pytest.raises(
        InputError,
        match="deal_properties.parquet lacks the column.* id_deals, id_props",
    ):
        tables.read("deal_properties")


def test_typed_tables_are_readable_as_job_inputs(spark, data_root, tmp_path):
    source_tables = Tables(spark, str(data_root / "sf0.001"))
    for name in JOB_INPUTS:
        write_csv(source_tables.read(name), f"{tmp_path}/in/{name}.csv")
    profile = load_typed_tables(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert len(profile) == sum(len(SCHEMAS[name]) for name in JOB_INPUTS)
    for name in ("accounts", "account_properties", "targets"):
        assert collect_sorted_rows(
            Tables(spark, f"{tmp_path}/out").read(name)
        ) == collect_sorted_rows(source_tables.read(name))


def test_records_are_parsed_strictly(spark):
    # Synthetic records, deliberately corrupted for this test.
    long_text = 'a""b,\n' * 20_000
    expected_statuses = {
        f'+1,"{long_text}",1E2,TRUE': "ok",
        '2,"NA",,': "ok",
        "id,t,x,b": None,
        **dict.fromkeys(
            [
                "",
                "1,a,1",
                "1,a,1,true,",
                '1,"a,1,true',
                '1,a"b,1,true',
                '1,"a"b,1,true',
            ],
            "malformed",
        ),
        "1,a\nb,1,true": "malformed",
        **dict.fromkeys(
            [
                ",a,1,true",
                " 1,a,1,true",
                "1.0,a,1,true",
                f"{2**63},a,1,true",
                "١,a,1,true",
            ],
            "bad_value",
        ),
        **dict.fromkeys(
            [
                "1,a,1d,true",
                "1,a,1e999,true",
                "1,a,Infinity,true",
                "1,a,1,yes",
                "1,a,1,1",
            ],
            "bad_value",
        ),
    }
    texts = list(expected_statuses)
    records_df = spark.createDataFrame(
        [(n, "a.csv", text) for n, text in enumerate(texts)], SCHEMAS["property_csv"]
    )
    parsed_rows = (
        parse_records(records_df, schema("id long, t string, x double, b boolean"))
        .orderBy("record_no")
        .collect()
    )
    assert {texts[row.record_no]: row.status for row in parsed_rows} == {
        text: s for text, s in expected_statuses.items() if s
    }
    assert [row[-4:] for row in parsed_rows[:2]] == [
        (1, long_text.replace('""', '"'), 100, True),
        (2, None, None, None),
    ]


def test_ingestion_splits_valid_and_quarantined_records(spark, awkward_dir, tmp_path):
    parsed_df = ingest_property_csv(spark, awkward_dir, str(tmp_path))
    raw_df = (
        Tables(spark, awkward_dir)
        .read("property_csv")
        .join(parsed_df.select("record_no", "status"), "record_no")
    )
    outputs = Outputs(spark, str(tmp_path))
    assert collect_sorted_rows(
        outputs.read_table("delivered_properties")
    ) == collect_sorted_rows(parsed_df.filter("status = 'ok'").drop("status"))
    assert collect_sorted_rows(
        outputs.read_table("quarantined_properties")
    ) == collect_sorted_rows(raw_df.filter("status <> 'ok'"))


def test_table_can_be_overwritten_from_itself_and_previous_version_is_archived(
    spark, tmp_path
):
    outputs = Outputs(spark, str(tmp_path))
    original_df = outputs.write_table("numbers", spark.range(2))
    outputs.write_table("numbers", original_df.select((col("id") + 10).alias("id")))
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/numbers")) == [
        (10,),
        (11,),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/_superseded/numbers/*")
    ) == [(0,), (1,)]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    outputs.write_table("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped midway"):
        outputs.write_table(
            "numbers",
            spark.range(9).filter(
                assert_true(col("id") < 8, "stopped midway").isNull()
            ),
        )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/numbers")) == [
        (0,),
        (1,),
    ]


def test_interrupted_table_swap_leaves_previous_version_readable(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    outputs.write_table("targets.parquet", spark.range(2).toDF("id_accs"))
    HadoopPath(spark, f"{tmp_path}/targets.parquet").move_to(
        HadoopPath(spark, f"{tmp_path}/_superseded/targets.parquet/1")
    )
    assert collect_sorted_rows(outputs.read_table("targets.parquet")) == [(0,), (1,)]
    assert collect_sorted_rows(Tables(spark, str(tmp_path)).read("targets")) == [
        (0,),
        (1,),
    ]
