from __future__ import annotations

from parcelwise.plans.recommend.renumbering import Renumbering
from parcelwise.sources.tables import Tables
from tests.support import collect_sorted_rows, write_tables


def test_renumbering_scans_source_table_once(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Tables.read

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_with_row_count(tables, name, columns=None):
        df = original_read(tables, name, columns)
        return (
            df.mapInArrow(count_rows, df.schema)
            if name == "opportunities" and tables.text_ids
            else df
        )

    monkeypatch.setattr(Tables, "read", read_with_row_count)
    data_dir = write_tables(
        tmp_path, opportunities=[{"id_deals": key} for key in (9, 10, 200)]
    )
    renumbering = Renumbering(Tables(spark, data_dir), "text", "targets")
    assert rows_read.value == 3
    renumbered_df = renumbering.tables.read("opportunities", ["id_deals"]).selectExpr(
        "id_deals AS number", "id_deals"
    )
    assert [
        key for _, key in collect_sorted_rows(renumbering.restore(renumbered_df))
    ] == ["10", "200", "9"]
