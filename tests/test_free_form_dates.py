from __future__ import annotations

from datetime import date
from unicodedata import normalize

from parcelwise.plans.features.opportunities import parse_free_form_dates
from tests.support import run_reference_sql, write_tables

APRIL_NINTH = date(2023, 4, 9)
APRIL_NINTH_VARIANTS = [
    "April 9th, 2023",
    "Sun, 09 Apr 2023 13:30:00 +0200",
    "9-APR-23",
    "9 de abril de 2023",
    "mar. 9 avril 2023",
    "9. April 2023",
    "9 kwietnia 2023",
    "9 апреля 2023 г.",
    "2023. április 9.",
    "2023年4月9日",
    "٢٠٢٣/٠٤/٠٩",
    "20230409",
    "2023-04-09T13:30:00.250Z",
    "2023/4/9 1:30 p.m.",
    "9 أبريل 2023",
    "9 अप्रैल 2023",
    "2023년 4월 9일",
    normalize("NFD", "2023년 4월 9일"),
    "Sunday,\u00a0 APRIL 9, 2023 at 1:51 AM",
    "9 de abr. de 2023",
    "9 NİSAN 2023",
    "2023. a\u0301prilis 9.",
    " 4/9/2023",
    "4-9-23",
    "2023-04-09T23:30:00 EST",
    "Sun Apr 9 10:00:00 CEST 2023",
    "9 April 2023 at 3pm GMT+2",
    "2023-04-09T00:30:00+02:00[Europe/Paris]",
]
INVALID_DATES = [
    "",
    "tbd",
    "2023-02-30",
    "31 June 2020",
    "April 9",
    "12",
    "1/2/3/4",
    "9" * 40,
]
INVALID_DATES += [
    "9 Aprl 2023",
    "9 Appril 2023",
    "not set 2021",
    "ref 4711",
    "4711",
    "lot 4 2023",
    "may slip 2023",
]
INVALID_DATES += [
    "week 53 2021",
    "Q1 May 2021",
    "April May 2021",
    "next Sunday",
    "Monday 2021",
    "未定",
    "3 days ago",
]
DAYS = {
    **dict.fromkeys(APRIL_NINTH_VARIANTS, APRIL_NINTH),
    **dict.fromkeys(["9.4.2023", "09-04-2023", "10:00 Sept 4 2023"], date(2023, 9, 4)),
    "13.4.2023": date(2023, 4, 13),
    "4.4.69": date(1969, 4, 4),
    "25/12/68": date(2068, 12, 25),
    "3. desember 2023": date(2023, 12, 3),
    "le 1er février 1850": date(1850, 2, 1),
    "Mar 5 2023": date(2023, 3, 5),
}
PERIODS = {
    **dict.fromkeys(
        ["Februar 2024", "2024-02", "2024年2月"], ("2024-02-01", "2024-02-29")
    ),
    "2023 Q3": ("2023-07-01", "2023-09-30"),
    "2nd quarter 2021": ("2021-04-01", "2021-06-30"),
    "H2 2021": ("2021-07-01", "2021-12-31"),
    "week 1 2020": ("2019-12-30", "2020-01-05"),
    "mid 2020": ("2020-05-01", "2020-08-31"),
    "2020": ("2020-01-01", "2020-12-31"),
}
EXPECTED_PARSES = {
    **{text: ("ok", day, day) for text, day in DAYS.items()},
    **{
        text: ("period", *map(date.fromisoformat, date_range))
        for text, date_range in PERIODS.items()
    },
    None: ("missing", None, None),
    **dict.fromkeys(INVALID_DATES, ("unreadable", None, None)),
}


def test_parses_dates_across_formats_and_locales(spark, tmp_path):
    date_strings = list(EXPECTED_PARSES)
    deals = [
        {"id_deals": deal_id, "closedate": text}
        for deal_id, text in enumerate(date_strings)
    ]
    data_dir = write_tables(
        tmp_path, opportunities=deals[:5], branch_opportunities=deals[5:]
    )
    rows = parse_free_form_dates(spark, data_dir).collect()
    assert (
        len(rows) == 3 * len(deals)
        and sum(row.source_table == "opportunities" for row in rows) == 15
    )
    assert {
        date_strings[row.id_deals]: row[-3:]
        for row in rows
        if row.date_column == "closedate"
    } == EXPECTED_PARSES


def test_preserves_dates_parsed_by_fixed_formats(spark, awkward_dir):
    rows = (
        parse_free_form_dates(spark, awkward_dir)
        .filter("source_table = 'opportunities'")
        .collect()
    )
    expected = [
        row
        for row in run_reference_sql(awkward_dir, "deal_date_parts").to_pylist()
        if row["status"] == "ok"
    ]
    assert {
        (row.id_deals, row.date_column, row.parsed_date)
        for row in rows
        if row.status == "ok"
    } >= {(row["id_deals"], row["date_column"], row["parsed_date"]) for row in expected}
