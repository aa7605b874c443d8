"""A small set of input tables, made up for the tests, in which nearly everything that may be odd is odd."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta, timezone

from parcelwise.sources.schemas import (
    ACCOUNT_COUNTS,
    ACCOUNT_FLAGS,
    PROPERTY_MEASURES,
    SCHEMAS,
)

START = datetime(2023, 11, 30, 23, 30, tzinfo=timezone.utc)
TEXTS = [
    "Fund",
    "fund",
    "Fund ",
    "",
    "a.b`c'd\"e\\f",
    "Société",
    "😀",
    "NA",
    "line\r\nbreak",
    None,
]
CODES = [
    "County 1",
    "county 2",
    "County  +02 ",
    "County -3",
    "County 4b",
    "County 258",
    "County 1234567890",
    "",
    None,
]
DATES = [
    "2016-02-15",
    " 2020-02-29 ",
    "2021-02-29",
    "4/9/2023",
    "13/1/2020",
    "2023-04-09T23:59:59",
    "0001-01-01",
]
DATES += [
    "2023-04-09 24:00:00",
    "1582-10-10",
    "0000-01-01",
    "2023-04-09\n",
    "tbd",
    "",
    None,
]
MEASURES = [0.0, -0.0, -1.0, -0.5, -20.0, math.nan, math.inf, -math.inf, None]
CAMPAIGNS = ["a/b", "A/B", "..", "", "x" * 300, "100% _new_", "nobody", None]
BROKEN_RECORDS = ["", ",", '1,"open', '1,a"b', "1,a\nb"]
BROKEN_FIELDS = [
    "yes",
    " 7",
    "1e999",
    "1d",
    "Infinity",
    "99999999999999999999",
    "+5",
    "1E2",
    "TRUE",
    "",
    "N/A",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice
    account_ids = range(-20, 70)
    property_ids = range(-10, 110)
    deal_ids = range(-5, 45)

    def random_timestamp() -> datetime:
        return START + timedelta(
            days=choice([0, 1, 30, 31, 60]), microseconds=choice([0, 0, 1])
        )

    def make_account(
        key: int, investor_types: list[str | None] = TEXTS, scale: int = 1
    ) -> dict:
        row = {"id_accs": key, "investor_type": choice(["Fund"] * 20 + investor_types)}
        if key % 13:
            row |= {
                name: (i < 5) != (rng.random() < 0.06)
                for i, name in enumerate(ACCOUNT_FLAGS)
            }
            row |= {
                name: 0 if key % 4 == 0 else rng.randrange(-1, 40) * scale
                for name in ACCOUNT_COUNTS[1:]
            }
            row["active_deals"] = 3 * scale
        return {
            name: value
            for name, value in row.items()
            if name == "id_accs" or rng.random() > 0.03
        }

    def make_property(key: int) -> dict:
        row = {
            "market": choice(CODES),
            "county": choice(CODES),
            "city": choice(["City 7", "City 007", "City", None]),
        }
        row |= {name: choice(TEXTS) for name in ("region__c", "class", "sale_status")}
        row |= {
            "building_status": choice(["Up", "NotDefined", None]),
            "portfolio": choice([True, False, None]),
        }
        row |= {
            name: choice(MEASURES + [rng.uniform(1, 500)] * 15)
            for name in PROPERTY_MEASURES
        }
        row |= {
            "id_props": key,
            "property_type_1": choice(["Other", "other", "Plot", None]),
            "year_built": 1990,
        }
        if row["property_type_1"] == "Plot":
            row |= dict.fromkeys(["num_floors", "occupancy_rate"])
        return row | {"size_units": 3, "price_per_unit": choice(MEASURES)}

    def make_deal(key: int) -> dict:
        row = {
            name: choice(DATES)
            for name in ("closedate", "date_closed", "accounting_date")
        }
        row |= {
            name: choice(TEXTS)
            for name in ("deal_type", "property_group", "property_type")
        }
        row |= {
            "fiscalquarter": choice([1, 2, 10, -1, None]),
            "deal_update_flag": choice([True, False, None]),
        }
        return row | {
            "id_deals": key,
            "platform": "Desk",
            "best_initial_bid": choice(MEASURES + [1e6, 250.5]),
        }

    def make_csv_records(table: str, rows: list[dict]) -> list[dict]:
        columns = SCHEMAS[table].names
        records = [",".join(columns), *BROKEN_RECORDS]
        for row in rows:
            fields = [
                None if row.get(name) in (math.inf, -math.inf) else row.get(name)
                for name in columns
            ]
            if rng.random() < 0.5:
                fields[rng.randrange(len(fields))] = choice(BROKEN_FIELDS)
            buffer = io.StringIO()
            csv.writer(
                buffer, quoting=choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            ).writerow(fields)
            records.append(buffer.getvalue().removesuffix("\r\n"))
        return [
            {"record_no": i, "file_name": "a.csv", "csv_text": text}
            for i, text in enumerate(records)
        ]

    def random_foreign_key(ids: range) -> int | None:
        return choice([*ids, *[ids[3]] * 10, 999, 999, None, None])

    def add_timestamps(row: dict, column: str) -> dict:
        return row | {
            column: choice([random_timestamp()] * 5 + [None]),
            "received_at": random_timestamp(),
        }

    def make_account_change(change_id: int) -> dict:
        key = rng.randrange(55, 85)
        deleted = rng.random() < 0.25
        row = (
            {"id_accs": key}
            if deleted
            else make_account(key, ["Unseen"] * 5 + TEXTS, scale=2)
        )
        return row | {
            "change_id": change_id,
            "changed_at": random_timestamp(),
            "deleted": deleted,
        }

    properties = [make_property(key) for key in property_ids[:-8]]
    links = [
        add_timestamps(
            {
                "id": i,
                "id_deals": random_foreign_key(deal_ids),
                "id_props": random_foreign_key(property_ids),
            },
            "linked_at",
        )
        for i in range(250)
    ]
    purchases = [
        add_timestamps(
            {
                "id_accs": random_foreign_key(account_ids),
                "id_props": random_foreign_key(property_ids),
            },
            "acquired_at",
        )
        for _ in range(200)
    ]
    changes = [make_account_change(change_id) for change_id in range(70)]
    requests = [
        {
            "id_accs": random_foreign_key(account_ids),
            "campaign": choice(CAMPAIGNS),
            "requested_at": random_timestamp(),
        }
        for _ in range(50)
    ]
    return {
        "accounts": [make_account(key) for key in account_ids] + [{"id_accs": 2**62}],
        "properties": properties
        + [properties[5] | {"id_props": key} for key in property_ids[-8:]],
        "opportunities": [make_deal(key) for key in deal_ids]
        + [make_deal(500) | {"deal_type": "Never linked"}],
        "account_properties": purchases + purchases[:60] + purchases[:2] * 13,
        "deal_properties": links + links[:20],
        "targets": [{"id_accs": random_foreign_key(account_ids)} for _ in range(16)]
        + [{"id_accs": 2**62}, {"id_accs": None}],
        "campaign_targets": [
            row | {"id_accs": 999} if row["campaign"] == "nobody" else row
            for row in requests * 2
        ],
        "account_changes": changes + changes[:10],
        "opportunity_csv": make_csv_records(
            "opportunities",
            [make_deal(choice([*deal_ids[:20], 999])) for _ in range(40)],
        ),
        "property_csv": make_csv_records(
            "properties", [make_property(rng.randrange(95, 125)) for _ in range(60)]
        ),
    }
