"""Every address, number, secret and broken text here is made up for the test, or is a published example value."""

from __future__ import annotations

import random
import re
import unicodedata
from datetime import date, datetime
from ipaddress import IPv6Address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from parcelwise.llm.feistel import Permutation
from parcelwise.llm.identifiers import MONTHS
from parcelwise.llm.pseudonyms import (
    SECRET_SETTING,
    Pseudonymiser,
    pseudonymise,
    pseudonyms,
    get_session_secret,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

SECRET = "made up for the test"
FORWARD = Pseudonymiser(SECRET)
BACK = Pseudonymiser(SECRET, restore=True)
VALUES = [
    ("email", "Jo.Doé+7@mail3.example.com"),
    ("email", "Иван.Петров@пример.рф"),
    ("email", "山田太郎@example.jp"),
    ("email", "mary.o'brien@example.org"),
    ("iban", "SC18 SSCB 1101 0000 0000 0000 1497 USD"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "de89 3704 0044 0532 0130 00"),
    ("iban", "DE89370400440532013000"),
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("social_security", "123-45-6789"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "(202) 555 0143"),
    ("phone", "+44 20 7946 0958"),
    ("phone", "+44 (0)20 7946 0958"),
    ("phone", "+49 30 901820"),
    ("phone", "415 555 2671"),
    ("ip_address", "192.0.2.17"),
    ("date", "2020-02-29"),
    ("date", "31.01.1999"),
    ("date", "12/31/1999"),
]


def shape(text: str) -> str:
    placeholders = {"Nd": "9", "Lu": "A", "Ll": "a", "Lo": "字"}
    return "".join(placeholders.get(unicodedata.category(char), char) for char in text)


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1_000])
def test_feistel_network_permutes_any_range(size):
    permutation = Permutation(b"key", "tweak", size)
    outputs = [permutation.apply(value) for value in range(size)]
    assert (
        sorted(outputs)
        == [permutation.apply(output, inverse=True) for output in outputs]
        == list(range(size))
    )
    assert size == 1 or all(
        permutation.shift(value, 1) != value for value in range(size)
    )


@pytest.mark.parametrize(("kind", "value"), VALUES)
def test_pseudonym_is_valid_and_preserves_format(kind, value):
    text = f"See ({value}), or {value}."
    replaced, counts = FORWARD.replace(text)
    assert (
        counts == {kind: 2} and value not in replaced and shape(replaced) == shape(text)
    )
    assert re.fullmatch(r"See \((.+)\), or \1\.", replaced)
    assert BACK.replace(replaced) == (text, counts)
    assert Pseudonymiser("another secret").replace(text)[0] != replaced


@pytest.mark.parametrize(
    "spellings",
    [
        ("4111-1111-1111-1111", "4111111111111111"),
        ("+1 (202) 555-0143", "+12025550143", "202-555-0143"),
        ("JO.DOE@EXAMPLE.ORG", "jo.doe@example.org"),
    ],
)
def test_pseudonym_is_consistent_across_formats(spellings):
    assert (
        len(
            {
                re.sub(r"\W", "", FORWARD.replace(text)[0]).lower()[-10:]
                for text in spellings
            }
        )
        == 1
    )


def test_date_pseudonym_is_consistent_across_formats():
    year, month, day = (
        FORWARD.replace("2023-04-09T13:30")[0].removesuffix("T13:30").split("-")
    )
    assert (
        FORWARD.replace("4/9/2023 09.04.2023")[0]
        == f"{int(month)}/{int(day)}/{year} {day}.{month}.{year}"
    )
    long_dates, _ = FORWARD.replace("April 9, 2023; 9 April 2023")
    assert re.fullmatch(rf"(\w+) {int(day)}, {year}; {int(day)} \1 {year}", long_dates)


@pytest.mark.parametrize(
    ("layout", "language", "case"),
    [
        ("{day} {month} {year}", "English", str.upper),
        ("{month}. {day}, {year}", "short", str.title),
        ("{day}-{month}-{year}", "short", str.upper),
        ("{day} {month} {year}", "French", str.lower),
        ("{day}. {month} {year}", "German", str.title),
        ("{day} de {month} de {year}", "Spanish", str.lower),
    ],
)
def test_preserves_month_name_language_and_case(layout, language, case):
    def format_date(day: date) -> str:
        return layout.format(
            day=day.day, month=case(MONTHS[language][day.month - 1]), year=day.year
        )

    for day in (date(1984, month, 9) for month in (2, 3, 4, 8, 12)):
        assert FORWARD.replace(format_date(day))[0] == format_date(
            date.fromisoformat(FORWARD.replace(str(day))[0])
        )


def test_day_first_date_stays_valid_and_can_be_restored():
    for day in range(13, 32):
        replaced, counts = FORWARD.replace(f"{day}/12/1999")
        assert counts == {"date": 1} and datetime.strptime(replaced, "%d/%m/%Y")
        assert BACK.replace(replaced)[0] in (f"{day}/12/1999", f"12/{day}/1999")


@pytest.mark.parametrize(
    "user", ["иванпетров", "Γιώργος", "łużyńska", "محمدعلي", "山田太郎"]
)
def test_email_local_part_is_pseudonymised_in_any_script(user):
    pseudonym = FORWARD.replace(f"{user}@example.org")[0].partition("@")[0]
    assert (
        sum(old == new for old, new in zip(user, pseudonym, strict=True))
        <= len(user) // 3
    )


def test_detects_email_in_text_without_spaces():
    prefix = "請聯絡" * 30
    email = "jo.doe@example.org"
    suffix = "謝謝"
    assert (
        FORWARD.replace(prefix + email + suffix)[0]
        == prefix + FORWARD.replace(email)[0] + suffix
    )


def test_ipv6_pseudonym_is_consistent_across_formats():
    variants = ["2001:db8::8a2e:370:7334", "2001:0DB8:0000:0000:0000:8A2E:0370:7334"]
    compressed, expanded = replaced = [FORWARD.replace(text)[0] for text in variants]
    assert IPv6Address(compressed) == IPv6Address(expanded) != IPv6Address(variants[0])
    assert [BACK.replace(text) for text in replaced] == [
        (text, {"ipv6_address": 1}) for text in variants
    ]


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("2021 ", "4111 1111 1111 1111", ""),
        ("AB12 ", "4111 1111 1111 1111", ""),
        ("", "BE68 5390 0754 7034", " 2021 A"),
    ],
)
def test_detects_value_when_adjacent_token_breaks_checksum(before, value, after):
    pseudonym, counts = FORWARD.replace(value)
    assert pseudonym != value and FORWARD.replace(before + value + after) == (
        before + pseudonym + after,
        counts,
    )


@pytest.mark.parametrize(
    "words", [("+44 20 7946 0958", "24", "hours"), ("+49 30 901820", "2021-05-06")]
)
def test_phone_match_excludes_trailing_number(words):
    assert FORWARD.replace(" ".join(words))[0] == " ".join(
        FORWARD.replace(word)[0] for word in words
    )


def test_pseudonym_is_stable_when_value_boundary_is_ambiguous():
    assert FORWARD.replace("+49 30 901820 24 hours")[0].startswith(
        FORWARD.replace("+49 30 901820")[0]
    )
    pseudonym = FORWARD.replace("mary.o'brien@example.org")[0]
    assert (
        pseudonym.endswith(FORWARD.replace("brien@example.org")[0])
        and "mary" not in pseudonym
    )


def test_nanp_numbers_stay_valid_and_timestamps_do_not_match_as_cards():
    for number in range(300):
        assert re.fullmatch(
            r"[2-9]\d\d-[2-9]\d\d-\d{4}", FORWARD.replace(f"415-555-{number:04}")[0]
        )
        assert not FORWARD.replace(f"1700000000{number:03} 1700000000000{number:03}")[1]


def test_preserves_ordinal_and_dashed_date_formats():
    ordinal_suffixes = {
        1: "st",
        2: "nd",
        3: "rd",
        21: "st",
        22: "nd",
        23: "rd",
        31: "st",
    }

    def format_date(day: date) -> str:
        ordinal = f"{day.day}{ordinal_suffixes.get(day.day, 'th')}"
        return (
            f"{day:%B} {ordinal}, {day.year}; {ordinal} of {day:%B %Y}; {day:%d-%m-%Y}"
        )

    for day in (date(1990, 12, day_of_month) for day_of_month in range(1, 32)):
        assert FORWARD.replace(format_date(day))[0] == format_date(
            date.fromisoformat(FORWARD.replace(str(day))[0])
        )


def test_pseudonyms_are_one_to_one_and_surrounding_text_is_unchanged(spark):
    rng = random.Random(0)
    fillers = [
        "call",
        "24 hours",
        "2021",
        "(a)",
        "7",
        "日本",
        "No. 12",
        "it's",
        "3.5",
        "A1",
        "-",
    ]
    values = [value for _, value in VALUES if not value.startswith("+49")]
    samples = [
        (f"{rng.choice(fillers)} ", rng.choice(values), f" {rng.choice(fillers)} x")
        for _ in range(1_500)
    ]
    rows = (
        pseudonymise(documents(spark, enumerate(map("".join, samples))), SECRET)
        .orderBy("doc_id")
        .collect()
    )
    mappings = set()
    for (prefix, value, suffix), row in zip(samples, rows):
        assert (
            row.text.startswith(prefix)
            and row.text.endswith(suffix)
            and value not in row.text
        )
        mappings.add((value, row.text[len(prefix) : -len(suffix)]))
    assert len(mappings) == len({pseudonym for _, pseudonym in mappings}) == len(values)


def test_values_failing_validation_are_unchanged():
    text = (
        "4111111111111112 2021-02-29 666-12-3456 1.2.3.256 1.2.3.4.5 0.4111111111111111"
    )
    text += " DE00370400440532013000 a@b 2.0."
    text += " 2023:04:09 2001::1::2 31/13/1999 30 février 2020 1.000.000.000"
    assert FORWARD.replace(text) == (text, {})


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([value for _, value in VALUES])
        | st.text("019 .-/+@(aZ_ßİ日", max_size=12)
    )
)
def test_preserves_character_classes_and_punctuation_in_mixed_text(parts):
    text = "".join(parts)
    assert re.sub("9+", "9", shape(FORWARD.replace(text)[0])) == re.sub(
        "9+", "9", shape(text)
    )


def test_rows_are_pseudonymised_consistently_and_can_be_restored(spark):
    card = "4111111111111111"
    texts = [*EDGE_CASE_TEXTS, card, card, f"{prose(1, 250_000)} {card}"]
    result_df = pseudonymise(
        add_conflicting_columns(
            documents(spark, [(None, text) for text in texts]), "n_card", "row"
        ),
        SECRET,
    )
    rows = result_df.withColumn(
        "restored", pseudonyms("text", SECRET, restore=True)["text"]
    ).collect()
    assert [row.text for row in rows] == [
        text and text.replace(card, FORWARD.replace(card)[0]) for text in texts
    ]
    expected = [(text, card in (text or ""), "clash") for text in texts]
    assert [(row.restored, row.n_card, row.row) for row in rows] == expected
    assert pseudonymise(documents(spark, []), SECRET).collect() == []


def test_preserves_invalid_utf8_bytes(spark):
    card = "4111111111111111"
    invalid_utf8_df = spark.range(1).select(
        lit(b"\xff " + card.encode()).cast("string").alias("text")
    )
    replaced = (
        pseudonymise(invalid_utf8_df, SECRET)
        .select(col("text").cast("binary"))
        .first()[0]
    )
    assert replaced == b"\xff " + FORWARD.replace(card)[0].encode()


def test_missing_secret_raises_or_warns(spark):
    with pytest.raises(ValueError, match="secret"):
        pseudonyms("text", "")
    with pytest.warns(UserWarning, match=SECRET_SETTING):
        get_session_secret(spark.newSession())
