"""Free-form date parsing, supporting any component order, multilingual month names and approximate periods.

Text is tokenised into numbers and a single named month or period. Each number's role is inferred from how many
numbers there are and which one has four digits. An unrecognised word makes the whole text unparseable. Nothing is
inferred from the current date, so results are deterministic.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    date_add,
    forall,
    get,
    length,
    lit,
    lower,
    make_date,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    str_to_map,
    struct,
    to_csv,
    transform,
    translate,
    trunc,
    try_element_at,
    weekofyear,
    when,
)

# If two languages use the same name for different months, the one listed first takes precedence.
LANGUAGES = (
    *("en", "es", "fr", "de", "pt", "it", "nl", "no", "sv", "da", "fi"),
    *("pl", "cs", "ro", "hu", "tr", "ru", "uk", "el", "ar", "hi"),
)

# Common spellings of months that the locale data may lack.
EXTRA_MONTH_NAMES = {
    "सितम्बर": 9,
    "सितंबर": 9,
    "अक्टूबर": 10,
    "नवम्बर": 11,
    "नवंबर": 11,
    "दिसम्बर": 12,
    "दिसंबर": 12,
}

# Ordinal suffixes, articles, prepositions and date unit words that may appear next to a day number.
DAY_WORDS = "st nd rd th er º o the on at le el il am den um à alle las 日 일".split()

# Words that are also allowed next to a month or year with no day.
LINKING_WORDS = "of in de del г года r roku 年 月 년 월".split()

# Start month of each approximate part of a year.
PARTS_OF_YEAR = {"early": 1, "mid": 5, "late": 9}

# Two-digit years below this map to the 2000s, all others to the 1900s.
CENTURY_PIVOT = 69

# The zeros of the Arabic-Indic, Persian, Devanagari and full-width digits.
_UNICODE_ZERO_DIGITS = "٠۰०０"
# Diacritics that are often omitted: accents, Arabic vowel and hamza marks, and the Devanagari nukta.
_OPTIONAL_MARKS = r"[\x{300}-\x{36F}\x{64B}-\x{65F}\x{93C}]"
_WORD = r"[\p{L}\p{M}]+"
# A time zone is an abbreviation (EST, CEST, MEZ) or a name (Europe/Paris), and may be followed by an offset.
_ZONE = r"(?:(?!sept|o[ck]t|out|ott|set|m[ar]+t|aout)[a-z]{1,3}t|utc|z|mes?z|msk|[a-z]+/[a-z_/]+)\b"
_TIME_OF_DAY = (
    r"((?<=\d)t)?(?<!\d)\d{1,2}(:\d\d(:\d\d([.,]\d+)?)?|(?=\s*[ap]\.?m\b))\s*([ap]\.?m\b\.?)?"
    rf"\s*({_ZONE})?\s*([+-]\d\d?(:?\d\d)?)?(\s*[(\[]{_ZONE}[)\]])?"
)
# Numbered periods of a year. The number is in capture group 1 or 2.
_PERIODS = {
    "half": r"(?<!\p{L})h([12])(?!\d)|(?<!\d)([12])(?:st|nd) half",
    "quarter": r"(?<!\p{L})q([1-4])(?!\d)|(?<!\d)([1-4])(?:st|nd|rd|th) quarter",
    "week": r"(?<!\p{L})(?:week|wk|[ck]?w) ?(\d\d?)(?!\d)|(?<!\d)(\d\d?)(?:st|nd|rd|th) week",
}


def load_calendar_names(
    spark: SparkSession, languages: Sequence[str] = LANGUAGES
) -> tuple[dict[str, int], set[str]]:
    """Load a mapping of month names to numbers, and the set of weekday names, from Spark's locale data."""
    month_start = struct(make_date(lit(2000), col("id").cast("int"), lit(1)))

    def format_names(date_format: str) -> Column:
        formatted = (
            to_csv(month_start, {"dateFormat": date_format, "locale": language})
            for language in languages
        )
        return transform(
            array(*formatted), lambda text: _words(normalise_date_text(text))
        )

    # The first days of the twelve months cover all seven weekdays.
    rows = (
        spark.range(1, 13, numPartitions=1)
        .select("id", format_names("LLLL MMMM MMM"), format_names("EEEE EEE"))
        .collect()
    )
    months = dict(EXTRA_MONTH_NAMES)
    for language_index in range(len(languages)):
        for month_number, names, _ in rows:
            for name in names[language_index]:
                months.setdefault(name, month_number)
    return months, {
        name for _, _, weekdays in rows for names in weekdays for name in names
    }


def normalise_date_text(text: Column) -> Column:
    """Lowercase the text, convert digits to ASCII, collapse whitespace, and strip diacritics and any time of day."""
    char_map = {
        chr(ord(zero) + digit): str(digit)
        for zero in _UNICODE_ZERO_DIGITS
        for digit in range(10)
    } | {"ı": "i"}
    letters = (
        chr(code) for code in range(0xC0, 0x980) if chr(code) == chr(code).lower()
    )
    char_map |= {
        letter: decomposed[0]
        for letter in letters
        if len(decomposed := unicodedata.normalize("NFD", letter)) > 1
    }
    folded = regexp_replace(
        translate(lower(text), "".join(char_map), "".join(char_map.values())),
        _OPTIONAL_MARKS,
        "",
    )
    return regexp_replace(regexp_replace(folded, r"[\s\p{Z}]+", " "), _TIME_OF_DAY, " ")


def extract_date_tokens(text: Column) -> Column:
    """Extract any numbered periods and the remaining `numbers` and `words` from `normalise_date_text` output."""
    remaining_text = regexp_replace(text, "|".join(_PERIODS.values()), " ")
    periods = (
        concat(regexp_extract(text, pattern, 1), regexp_extract(text, pattern, 2))
        .try_cast("int")
        .alias(name)
        for name, pattern in _PERIODS.items()
    )
    return struct(
        *periods,
        regexp_extract_all(remaining_text, lit(r"\d+"), 0).alias("numbers"),
        _words(remaining_text).alias("words"),
    )


def classify_date_words(
    words: Column, months: Mapping[str, int], weekdays: Iterable[str]
) -> Column:
    """Return a struct with the `month` or `part` of a year that the words name.

    The `suit_day` and `suit_period` flags indicate whether all the words are valid for a single day or for a period.
    """
    part_of_year = _lookup_last_match(words, PARTS_OF_YEAR)
    content_words = F.filter(words, lambda word: ~_is_known_word(word, LINKING_WORDS))
    month_candidates = F.filter(
        content_words, lambda word: ~_is_known_word(word, [*DAY_WORDS, *weekdays])
    )

    def is_empty_or_single_match(
        candidates: Column, vocabulary: Iterable[str]
    ) -> Column:
        return (size(candidates) <= 1) & forall(
            candidates, lambda word: _is_known_word(word, vocabulary)
        )

    return struct(
        coalesce(
            _lookup_last_match(month_candidates, months),
            _lookup_last_match(words, months),
        ).alias("month"),
        part_of_year.alias("part"),
        is_empty_or_single_match(month_candidates, months).alias("suit_day"),
        is_empty_or_single_match(content_words, [*months, *PARTS_OF_YEAR]).alias(
            "suit_period"
        ),
    )


def resolve_date_range(tokens: Column, word_info: Column) -> Column:
    """Resolve the output of `extract_date_tokens` and `classify_date_words` to a date range.

    Returns a struct with the start date (`first`) and the length in `months` and `days`.
    A numeric date ending in the year is parsed month-first, falling back to day-first if that is invalid.
    Week numbers follow ISO 8601. A standalone number is treated as a year only from 1900 to 2099.
    """
    first, second, third = (get(tokens["numbers"], position) for position in range(3))
    number_count = size(tokens["numbers"])
    month = word_info["month"]
    one = lit(1)
    is_year_first = length(first) == 4
    year = when(is_year_first, first).otherwise(second)
    day_or_month = when(is_year_first, second).otherwise(first)
    year_last_date = coalesce(
        _try_make_date(third, first, second), _try_make_date(third, second, first)
    )
    compact_date = _try_make_date(
        first.substr(1, 4), first.substr(5, 2), first.substr(7, 2)
    )
    exact_date = (
        when(
            month.isNotNull(),
            when(number_count == 2, _try_make_date(year, month, day_or_month)),
        )
        .when(
            number_count == 3,
            when(is_year_first, _try_make_date(first, second, third)).otherwise(
                year_last_date
            ),
        )
        .when((number_count == 1) & (length(first) == 8), compact_date)
    )
    # Start month of each period, keyed by its length in months.
    start_months = {
        1: month,
        3: tokens["quarter"] * 3 - 2,
        4: word_info["part"],
        6: tokens["half"] * 6 - 5,
    }
    period_count = size(array_compact(array(tokens["week"], *start_months.values())))
    is_numeric_month = (period_count == 0) & (number_count == 2) & (length(year) == 4)
    period = when(
        is_numeric_month,
        _make_date_range(_try_make_date(year, day_or_month, one), months=1),
    )
    period = period.when(
        (period_count > 1)
        | (number_count != 1)
        | (~is_year_first & tokens["quarter"].isNull()),
        None,
    )
    for months, start_month in start_months.items():
        period = period.when(
            start_month.isNotNull(),
            _make_date_range(_try_make_date(first, start_month, one), months=months),
        )
    period = period.when(
        tokens["week"].isNotNull(),
        _make_date_range(_iso_week_start(first, tokens["week"]), days=7),
    )
    period = period.when(
        first.rlike("^(19|20)"),
        _make_date_range(_try_make_date(first, one, one), months=12),
    )
    is_exact_date = (
        word_info["suit_day"]
        & coalesce(*(tokens[name] for name in _PERIODS)).isNull()
        & exact_date.isNotNull()
    )
    return when(is_exact_date, _make_date_range(exact_date, days=1)).when(
        word_info["suit_period"], period
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _is_known_word(word: Column, vocabulary: Iterable[str]) -> Column:
    spellings = {
        unicodedata.normalize(form, term)
        for term in vocabulary
        for form in ("NFC", "NFD")
    }
    return array_contains(
        _words(normalise_date_text(lit(" ".join(sorted(spellings))))), word
    )


def _lookup_last_match(words: Column, word_to_number: Mapping[str, int]) -> Column:
    """Look up the last matching word, since a weekday precedes the month and may match a month name, as `mar` does."""
    lookup = str_to_map(
        lit(",".join(f"{word}:{number}" for word, number in word_to_number.items()))
    )
    matches = array_compact(transform(words, lambda word: try_element_at(lookup, word)))
    return try_element_at(matches, lit(-1)).cast("int")


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    century = (
        when(length(year) != 2, "")
        .when(year < str(CENTURY_PIVOT), "20")
        .otherwise("19")
    )
    iso_text = concat(
        century, year, lit("-"), month.cast("string"), lit("-"), day.cast("string")
    )
    return when(year.rlike(r"^(?!0000)(\d\d)?\d\d$"), iso_text.try_cast("date"))


def _iso_week_start(year: Column, week: Column) -> Column:
    first_week_date = _try_make_date(year, lit(1), lit(4))
    monday = date_add(trunc(first_week_date, "week"), 7 * (week - 1))
    return when(weekofyear(monday) == week, monday)


def _make_date_range(start_date: Column, months: int = 0, days: int = 0) -> Column:
    return struct(
        start_date.alias("first"), lit(months).alias("months"), lit(days).alias("days")
    )
