"""Format-preserving pseudonymisation of personally identifiable information (PII).

A pseudonym depends only on the value and a secret, so values map consistently across documents and runs without a
lookup table or a shuffle. Anyone with the secret can restore the original values.
"""

from __future__ import annotations

import re
import warnings
from collections import Counter
from functools import partial
from hashlib import blake2b

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from parcelwise.llm.feistel import Permutation
from parcelwise.llm.identifiers import PATTERN, RULES
from parcelwise.llm.tasks import map_texts, with_struct_fields
from parcelwise.llm.texts import make_struct_array

SECRET_SETTING = "spark.parcelwise.pseudonyms.secret"
INSECURE_DEFAULT_SECRET = "public, for trial runs only"
COUNT_COLUMNS = tuple(f"n_{kind}" for kind in RULES)

_ENCODING_ERROR_HANDLER = "surrogateescape"


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Add the fields of `pseudonyms(text)` as columns, overwriting `text` and any other columns with the same names."""
    return with_struct_fields(docs, pseudonyms("text", secret))


def pseudonyms(text: Column | str, secret: str, restore: bool = False) -> Column:
    """Return a struct column with the full pseudonymised `text` and a replacement count `n_<kind>` per PII type.

    The supported types are email addresses, IBANs, payment cards, social security numbers, phone numbers, IP addresses
    and dates. Only values that pass validation for their type are replaced, always with a different valid value. All
    other bytes are preserved, including invalid UTF-8. Set `restore` to reverse the mapping. A restored date is the
    same day but may be formatted differently, and a number adjacent to other digit groups may be matched starting
    from a different group.

    A null text stays null, with counts of 0. Rows are processed independently, so other columns, duplicate rows and
    empty tables need no special handling.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret")
    result_schema = ", ".join(
        ["text string", *(f"{name} long" for name in COUNT_COLUMNS)]
    )
    return map_texts(
        text,
        partial(_pseudonymise_batch, Pseudonymiser(secret, restore)),
        result_schema,
    )


def get_session_secret(spark: SparkSession) -> str:
    """Return the secret from the session config. If it is unset, warn and fall back to an insecure public default."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        warnings.warn(
            f"{SECRET_SETTING} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return secret or INSECURE_DEFAULT_SECRET


class Pseudonymiser:
    """Replaces PII with pseudonyms, one text at a time."""

    def __init__(self, secret: str, restore: bool = False):
        self._key = blake2b(secret.encode()).digest()
        self._places = -1 if restore else 1

    def replace(self, text: str) -> tuple[str, Counter]:
        parts = []
        counts = Counter()
        last_end = 0
        search_start = 0
        while match := PATTERN.search(text, search_start):
            # A match that fails validation may overlap a valid one, so resume one character after its start.
            search_start = match.start() + 1
            if validated := self._longest_valid(match):
                match, pseudonym = validated
                parts += text[last_end : match.start()], pseudonym
                counts[match.lastgroup] += 1
                last_end = search_start = match.end()
        return "".join([*parts, text[last_end:]]), counts

    def _longest_valid(self, match: re.Match | None) -> tuple[re.Match, str] | None:
        """Trim trailing words until the match is valid. Return it with its pseudonym, or None if no prefix is valid."""
        while match:
            if pseudonym := RULES[match.lastgroup](match[0], self._move):
                return match, pseudonym
            match = PATTERN.match(
                match.string, match.start(), match.start() + max(match[0].rfind(" "), 0)
            )
        return None

    def _move(self, tweak: str, size: int, value: int) -> int:
        return Permutation(self._key, tweak, size).shift(value, self._places)


def _pseudonymise_batch(
    pseudonymiser: Pseudonymiser, texts: pa.Array
) -> pa.StructArray:
    may_contain_pii = pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
    results = [
        pseudonymiser.replace(text.decode(errors=_ENCODING_ERROR_HANDLER))
        for text in texts.filter(may_contain_pii).to_pylist()
    ]

    def merge_results(defaults: pa.Array, values: list) -> pa.Array:
        return pc.replace_with_mask(
            defaults, may_contain_pii, pa.array(values, defaults.type)
        )

    encoded = [text.encode(errors=_ENCODING_ERROR_HANDLER) for text, _ in results]
    pseudonymised = merge_results(texts.cast(pa.binary()), encoded).view(pa.string())
    counts = {
        f"n_{kind}": merge_results(
            pa.repeat(0, len(texts)), [row_counts[kind] for _, row_counts in results]
        )
        for kind in RULES
    }
    return make_struct_array(text=pseudonymised, **counts)
