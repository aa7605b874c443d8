"""PII formats: detection, validation and format-preserving pseudonymisation.

Each rule takes the matched text and `move`, a keyed permutation of the integers below a bound. It returns another valid
value of the same type, or None if the text is invalid. Separators and letter case are preserved but do not affect the
permutation, so differently formatted versions of a value get the same pseudonym.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from ipaddress import IPv6Address
from math import prod
from string import ascii_lowercase, digits

PermuteFn = Callable[[str, int, int], int]

MONTHS = {
    "English": "january february march april may june july august september october november december".split(),
    "short": "jan feb mar apr may jun jul aug sep oct nov dec".split(),
    "French": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split(),
    "German": "januar februar märz april mai juni juli august september oktober november dezember".split(),
    "Spanish": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split(),
}
FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()

# Valid card number lengths, keyed by a regex for the card network's two-digit prefix.
CARD_LENGTHS = {
    "2[2-7]|5[1-5]": (16,),
    "3[47]": (15,),
    "3[0689]": (14, 16),
    "4.": (13, 16, 19),
    "35|5[06-8]|6.": (16, 17, 18, 19),
}
# European IBAN lengths. IBANs from other countries have no exact length check, but must be uppercase.
IBAN_LENGTHS = {
    entry[:2]: int(entry[2:])
    for entry in """ad24 at20 be16 bg22 ch21 cy28 cz24 de22 dk18 ee20 es24 fi18 fr27 gb22 gi23 gr27 hr21 hu28 ie22 is26
    it27 li21 lt20 lu20 lv21 mc27 mt31 nl18 no15 pl28 pt25 ro24 se24 si19 sk24 sm27 tr26""".split()
}
# One- and two-digit calling codes, keyed by (min, max) national number length. All other codes have three digits.
CALLING_CODES = {
    (6, 11): "39 49",
    (7, 12): "43 46 62 95",
    (8, 8): "45 47 53 65",
    (8, 10): "20 32 36 51 57 60 63 64 66 82 84",
    (9, 9): "27 31 33 34 40 41 48 56 61 93 94",
    (9, 10): "44 92",
    (10, 10): "1 7 30 58 90 91 98",
    (9, 11): "52 54 55 81 86",
}
OTHER_PHONE_DIGITS = 6, 10

_PHONE_DIGITS = {
    code: lengths for lengths, codes in CALLING_CODES.items() for code in codes.split()
}
_ORDINAL_ENDING = "(?i:st|nd|rd|th)"
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


def _permute_email(text: str, move: PermuteFn) -> str:
    """Permute an email address, preserving the top-level domain. The same host always gets the same pseudonym.

    The part after an apostrophe is permuted separately, since the prefix may be an article rather than a name.
    """
    user, _, domain = text.rpartition("@")
    host, _, tld = domain.rpartition(".")
    prefix, user = re.fullmatch("(.*['’]|)(.*)", user).groups()
    parts = ("before", prefix), ("user", user), ("host", host)
    prefix, user, host = (
        _replace_symbols(part, _permute_symbols(_extract_symbols(part), tweak, move))
        for tweak, part in parts
    )
    return f"{prefix}{user}@{host}.{tld}"


def _permute_iban(text: str, move: PermuteFn) -> str | None:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""

    def compute_check_digits(country: str, account: str) -> str:
        return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in f'{account}{country}00')) % 97:02}"

    symbols = _extract_symbols(text)
    country, account = symbols[:2], symbols[4:]
    is_well_formed = (
        len(symbols) == IBAN_LENGTHS[country]
        if country in IBAN_LENGTHS
        else len(symbols) >= 15 and text.isupper()
    )
    if not is_well_formed or symbols[2:4] != compute_check_digits(country, account):
        return None
    account = _permute_symbols(account, f"iban {country}", move)
    return _replace_symbols(
        text, country + compute_check_digits(country, account) + account
    )


def _permute_card_number(text: str, move: PermuteFn) -> str | None:
    """Permute a card number, preserving the two-digit network prefix and recomputing the Luhn check digit."""

    def compute_check_digit(payload: str) -> str:
        weighted = (
            int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload))
        )
        return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)

    number = _extract_symbols(text)
    matches_network = any(
        re.match(prefix, number) and len(number) in lengths
        for prefix, lengths in CARD_LENGTHS.items()
    )
    if not matches_network or number[-1] != compute_check_digit(number[:-1]):
        return None
    payload = number[:2] + _permute_symbols(number[2:-1], f"card {number[:2]}", move)
    return _replace_symbols(text, payload + compute_check_digit(payload))


def _permute_ssn(text: str, move: PermuteFn) -> str | None:
    def is_valid(number: str) -> bool:
        return (
            "000" < number[:3] < "900"
            and number[:3] != "666"
            and number[3:5] != "00"
            and number[5:] != "0000"
        )

    if not is_valid(number := _extract_symbols(text)):
        return None
    while not is_valid(number := _permute_symbols(number, "social security", move)):
        pass
    return _replace_symbols(text, number)


def _permute_phone_number(text: str, move: PermuteFn) -> str | None:
    """Permute a phone number, preserving the calling code and any `(0)`. Valid North American numbers stay valid.

    For variable-length numbers, each digit beyond the minimum length is keyed on the preceding digits. This keeps the
    pseudonym stable even if unrelated trailing digits are matched as part of the number.
    """
    international, trunk, national = text.partition("(0)")
    number = _extract_symbols(international + national)
    code = next(
        (number[:size] for size in (1, 2) if number[:size] in _PHONE_DIGITS), number[:3]
    ) * (text[0] == "+")
    (min_len, max_len), national_digits = (
        _PHONE_DIGITS.get(code or "1", OTHER_PHONE_DIGITS),
        number[len(code) :],
    )
    if (
        not min_len <= len(national_digits) <= max_len
        or trunk
        and _extract_symbols(international) != code
    ):
        return None

    def has_valid_prefix(value: str) -> bool:
        return (
            value[0] > "1" and value[3] > "1" if code in ("", "1") else value[0] != "0"
        )

    tweak = f"phone {code or 1}"
    head = national_digits[:min_len]
    while has_valid_prefix(
        head := _permute_symbols(head, tweak, move)
    ) != has_valid_prefix(national_digits):
        pass
    tail = _permute_symbols_chained(
        national_digits[min_len:], tweak, national_digits[:min_len], head, move
    )
    return _replace_symbols(text, code + _extract_symbols(trunk) + head + tail)


def _permute_symbols_chained(
    symbols: str, tweak: str, original: str, permuted: str, move: PermuteFn
) -> str:
    """Permute each symbol keyed on its original and permuted prefixes, sorted so the inverse gets the same tweak."""
    for symbol in symbols:
        original, permuted = original + symbol, permuted + _permute_symbols(
            symbol, " ".join([tweak, *sorted([original, permuted])]), move
        )
    return permuted[len(permuted) - len(symbols) :]


def _permute_ipv4_address(text: str, move: PermuteFn) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = [int(part) for part in text.split(".")]
    domains = [_OCTETS_BY_WIDTH[len(part)] for part in text.split(".")]
    if any(octet not in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, _permute_mixed_radix(octets, domains, "ip address", move)))


def _permute_ipv6_address(text: str, move: PermuteFn) -> str | None:
    """Permute an IPv6 address, preserving the first group, zero groups and each group's significant digit count."""
    try:
        IPv6Address(text)
    except ValueError:
        return None
    groups = text.split(":")
    widths = {
        i: width
        for i, group in enumerate(groups)
        if i and (width := len(group.lstrip("0")))
    }
    domains = [range(16 ** (width - 1), 16**width) for width in widths.values()]
    for i, value in zip(
        widths,
        _permute_mixed_radix(
            [int(groups[i], 16) for i in widths], domains, "ipv6", move
        ),
    ):
        groups[i] = f"{value:0{len(groups[i])}x}"
    return _match_case(text, ":".join(groups).lower())


def _permute_date(text: str, move: PermuteFn) -> str | None:
    """Map a date to another between 1900 and 2099, preserving its format and language.

    Dotted dates are parsed day-first. Ambiguous dates are parsed month-first with slashes and day-first with dashes.
    """
    stripped, is_ordinal = re.subn(f"(?<=[0-9]){_ORDINAL_ENDING}", "", text)
    tokens = re.split(r"( de | DE | of | OF |[-/., ]+)", stripped)
    has_slashes = tokens[1] == "/"
    has_dashes = tokens[1] == "-" and tokens[2].isdigit()
    month_first = (
        tokens[0].isalpha()
        or has_slashes
        and int(tokens[0]) <= 12
        or has_dashes
        and int(tokens[2]) > 12
    )
    order = "ymd" if re.match("[0-9]{4}", text) else "mdy" if month_first else "dmy"
    fields = dict(zip(order, tokens[::2]))
    # Among languages that share a month name, only German puts a dot after the day.
    languages = [
        MONTHS["German"] * (order == "dmy" and "." in tokens[1]),
        *MONTHS.values(),
    ]
    month_names = next(
        (names for names in languages if fields["m"].lower() in names), None
    )
    try:
        month = (
            month_names.index(fields["m"].lower()) + 1
            if month_names
            else int(fields["m"])
        )
        dt = date(int(fields["y"]), month, int(fields["d"]))
    except ValueError:
        return None
    dt = date.fromordinal(
        FIRST_DAY + move("date", LAST_DAY - FIRST_DAY + 1, dt.toordinal() - FIRST_DAY)
    )
    if has_slashes and order == "dmy" and dt.day <= 12:
        order = "mdy"
    if has_dashes and order == "mdy" and dt.day <= 12:
        order = "dmy"
    width = 1 if month_names else min(len(fields["m"]), len(fields["d"]))
    month = (
        _match_case(fields["m"], month_names[dt.month - 1])
        if month_names
        else f"{dt.month:0{width}}"
    )
    suffix = (
        {1: "st", 2: "nd", 3: "rd"}.get(dt.day % 10 * (dt.day // 10 != 1), "th")
        if is_ordinal
        else ""
    )
    day = f"{dt.day:0{width}}{suffix.upper() if text.isupper() else suffix}"
    tokens[::2] = ({"y": str(dt.year), "m": month, "d": day}[field] for field in order)
    return "".join(tokens)


def _match_case(reference: str, word: str) -> str:
    return (
        word.upper()
        if reference.isupper()
        else word.capitalize() if reference[0].isupper() else word
    )


def _fold_case(symbol: str) -> str:
    """Lowercase a symbol only if uppercasing the result restores the original."""
    lower = symbol.lower()
    return lower if len(lower) == 1 and lower.upper() == symbol else symbol


def _get_alphabet(symbol: str) -> str:
    """Return a case-folded symbol's replacement alphabet: characters of the same class in its 128-code-point block."""

    def classify(char: str) -> tuple[str, bool]:
        return unicodedata.category(char), char != char.upper() and char == _fold_case(
            char.upper()
        )

    if symbol.isascii():
        return digits if symbol in digits else ascii_lowercase
    block = map(chr, range(ord(symbol) & ~127, (ord(symbol) | 127) + 1))
    symbol_class = classify(symbol)
    return "".join(
        char
        for char in block
        if char == _fold_case(char) and classify(char) == symbol_class
    )


def _extract_symbols(text: str) -> str:
    return "".join(_fold_case(symbol) for symbol in text if symbol.isalnum())


def _replace_symbols(text: str, symbols: Iterable[str]) -> str:
    """Replace the alphanumeric characters in `text` with `symbols`, preserving separators and case."""
    replacements = iter(symbols)
    chars_with_case = (
        (next(replacements) if char.isalnum() else char, char != _fold_case(char))
        for char in text
    )
    return "".join(
        symbol.upper() if is_upper else symbol for symbol, is_upper in chars_with_case
    )


def _permute_symbols(symbols: str, tweak: str, move: PermuteFn) -> str:
    return "".join(
        _permute_mixed_radix(
            symbols, [_get_alphabet(symbol) for symbol in symbols], tweak, move
        )
    )


def _permute_mixed_radix(
    values: Sequence, domains: Sequence[Sequence], tweak: str, move: PermuteFn
) -> list:
    """Encode `values` as a mixed-radix integer with one domain per position, permute it and decode the result."""
    number = 0
    for value, domain in zip(values, domains):
        number = number * len(domain) + domain.index(value)
    number = move(tweak, prod(map(len, domains)), number)
    permuted = []
    for domain in reversed(domains):
        number, index = divmod(number, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _build_month_pattern(*languages: str) -> str:
    return (
        f"(?i:{'|'.join(name for language in languages for name in MONTHS[language])})"
    )


_YEAR, _HEX = "(?:19|20)[0-9]{2}", "[0-9A-Fa-f]"
_DATE_PATTERNS = (
    rf"{_YEAR}(?:-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}}",
    rf"[0-9]{{1,2}}(?:/[0-9]{{1,2}}/|\.[0-9]{{1,2}}\.|-[0-9]{{1,2}}-){_YEAR}",
    rf"(?=[A-Z]){_build_month_pattern('English', 'short')}\.? [0-9]{{1,2}}{_ORDINAL_ENDING}?,? {_YEAR}",
    rf"[0-9]{{1,2}}(?: de | DE |\.? |-){_build_month_pattern(*MONTHS)}(?: de | DE |[ -]){_YEAR}",
    rf"[0-9]{{1,2}}{_ORDINAL_ENDING}(?: of| OF)? {_build_month_pattern('English', 'short')},? {_YEAR}",
)
# The rule and regex patterns for each identifier type. If several patterns match, the first takes precedence.
_NUMBER_RULES = {
    "iban": (
        _permute_iban,
        "[A-Za-z]{2}[0-9]{2}(?:[A-Za-z0-9]{11,30}|(?: [A-Za-z0-9]{4}){2,7}(?: [A-Za-z0-9]{1,3})?)",
    ),
    "card": (
        _permute_card_number,
        "[0-9]{13,19}",
        "[0-9]{4}(?:[ -][0-9]{4}){3}",
        "[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
    ),
    "social_security": (_permute_ssn, "[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    "phone": (
        _permute_phone_number,
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[.-][0-9]{3}[.-])[0-9]{4}",
        r"\+1(?:[ .()-]{0,2}[0-9]){10}",
        "[2-9][0-9]{2} [2-9][0-9]{2} [0-9]{4}",
        rf"\+[2-9](?:(?! (?:{'|'.join(_DATE_PATTERNS)}))[ ().-]{{0,2}}[0-9]){{7,15}}",
    ),
    "ip_address": (_permute_ipv4_address, r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
    "ipv6_address": (
        _permute_ipv6_address,
        rf"[23Ff]{_HEX}{{3}}(?:::?{_HEX}{{1,4}}){{2,7}}",
    ),
    "date": (_permute_date, *_DATE_PATTERNS),
}
# Scripts written with and without spaces. A username uses only one class, so a match does not extend into nearby prose.
_USER_SYMBOLS = (
    r"[0-9A-Za-z_.+\-\u00B5\u00C0-\u0DFF\u1000-\u1FFF]",
    r"[\u0E00-\u0EFF\u3005-\u3007\u3021-\uD7FF]",
)
_USER = "|".join(
    f"(?<!{symbol}){symbol}{{1,64}}(?:['’]{symbol}{{1,64}}){{0,2}}"
    for symbol in _USER_SYMBOLS
)
_EMAIL = rf"(?P<email>(?:{_USER})@(?:[\w-]{{1,63}}\.){{1,6}}(?:[A-Za-z]{{2,24}}|[^\W\d_]{{2,24}}))"
_ANY_NUMBER = "|".join(
    f"(?P<{kind}>{'|'.join(patterns)})"
    for kind, (_, *patterns) in _NUMBER_RULES.items()
)

RULES = {"email": _permute_email} | {
    kind: rule for kind, (rule, *_) in _NUMBER_RULES.items()
}
# A number must not be part of a word, a decimal or a longer dotted code, though a time may follow a date.
PATTERN = re.compile(
    rf"{_EMAIL}|(?<![0-9A-Za-z])(?<![0-9]\.)(?:{_ANY_NUMBER})(?=T[0-9]|(?![0-9A-Za-z]|\.[0-9]))"
)
