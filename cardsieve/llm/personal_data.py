"""PII type definitions: how each type is detected, validated, encoded as digits and rebuilt."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.expressions import let
from cardsieve.functions.numbers import truncating_divide

_ALPHANUMERIC = (string.digits, string.ascii_lowercase, string.ascii_uppercase)

# Dates span 1900 to 2099: 73,049 days = 17 * 4,297, so a date encodes as two mixed-radix digits.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
_YEAR_PATTERN = r"(?:19|20)\d\d"
_DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}

# Minimum value and number of possible values for one-, two- and three-digit octets.
_OCTET_FLOORS = [0, 10, 100]
_OCTET_RADICES = [10, 90, 156]
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# A valid SSN never has area 000, 666 or 900 and above, group 00, or serial 0000.
_UNUSED_AREA, _SSN_RADICES = 666, [898, 99, 9999]

# Countries whose IBANs end in a full four-character group, keyed by group count after the first.
# The length is the only way to find the end of such an IBAN when a word like BIC follows it.
_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN_FULL_GROUPS_PATTERN = "|".join(
    rf"(?<=(?:{countries})\d\d)(?: [A-Z\d]{{4}}){{{n}}}"
    for n, countries in _IBAN_GROUPS.items()
)


@dataclass(frozen=True)
class PiiType:
    """A type of PII. ``pattern`` matches candidates and must depend only on their format.

    ``split`` encodes a valid value as an array of (``digit``, ``radix``) structs. ``join`` writes
    replacement digits back in the original format, producing another valid value.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    split: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the nth match of ``pattern`` in ``text`` with the nth element of ``replacements``."""
    segments = F.split(text, pattern)
    return F.array_join(
        F.zip_with(segments, replacements, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _digit_struct(value: Column, radix: Column | int) -> Column:
    return F.struct(
        value.cast("int").alias("digit"), F.lit(radix).cast("int").alias("radix")
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _extract_inner_digits(
    value: Column, n_leading: Column | int, n_trailing: int = 0
) -> Column:
    digits = _extract_digits(value)
    inner = F.slice(
        digits, F.lit(n_leading) + 1, F.size(digits) - n_leading - n_trailing
    )
    return F.transform(inner, lambda digit: _digit_struct(digit, 10))


def _replace_digits(value: Column, digits: Column) -> Column:
    return replace_matches(value, r"\d", digits)


def _prepend_leading_digits(
    value: Column, n_leading: Column | int, digits: Column
) -> Column:
    return F.concat(F.slice(_extract_digits(value), 1, n_leading), digits)


def _luhn_remainder(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(digits),
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _join_card(value: Column, digits: Column) -> Column:
    payload = _prepend_leading_digits(value, 1, digits)
    check_digit = (10 - _luhn_remainder(F.array_append(payload, 0))) % 10
    return _replace_digits(value, F.array_append(payload, check_digit))


def _iban_check_digits(value: Column) -> Column:
    """Compute the two ISO 7064 check digits from the rest of the IBAN."""
    rearranged = F.concat(
        F.substring(value, 5, 64), F.substring(value, 1, 2), F.lit("00")
    )
    chars = F.regexp_extract_all(rearranged, F.lit(r"\w"), 0)
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return F.format_string("%02d", 98 - remainder)


def _join_iban(value: Column, digits: Column) -> Column:
    replaced = _replace_digits(value, _prepend_leading_digits(value, 2, digits))
    return let(replaced, lambda iban: F.overlay(iban, _iban_check_digits(iban), 3))


def _country_code_length(phone: Column) -> Column:
    """Return the number of leading digits to preserve as the country code.

    North American numbers keep a leading 1 so that their pseudonyms match with or without it.
    """
    is_international = phone.rlike(r"^\+[2-9]")
    return F.when(is_international, 2).otherwise(F.size(_extract_digits(phone)) - 10)


def _join_phone(value: Column, digits: Column) -> Column:
    return _replace_digits(
        value, _prepend_leading_digits(value, _country_code_length(value), digits)
    )


def _split_ssn(value: Column) -> Column:
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    numbers = [area - 1 - (area > _UNUSED_AREA).cast("int"), group - 1, serial - 1]
    return F.array(*map(_digit_struct, numbers, _SSN_RADICES))


def _join_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] + 1 >= _UNUSED_AREA).cast("int")
    return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _lookup_by_octet_length(octet: Column, values: list[int]) -> Column:
    return F.element_at(F.lit(values), F.length(octet))


def _split_ip_address(value: Column) -> Column:
    return F.transform(
        F.split(value, r"\."),
        lambda octet: _digit_struct(
            octet.cast("int") - _lookup_by_octet_length(octet, _OCTET_FLOORS),
            _lookup_by_octet_length(octet, _OCTET_RADICES),
        ),
    )


def _join_ip_address(value: Column, digits: Column) -> Column:
    octets = F.zip_with(
        F.split(value, r"\."),
        digits,
        lambda octet, digit: digit + _lookup_by_octet_length(octet, _OCTET_FLOORS),
    )
    return F.array_join(octets.cast("array<string>"), ".")


def _convert_with_date_format(
    value: Column, convert: Callable[[str], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(value.contains(sep), convert(fmt))
            for sep, fmt in _DATE_FORMATS.items()
        )
    )


def _day_number(value: Column) -> Column:
    date = _convert_with_date_format(value, lambda fmt: F.try_to_date(value, fmt))
    return F.datediff(date, F.lit(_FIRST_DAY))


def _split_date(value: Column) -> Column:
    (high, low), day = _DAY_RADICES, _day_number(value)
    return F.array(
        _digit_struct(truncating_divide(day, low), high), _digit_struct(day % low, low)
    )


def _join_date(value: Column, digits: Column) -> Column:
    date = F.date_add(F.lit(_FIRST_DAY), digits[0] * _DAY_RADICES[1] + digits[1])
    return _convert_with_date_format(value, lambda fmt: F.date_format(date, fmt))


def _get_alphabet(character: Column) -> Column:
    return F.coalesce(
        *(F.when(F.lit(chars).contains(character), chars) for chars in _ALPHANUMERIC)
    )


def _char_to_digit(character: Column) -> Column:
    alphabet = _get_alphabet(character)
    return _digit_struct(F.position(character, alphabet) - 1, F.length(alphabet))


def _digit_to_char(character: Column, place: Column) -> Column:
    return F.substring(_get_alphabet(character), place + 1, 1)


def _make_alphanumeric_type(
    name: str, pattern: str, public_start: str, public_end: str = ""
) -> PiiType:
    """Build a PII type that preserves a public prefix and suffix, and each character's class."""
    parts_pattern = f"(?s)^({public_start})(.*?)({public_end})$"
    char_pattern = "[0-9A-Za-z]"

    def extract_chars(value: Column) -> Column:
        return F.regexp_extract_all(
            F.regexp_extract(value, parts_pattern, 2), F.lit(char_pattern), 0
        )

    def split(value: Column) -> Column:
        return F.transform(extract_chars(value), _char_to_digit)

    def join(value: Column, digits: Column) -> Column:
        prefix, private, suffix = (
            F.regexp_extract(value, parts_pattern, group) for group in (1, 2, 3)
        )
        new_chars = F.zip_with(extract_chars(value), digits, _digit_to_char)
        return F.concat(
            prefix, replace_matches(private, char_pattern, new_chars), suffix
        )

    return PiiType(
        name, pattern, lambda value: F.size(extract_chars(value)) > 0, split, join
    )


PII_TYPES = (
    _make_alphanumeric_type(
        "email",
        r"(?<![\p{L}%+-])[\p{L}\d_][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        public_start="",
        public_end="@.*",
    ),
    PiiType(
        "iban",
        rf"[A-Z]{{2}}\d\d(?:{_IBAN_FULL_GROUPS_PATTERN}"
        r"|[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: [A-Z\d]{1,3})?)",
        lambda value: F.substring(value, 3, 2) == _iban_check_digits(value),
        lambda value: _extract_inner_digits(value, 2),
        _join_iban,
    ),
    PiiType(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        lambda value: _luhn_remainder(_extract_digits(value)) == 0,
        lambda value: _extract_inner_digits(value, 1, 1),
        _join_card,
    ),
    PiiType(
        "ssn",
        r"\d{3}-\d\d-\d{4}(?!-\d)",
        lambda value: ~value.rlike("^000|^666|^9|-00-|0000$"),
        _split_ssn,
        _join_ssn,
    ),
    PiiType(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+1 ?\d{10}|\+[2-9](?:[ -]?\d){7,14}",
        lambda value: F.lit(True),
        lambda value: _extract_inner_digits(value, _country_code_length(value)),
        _join_phone,
    ),
    PiiType(
        "ip_address",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
        _split_ip_address,
        _join_ip_address,
    ),
    PiiType(
        "date",
        rf"{_YEAR_PATTERN}-\d\d-\d\d|\d\d\.\d\d\.{_YEAR_PATTERN}|\d\d/\d\d/{_YEAR_PATTERN}",
        lambda value: _day_number(value).isNotNull(),
        _split_date,
        _join_date,
    ),
    _make_alphanumeric_type(
        "secret",
        r"AKIA[A-Z\d]{16}"
        r"|(?i:password|passwd|secret|token|api_?key) ?[=:] ?[\"']?(?=[A-Za-z_-]*\d)[\w-]{8,}",
        public_start="AKIA|[^=:]*[=:]",
    ),
)
