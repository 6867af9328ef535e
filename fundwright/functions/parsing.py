"""Parse dates, months, numbers, categories and codes from raw strings.

Unparseable input returns null rather than raising, whether or not ANSI mode is on. Spark's own casts
are too lenient for this (`12d`, `NaN` and `2024` all pass), so every cast is guarded by a format check.
A fast path detects the common format from a few bytes; only other input falls back to a regex.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from fundwright.functions.sql import text, string_literals

ISO_DATE = "yyyy-MM-dd"
MONTH_FIRST = "MM-dd-yyyy"
DAY_FIRST = "dd-MM-yyyy"
DATE_FORMATS = (ISO_DATE, MONTH_FIRST, DAY_FIRST)

_WHITESPACE = r"\p{IsWhite_Space}"
_OUTER_WHITESPACE = rf"^{_WHITESPACE}+|{_WHITESPACE}+\z"
_DATE_FIELD_PATTERNS = {
    "yyyy": "((?!0000)[0-9]{4})",
    "MM": "(0[1-9]|1[0-2])",
    "dd": "([0-3][0-9])",
}
_MONTH_PATTERN = r"(?!0000)[0-9]{4}-(?:0?[1-9]|1[0-2])"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_LARGEST_EXACT_INTEGER = 2**53


def trim_whitespace(value: str) -> str:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` removes spaces only."""
    return f"regexp_replace({value}, r'{_OUTER_WHITESPACE}', '')"


def finite_or_null(number: str) -> str:
    """Return `number`, or null if it is NaN or infinite."""
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


def _byte_at(value: str, position: int) -> str:
    return f"substring(binary({value}), {position}, 1)"


def _has_digit_ends(value: str) -> str:
    """Check that `value` starts with 1-9 and ends with 0-9; ':' is the ASCII character after '9'."""
    last_byte = _byte_at(value, -1)
    return f"{value} >= '1' AND {value} < ':' AND {last_byte} >= binary('0') AND {last_byte} <= binary('9')"


def parse_date(value: str, formats: Sequence[str] = DATE_FORMATS) -> str:
    """Parse `value` as a valid calendar date, using the first matching format in `formats`.

    A format is any arrangement of `yyyy`, `MM` and `dd` with literal separators.
    """
    regex_parsed = _parse_any_format(value, formats)
    if formats[0] != ISO_DATE:
        return regex_parsed
    # Fast path: for strings of this shape, Spark's cast accepts only valid yyyy-MM-dd dates.
    has_dashes = " AND ".join(
        f"{_byte_at(value, position)} = binary('-')" for position in (5, 8)
    )
    has_iso_shape = (
        f"octet_length({value}) = 10 AND {has_dashes} AND {_has_digit_ends(value)}"
    )
    return f"coalesce(IF({has_iso_shape}, try_cast({value} AS DATE), NULL), {regex_parsed})"


def _parse_any_format(value: str, formats: Sequence[str]) -> str:
    """Parse a date using one regex with a branch per format. Groups in unmatched branches expand to empty strings."""
    branches, groups = [], []
    for date_format in formats:
        tokens = re.split("(yyyy|MM|dd)", date_format)
        if sorted(tokens[1::2]) != sorted(_DATE_FIELD_PATTERNS):
            raise ValueError(
                f"A date format needs yyyy, MM and dd once each, got {date_format!r}"
            )
        branches.append(
            "".join(
                _DATE_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens
            )
        )
        groups += tokens[1::2]
    iso_replacement = "-".join(
        "".join(f"${n}" for n, group in enumerate(groups, 1) if group == field)
        for field in _DATE_FIELD_PATTERNS
    )
    pattern = _allow_outer_whitespace(f"(?:{'|'.join(branches)})")
    return f"IF({value} RLIKE {pattern}, try_cast(regexp_replace({value}, {pattern}, '{iso_replacement}') AS DATE), NULL)"


def _allow_outer_whitespace(pattern: str) -> str:
    return text(rf"^{_WHITESPACE}*{pattern}{_WHITESPACE}*\z")


def parse_month(value: str) -> str:
    """Parse `yyyy-MM` or `yyyy-M` as the first day of that month."""
    return f"IF({value} RLIKE {_allow_outer_whitespace(_MONTH_PATTERN)}, try_cast({trim_whitespace(value)} AS DATE), NULL)"


def parse_number(value: str) -> str:
    """Parse a finite ASCII decimal, with optional sign, fraction and exponent, as a DOUBLE."""
    # Fast path: with digits at both ends and no exponent, Spark's cast accepts only plain, finite decimals.
    use_fast_path = f"""{_has_digit_ends(value)} AND octet_length({value}) < 300
                AND NOT contains({value}, 'e') AND NOT contains({value}, 'E')"""
    fallback = finite_or_null(f"try_cast({trim_whitespace(value)} AS DOUBLE)")
    return f"""CASE WHEN {use_fast_path} THEN try_cast({value} AS DOUBLE)
                    WHEN {value} RLIKE {_allow_outer_whitespace(_NUMBER_PATTERN)} THEN {fallback} END"""


def truncate_to_bigint(number: str, value: str) -> str:
    """Truncate `number`, parsed from the string `value`, to a BIGINT; null on overflow.

    Magnitudes that a DOUBLE cannot represent exactly are re-parsed from the string.
    """
    return f"""CASE WHEN abs({number}) < {_LARGEST_EXACT_INTEGER} THEN try_cast({number} AS BIGINT)
                    WHEN abs({number}) < 1e19
                    THEN try_cast(try_cast({trim_whitespace(value)} AS DECIMAL(38, 18)) AS BIGINT) END"""


def parse_integer(value: str) -> str:
    """Parse an integer in any notation (`12`, `12.0`, `1.2e1`) as a BIGINT."""
    as_decimal = f"try_cast({trim_whitespace(value)} AS DECIMAL(38, 18))"
    return f"coalesce(try_cast({value} AS BIGINT), IF({as_decimal} % 1 = 0, try_cast({as_decimal} AS BIGINT), NULL))"


def parse_double(value: str) -> str:
    """Parse like `parse_number`, but also accept `NaN`, `Infinity` and `-Infinity`."""
    return f"IF({value} IN ('NaN', 'Infinity', '-Infinity'), double({value}), {parse_number(value)})"


def is_blank(value: str) -> str:
    """Check whether `value` represents a missing number: null, empty, whitespace or `NaN`."""
    return f"({value} RLIKE {_allow_outer_whitespace('(?:NaN)?')}) IS NOT FALSE"


def parse_category(value: str, synonyms: Mapping[str, str]) -> str:
    """Map `value` to its canonical name in `synonyms`.

    The lookup key is the trimmed, lower-cased string with everything but a-z, 0-9 and spaces removed.
    """
    lookup_key = (
        f"regexp_replace(lower({value}), r'{_OUTER_WHITESPACE}|[^a-z0-9 ]', '')"
    )
    lookup_expr = f"try_element_at(map({string_literals(part for pair in synonyms.items() for part in pair)}), {lookup_key})"
    canonical_names = sorted(
        name for key, name in synonyms.items() if key == name.lower()
    )
    return (
        f"IF({value} IN ({string_literals(canonical_names)}), {value}, {lookup_expr})"
        if canonical_names
        else lookup_expr
    )


def normalize_scheme_code(value: str) -> str:
    """Normalize a scheme code for comparison: trim it, map blanks to null and convert `123.0` to `123`."""
    trimmed = trim_whitespace(f"CAST({value} AS STRING)")
    return rf"nullif(regexp_replace({trimmed}, r'^([0-9]+)\.0+\z', '$1'), '')"


def words(value: str) -> str:
    """Tokenize the lower-cased string into an array of alphanumeric (a-z, 0-9) words."""
    return f"regexp_extract_all(lower({value}), '[a-z0-9]+', 0)"
