"""Cleaning and parsing of codes, names, numbers and dates stored as strings."""

from collections.abc import Iterable

from rxgradient.functions.sql import quote

# All Unicode whitespace, as characters and as a regex. Plain ``trim`` only removes spaces.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

_PLAIN_NUMBER_PATTERN = r"\A\d{1,30}+(?:\.\d+)?\z"
_NUMBER_PATTERN = r"\A[+-]?(?>\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,3})?\z"
_DAY_FIRST_DATE_PATTERN = r"(\d\d?)[-/](\d\d?)[-/](?!0000)(\d\d\d\d)"


def strip_whitespace(text: str) -> str:
    """Trim Unicode whitespace, with a fast path for the common case of already trimmed text."""
    is_trimmed = f"{_starts_with_visible_ascii(text)} AND {_starts_with_visible_ascii(f'substring({text}, -1)')}"
    return f"IF({is_trimmed}, {text}, btrim({text}, {quote(_WHITESPACE_CHARS)}))"


def is_not_blank(text: str) -> str:
    """Check whether ``text`` contains a non-whitespace character."""
    return f"({_starts_with_visible_ascii(text)} OR btrim({text}, {quote(_WHITESPACE_CHARS)}) != '')"


def _starts_with_visible_ascii(text: str) -> str:
    return f"{text} >= '!' AND {text} <= '~'"


def normalise_postcode(text: str) -> str:
    """Trim and uppercase a postcode, preserving inner spaces. Blank values become null."""
    return f"nullif(upper({strip_whitespace(text)}), '')"


def month_key(resource_name: str) -> str:
    """Derive a key from a resource name by replacing non-alphanumeric characters with ``_``."""
    non_word_pattern = quote(r"[^\p{L}\p{N}_]")
    return f"regexp_replace({resource_name}, {non_word_pattern}, '_')"


def contains_any(text: str, terms: Iterable[str]) -> str:
    """Check whether ``text`` contains any of the literal ``terms``, ignoring case. False for null."""
    conditions = [f"contains(lower({text}), {quote(term.lower())})" for term in terms]
    return f"({text} IS NOT NULL AND ({' OR '.join(conditions) or 'false'}))"


def extract_year(year_month: str) -> str:
    """Extract the year from ``202511`` or ``2025-11``: the first four characters, if digits."""
    return _parse_digits(f"substring({year_month}, 1, 4)")


def extract_month(year_month: str) -> str:
    """Extract the month from ``202511`` or ``2025-11``: the last two characters, if digits."""
    return _parse_digits(f"substring({year_month}, -2)")


def _parse_digits(text: str) -> str:
    # The cast only tolerates padding and a sign, so checking the first and last characters suffices.
    has_digit_ends = (
        f"{text} >= '0' AND {text} < ':' AND substring({text}, -1) BETWEEN '0' AND '9'"
    )
    return f"CASE WHEN {has_digit_ends} THEN try_cast({text} AS INT) END"


def extract_numeric_text(text: str) -> str:
    """Return the trimmed text if it is a decimal number, else null (e.g. ``NaN`` or ``<0.5``)."""
    return f"""
        CASE WHEN {text} RLIKE {quote(_PLAIN_NUMBER_PATTERN)} THEN {text}
             WHEN {strip_whitespace(text)} RLIKE {quote(_NUMBER_PATTERN)} THEN {strip_whitespace(text)}
        END"""


def to_finite_double(numeric_text: str) -> str:
    """Cast the result of :func:`extract_numeric_text` to a double, or null on overflow."""
    value = f"try_cast({numeric_text} AS DOUBLE)"
    return f"CASE WHEN abs({value}) < double('inf') THEN {value} END"


def parse_day_first_date(text: str) -> str:
    """Parse a date such as ``31-01-2025`` or ``1/2/2025 06:00``. Invalid dates become null."""
    pattern = quote(
        rf"(?s)\A(?:{WHITESPACE_PATTERN}*?{_DAY_FIRST_DATE_PATTERN}(?: .*|{WHITESPACE_PATTERN}*)\z|.*)"
    )
    return f"try_cast(regexp_replace({text}, {pattern}, '$3-$2-$1') AS DATE)"
