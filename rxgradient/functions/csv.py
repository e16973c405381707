"""Positional parsing of CSV text stored in a column.

``from_csv`` requires one schema for all rows, but here each file has its own header. These
expressions split records with any number of fields, which can then be mapped to header names.
"""

from rxgradient.functions.sql import quote

# Possessive quantifiers and atomic groups prevent backtracking, regardless of field length.
_QUOTED_CONTENT = r'(?>[^"]+|"")*+'
_OPTIONAL_QUOTED_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+'
_BLANK_LINE = r"[ \t]*+\r?(?:\n|\z)"
# A quote opens a field only at the start of a record or after a comma; elsewhere it is a literal.
_RECORD = rf'(?!{_BLANK_LINE}){_OPTIONAL_QUOTED_FIELD}(?>[^"\r\n]+|(?<=,)"{_QUOTED_CONTENT}"?|"|\r(?!\n|\z))*+'


def decoded(content: str) -> str:
    """Decode UTF-8 bytes, stripping any byte-order mark and replacing invalid bytes with U+FFFD."""
    start = f"IF(substring({content}, 1, 3) = X'EFBBBF', 4, 1)"
    return f"make_valid_utf8(CAST(substring({content}, {start}) AS STRING))"


def records(text: str) -> str:
    """Split CSV text into an array of records, keeping quoted newlines and skipping blank lines."""
    return f"regexp_extract_all({text}, {quote(_RECORD)}, 0)"


def fields(record: str) -> str:
    """Split a record into an array of unquoted fields, using a plain split if it has no quotes."""
    raw_fields = f"regexp_extract_all(',' || {record}, {quote(f',({_OPTIONAL_QUOTED_FIELD}[^,]*+)')}, 1)"
    outer_quotes_pattern = quote(rf'\A"({_QUOTED_CONTENT})"?')
    unquoted = (
        f"""replace(regexp_replace(field, {outer_quotes_pattern}, '$1'), '""', '"')"""
    )
    return f"""
        CASE WHEN contains({record}, '"')
             THEN transform({raw_fields}, field -> IF(startswith(field, '"'), {unquoted}, field))
             ELSE split({record}, ',')
        END"""


def strip_quotes(record: str) -> str:
    """Unquote a record, replacing commas inside fields with ``;`` so every comma is a delimiter."""
    unquoted = (
        f"array_join(transform({fields(record)}, cell -> replace(cell, ',', ';')), ',')"
    )
    return f"""IF(contains({record}, '"'), {unquoted}, {record})"""


def width(unquoted_record: str) -> str:
    """Count the fields in a record returned by :func:`strip_quotes`."""
    return f"(octet_length({unquoted_record}) - octet_length(replace({unquoted_record}, ',')) + 1)"
