"""Strict parsing of JSON responses that may be truncated or malformed."""

from rxgradient.functions.sql import quote

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json(text: str, schema: str) -> str:
    """Parse ``text`` with an explicit schema. Fields with a mismatched type become null."""
    return f"from_json({text}, {quote(schema)}, {_STRICT_JSON_OPTIONS})"


def is_json_object(text: str) -> str:
    """Check whether ``text`` is exactly one complete JSON object.

    ``from_json`` alone accepts trailing text and returns partial results for truncated input. To
    detect both, the text is wrapped in an array and followed by a sentinel it cannot contain: its
    own hash. Trailing text either adds elements or stops the parser from reaching the sentinel.
    """
    sentinel = f"xxhash64({text})"
    wrapped = f"""'[' || {text} || ',{{"seal":"' || {sentinel} || '"}}]'"""
    object_start_pattern = quote(r"\A[ \t\r\n]*+\{")
    parsed_tail = (
        f"slice({parse_json(wrapped, 'ARRAY<STRUCT<seal: STRING>>')}.seal, 2, 2)"
    )
    return f"(({text} RLIKE {object_start_pattern} AND {parsed_tail} = array(string({sentinel}))) IS TRUE)"


def parse_array_field(text: str, field_name: str, element_type: str) -> str:
    """Parse the field ``field_name`` of a JSON object as an array of ``element_type`` structs.

    A single non-object element nulls the whole typed array. In that case, fall back to parsing
    each element separately, which preserves the valid elements and their positions.
    """
    typed_parse = parse_json(text, f"{field_name} ARRAY<{element_type}>")
    string_parse = parse_json(text, f"{field_name} ARRAY<STRING>")
    fallback = f"transform({string_parse}.{field_name}, item -> {parse_json('item', element_type)})"
    return f"coalesce({typed_parse}.{field_name}, {fallback})"
