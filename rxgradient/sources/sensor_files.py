"""Parse air-quality downloads: one CSV per station and year, each with a preamble and header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rxgradient.functions import csv
from rxgradient.functions.exact import MEASUREMENT_TYPE
from rxgradient.functions.sql import named_exprs, eval_once, quote
from rxgradient.functions.text import (
    WHITESPACE_PATTERN,
    contains_any,
    parse_day_first_date,
    to_finite_double,
    is_not_blank,
    extract_numeric_text,
)

Aliases = Mapping[str, Sequence[str]]

# Maps each pollutant to the header substrings that identify its column.
POLLUTANT_ALIASES: Aliases = {
    "NO2": ("NO2", "Nitrogen dioxide"),
    "PM25": ("PM2.5", "PM25", "Particulate matter < 2.5"),
}

# Number of non-blank lines before the header.
PREAMBLE_LINES = 4

_HTML_START_PATTERN = quote(rf"\A{WHITESPACE_PATTERN}*+<!")
_YEAR_SUFFIX_PATTERN = quote(r"_[^_]*+\z")
_STATION_EXPR = f"regexp_replace(file_name, {_YEAR_SUFFIX_PATTERN}, '')"


def audit_files(
    files_df: DataFrame,
    aliases: Aliases = POLLUTANT_ALIASES,
    preamble_lines: int = PREAMBLE_LINES,
) -> DataFrame:
    """Return each file's status and, if valid, its data line count and pollutant column indexes."""
    detail_exprs = {"data_lines": "bigint(size(data))"}
    detail_exprs.update(
        {
            _pollutant_column_name(pollutant): _pollutant_column_name(pollutant)
            for pollutant in aliases
        }
    )
    valid_only_exprs = {
        name: f"IF(status = 'ok', {expr}, NULL)" for name, expr in detail_exprs.items()
    }
    parsed_df = _parse_files(files_df, aliases, preamble_lines)
    return parsed_df.select(
        "file_name", "station", "status", *named_exprs(**valid_only_exprs)
    )


def parse_sensor_readings(
    files_df: DataFrame,
    aliases: Aliases = POLLUTANT_ALIASES,
    preamble_lines: int = PREAMBLE_LINES,
    with_skipped: bool = False,
) -> DataFrame:
    """Parse the valid files in a batch or stream into one row per dated line and pollutant.

    ``concentration`` is null for missing or non-numeric readings. ``as_written`` holds the same
    value as a decimal, for exact means, or null on overflow. ``with_skipped`` adds a row with no
    reading for each invalid file, with its name and status in ``skipped``.
    """
    index_columns = [_pollutant_column_name(pollutant) for pollutant in aliases]
    pollutant_structs = ", ".join(
        f"struct({quote(pollutant)} AS pollutant, {column} AS place,"
        f" {extract_numeric_text(f'get(cells, {column} - 1)')} AS number)"
        for pollutant, column in zip(aliases, index_columns)
    )
    readings_df = (
        _parse_files(files_df, aliases, preamble_lines)
        .selectExpr(
            "* EXCEPT (data)", "explode_outer(IF(status = 'ok', data, NULL)) AS line"
        )
        .selectExpr("*", "split(line, ',') AS cells")
        .selectExpr("*", f"{parse_day_first_date('cells[0]')} AS reading_date")
        .selectExpr(
            "*",
            f"inline_outer(IF(reading_date IS NULL, NULL, array({pollutant_structs})))",
        )
        .filter(f"place IS NOT NULL OR ({with_skipped} AND status != 'ok')")
        .selectExpr(
            "file_name",
            "station",
            "pollutant",
            "reading_date",
            f"{to_finite_double('number')} AS concentration",
            f"try_cast(number AS {MEASUREMENT_TYPE}) AS as_written",
            "IF(status = 'ok', NULL, struct(file_name, status)) AS skipped",
        )
    )
    return readings_df if with_skipped else readings_df.drop("skipped")


def with_station(files_df: DataFrame) -> DataFrame:
    """Add a ``station`` column derived from the file name prefix."""
    return files_df.selectExpr("*", f"{_STATION_EXPR} AS station")


def year_filter_expr(years: Sequence[int | str]) -> str:
    """Return a SQL predicate matching file names that end in one of ``years``."""
    predicates = [f"endswith(file_name, {quote(f'_{year}.csv')})" for year in years]
    return f"({' OR '.join(predicates) or 'false'})"


def _parse_files(
    files_df: DataFrame, aliases: Aliases, preamble_lines: int
) -> DataFrame:
    """Return each file's ``status``, unquoted ``data`` lines and 1-based pollutant column indexes."""
    non_blank_lines_expr = (
        f"filter(split(coalesce(content, ''), '\\n'), line -> {is_not_blank('line')})"
    )
    status_expr = f"""
        CASE WHEN size(lines) = 0 THEN 'empty'
             WHEN is_html THEN 'html'
             WHEN size(data) = 0 THEN 'no_rows'
             WHEN size(header) = 1 THEN 'one_column'
             WHEN array_max(transform(data, line -> {csv.width("line")})) > size(header)
             THEN 'malformed'
             ELSE 'ok'
        END"""
    first_match_exprs = [
        f"int(nullif(array_position(transform(header, name -> {contains_any('name', names)}),"
        f" true), 0)) AS {_pollutant_column_name(pollutant)}"
        for pollutant, names in aliases.items()
    ]
    return (
        files_df.selectExpr(
            "file_name",
            eval_once(
                station=_STATION_EXPR,
                is_html=f"content RLIKE {_HTML_START_PATTERN}",
                lines=f"transform({non_blank_lines_expr}, line -> {csv.strip_quotes('line')})",
            ),
        )
        .selectExpr(
            "*",
            f"split(get(lines, {preamble_lines}), ',') AS header",
            f"slice(lines, {preamble_lines + 2}, size(lines)) AS data",
        )
        .selectExpr(
            "file_name",
            "station",
            "data",
            f"{status_expr} AS status",
            *first_match_exprs,
        )
    )


def _pollutant_column_name(pollutant: str) -> str:
    return f"{pollutant.lower()}_column"
