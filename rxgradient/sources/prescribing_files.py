"""Parse downloaded prescribing CSV files, whose schema drifts from month to month.

Files are parsed into *records*: an array of fields plus the index of each column in the source
file. Files stored in a table are parsed in a single scan, without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rxgradient import schemas
from rxgradient.defaults import BOARD_COLUMN_MARKERS, REGION_TERMS
from rxgradient.functions import csv
from rxgradient.functions.sql import named_exprs, eval_once, quote
from rxgradient.functions.text import (
    contains_any,
    to_finite_double,
    month_key,
    extract_numeric_text,
)
from rxgradient.runtime import materialize
from rxgradient.sources import csv_splits
from rxgradient.sources.filesystem import FileSystem

# Records are split into fields in chunks of this size.
RECORDS_PER_RUN = 5000

_FILE_COLUMNS = ("file_id", "resource_name")
_LAYOUT_COLUMNS = ("month_key", "header", "declared_at", "board_at", "other_at")
_SPLIT_FIELDS_EXPR = f"transform(run, line -> {csv.fields('line')})"


def parse_file_records(files: DataFrame) -> DataFrame:
    """Parse records from a batch or stream with one file per row and its bytes in ``content``."""
    return _split_into_chunks(files).selectExpr(
        *_FILE_COLUMNS, *_LAYOUT_COLUMNS, f"explode({_SPLIT_FIELDS_EXPR}) AS fields"
    )


def read_folder_records(
    spark: SparkSession,
    folder: str,
    entries: Sequence[str],
    terms: Sequence[str] | None = None,
) -> DataFrame:
    """Read records from files of any size at or under the given ``entries`` of ``folder``.

    If ``terms`` is given, records containing none of them are filtered out during the scan.
    """
    root = FileSystem(spark, folder).qualified(folder)
    # Also match the escaped form: CSV doubles any quote inside a quoted field.
    term_variants = [
        variant for term in terms or () for variant in (term, term.replace('"', '""'))
    ]
    predicate = (
        "true"
        if terms is None
        else contains_any("record", dict.fromkeys(term_variants))
    )
    raw_df = csv_splits.read_records_with_header(
        spark, [f"{root}/{entry_expr}" for entry_expr in entries], predicate
    )

    root_depth = len([segment for segment in root.split("/") if segment])
    entry_expr = _url_decode_expr(f"array_remove(split(path, '/'), '')[{root_depth}]")
    records = raw_df.selectExpr(
        "xxhash64(path) AS file_id",
        eval_once(
            resource_name=resource_name(entry_expr),
            header=csv.fields("header"),
            fields=csv.fields("record"),
        ),
    )
    return _with_layout(records)


def resource_name(entry_expr: str) -> str:
    """Return SQL that extracts the name from ``NAME.csv``, ``NAME`` or ``resource_name=NAME``."""
    partition_prefix = "resource_name="
    return f"""IF(startswith({entry_expr}, '{partition_prefix}'),
                  {_url_decode_expr(f"substr({entry_expr}, {len(partition_prefix) + 1})")},
                  regexp_replace({entry_expr}, '[.]csv$', ''))"""


def filter_region_records(
    records: DataFrame, terms: Sequence[str] = REGION_TERMS
) -> DataFrame:
    """Keep the records in which any board column contains one of ``terms``."""
    return records.filter(_region_match_expr("fields", terms))


def cast_to_schema(records: DataFrame) -> DataFrame:
    """Cast records to the declared prescribing schema, ready to be landed by ``month_key``."""
    value_expr = "nullif(get(fields, at), '')"
    aligned_df = records.selectExpr(
        *_FILE_COLUMNS,
        "month_key",
        f"transform(declared_at, at -> {value_expr}) AS declared",
        f"transform(other_at, at -> struct(header[at] AS name, {value_expr} AS value)) AS other_columns",
    )
    cast_exprs = [
        f"{_try_cast_expr(f'get(declared, {index})', field)} AS {field.name}"
        for index, field in enumerate(schemas.PRESCRIBING_RECORD)
    ]
    return aligned_df.selectExpr(
        *_FILE_COLUMNS, *cast_exprs, "other_columns", "month_key"
    )


def parse_regional_rows(
    files: DataFrame, terms: Sequence[str] = REGION_TERMS
) -> DataFrame:
    """Parse ``files`` into typed rows for one region, ready to be landed."""
    return cast_to_schema(filter_region_records(parse_file_records(files), terms))


def describe_file_layouts(
    files: DataFrame, terms: Sequence[str] = REGION_TERMS
) -> DataFrame:
    """Return each file's column count, board columns, and total and regional record counts."""
    chunk_stats_df = _split_into_chunks(files).select(
        *_FILE_COLUMNS,
        *named_exprs(
            column_count="size(header)",
            filter_columns="array_join(transform(board_at, at -> header[at]), '|')",
            records="size(run)",
            matched=f"size(filter({_SPLIT_FIELDS_EXPR}, fields -> {_region_match_expr('fields', terms)}))",
        ),
    )
    grouped_by_file = chunk_stats_df.groupBy(
        *_FILE_COLUMNS, "column_count", "filter_columns"
    )
    return grouped_by_file.agg(
        *named_exprs(records="sum(records)", matched_records="sum(matched)")
    )


def parse_regional_rows_with_status(
    files: DataFrame, terms: Sequence[str] = REGION_TERMS
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`parse_regional_rows` result and a status per resource, in a single pass.

    ``status`` is the reason to report if a resource yields no rows: 'no_filter_columns' if none of
    its files has a board column, otherwise 'no_matches'.
    """
    matched_expr = (
        f"filter({_SPLIT_FIELDS_EXPR}, fields -> {_region_match_expr('fields', terms)})"
    )
    chunks_df = materialize(
        _split_into_chunks(files).selectExpr(
            *_FILE_COLUMNS, *_LAYOUT_COLUMNS, f"{matched_expr} AS kept"
        )
    )
    status_expr = "IF(bool_or(size(board_at) > 0), 'no_matches', 'no_filter_columns')"
    return (
        cast_to_schema(
            chunks_df.selectExpr(
                *_FILE_COLUMNS, *_LAYOUT_COLUMNS, "explode(kept) AS fields"
            )
        ),
        chunks_df.groupBy("resource_name").agg(*named_exprs(status=status_expr)),
    )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file into at least one chunk of unparsed records, with the file's layout."""
    offsets_expr = f"sequence(2, greatest(size(lines), 2), {RECORDS_PER_RUN})"
    chunks_expr = (
        f"transform({offsets_expr}, first -> slice(lines, first, {RECORDS_PER_RUN}))"
    )
    return _with_layout(
        files.selectExpr(
            *_FILE_COLUMNS, eval_once(lines=csv.records(csv.decoded("content")))
        )
        .selectExpr("*", f"coalesce({csv.fields('get(lines, 0)')}, array()) AS header")
        .selectExpr(*_FILE_COLUMNS, "header", f"explode({chunks_expr}) AS run")
    )


def _with_layout(files: DataFrame) -> DataFrame:
    """Add the month key and the indexes of the declared (-1 if absent), board and other columns."""
    declared_names = ", ".join(quote(name) for name in schemas.PRESCRIBING_RECORD.names)
    normalized_df = files.selectExpr(
        "*",
        f"{month_key('resource_name')} AS month_key",
        "transform(header, name -> lower(name)) AS lowered",
        "transform(header, (name, at) -> at) AS places",
    )
    indexed_df = normalized_df.selectExpr(
        "*",
        f"transform(array({declared_names}), name -> int(array_position(lowered, name)) - 1)"
        " AS declared_at",
        f"filter(places, at -> {contains_any('header[at]', BOARD_COLUMN_MARKERS)}) AS board_at",
    )
    other_indexes = F.array_except("places", "declared_at")
    return indexed_df.withColumn("other_at", other_indexes).drop("lowered", "places")


def _region_match_expr(fields: str, terms: Sequence[str]) -> str:
    return f"exists(board_at, place -> {contains_any(f'get({fields}, place)', terms)})"


def _try_cast_expr(text: str, field: StructField) -> str:
    if field.dataType == schemas.DOUBLE:
        return to_finite_double(extract_numeric_text(text))
    return f"try_cast({text} AS {field.dataType.simpleString()})"


def _url_decode_expr(text: str) -> str:
    return f"url_decode(replace({text}, '+', '%2B'))"
