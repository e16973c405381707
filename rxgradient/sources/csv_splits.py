"""Parallel, single-scan reader for CSV files of any size and schema.

Spark's CSV reader assigns a whole file to one task if quoted fields may contain line breaks. This
reader splits files like plain text. Each task assumes its split starts on a record boundary and
divides it into chunks of complete records. Only the two chunks at each split boundary are shuffled
and merged before parsing, and the merged chunk verifies that assumption for the chunks after it.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from rxgradient.functions import csv
from rxgradient.functions.sql import named_exprs, eval_once, quote
from rxgradient.operators.joins import join_null_safe
from rxgradient.runtime import materialize, materialize_lookup

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum chunk size. A record that extends further than this past a split boundary is an error.
CHUNK_BYTES = 1 << 20

# Matches a line that ends inside a quoted field.
_UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?,)*"(?:[^"]|"")*\z'

# On a split's last chunk, ``missing`` is the split's length minus the total bytes in its chunks.
_CHUNK_FIELDS = {
    "path": "STRING",
    "start": "BIGINT",
    "number": "BIGINT",
    "text": "BINARY",
    "is_edge": "BOOLEAN",
    "missing": "BIGINT",
}


def read_records_with_header(
    spark: SparkSession,
    paths: Sequence[str],
    predicate: str = "true",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Recursively read the ``*.csv`` files in ``paths`` as ``path``, ``header`` and ``record``.

    The SQL ``predicate`` is pushed down to filter records before they are checkpointed or
    shuffled. Header and record are unparsed text, as returned by :func:`csv.records`.
    """
    escaped_paths = [
        "".join(f"\\{c}" if c in "*?[]{}\\" else c for c in path) for path in paths
    ]
    text_df = spark.read.text(
        escaped_paths, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_length AS length",
        "_metadata.file_size AS file_size",
        "binary(value) AS line",
    )
    # Always keep a chunk's first record, since it may be the header.
    record_filter = f"(record, place) -> place = 0 OR ({predicate})"
    chunk_schema = ", ".join(map(" ".join, _CHUNK_FIELDS.items()))
    chunks_df = materialize(
        lines_df.mapInArrow(
            partial(_iter_chunks, chunk_bytes), chunk_schema
        ).selectExpr(
            "* EXCEPT (text)",
            "IF(is_edge, text, NULL) AS text",
            f"IF(is_edge, NULL, filter({_split_records_expr('text')}, {record_filter})) AS records",
        )
    )
    chunk_key = ["path", "start", "number"]
    merged_df = _merge_boundary_chunks(chunks_df.filter("is_edge")).select(
        *chunk_key, *named_exprs(records=f"filter(records, {record_filter})")
    )
    records_df = (
        chunks_df.select(*chunk_key, "records")
        .union(materialize(merged_df))
        .selectExpr(*chunk_key, "posexplode(records) AS (position, record)")
        .selectExpr("path", "struct(start, number, position) AS place", "record")
    )
    headers = records_df.filter("place.position = 0").groupBy("path")
    headers = headers.agg(
        *named_exprs(header="min_by(record, place)", header_place="min(place)")
    )
    joined_df = join_null_safe(records_df, materialize_lookup(headers), ["path"])
    return joined_df.filter(f"place > header_place AND ({predicate})").select(
        "path", "header", "record"
    )


def _split_records_expr(content_expr: str) -> str:
    return csv.records(f"make_valid_utf8(string({content_expr}))")


def _merge_boundary_chunks(boundary_chunks_df: DataFrame) -> DataFrame:
    """Concatenate the chunks on either side of each split boundary and split them into records."""
    starts_group_expr = "start = 0 OR number > 0"
    grouped = boundary_chunks_df.selectExpr(
        "*",
        f"count_if({starts_group_expr}) OVER (PARTITION BY path ORDER BY start, number) AS joint",
        f"count_if({starts_group_expr}) OVER (PARTITION BY path) AS joints",
        # Detect a missing final newline. The reader strips line terminators and the 3-byte BOM.
        "pmod(sum(missing) OVER (PARTITION BY path), 3) > 0 AS ends_bare",
    ).groupBy("path", "joint", "joints", "ends_bare")
    sorted_chunks_expr = (
        "sort_array(collect_list(struct(start, number, string(text) AS text)))"
    )
    # Append a sentinel record to check that the merged chunk ends on a record boundary.
    text_expr = """IF(joint < joints, text || binary('.'),
                 substr(text, 1, length(text) - int(ends_bare)))"""
    error_message = quote(
        "A quoted field is not closed, or is too long to be split, in "
    )
    return (
        grouped.agg(*named_exprs(pieces=sorted_chunks_expr))
        .selectExpr("*", eval_once(text="binary(array_join(pieces.text, ''))"))
        .selectExpr("*", eval_once(found=_split_records_expr(text_expr)))
        .selectExpr(
            "path",
            "pieces[0].start AS start",
            "pieces[0].number AS number",
            f"""CASE WHEN joint = joints THEN found
                     WHEN element_at(found, -1) = '.' THEN slice(found, 1, size(found) - 1)
                     ELSE raise_error({error_message} || path)
                END AS records""",
        )
    )


def _iter_chunks(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (path, start, length, file_size), line_groups in groupby(
        _group_lines_by_split(batches), itemgetter(0)
    ):
        buffer, chunk_index, in_quotes, missing_bytes = b"", 0, False, length

        def build_chunk(
            text: bytes, is_edge: bool, missing_bytes: int = 0
        ) -> pa.RecordBatch:
            values = (
                path,
                start,
                chunk_index,
                text,
                is_edge or (start > 0 and chunk_index == 0),
                missing_bytes,
            )
            return pa.record_batch([[value] for value in values], list(_CHUNK_FIELDS))

        for _, lines in line_groups:
            in_quotes_mask = _ends_in_quotes(lines, in_quotes)
            line_ends = np.cumsum(
                pc.binary_length(lines).to_numpy() + 1, dtype=np.int64
            )
            in_quotes, missing_bytes = bool(in_quotes_mask[-1]), missing_bytes - int(
                line_ends[-1]
            )
            record_ends = len(buffer) + line_ends[~in_quotes_mask]
            offset = 0
            buffer += b"\n".join(lines.to_numpy(zero_copy_only=False)) + b"\n"
            while (
                end_index := np.searchsorted(record_ends, offset + chunk_bytes)
            ) < len(record_ends):
                yield build_chunk(
                    buffer[offset : record_ends[end_index]], is_edge=False
                )
                offset, chunk_index = record_ends[end_index], chunk_index + 1
            buffer = buffer[offset:]
        yield build_chunk(
            buffer, in_quotes or start + length < file_size, missing_bytes
        )


def _group_lines_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.Array]]:
    """Yield ``(split metadata, lines)`` for each batch's consecutive lines from the same split."""
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_pylist()
            for name in ("path", "start")
        )
        for run_start, run_end in pairwise(sorted({0}.union(*run_ends))):
            split_metadata = tuple(
                column[run_start].as_py() for column in batch.columns[:-1]
            )
            yield split_metadata, batch["line"][run_start:run_end]


def _ends_in_quotes(lines: pa.Array, starts_in_quotes: bool) -> np.ndarray:
    """Return a boolean mask of the lines that end inside a quoted field.

    Each line either resets the quote state to a fixed value, toggles it or leaves it unchanged.
    """
    quote_char, empty_separator = (
        pa.scalar(value, lines.type) for value in (b'"', b"")
    )
    quote_prefixed_lines = pc.binary_join_element_wise(
        quote_char, lines, empty_separator
    )
    state_if_unquoted, state_if_quoted = (
        np.append(
            starts_in_quotes, pc.match_substring_regex(texts, _UNCLOSED_QUOTE_PATTERN)
        )
        for texts in (lines, quote_prefixed_lines)
    )
    last_reset = np.maximum.accumulate(
        np.arange(len(lines) + 1) * (state_if_unquoted == state_if_quoted)
    )
    toggle_counts = np.cumsum(state_if_unquoted & ~state_if_quoted)
    return (
        state_if_unquoted[last_reset]
        ^ ((toggle_counts - toggle_counts[last_reset]) % 2 == 1)
    )[1:]
