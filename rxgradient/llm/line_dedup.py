"""Corpus-wide deduplication of exact and near-duplicate lines.

Near duplicates are found with a deletion-neighbourhood join. A variant of a line is the line with
``max_edits`` gap markers, each of which deletes one character or none. Two lines are within that
edit distance if and only if they share a variant. All lines that share a variant are near
duplicates of each other, so each only needs to be paired with the earliest.
"""

import os
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient.functions.sql import named_exprs, eval_once
from rxgradient.llm import postings
from rxgradient.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, mix64, spread
from rxgradient.llm.frames import (
    annotate,
    stashed_column,
    restore_columns,
    stash_columns,
    with_bitmap_match,
)
from rxgradient.operators.joins import join_null_safe
from rxgradient.operators.ranking import with_row_number
from rxgradient.runtime import materialize_table

# Sentinel for a gap in a variant; one past the largest Unicode code point.
_GAP_SYMBOL = 0x110000

# Number of characters to buffer before hashing and emitting their variants.
_CHARS_PER_BATCH = 1 << 18

# Width of the length buckets used for candidate filtering, so most lines fall in only one bucket.
_LENGTH_BUCKET_WIDTH = 4

_DOCUMENT_KEY = ["doc_id", "text_hash"]


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove from ``text`` every line within ``max_edits`` character edits of an earlier line.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then line number. An earlier line counts
    even if it is removed itself. Blank lines and lines shorter than ``min_chars`` are never matched
    or removed. Adds ``n_lines`` and ``removed_lines``, the zero-based numbers of the removed lines.
    A line of n characters has about (2n) ** ``max_edits`` variants, so values above 1 are only
    practical for short lines.

    A null text stays null and has no lines; an empty text has one blank line. Null ids sort last.
    Distinct texts with the same id are ordered by hash, and rows with the same id and text count
    as one document and get the same result.
    """
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    lines = (
        docs.select(*(key.alias(name) for name, key in join_keys.items()), "text")
        .selectExpr(*_DOCUMENT_KEY, r"posexplode(split(text, '\n')) AS (number, line)")
        .filter(rf"length(line) >= {min_chars} AND line RLIKE '\\S'")
        .selectExpr(
            "struct(doc_id IS NULL AS unnamed, doc_id, text_hash, number) AS place",
            "line",
        )
    )
    duplicates = _find_exact_duplicates(lines)
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicates(_find_candidate_lines(lines, max_edits), max_edits)
        )
    removals = (
        duplicates.select("place.*")
        .groupBy(*_DOCUMENT_KEY)
        .agg(*named_exprs(removed="sort_array(collect_list(number))"))
    )

    joined = join_null_safe(
        stash_columns(docs, **join_keys), removals, _DOCUMENT_KEY
    ).withColumn("text", stashed_column("text"))
    joined = joined.selectExpr("*", eval_once(lines=r"split(text, '\n')"))
    retained_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    return restore_columns(
        joined,
        text=F.expr(
            rf"IF(removed IS NULL, text, array_join({retained_lines_sql}, '\n'))"
        ),
        n_lines=F.expr("coalesce(array_size(lines), 0)"),
        removed_lines=F.expr("coalesce(removed, array())"),
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the ``place`` of each occurrence of a line after its first, using a 96-bit hash."""
    hashed = lines.selectExpr("place", "xxhash64(line) AS high", "hash(line) AS low")
    first_occurrences = (
        hashed.groupBy("high", "low")
        .agg(*named_exprs(first="min(place)", times="count(*)"))
        .filter("times > 1")
    )
    duplicates = join_null_safe(
        hashed, first_occurrences, ["high", "low"], "inner"
    ).filter("place > first")
    return duplicates.select("place").distinct()


def _find_candidate_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Return each distinct line that may have a near duplicate, with its first ``place``.

    By the pigeonhole principle, two near duplicates split into ``edits + 1`` segments share one
    segment at nearly the same position. Lines that share no segment can skip variant generation.
    """
    width = f"(size DIV {edits + 1})"
    segment_exprs = [
        f"xxhash64(size, '{side}', {side}(line, {width}))" for side in ("left", "right")
    ]
    segment_exprs += [
        f"xxhash64(size, {segment}, substr(line, greatest(1, {segment} * {width} + {offset}), {width}))"
        for segment in range(1, edits)
        for offset in range(1 - edits, 2 + edits)
    ]
    min_bucket, max_bucket = (
        f"greatest(0, length(line) - {delta}) DIV {_LENGTH_BUCKET_WIDTH}"
        for delta in (edits, 0)
    )
    segments = (
        lines.selectExpr("*", f"explode(sequence({min_bucket}, {max_bucket})) AS class")
        .selectExpr("place", "line", f"int(class * {_LENGTH_BUCKET_WIDTH}) AS size")
        .selectExpr(
            "place", "line", f"explode(array({', '.join(segment_exprs)})) AS piece"
        )
    )
    shared_segments = materialize_table(
        segments.selectExpr("piece", "xxhash64(line) AS line_hash")
        .groupBy("piece")
        .agg(*named_exprs(contested="min(line_hash) < max(line_hash)"))
        .filter("contested")
    )
    candidates = join_null_safe(
        with_bitmap_match(segments, shared_segments, "piece").filter("suspect"),
        shared_segments,
        ["piece"],
        "semi",
    )
    return candidates.groupBy("line").agg(*named_exprs(place="min(place)"))


def _find_near_duplicates(lines: DataFrame, edits: int) -> DataFrame:
    """Return the ``place`` of each of the distinct ``lines`` within ``edits`` of an earlier one."""
    lines, _ = with_row_number(materialize_table(lines), ["place"])
    estimated_postings = (
        lines.agg(F.sum(F.pow(2 * F.length("line") + edits, edits))).first()[0] or 0
    )
    pairs = postings.shuffle_postings(
        lines.select("position", "line"),
        partial(_emit_variants, edits),
        _pair_with_earliest,
        "position BIGINT, earlier BIGINT",
        int(estimated_postings),
    ).distinct()
    originals = lines.selectExpr("position AS earlier", "line AS original")
    line_pairs = join_null_safe(
        join_null_safe(pairs, lines, ["position"]), originals, ["earlier"]
    )
    line_pairs = line_pairs.withColumnRenamed("line", "text")
    verified = annotate(
        line_pairs, "close BOOLEAN", partial(_verify_pairs, edits), "original"
    )
    return verified.filter("close").select("place").distinct()


def _verify_pairs(edits: int, lines: pa.Array, originals: pa.Array) -> Sequence:
    return (
        [
            _is_within_edit_distance(edits, *pair)
            for pair in zip(lines.to_pylist(), originals.to_pylist())
        ],
    )


def _is_within_edit_distance(edits: int, left: str, right: str) -> bool:
    """Return whether the edit distance is at most ``edits``, in time linear in the length."""
    if not edits or left == right:
        return left == right
    prefix_len = len(os.path.commonprefix([left, right]))
    edit_steps = (1, 1), (1, 0), (0, 1)
    return any(
        _is_within_edit_distance(
            edits - 1, left[prefix_len + i :], right[prefix_len + j :]
        )
        for i, j in edit_steps
    )


def _emit_variants(
    edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[postings.Postings]:
    base_variants, owners, buffered_chars = [], [], 0
    for batch in batches:
        for position, line in zip(*(column.to_pylist() for column in batch.columns)):
            for variant in _generate_gap_variants(
                np.frombuffer(line.encode("utf-32-le"), "<u4"), edits - 1
            ):
                base_variants.append(variant)
                owners.append(position)
                buffered_chars += len(variant)
                if buffered_chars >= _CHARS_PER_BATCH:
                    yield _hash_gap_variants(base_variants, owners)
                    base_variants, owners, buffered_chars = [], [], 0
    if base_variants:
        yield _hash_gap_variants(base_variants, owners)


def _generate_gap_variants(
    symbols: np.ndarray, num_gaps: int, start: int = 0
) -> Iterator[np.ndarray]:
    """Yield every variant of ``symbols`` with ``num_gaps`` gap markers at or after ``start``."""
    if not num_gaps:
        yield symbols
        return
    for gap_pos in range(start, len(symbols) + 1):
        for suffix_start in {gap_pos, min(gap_pos + 1, len(symbols))}:
            variant = np.concatenate(
                (
                    symbols[:gap_pos],
                    np.array([_GAP_SYMBOL], "<u4"),
                    symbols[suffix_start:],
                )
            )
            yield from _generate_gap_variants(variant, num_gaps - 1, gap_pos + 1)


def _hash_gap_variants(
    base_variants: Sequence[np.ndarray], owners: Sequence[int]
) -> postings.Postings:
    """Hash every variant that adds one gap to a base variant, without materialising the variants.

    The hash is a sum of (symbol, position) hashes, so each variant's hash can be derived from its
    base in constant time.
    """
    sizes = np.array([len(variant) for variant in base_variants])
    offsets, (base_idx, positions) = sizes_to_offsets(sizes), spread(sizes)
    symbols = np.concatenate(base_variants).astype(np.uint64)
    position_keys = positions.astype(np.uint64) * GOLDEN_RATIO_64
    symbol_hashes = mix64(symbols + position_keys)
    shifted_hashes = mix64(symbols + position_keys + GOLDEN_RATIO_64)
    gap_hashes = mix64(_GAP_SYMBOL + position_keys)
    prefix_sums, shifted_sums = (
        np.append(np.uint64(0), np.cumsum(terms))
        for terms in (symbol_hashes, shifted_hashes)
    )

    base_hashes = np.diff(prefix_sums[offsets])
    replace_hashes = base_hashes[base_idx] - symbol_hashes + gap_hashes
    insert_hashes = (
        prefix_sums[:-1]
        - prefix_sums[offsets[base_idx]]
        + gap_hashes
        + shifted_sums[offsets[base_idx + 1]]
        - shifted_sums[:-1]
    )
    append_hashes = base_hashes + mix64(
        _GAP_SYMBOL + sizes.astype(np.uint64) * GOLDEN_RATIO_64
    )
    hashes = np.insert(
        np.stack((insert_hashes, replace_hashes), axis=1).ravel(),
        2 * offsets[1:],
        append_hashes,
    )
    return hashes, np.repeat(np.array(owners, np.int64), 2 * sizes + 1), hashes


def _pair_with_earliest(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    members, lengths = postings.find_shared_lists(hashes, owners)
    earliest = np.repeat(members[sizes_to_offsets(lengths)[:-1]], lengths)
    pairs = np.stack((members, earliest))[:, members > earliest]
    return np.ascontiguousarray(np.unique(pairs, axis=1))
