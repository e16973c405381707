"""Benchmark decontamination for training data.

The benchmark's word windows (n-grams) are hashed and broadcast. Tasks probe that set with every
window of every document and verify each match word by word, so a hash collision cannot cause a
false positive.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient.llm.arrays import (
    HashSet,
    run_start_mask,
    span_coverage_mask,
    build_list_array,
    concat_ranges,
    spread,
)
from rxgradient.llm.frames import annotate, restore_columns, stash_columns
from rxgradient.llm.words import ALPHANUMERIC_TABLE, Words, window_hashes
from rxgradient.runtime import materialize

WINDOW_WORDS = 10

# Bytes of benchmark text per broadcast. The resulting index is about six times as large.
BROADCAST_TEXT_BYTES = 32 << 20

_CONTAMINATION_SCHEMA = (
    "n_words BIGINT, hit_words ARRAY<INT>, item_ids ARRAY<STRING>, "
    "spans ARRAY<STRUCT<start: INT, end: INT>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Annotate documents with their matches against ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is ``window_words`` consecutive words of an item, or the entire item if it is shorter. Adds
    ``n_words``; ``hit_words``, the positions of the words inside any matching window; ``spans``,
    the same matches as half-open code point ranges; and ``item_ids``, the distinct matched item
    ids as sorted strings.

    A benchmark larger than ``broadcast_text_bytes`` is hash-partitioned into chunks of about that
    size. Each chunk requires one pass over the documents; chunking does not affect the result.

    A null or empty text has no words and no matches, and an empty benchmark matches nothing. Items
    without words are ignored, a null ``item_id`` is treated as '', and rows with the same
    ``item_id`` count as one item. Each document row is checked independently, including duplicates.
    """
    items = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "string(text) AS text"
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_chunks = math.ceil(total_bytes / broadcast_text_bytes)

    annotated = docs.withColumns(
        {
            "hit_words": F.array().cast("array<int>"),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for chunk_id in range(num_chunks):
        chunk = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks)) == chunk_id
        )
        index = docs.sparkSession.sparkContext.broadcast(
            _build_window_index(chunk.toArrow(), window_words)
        )
        annotated = materialize(annotated) if chunk_id else annotated
        scan = partial(_scan, index, {})
        annotated = annotate(
            annotated, _CONTAMINATION_SCHEMA, scan, "hit_words", "item_ids"
        )
    return annotated


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the documents for which :func:`find_contamination` finds no match, unchanged."""
    annotated = find_contamination(stash_columns(docs, "text"), benchmark, **options)
    return restore_columns(annotated.filter("size(spans) = 0"))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove the :func:`find_contamination` spans from each document. Null text stays null."""
    clean_text_sql = """
        array_join(zip_with(
            concat(array(0), spans.end), concat(spans.start, array(length(text))),
            (first, last) -> substr(text, first + 1, last - first)), '')"""
    text = F.expr(f"IF(size(spans) = 0, text, {clean_text_sql})")
    return restore_columns(
        find_contamination(stash_columns(docs, "text"), benchmark, **options), text=text
    )


def _build_window_index(items: pa.Table, width: int) -> dict:
    """Index the distinct windows of ``items`` by hash, with the items that contain each window."""
    words = Words(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
    word_hashes = words.hashes()
    spellings = words.spellings()
    widths = np.minimum(words.counts, width)
    item_idx, offsets = spread(np.where(widths > 0, words.counts - widths + 1, 0))
    starts = words.bounds[item_idx] + offsets
    widths = widths[item_idx]
    hashes = np.zeros(len(starts), np.uint64)
    for size in np.unique(widths):
        hashes[widths == size] = window_hashes(word_hashes, size)[
            starts[widths == size]
        ]

    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = starts[order]
    widths = widths[order]
    item_idx = item_idx[order]
    is_distinct = run_start_mask(hashes, widths)
    for size in np.unique(widths):
        dup_idx = np.flatnonzero(~is_distinct & (widths == size))
        is_distinct[dup_idx] = ~_windows_equal(
            spellings, starts[dup_idx], spellings, starts[dup_idx - 1], size
        )
    return {
        "spellings": spellings,
        "hashes": hashes[is_distinct],
        "first_word": starts[is_distinct].astype(np.int32),
        "width": widths[is_distinct].astype(np.int32),
        "widths": np.unique(widths).tolist(),
        "item_bounds": np.append(np.flatnonzero(is_distinct), len(item_idx)).astype(
            np.int32
        ),
        "item": item_idx.astype(np.int32),
        "item_ids": items["item_id"].to_pylist(),
    }


def _windows_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return a mask of the window pairs, given by start position, whose words are all equal."""
    is_equal = np.ones(len(left_starts), bool)
    for offset in range(width):
        is_equal &= np.asarray(
            pc.equal(left.take(left_starts + offset), right.take(right_starts + offset))
        )
    return is_equal


def _find_occurrences(index: dict, hash_set: HashSet, words: Words) -> np.ndarray:
    """Return the start position and window index of each verified match as a two-row array."""
    hashes = words.hashes()
    spellings = words.spellings()
    matches = [np.zeros((2, 0), np.int64)]
    for width in index["widths"]:
        starts, window_idx = hash_set.matches(window_hashes(hashes, width))
        is_valid = (index["width"][window_idx] == width) & (
            words.text_of(starts) == words.text_of(starts + width - 1)
        )
        starts = starts[is_valid]
        window_idx = window_idx[is_valid]
        is_equal = _windows_equal(
            spellings,
            starts,
            index["spellings"],
            index["first_word"][window_idx],
            width,
        )
        matches.append(np.stack((starts[is_equal], window_idx[is_equal])))
    return np.concatenate(matches, axis=1)


def _scan(
    shared: Broadcast,
    cache: dict,
    texts: pa.Array,
    hit_words: pa.Array,
    item_ids: pa.Array,
) -> Sequence:
    """Find matches in a slice of documents and merge them with the results of previous passes."""
    index = shared.value
    words = Words(texts, ALPHANUMERIC_TABLE)
    if not cache:
        cache["known"] = HashSet(index["hashes"])
    starts, window_idx = _find_occurrences(index, cache["known"], words)

    matched_ids = [set(previous_ids) for previous_ids in item_ids.to_pylist()]
    text_idx, matched_windows = np.unique(
        np.stack((words.text_of(starts), window_idx)), axis=1
    )
    item_starts = index["item_bounds"][matched_windows]
    item_counts = index["item_bounds"][matched_windows + 1] - item_starts
    pairs = np.stack(
        (
            np.repeat(text_idx, item_counts),
            index["item"][concat_ranges(item_starts, item_counts)],
        )
    )
    for row_idx, item_idx in np.unique(pairs, axis=1).T.tolist():
        matched_ids[row_idx].add(index["item_ids"][item_idx])

    is_hit = span_coverage_mask(starts, starts + index["width"][window_idx], len(words))
    text_offsets = np.repeat(words.bounds[:-1], hit_words.value_lengths().to_numpy())
    is_hit[text_offsets + hit_words.flatten().to_numpy()] = True
    hits = np.flatnonzero(is_hit)
    text_idx = words.text_of(hits)
    return (
        words.counts,
        build_list_array(hits - words.bounds[text_idx], text_idx, len(texts)),
        pa.array([sorted(ids) for ids in matched_ids], pa.list_(pa.string())),
        _hits_to_spans(words, hits, text_idx),
    )


def _hits_to_spans(words: Words, hits: np.ndarray, text_idx: np.ndarray) -> pa.Array:
    """Convert each run of consecutive matched words to a code point range within its text."""
    is_run_start = run_start_mask(text_idx, hits - np.arange(len(hits)))
    byte_offsets = (
        words.text_bounds[text_idx[is_run_start]],
        words.starts[hits[is_run_start]],
    )
    text_start, start, end = words.characters(
        np.stack((*byte_offsets, words.ends[hits[np.roll(is_run_start, -1)]]))
    )
    spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start], ["start", "end"]
    )
    return build_list_array(spans, text_idx[is_run_start], len(words.counts))
