"""Quality filters for short and repetitive documents, using a suffix array per text."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient.llm.arrays import run_start_mask, span_coverage_mask, segment_sums
from rxgradient.llm.frames import annotate, restore_columns, stash_columns
from rxgradient.llm.suffix_array import find_maximal_repeats
from rxgradient.llm.words import Words

# Characters typical of markup and noise, and the ASCII whitespace that separates words.
_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = " \t\n\v\f\r"

_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, n_covered_words BIGINT, longest_repeat BIGINT"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds, given as word counts or as percentages of a document's words.

    A document fails the base rules if it has fewer than ``min_words`` words, or if repeats of at
    least ``window_words`` cover more than ``max_repeat_percent``. It is also rejected if repeats of
    at least ``min_repeat_words`` cover more than ``max_covered_percent``, or if any repeat is
    longer than ``max_repeat_words``.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    min_repeat_words: int = 4
    max_covered_percent: int = 35
    max_repeat_words: int = 200


def evaluate_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics over each full text, and add the ``base_failed`` and ``kept`` flags.

    Words are split on ASCII whitespace and compared without normalization. The metric columns are
    ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``; ``n_dup_lines``,
    the number of non-blank lines that duplicate an earlier line; ``n_repeat_words`` and
    ``n_covered_words``, the number of words covered by repeats of at least ``rules.window_words``
    and ``rules.min_repeat_words`` respectively, including first and overlapping occurrences; and
    ``longest_repeat``.

    Null or empty text has 0 for every metric and is rejected as too short. Rows are evaluated
    independently, including duplicates, and a task's memory use scales with its longest text.
    """
    metrics_df = annotate(docs, _METRICS_SCHEMA, partial(_compute_metrics, rules))
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_repetitive = (F.col("longest_repeat") > rules.max_repeat_words) | (
        100 * F.col("n_covered_words") > rules.max_covered_percent * n_words
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | is_repetitive)}
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality_rules`, unchanged."""
    return restore_columns(
        evaluate_quality_rules(stash_columns(docs, "text"), rules).filter("kept")
    )


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> Sequence[np.ndarray]:
    words = Words(texts)
    sequence, offsets = _build_symbol_sequence(words)
    starts, lengths = find_maximal_repeats(sequence)

    def count_covered_words(min_length: int) -> np.ndarray:
        is_long = lengths >= min_length
        return segment_sums(
            span_coverage_mask(
                starts[is_long], starts[is_long] + lengths[is_long], len(sequence)
            ),
            offsets,
        )

    longest_repeats = np.zeros(len(sequence), np.int64)
    longest_repeats[starts] = lengths
    whitespace_counts = np.diff(words.text_bounds) - segment_sums(
        words.ends - words.starts, words.bounds
    )
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([words.data == symbol for symbol in _SYMBOLS])
    )
    return (
        words.counts,
        np.diff(words.characters(words.text_bounds)) - whitespace_counts,
        np.diff(np.searchsorted(symbol_positions, words.text_bounds)),
        _count_duplicate_lines(texts),
        count_covered_words(rules.window_words),
        count_covered_words(rules.min_repeat_words),
        np.maximum.reduceat(longest_repeats, offsets[:-1]),
    )


def _build_symbol_sequence(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Encode all texts as one integer sequence, and return it with the offsets of the texts.

    Each text gets a disjoint alphabet and its own sentinel, so one sort builds all suffix arrays.
    """
    encoded_words = words.spellings().dictionary_encode()
    text_ids = np.arange(len(words.counts))
    sequence = np.repeat(
        text_ids * (len(encoded_words.dictionary) + 1), words.counts + 1
    )
    sequence[np.arange(len(words)) + np.repeat(text_ids, words.counts)] += (
        encoded_words.indices.to_numpy() + 1
    )
    return sequence, words.bounds + np.arange(len(words.bounds))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim(lines, _WHITESPACE)).to_numpy() > 0
    text_ids = pc.list_parent_indices(lines_by_text).to_numpy()
    line_keys = np.sort(
        ((text_ids << 32) | lines.dictionary_encode().indices.to_numpy())[has_word]
    )
    return np.bincount(
        line_keys[~run_start_mask(line_keys)] >> 32, minlength=len(texts)
    )
