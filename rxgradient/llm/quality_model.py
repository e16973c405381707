"""Document quality classifier that uses attention pooling over all passages of a document."""

from collections.abc import Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxgradient.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    to_buffer_and_offsets,
    duplicate_run_mask,
    build_list_array,
    mix64,
    spread,
)
from rxgradient.llm.attention import AttentionModel
from rxgradient.llm.frames import annotate
from rxgradient.llm.training import bounded_sample
from rxgradient.llm.words import LOWERCASE_TABLE, Words, window_hashes

PASSAGE_WORDS = 64
MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_BYTES = 32 << 20

# Classes for the byte histogram. All other bytes fall into one extra catch-all class.
_BYTE_CLASSES = [ascii_lowercase, ascii_uppercase, digits, " ", "\n", *punctuation]
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(code) in chars
        ),
        len(_BYTE_CLASSES),
    )
    for code in range(256)
)
_WORD_LENGTH_BUCKETS = 12
_WORD_HASH_BUCKETS = 64
_NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_LENGTH_BUCKETS + _WORD_HASH_BUCKETS + 4


def train_quality_model(
    labelled_df: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = 600,
    hidden_dim: int = 24,
    seed: int = 0,
) -> AttentionModel:
    """Train the model on ``text`` and ``label`` (0 or 1). All other columns are ignored.

    Training uses a sample of complete texts, limited by ``max_documents`` and ``max_bytes``.
    Unlabelled rows are ignored, and texts are deduplicated, keeping the lowest label. A model
    trained on no rows scores every document 0.5.
    """
    examples_df = labelled_df.selectExpr("text", "double(label) AS label").filter(
        "label IN (0, 1)"
    )
    sample_df = bounded_sample(examples_df, max_documents, max_bytes, seed)
    features_df = annotate(sample_df, "features ARRAY<FLOAT>", _extract_flat_features)
    table = features_df.selectExpr(
        "xxhash64(text) AS key", "label", "features"
    ).toArrow()
    table = table.sort_by("key")
    flat_features = table["features"].combine_chunks()
    features = flat_features.flatten().to_numpy().reshape(-1, _NUM_FEATURES)
    passage_counts = flat_features.value_lengths().to_numpy() // _NUM_FEATURES
    return AttentionModel.fit(
        features, passage_counts, table["label"].to_numpy(), steps, hidden_dim, seed
    )


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``attention``, the weight of each passage.

    Each text is split evenly into passages of at most :data:`PASSAGE_WORDS` words. Null, empty or
    blank text is treated as one passage with no words. Rows are scored independently, including
    duplicates.
    """
    return annotate(
        docs, "score DOUBLE, attention ARRAY<DOUBLE>", partial(_score_texts, model)
    )


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Features are the square roots of: normalized histograms of byte classes, word lengths and word
    hashes; the fractions of words that repeat the previous word, are repeated within the passage,
    or start a trigram repeated within the document; and the length relative to a full passage.
    """
    words = Words(texts, LOWERCASE_TABLE)
    passage_counts = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    text_ids, passage_positions = spread(passage_counts)
    first_word = (
        words.bounds[text_ids]
        + passage_positions * words.counts[text_ids] // passage_counts[text_ids]
    )
    first_byte = words.text_bounds[text_ids]
    first_byte[passage_positions > 0] = words.starts[first_word[passage_positions > 0]]
    n_words = np.diff(first_word, append=len(words))
    n_bytes = np.diff(first_byte, append=len(words.data))

    def compute_frequencies(
        values: np.ndarray, num_bins: int, sizes: np.ndarray = n_words
    ) -> np.ndarray:
        bin_indices = np.repeat(np.arange(len(sizes)) * num_bins, sizes) + values
        histogram = np.bincount(bin_indices, minlength=len(sizes) * num_bins).reshape(
            -1, num_bins
        )
        return histogram / np.maximum(sizes, 1)[:, None]

    hashes = words.hashes()
    passage_ids = np.repeat(np.arange(len(text_ids)), n_words)
    trigram_starts = np.flatnonzero(
        text_ids[passage_ids[:-2]] == text_ids[passage_ids[2:]]
    )
    is_repeated_trigram = np.zeros(len(words), bool)
    is_repeated_trigram[trigram_starts] = _is_repeated_in_group(
        window_hashes(hashes, 3)[trigram_starts], text_ids[passage_ids[trigram_starts]]
    )
    repeat_masks = (
        ~run_start_mask(hashes, passage_ids),
        _is_repeated_in_group(hashes, passage_ids),
        is_repeated_trigram,
    )

    byte_classes = np.frombuffer(
        to_buffer_and_offsets(texts)[0].to_pybytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    feature_columns = (
        compute_frequencies(byte_classes, len(_BYTE_CLASSES) + 1, n_bytes),
        compute_frequencies(
            np.minimum(words.ends - words.starts, _WORD_LENGTH_BUCKETS) - 1,
            _WORD_LENGTH_BUCKETS,
        ),
        compute_frequencies(
            (hashes % _WORD_HASH_BUCKETS).view(np.int64), _WORD_HASH_BUCKETS
        ),
        *(compute_frequencies(mask, 2)[:, 1:] for mask in repeat_masks),
        n_words[:, None] / PASSAGE_WORDS,
    )
    return np.sqrt(np.hstack(feature_columns), dtype=np.float32), passage_counts


def _is_repeated_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their group."""
    keys = hashes + mix64(group_ids.view(np.uint64))
    order = np.argsort(keys)
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[order] = duplicate_run_mask(run_start_mask(keys[order]))
    return is_repeated


def _extract_flat_features(texts: pa.Array) -> Sequence[pa.Array]:
    features, passage_counts = extract_passage_features(texts)
    offsets = pa.array(sizes_to_offsets(passage_counts * _NUM_FEATURES), pa.int32())
    return (pa.ListArray.from_arrays(offsets, features.ravel()),)


def _score_texts(model: AttentionModel, texts: pa.Array) -> Sequence:
    features, passage_counts = extract_passage_features(texts)
    scores, attention = model.predict(features, passage_counts)
    return scores, build_list_array(attention, spread(passage_counts)[0], len(texts))
