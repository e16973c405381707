"""Vectorised word tokenisation and hashing, working directly on Arrow's UTF-8 buffer."""

import re

import numpy as np
import pyarrow as pa

from rxgradient.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    to_buffer_and_offsets,
    mix64,
    spread,
)

_SPACE = ord(" ")


def build_translation_table(separator_pattern: bytes, fold_case: bool) -> bytes:
    """Build a byte translation table that maps ASCII separators to spaces, optionally lowercasing A-Z."""
    table = re.sub(separator_pattern, b" ", bytes(range(256)))
    return table.lower() if fold_case else table


CASE_SENSITIVE_TABLE = build_translation_table(rb"[\x20\x09-\x0D]", fold_case=False)
LOWERCASE_TABLE = build_translation_table(rb"[\x20\x09-\x0D]", fold_case=True)
ALPHANUMERIC_TABLE = build_translation_table(rb"[^0-9A-Za-z\x80-\xFF]", fold_case=True)


def window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash for each sliding window of ``window_size`` consecutive word hashes."""
    num_windows = max(0, len(word_hashes) - window_size + 1)
    combined = word_hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_RATIO_64
        combined += word_hashes[offset : offset + num_windows]
    return combined


class Words:
    """Word offsets for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t+1]``.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes = CASE_SENSITIVE_TABLE
    ):
        buffer, self.text_bounds = to_buffer_and_offsets(texts)
        self._raw = buffer.to_pybytes().translate(translation_table)
        self.data = np.frombuffer(self._raw, np.uint8)

        in_word = np.zeros(len(buffer) + 2, bool)
        in_word[1:-1] = self.data != _SPACE
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_start = next_in_word > prev_in_word
        is_end = prev_in_word > next_in_word
        is_start[self.text_bounds] = next_in_word[self.text_bounds]
        is_end[self.text_bounds] = prev_in_word[self.text_bounds]
        self.starts = np.flatnonzero(is_start)
        self.ends = np.flatnonzero(is_end)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def characters(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets into ``data`` to code point offsets."""
        continuation_offsets = np.flatnonzero(self.data.view(np.int8) < -0x40)
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    def spellings(self) -> pa.Array:
        """Return the normalised bytes of each word as an Arrow binary array."""
        buffers = sizes_to_offsets(self.ends - self.starts), self._raw.translate(
            None, b" "
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self._raw + bytes(8), strides=(1,))

        def hash_blocks(offsets: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
            remaining_bytes = word_ends - offsets
            unused_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
            return mix64(
                (blocks[offsets] << unused_bits)
                + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64
            )

        hashes = hash_blocks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        long_word_idx, block_idx = spread(
            (self.ends[long_words] - self.starts[long_words] - 1) // 8
        )
        word_idx = long_words[long_word_idx]
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(self.starts[word_idx] + 8 * block_idx + 8, self.ends[word_idx]),
        )
        return hashes
