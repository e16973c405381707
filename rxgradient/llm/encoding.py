"""Encode texts as token ids using the ``tokenizers`` library."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rxgradient.llm.arrays import sizes_to_offsets, to_buffer_and_offsets
from rxgradient.llm.words import Words

# Limits for each Python worker's token id cache: number of words, and bytes per word.
_REMEMBERED_WORDS = 690_000
_MAX_CACHED_WORD_BYTES = 64
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})

# Latin letters with an optional trailing full stop or comma. Only these words are normalised.
_PLAIN_WORD_PATTERN = "^[A-Za-zß-öø-ÿ]+[.,]?$"

_PROBE_TEXT = " It's  Two\twords,\n\n12 of THEM. Déjà, . \u0301é "

# Concatenated token ids, and the offsets that delimit each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """The path of a tokenizer file on the driver, and the end-of-document token id.

    Set ``by_word`` for a standard uncased tokenizer: one that drops whitespace, ignores case, and
    splits a full stop or comma from a word. Each distinct word is then encoded only once, which
    produces the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    def definition(self) -> str:
        """Read the tokenizer file and, if ``by_word`` is set, spot-check that it is supported."""
        definition = Path(self.path).read_text(encoding="utf-8")
        if self.by_word:
            encoders = (
                Encoder(v, definition, []) for v in (self, replace(self, by_word=False))
            )
            if not np.array_equal(
                *(e.encode(pa.array([_PROBE_TEXT]))[0] for e in encoders)
            ):
                raise ValueError(
                    f"{self.path} keeps white space or case, so it cannot go by word."
                )
        return definition


class Encoder:
    """Encodes batches of texts in a task, adding new words and their packed ids to ``cache``."""

    def __init__(
        self, vocabulary: Vocabulary, definition: str, cache: list[pa.RecordBatch]
    ):
        self._tokenizer = _load_tokenizer(definition)
        self._known = cache
        self._by_word = vocabulary.by_word
        max_id = max(vocabulary.end_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end_id = vocabulary.end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts, including each text's end id."""
        ids, offsets = (
            self._word_by_word(texts) if self._by_word else self._whole(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    def _whole(self, texts: pa.Array) -> EncodedBatch:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [np.array(encoding.ids, self.dtype) for encoding in encodings]
        return np.concatenate(ids), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _word_by_word(self, texts: pa.Array) -> EncodedBatch:
        return _encode_by_word(
            texts,
            lambda words: _encode_by_word(_normalise_words(words), self._recalled),
        )

    def _recalled(self, words: pa.Array) -> EncodedBatch:
        """Encode distinct ``words``, calling the tokenizer only for cache misses."""
        cache = pa.Table.from_batches(self._known, _WORD_CACHE_SCHEMA)
        positions = pc.index_in(cache["word"], value_set=words)
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        new_words = words.take(miss_idx)
        encoded_batches = map(self._encode_words, batched(new_words.to_pylist(), 256))
        new_ids = pa.array(
            [ids for batch in encoded_batches for ids in batch], pa.large_binary()
        )

        # No eviction is needed: frequent words appear early, so a full cache already holds them.
        if len(new_words) and (free_slots := _REMEMBERED_WORDS - len(cache)) > 0:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_BYTES
            )
            self._known.append(
                pa.record_batch([new_words, new_ids], _WORD_CACHE_SCHEMA).filter(
                    is_cacheable
                )[:free_slots]
            )

        packed_ids = pa.concat_arrays(
            [*cache["ids"].filter(positions.is_valid()).chunks, new_ids]
        )
        ids, offsets = to_buffer_and_offsets(
            packed_ids.take(np.argsort(np.append(hit_idx, miss_idx)))
        )
        return np.frombuffer(ids, self.dtype), offsets // self.dtype.itemsize

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            [word.decode(errors="replace") for word in words],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, self.dtype).tobytes()
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return [
            ids[start:end]
            for start, end in pairwise(
                sizes_to_offsets(sizes * self.dtype.itemsize).tolist()
            )
        ]


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], EncodedBatch]
) -> EncodedBatch:
    """Encode texts by calling ``encode`` on their distinct words."""
    words = Words(texts)
    dict_array = words.spellings().dictionary_encode()
    ids, offsets = encode(dict_array.dictionary)
    ids_per_word = pa.LargeListArray.from_arrays(offsets, ids).take(dict_array.indices)
    return ids_per_word.values.to_numpy(), ids_per_word.offsets.to_numpy()[words.bounds]


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lower-case plain words and split off their punctuation to reduce cardinality."""
    words = words.view(pa.large_string())
    normalised = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalised, words
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
