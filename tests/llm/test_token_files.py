import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rxgradient.llm import encoding
from rxgradient.llm.encoding import Encoder, Vocabulary
from rxgradient.llm.queries import word_vocabulary
from rxgradient.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm import corpus
from tests.support import to_sorted_tuples

TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    "It's #1 # ΟΔΟΣ İ e\u0301 \u0301 a\u2003b\x1cc\x85d <|endoftext|> 's",
    corpus.generate_text(1, 30_000),
    *(corpus.generate_text(n, n) for n in range(40)),
]


def load_byte_vocabulary(**options):
    return Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), **options
    )


def expected_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


@pytest.mark.parametrize(
    "vocabulary", [word_vocabulary, lambda: load_byte_vocabulary(end_id=70_000)]
)
def test_round_trip_matches_reference_tokenizer(spark, tmp_path, vocabulary):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        corpus.make_documents(spark, TEXTS), output_dir, vocabulary(), 16, 4, 20_000
    )
    expected, offset = [], 0
    for doc_id, ids in enumerate(expected_ids(vocabulary(), TEXTS)):
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    assert to_sorted_tuples(read_token_files(spark, output_dir)) == expected
    expected_checksums = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in expected
    ]
    assert (
        to_sorted_tuples(read_token_files(spark, output_dir, checksums=True))
        == expected_checksums
    )


def test_sequences_are_fixed_length_and_reads_are_zero_copy(spark, tmp_path):
    docs = corpus.make_documents(spark, TEXTS[-40:])
    manifest = write_token_files(docs, str(tmp_path), word_vocabulary(), 16, 4).orderBy(
        "shard"
    )
    shard_names = [row.name for row in manifest.collect()]
    unmasked_ids = []
    for name in shard_names:
        shard = TokenShard(str(tmp_path / name))
        allocated_before = pa.total_allocated_bytes()
        sequences = [shard[i] for i in range(len(shard))]
        assert pa.total_allocated_bytes() <= allocated_before
        assert {(len(ids), len(mask), ids.type) for ids, mask in shard} == {
            (16, 16, pa.uint16())
        }
        unmasked_ids += [
            token_id
            for ids, mask in sequences
            for token_id in ids.filter(mask).to_pylist()
        ]
    assert unmasked_ids == sum(expected_ids(word_vocabulary(), TEXTS[-40:]), [])


def test_handles_duplicate_rows_null_ids_and_orphaned_files(spark, tmp_path):
    (tmp_path / "shard-000000-lost.arrow").write_bytes(
        b"made-up remains of a failed attempt"
    )
    rows = [(None, "a"), (7, "a b"), (7, "a b"), (-1, None)]
    docs = corpus.with_conflicting_columns(corpus.make_documents_with_ids(spark, rows))
    write_token_files(docs, str(tmp_path), word_vocabulary())
    index_df = read_token_files(spark, str(tmp_path)).drop("input_ids")
    assert to_sorted_tuples(index_df) == [
        (-1, 0, 1),
        (7, 1, 3),
        (7, 4, 3),
        (None, 7, 2),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), word_vocabulary())


def test_empty_table(spark, tmp_path):
    docs = corpus.make_documents(spark, [])
    assert write_token_files(docs, str(tmp_path), word_vocabulary()).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_per_word_encoding_matches_reference_tokenizer():
    rng = random.Random(0)
    vocabulary = word_vocabulary()
    fragments = [
        *"aJ.,'s1 \n\vßÿ÷ÉΣ\u030c\u00a0\x00",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(20_000)]
    encoder = Encoder(vocabulary, vocabulary.definition(), [])
    for batch in (texts, [""], ["\u00a0"]):
        ids, sizes = encoder.encode(pa.array(batch))
        actual = [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(sizes)[:-1])
        ]
        assert actual == expected_ids(vocabulary, batch)


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 5)
    vocabulary, word_cache = word_vocabulary(), []
    encoder = Encoder(vocabulary, vocabulary.definition(), word_cache)
    for text, ids in zip(TEXTS[-10:], expected_ids(vocabulary, TEXTS[-10:])):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids
        assert sum(map(len, word_cache)) == 5


def test_per_word_encoding_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        load_byte_vocabulary(end_id=0, by_word=True).definition()
