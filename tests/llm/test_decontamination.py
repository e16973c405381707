import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rxgradient.llm import decontamination
from rxgradient.llm.arrays import HashSet
from rxgradient.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from rxgradient.llm.words import ALPHANUMERIC_TABLE, Words
from tests.llm import corpus
from tests.support import make_df, to_sorted_tuples

BENCHMARK_ITEM = "The quick brown fox jumps over the lazy dog again and again"


def make_benchmark(spark, items):
    return make_df(spark, "item_id BIGINT, text STRING", items)


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.lower_ascii(text))


def brute_force_contamination(text, items, ngram_size):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        size = min(ngram_size, len(item))
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 300])
def test_hits_match_brute_force_with_single_or_multiple_broadcasts(
    spark, broadcast_bytes
):
    rng = random.Random(1)
    items = [
        (i % 11, corpus.generate_text(i, rng.randint(2, 12), 6)) for i in range(20)
    ]
    items += [(None, "one"), (30, None), (31, "?!"), items[0]]
    texts = [corpus.generate_text(100 + i, rng.randint(0, 60), 6) for i in range(60)]
    texts += [*corpus.EDGE_CASE_TEXTS, corpus.generate_text(7, 70_000, 12)]
    docs = corpus.make_documents(spark, texts)
    rows_by_id = corpus.collect_by_key(
        find_contamination(docs, make_benchmark(spark, items), 4, broadcast_bytes)
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        assert (
            row["n_words"],
            row["hit_words"],
            row["item_ids"],
        ) == brute_force_contamination(text, items, 4)


def test_span_removal_ignores_case_and_punctuation(spark):
    quote = "THE quick, brown-fox jumps\nover the lazy dog: again"
    texts = [f"Déjà vu! {quote}. Then {quote}"]
    texts += ["the quick brown fox jumps", "over the lazy dog again"]
    docs = corpus.make_documents(spark, [*texts, None]).coalesce(1)
    items = make_benchmark(spark, [(1, BENCHMARK_ITEM)])
    assert to_sorted_tuples(
        remove_contaminated_spans(docs.orderBy("doc_id"), items)
    ) == [
        (0, "Déjà vu! . Then "),
        (1, texts[1]),
        (2, texts[2]),
        (3, None),
    ]


def test_hash_collisions_are_not_matches(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: np.ones(len(words), np.uint64))
    index = decontamination._build_window_index(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 2
    )
    words = Words(pa.array(["a c d b"]), ALPHANUMERIC_TABLE)
    positions, _ = decontamination._find_occurrences(
        index, HashSet(index["hashes"]), words
    )
    assert positions.tolist() == [1]


def test_drop_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "clean"),
        (1, "clean"),
        (None, None),
        (2, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
    ]
    docs = corpus.with_conflicting_columns(corpus.make_documents_with_ids(spark, rows))
    clean_df = drop_contaminated(docs, make_benchmark(spark, [(1, BENCHMARK_ITEM)]))
    assert clean_df.columns == docs.columns
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        docs.filter("text IS NULL OR text = 'clean'")
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            corpus.make_documents(spark, [BENCHMARK_ITEM]), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert find_contamination(
        corpus.make_documents(spark, []), make_benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
