import os
from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rxgradient.llm.repetition import drop_low_quality, evaluate_quality_rules
from rxgradient.llm.suffix_array import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.llm import corpus
from tests.support import to_sorted_tuples


def find_repeated_positions(words, ngram_size):
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([1, 3, 5]), max_size=40), st.sampled_from([0, 2, 9]))
def test_suffix_array_and_repeats_match_brute_force(symbols, sentinel):
    symbols = [*symbols, sentinel]
    suffix_order = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    lcp = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in pairwise(suffix_order)
    ]
    assert build_suffix_array(np.array(symbols)).tolist() == suffix_order
    assert build_lcp_array(np.array(symbols), np.array(suffix_order)).tolist() == [
        0,
        *lcp,
    ]

    repeats = list(zip(*find_maximal_repeats(np.array(symbols))))
    for ngram_size in (1, 3, 6):
        positions = {
            start + offset
            for start, size in repeats
            if size >= ngram_size
            for offset in range(size)
        }
        assert positions == find_repeated_positions(symbols, ngram_size)


def test_quality_metrics_match_brute_force(spark):
    texts = [
        corpus.generate_text(i, 20 * i, 2 + i % 3) for i in range(12)
    ] + corpus.EDGE_CASE_TEXTS
    texts += [
        "a #b\n\n \n \na #b\na #b\r\n<*>",
        "ha " * 100_000,
        corpus.generate_text(1, 60_000, 4),
    ]
    rows_by_id = corpus.collect_by_key(
        evaluate_quality_rules(corpus.make_documents(spark, texts))
    )
    for doc_id, text in enumerate(texts):
        words = corpus.split_words(text)
        row = rows_by_id[doc_id]
        lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
        assert (row["n_words"], row["word_chars"]) == (len(words), len("".join(words)))
        assert row["n_symbols"] == sum(char in "#*$%&|<>" for char in text or "")
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(find_repeated_positions(words, 8))
        assert row["n_covered_words"] == len(find_repeated_positions(words, 4))


def test_each_rule_rejects_independently(spark):
    long_repeat = corpus.generate_text(1, 201)
    short_repeat = corpus.generate_text(2, 15)
    cases = {
        corpus.generate_text(3, 20): (False, True),
        corpus.generate_text(3, 19): (True, False),
        f"{short_repeat} {corpus.generate_text(4, 70)} {short_repeat}": (False, True),
        f"{short_repeat} {corpus.generate_text(4, 69)} {short_repeat}": (True, False),
        " ".join(f"buy it right now {i}" for i in range(20)): (False, False),
        f"{long_repeat} {corpus.generate_text(5, 3000)} {long_repeat}": (False, False),
    }
    rows_by_id = corpus.collect_by_key(
        evaluate_quality_rules(corpus.make_documents(spark, cases))
    )
    assert [
        (rows_by_id[i]["base_failed"], rows_by_id[i]["kept"]) for i in range(6)
    ] == [*cases.values()]
    assert rows_by_id[5]["longest_repeat"] == 201


def test_drop_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    valid_text = corpus.generate_text(1, 50)
    rows = [(1, valid_text), (1, valid_text), (None, valid_text), (2, None), (3, "")]
    docs = corpus.with_conflicting_columns(corpus.make_documents_with_ids(spark, rows))
    assert drop_low_quality(docs).columns == docs.columns
    assert to_sorted_tuples(drop_low_quality(docs)) == to_sorted_tuples(
        docs.filter("length(text) > 0")
    )
    assert evaluate_quality_rules(docs).filter("kept").count() == 3
    assert drop_low_quality(docs.limit(0)).isEmpty()
