"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxgradient.llm.personal_data import (
    find_personal_data,
    predict_spans,
    find_pattern_spans,
    redact,
    train_tagger,
)
from rxgradient.llm.tagger import Tagger
from tests.llm import corpus
from tests.support import make_df, to_sorted_tuples

LABELLED_SCHEMA = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"


def generate_badge_texts(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        prefix, suffix = (
            corpus.generate_text(rng.random(), rng.randint(1, 12)) for _ in range(2)
        )
        badge = f"ID-{rng.randrange(10**5, 10**8)}"
        start = len(prefix) + 1
        yield f"{prefix} {badge} {suffix}", [("badge", start, start + len(badge))]


@pytest.fixture(scope="module")
def tagger(spark):
    edge_cases = [(None, None), ("plain", None), ("plain too", [None, (None, 0, 1)])]
    return train_tagger(
        make_df(spark, LABELLED_SCHEMA, [*generate_badge_texts(500, 0), *edge_cases]),
        steps=120,
    )


@pytest.fixture
def tiny():
    rng = np.random.default_rng(0)
    initial_weights = Tagger.untrained(["a", "b"], 3, 2, 0).weights
    return Tagger(
        ["a", "b"],
        {name: rng.normal(0, 0.7, w.shape) for name, w in initial_weights.items()},
    )


def score_all_tag_paths(tagger, symbols):
    """Return the score of every possible tag sequence for a single window."""
    emissions = tagger.scores(symbols)[:, :, 0]
    transitions = tagger.weights["transitions"]
    return {
        path: emissions[range(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in itertools.product(range(3), repeat=len(symbols))
    }


def test_decoding_and_gradient_match_brute_force(tiny):
    for symbols in np.random.default_rng(1).integers(0, 129, (20, 5, 1)):
        path_scores = score_all_tag_paths(tiny, symbols)
        assert tuple(tiny.decode(tiny.scores(symbols))[:, 0]) == max(
            path_scores, key=path_scores.get
        )

    def loss():
        path_scores = score_all_tag_paths(tiny, symbols)
        return (
            np.logaddexp.reduce(list(path_scores.values())) - path_scores[0, 1, 1, 2, 0]
        )

    gradients = tiny.gradient(symbols, np.array([[0], [1], [1], [2], [0]]))
    corpus.assert_gradient(tiny.weights, gradients, loss)


def test_window_prefilter_has_no_false_negatives(tiny):
    scores = np.random.default_rng(2).normal([[2], [0], [0]], 1, (6, 3, 5000))
    for self_transition_bias in (0, 1):
        tiny.weights["transitions"] += self_transition_bias * np.eye(3)
        is_tagged = tiny.decode(scores).any(axis=0)
        is_candidate = tiny.may_tag(scores)
        assert (
            is_tagged.any() and is_candidate[is_tagged].all() and not is_candidate.all()
        )


def test_finds_held_out_spans_regardless_of_window_boundaries(tagger):
    texts, spans = zip(*generate_badge_texts(200, 1))
    for core_size in (448, 5):
        predictions = predict_spans(tagger, texts, core_size, margin=20)
        assert (
            sum(actual == expected for actual, expected in zip(predictions, spans))
            >= 196
        )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"a@._ 1é", "a@b.c", "1.", "255.", "256.", "0007"]),
        max_size=14,
    )
)
def test_linear_time_patterns_match_naive_regexes(fragments):
    text = "".join(fragments)
    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ip_addresses = re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
    assert [
        span for span in find_pattern_spans(text) if span[0] in ("email", "ip")
    ] == [
        *(("email", *match.span()) for match in emails),
        *(
            ("ip", *m.span())
            for m in ip_addresses
            if max(map(int, m[0].split("."))) <= 255
        ),
    ]


def test_card_and_phone_numbers_are_validated():
    text = (
        "\U0001f600 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-0199, +1 555 01"
    )
    assert find_pattern_spans(text) == [("card", 2, 21), ("phone", 41, 58)]
    assert find_pattern_spans("a" * 200_000 + "@ " + "7" * 200_000 + ".1.1.1") == []


def test_edge_case_rows_are_fully_redacted(spark, tagger):
    long_text = corpus.generate_text(1, 30_000)
    rows = [(1, "é a@b.example w1é ID-123456 w2é")] * 2
    rows += [(None, None), (2, ""), (3, f"{long_text} 1.2.3.4")]
    docs = corpus.with_conflicting_columns(corpus.make_documents_with_ids(spark, rows))
    assert to_sorted_tuples(
        redact(find_personal_data(docs, tagger)).select("doc_id", "text")
    ) == [
        *[(1, "é [EMAIL] w1é [BADGE] w2é")] * 2,
        (2, ""),
        (3, f"{long_text} [IP]"),
        (None, None),
    ]
    assert find_personal_data(docs.limit(0), tagger).isEmpty()


def test_tagger_without_training_data_predicts_no_spans(spark):
    assert predict_spans(
        train_tagger(make_df(spark, LABELLED_SCHEMA, [])), ["ID-123456", ""]
    ) == [[], []]
