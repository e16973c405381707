import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxgradient.llm.divide_skip import InvertedIndex, merge_skip
from rxgradient.llm.jaccard import drop_near_duplicates, find_jaccard_clusters
from rxgradient.llm.overlap_search import TilingConfig
from tests.llm import corpus
from tests.support import to_sorted_tuples


def brute_force_jaccard(texts, shingle_size, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = corpus.split_words(corpus.lower_ascii(text))
        starts = range(max(len(words) - shingle_size + 1, 1 if words else 0))
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in starts})
    neighbours = [[] for _ in shingle_sets]
    for (i, left), (j, right) in itertools.permutations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            neighbours[i].append(j)
    cluster_ids = list(range(len(shingle_sets)))
    for _ in shingle_sets:
        cluster_ids = [
            min(cluster_ids[j] for j in [i, *adjacent])
            for i, adjacent in enumerate(neighbours)
        ]
    return [
        (i, len(shingle_sets[i]), cluster_ids[i], len(neighbours[i]))
        for i in range(len(shingle_sets))
    ]


def generate_near_duplicates(seed):
    """Generate groups of near-duplicate texts by changing a few words of earlier group members."""
    rng, texts = random.Random(seed), []
    for group_id in range(10):
        members = [corpus.generate_text(group_id, rng.randint(8, 150)).split()]
        for _ in range(rng.choice([1, 3, 40])):
            words = list(rng.choice(members))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = [f"new{rng.randrange(3)}"]
            members.append(words)
        footers = ["", "\nall rights are kept by us"]
        texts += [" ".join(words) + rng.choice(footers) for words in members]
    rng.shuffle(texts)
    return texts


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 11)), st.integers(1, 4)),
        min_size=1,
        max_size=8,
    ),
    st.integers(1, 14),
)
def test_t_occurrence_search_matches_brute_force(postings, threshold):
    totals = [
        sum(weight for members, weight in postings if set_id in members)
        for set_id in range(12)
    ]
    expected = [
        (set_id, total) for set_id, total in enumerate(totals) if total >= threshold
    ]
    weights = [weight for _, weight in postings]
    assert (
        list(
            merge_skip([sorted(members) for members, _ in postings], weights, threshold)
        )
        == expected
    )

    entries = [
        (list_id, set_id)
        for list_id, (members, _) in enumerate(postings)
        for set_id in members
    ]
    index = InvertedIndex(*np.array(entries, np.int64).reshape(-1, 2).T, 12)
    matches = index.divide_skip(
        np.arange(len(postings)), np.array(weights), threshold, range(2, 11)
    )
    assert list(zip(*matches)) == [
        (set_id, total) for set_id, total in expected if 2 <= set_id < 11
    ]


@pytest.mark.parametrize(
    ("width", "percent", "shape"),
    [(5, 75, {"hot_list": 16, "tiling": TilingConfig(7, 400)}), (2, 50, {})],
)
def test_clusters_and_link_counts_match_brute_force(spark, width, percent, shape):
    long_text = corpus.generate_text(99, 40_000)
    texts = [
        *generate_near_duplicates(width),
        *corpus.EDGE_CASE_TEXTS * 2,
        "ONE",
        long_text,
        f"{long_text} and more",
    ]
    clusters = find_jaccard_clusters(
        corpus.make_documents(spark, texts), width, percent, **shape
    )
    assert to_sorted_tuples(clusters.drop("text_hash")) == brute_force_jaccard(
        texts, width, percent
    )


def test_skipping_connected_pairs_preserves_clusters(spark):
    texts = generate_near_duplicates(0)
    docs = corpus.make_documents(spark, texts)
    clusters = find_jaccard_clusters(
        docs, count_links=False, tiling=TilingConfig(7, 400)
    ).drop("text_hash")
    assert to_sorted_tuples(clusters) == [
        row[:3] for row in brute_force_jaccard(texts, 5, 75)
    ]


def test_templated_pages_cluster_directly_transitively_or_not_at_all(spark):
    templates = [corpus.generate_text(i, 104) for i in range(3)]
    texts = [
        f"{template} {corpus.generate_text(100 * suffix_len + variant, suffix_len)}"
        for template, suffix_len in zip(templates, (10, 25, 26))
        for variant in (1, 2, 3, 3)
    ]
    texts.append(templates[1])
    clusters = to_sorted_tuples(
        find_jaccard_clusters(corpus.make_documents(spark, texts)).drop("text_hash")
    )
    assert clusters == brute_force_jaccard(texts, 5, 75)
    assert [row[2] for row in clusters] == [0, 0, 0, 0, 4, 4, 4, 4, 8, 9, 10, 10, 4]


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "i j k l m n", "i j k l m n o"]
    clusters = find_jaccard_clusters(corpus.make_documents(spark, texts)).drop(
        "text_hash"
    )
    assert to_sorted_tuples(clusters) == [
        (0, 3, 0, 1),
        (1, 4, 0, 1),
        (2, 2, 2, 0),
        (3, 3, 3, 0),
    ]


def test_keeps_one_document_per_cluster(spark):
    first = corpus.generate_text(1, 100)
    second = corpus.generate_text(2, 100)
    expected_rows = [(1, first), (4, second), (5, None), (6, None), (None, "alone")]
    duplicate_rows = [
        (1, first),
        (2, f"{first} too"),
        (None, second),
        (9, second),
        (5, None),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_with_ids(spark, expected_rows + duplicate_rows)
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(deduped_df) == to_sorted_tuples(
        corpus.with_conflicting_columns(
            corpus.make_documents_with_ids(spark, expected_rows)
        )
    )


def test_empty_table(spark):
    assert drop_near_duplicates(corpus.make_documents(spark, [])).isEmpty()
