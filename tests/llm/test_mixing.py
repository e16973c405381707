import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rxgradient.llm.mixing import cycle_weights, mix_sources, plan_mix
from tests.llm import corpus
from tests.support import make_df, to_sorted_tuples

DOCUMENT_SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def weights(spark, rows):
    return make_df(spark, "source STRING, weight DOUBLE", rows)


def redistribute_budget(sizes, shares, budget):
    targets, remaining = {}, budget * sum(sizes.values())
    while shares:
        allocations = {
            name: remaining * share / sum(shares.values())
            for name, share in shares.items()
        }
        capped = {
            name: 2 * sizes[name]
            for name in shares
            if allocations[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | allocations
        targets, remaining = targets | capped, remaining - sum(capped.values())
        shares = {name: share for name, share in shares.items() if name not in capped}
    return targets


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    sources = rng.choices(["B", "a", "c", "d", "é", None], [1, 3, 12, 5, 4, 2], k=1500)
    rows = [
        (i, source, "w " * int(rng.lognormvariate(3, 1.2)))
        for i, source in enumerate(sources)
    ]
    return make_df(
        spark, DOCUMENT_SCHEMA, [*rows, (-1, "c", None), (-2, "c", "w " * 20_000)]
    )


@pytest.mark.parametrize("budget", [0.3, 1.5, 3.0])
def test_sampled_size_is_within_half_a_document_of_source_target(docs, budget):
    plan = plan_mix(docs, cycle_weights(docs, [5, 2, 1]), budget).toArrow().to_pylist()
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        assert (
            row["size"] == len(corpus.split_words(row["text"]))
            and 0 <= row["copies"] <= 2
        )
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
    shares = {"B": 5, "a": 2, "c": 1, "d": 5, "é": 2, None: 1}
    for source, target in redistribute_budget(sizes, shares, budget).items():
        source_rows = [row for row in plan if row["source"] == source]
        full_epochs = int(source_rows[0]["target"] // sizes[source])
        assert (source_rows[0]["source_size"], source_rows[0]["target"]) == (
            sizes[source],
            pytest.approx(target),
        )
        assert sum(
            (full_epochs + r["inclusion"]) * r["size"] for r in source_rows
        ) == pytest.approx(target)
        assert all(
            row["copies"] == full_epochs + 1
            for row in source_rows
            if row["inclusion"] == 1
        )
        max_candidate_size = max(
            row["size"] for row in source_rows if row["inclusion"] < 1
        )
        assert abs(sampled_sizes[source] - target) <= max_candidate_size / 2


def test_sample_depends_on_priority_and_seed_but_not_partitioning(spark):
    docs = make_df(spark, DOCUMENT_SCHEMA, [(i, "a", "two words") for i in range(4000)])

    def sample_ids(df, seed):
        options = {
            "budget": 0.4,
            "priority": F.expr("1 + 2 * (doc_id % 2)"),
            "seed": seed,
        }
        return [
            row[0]
            for row in to_sorted_tuples(
                mix_sources(df, weights(spark, [("a", 1)]), **options)
            )
        ]

    sampled_ids = sample_ids(docs, 1)
    assert len(sampled_ids) == 1600 and sum(
        doc_id % 2 for doc_id in sampled_ids
    ) == pytest.approx(1200, abs=50)
    assert sampled_ids == sample_ids(docs.repartition(7), 1) != sample_ids(docs, 2)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", None),
        (2, "b", "z"),
        (3, "c", ""),
    ]
    docs = corpus.with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    weights_df = weights(spark, [("a", 1), ("a", None), ("c", 1), ("absent", 4)])
    mixed_df = mix_sources(docs, weights_df, budget=2.0)
    assert mixed_df.columns == docs.columns
    assert to_sorted_tuples(mixed_df) == to_sorted_tuples(
        to_sorted_tuples(docs.filter("source = 'a'")) * 2
    )
    assert mix_sources(docs.limit(0), weights_df).isEmpty()
