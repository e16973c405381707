from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rxgradient.llm.contraction import contract_edges, find_roots_by_contraction
from tests.support import make_df

HASHES = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000).tolist()


def brute_force_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def make_links_table(edges):
    return pa.table(list(np.array(edges, np.int64).T), ["node", "parent"])


def partition_links(links, parts):
    node_part, parent_part = (
        links[name].to_numpy() % parts for name in ("node", "parent")
    )
    return [
        links.filter((node_part == part) | (parent_part == part))
        for part in range(parts)
    ]


def run_until_converged(edges, parts, max_passes):
    """Run contraction without Spark; return (node, root) pairs and the peak link count of any pass."""
    links, peak_links = make_links_table(edges), 0
    for _ in range(max_passes):
        trees = [
            contract_edges(partition, parts)
            for partition in partition_links(links, parts)
        ]
        links = pa.concat_tables(trees)
        peak_links = max(peak_links, len(links))
        if links["settled"].to_numpy().all():
            rows = (
                (part, row)
                for part, tree in enumerate(trees)
                for row in tree.to_pylist()
            )
            return (
                sorted(
                    (r["node"], r["root"])
                    for part, r in rows
                    if r["node"] % parts == part
                ),
                peak_links,
            )
    raise AssertionError("The links did not settle.")


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.integers(-15, 15), min_size=2, max_size=2, unique=True), min_size=1
    ),
    st.integers(1, 7),
)
def test_converges_to_minimum_node_of_each_component(edges, parts):
    assert run_until_converged(edges, parts, max_passes=12)[
        0
    ] == brute_force_components(edges)


def test_long_chain_converges_quickly_with_bounded_link_growth():
    nodes = HASHES[:5000]
    roots, peak_links = run_until_converged(
        list(pairwise(nodes)), parts=50, max_passes=20
    )
    min_node, *other_nodes = sorted(nodes)
    assert roots == [(node, min_node) for node in other_nodes]
    assert peak_links < 10 * len(nodes)


def test_hub_node_does_not_skew_partitions():
    star = make_links_table([(node, HASHES[0]) for node in HASHES[1:]])
    parts = 211
    groups = [star[start : start + 25_000] for start in range(0, len(star), 25_000)]
    for _ in range(3):
        groups = partition_links(
            pa.concat_tables(contract_edges(group, parts) for group in groups), parts
        )
        assert max(map(len, groups)) < len(star) / 40


def test_roots_match_brute_force(spark):
    edges = [*pairwise(HASHES[:60]), *((node, HASHES[60]) for node in HASHES[61:200])]
    edges.append((-(2**63), 2**63 - 1))
    edges_df = make_df(
        spark, "a BIGINT, b BIGINT", [*edges * 2, (1, 1), (2, None), (None, None)]
    )
    roots = find_roots_by_contraction(
        edges_df.repartition(3), "a", "b", links_per_part=30
    )
    assert sorted(map(tuple, roots.collect())) == brute_force_components(edges)


def test_no_edges(spark):
    assert find_roots_by_contraction(
        make_df(spark, "a BIGINT, b BIGINT", []), "a", "b"
    ).isEmpty()
