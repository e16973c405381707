"""Distributed connected components.

Implements the large-star and small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations grows logarithmically with path length.
"""

from pyspark.sql import DataFrame

from rxgradient.functions.sql import named_exprs
from rxgradient.operators.joins import join_null_safe
from rxgradient.runtime import materialize


def find_component_roots(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` rows, where ``root`` is the smallest node in the connected component.

    Node IDs can be of any orderable type. Nodes that are their own root are omitted.
    """
    links_df = edges_df.filter(f"{src_col} != {dst_col}").select(
        *named_exprs(
            node=f"greatest({src_col}, {dst_col})", root=f"least({src_col}, {dst_col})"
        )
    )
    while True:
        links_df = materialize(links_df.distinct())
        if _has_converged(links_df):
            return links_df
        links_df = _small_star(materialize(_large_star(links_df)))


def _min_root_per_node(links_df: DataFrame, join_key: str) -> DataFrame:
    return links_df.groupBy(*named_exprs(**{join_key: "node"})).agg(
        *named_exprs(lowest="min(root)")
    )


def _large_star(links_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    joined_df = join_null_safe(links_df, _min_root_per_node(links_df, "root"), ["root"])
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined_df = join_null_safe(links_df, _min_root_per_node(links_df, "node"), ["node"])
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )


def _has_converged(links_df: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    assignments_df = links_df.selectExpr(
        "stack(2, node, root, root, root) AS (node, root)"
    )
    conflict_flags_df = assignments_df.groupBy("node").agg(
        *named_exprs(disputed="min(root) != max(root)")
    )
    return conflict_flags_df.filter("disputed").isEmpty()
