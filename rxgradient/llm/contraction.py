"""Connected components of a graph of 64-bit hashes, using one shuffle per iteration.

Nodes are hash-partitioned, and each edge is sent to the partitions of both endpoints. A partition
contracts its edges into two-level trees: each node points to the smallest connected node in its own
partition, and only that node points to the root (Kim, Han and Park, "UniCon", 2022). This keeps
even a giant component distributed across all partitions. Node ids must be hashes: on a path of
ascending ids, the number of edges would blow up before convergence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxgradient.functions.sql import named_exprs
from rxgradient.runtime import materialize_table

# Target number of edges per partition, which bounds the memory used by each task.
EDGES_PER_PARTITION = 250_000

_FOREST_SCHEMA = "node BIGINT, parent BIGINT, root BIGINT, settled BOOLEAN"


def find_roots_by_contraction(
    edges_df: DataFrame,
    src_col: str,
    dst_col: str,
    links_per_part: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``edges_df`` is scanned twice. Self-loops and edges with a null endpoint are ignored, and
    duplicate edges do not affect the result.
    """
    forest_df = edges_df.filter(f"{src_col} != {dst_col}").select(
        *named_exprs(node=src_col, parent=dst_col)
    )
    parallelism = edges_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(forest_df.count() // links_per_part + 1, parallelism)

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffered = [batch]
            while sum(map(len, buffered)) < links_per_part and (
                next_batch := next(batches, None)
            ):
                buffered.append(next_batch)
            yield from contract_edges(
                pa.Table.from_batches(buffered), num_partitions
            ).to_batches()

    def contract_partition(key: tuple, partition_edges: pa.Table) -> pa.Table:
        forest = contract_edges(partition_edges, num_partitions)
        return forest.append_column(
            "own", [forest["node"].to_numpy() % num_partitions == key[0].as_py()]
        )

    # Contract map-side before the first shuffle so high-degree nodes do not skew their partitions.
    forest_df = forest_df.mapInArrow(contract_batches, _FOREST_SCHEMA)
    endpoint_partitions = f"explode(array_distinct(array(pmod(node, {num_partitions}), pmod(parent, {num_partitions}))))"
    while True:
        grouped_edges = forest_df.selectExpr(
            "node", "parent", f"{endpoint_partitions} AS part"
        ).groupBy("part")
        forest_df = materialize_table(
            grouped_edges.applyInArrow(
                contract_partition, f"{_FOREST_SCHEMA}, own BOOLEAN"
            )
        )
        if forest_df.filter("NOT settled").isEmpty():
            return forest_df.filter("own").select("node", "root")


def contract_edges(edges: pa.Table, num_partitions: int) -> pa.Table:
    """Contract components into two-level trees, marked ``settled`` if the edges already match them."""
    endpoints = np.concatenate([edges[name].to_numpy() for name in ("node", "parent")])
    nodes, endpoint_indices = np.unique(endpoints, return_inverse=True)
    lower, higher = np.sort(endpoint_indices.reshape(2, len(edges)), axis=0)
    root = _find_local_roots(lower, higher, len(nodes))
    node_indices = np.arange(len(nodes))

    subtree_keys = root * num_partitions + nodes % num_partitions
    _, subtree_roots, subtree_ids = np.unique(
        subtree_keys, return_index=True, return_inverse=True
    )
    parent = np.where(
        subtree_roots[subtree_ids] == node_indices, root, subtree_roots[subtree_ids]
    )
    converged = np.full(len(nodes), np.array_equal(parent[higher], lower))
    forest = {
        "node": nodes,
        "parent": nodes[parent],
        "root": nodes[root],
        "settled": converged,
    }
    return pa.table(forest).filter(root != node_indices)


def _find_local_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Union each root with its smallest neighbour and compress paths until no edge spans two trees."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_cross_edge = root[src] != root[dst]
        src = root[src[is_cross_edge]]
        dst = root[dst[is_cross_edge]]
    return root
