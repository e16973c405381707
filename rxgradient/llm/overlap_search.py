"""All-pairs set similarity search, using T-occurrence queries over tiles of bounded size.

A *signature* represents all sets of the same ``size`` that appear in the same shared inverted
lists. It has their ``entries`` (list ID and weight), the short lists it probes as a query
(``sought``) and is indexed under as a candidate (``offered``), a blocking key (``home``) and a
document count (``copies``). Queries in a block share one copy of their candidates, and large blocks
are partitioned into a grid of tiles. Tiles return link counts and a spanning forest instead of
materializing the pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient.functions.sql import named_exprs
from rxgradient.llm.arrays import sizes_to_offsets, run_start_mask
from rxgradient.llm.contraction import find_roots_by_contraction
from rxgradient.llm.divide_skip import InvertedIndex
from rxgradient.operators.joins import join_null_safe
from rxgradient.runtime import materialize_table

_MEMBER_COLUMNS = ["home", "signature", "load", "asks"]


@dataclass(frozen=True)
class TilingConfig:
    """Approximate limits on the signatures and list entries on each side of a tile.

    Smaller tiles increase parallelism within a block, but each extra row or column replicates
    members in the shuffle. Each side is therefore split finely into at most ``spread`` partitions,
    and further only when the limits require it.
    """

    sets: int = 2048
    entries: int = 1_000_000
    spread: int = 16

    def parts(self, condition: str) -> str:
        """Build a SQL aggregate for the partition count of the members matching ``condition``."""
        parts_by_count = f"count_if({condition}) / {self.sets}"
        parts_by_load = f"sum(IF({condition}, load, 0)) / {self.entries}"
        return f"ceil(greatest({parts_by_count}, {parts_by_load}, least(1, {parts_by_count}) * {self.spread}))"


def find_similarity_edges(
    signatures: DataFrame, threshold_percent: int, count_all: bool, tiling: TilingConfig
) -> DataFrame:
    """Return each linked ``signature`` per tile, with its ``tree`` representative and ``links`` count.

    Counting all links among g similar sets takes g * g / 2 comparisons. If ``count_all`` is false,
    a sample of each block's candidates is searched first, which usually connects most of such a
    group. The second pass skips only pairs within that component, so the connected components
    remain exact.
    """
    members = _with_grid_shape(_build_block_members(signatures), tiling)
    if count_all:
        return _search_tiles(members, signatures, threshold_percent)

    bucket_sql = "pmod(signature, greatest(width, stride))"
    sampled_members = members.filter(f"asks OR {bucket_sql} = 0").withColumn(
        "width", F.lit(1)
    )
    edges = _search_tiles(sampled_members, signatures, threshold_percent)
    remaining_members = materialize_table(
        members.filter(f"width * stride > 1 AND (asks OR {bucket_sql} > 0)")
    )
    if remaining_members.isEmpty():
        return edges
    unresolved_members = _with_grid_shape(
        _split_unconnected_members(remaining_members.select(*_MEMBER_COLUMNS), edges),
        tiling,
    )
    return edges.union(_search_tiles(unresolved_members, signatures, threshold_percent))


def find_signature_roots(edges: DataFrame) -> DataFrame:
    """Map each ``signature`` to ``root``, the minimum of its component. Roots themselves are omitted."""
    return find_roots_by_contraction(edges, "signature", "tree").withColumnRenamed(
        "node", "signature"
    )


def _build_block_members(signatures: DataFrame) -> DataFrame:
    """Return each block's queries (flagged by ``asks``) and the candidates in the lists they probe."""
    signatures_with_load = signatures.withColumn("load", F.size("entries"))
    probed_lists = signatures_with_load.select(
        "home", F.explode("sought").alias("list_id")
    ).distinct()
    postings = signatures_with_load.select(
        "signature", "load", F.explode("offered").alias("list_id")
    )
    candidates = join_null_safe(
        postings, probed_lists, ["list_id"], "inner"
    ).withColumn("asks", F.lit(False))
    queries = signatures_with_load.withColumn("asks", F.lit(True))
    return materialize_table(
        candidates.select(*_MEMBER_COLUMNS)
        .union(queries.select(*_MEMBER_COLUMNS))
        .distinct()
    )


def _split_unconnected_members(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Split each block into two that cover all its pairs except those within its largest component."""
    members_with_root = join_null_safe(
        members, find_signature_roots(edges), ["signature"]
    )
    members_with_root = members_with_root.withColumn(
        "root", F.coalesce("root", "signature")
    )
    component_sizes = members_with_root.groupBy("home", "root").count()
    largest_components = component_sizes.groupBy("home").agg(
        *named_exprs(largest="max(struct(count, root)).root")
    )
    external_query_block = "IF(asks AND root = largest, NULL, home)"
    internal_query_block = "IF(asks = (root = largest), xxhash64(home), NULL)"
    block_keys = F.expr(
        f"explode(array_compact(array({external_query_block}, {internal_query_block})))"
    )
    split_members = join_null_safe(
        members_with_root, largest_components, ["home"]
    ).withColumn("home", block_keys)
    return materialize_table(split_members.select(*_MEMBER_COLUMNS))


def _with_grid_shape(members: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Add the ``height`` and ``width`` of each block's grid, and drop blocks with no pairs.

    Also adds ``stride``: sampling one in ``stride`` candidates fills one side of a finely split tile.
    """
    grids = members.groupBy("home").agg(
        *named_exprs(
            height=tiling.parts("asks"),
            width=tiling.parts("NOT asks"),
            stride=f"ceil(count_if(NOT asks) / {tiling.sets} * {tiling.spread})",
            several="min(signature) < max(signature)",
        )
    )
    return join_null_safe(
        members, grids.filter("several AND height * width > 0"), ["home"], "inner"
    )


def _search_tiles(
    members: DataFrame, signatures: DataFrame, threshold_percent: int
) -> DataFrame:
    """Replicate queries across their grid row and candidates across their column, then search each tile."""
    signature_details = signatures.select("signature", "size", "copies", "entries")
    row_sql = "IF(asks, pmod(signature, height), n)"
    column_sql = "IF(asks, n, pmod(signature, width))"
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (
        join_null_safe(members, signature_details, ["signature"], "inner")
        .selectExpr("*", "explode(sequence(0, IF(asks, width, height) - 1)) AS n")
        .select(
            "home",
            "asks",
            *signature_details.columns,
            *named_exprs(tile=f"{row_sql} * width + {column_sql}"),
        )
        # Assign a block's tiles round-robin; hash partitioning could put several in the same task.
        .withColumn(
            "task",
            F.expr(f"int((pmod(home, {num_partitions}) + tile) % {num_partitions})"),
        )
        .repartitionById(num_partitions, "task")
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, threshold_percent)

    output_schema = "signature BIGINT, tree BIGINT, links BIGINT"
    return materialize_table(
        tiles.groupBy("task", "home", "tile").applyInArrow(search, output_schema)
    )


def _search_tile(tile: pa.Table, threshold_percent: int) -> pa.Table:
    """Link each query to the candidates that meet the Jaccard similarity threshold.

    Only candidates that sort before the query by size and signature are compared, so each pair is
    counted once.
    """
    tile = tile.sort_by(
        [("size", "ascending"), ("signature", "ascending"), ("asks", "descending")]
    )
    ids, sizes, copies, is_query = (
        tile[name].to_numpy() for name in ("signature", "size", "copies", "asks")
    )
    entries = tile["entries"].combine_chunks()
    entry_counts = entries.value_lengths().to_numpy()
    list_ids, weights = (field.to_numpy() for field in entries.flatten().flatten())
    dense_list_ids = np.unique(list_ids, return_inverse=True)[1]
    entry_rows = np.repeat(np.arange(len(tile)), entry_counts)
    offsets = sizes_to_offsets(entry_counts)
    index = InvertedIndex(
        dense_list_ids[~is_query[entry_rows]],
        entry_rows[~is_query[entry_rows]],
        len(tile),
    )

    link_counts = np.zeros(len(tile), np.int64)
    roots = np.maximum.accumulate(np.arange(len(tile)) * run_start_mask(ids))
    for query in np.flatnonzero(is_query).tolist():
        min_overlap = -(-threshold_percent * int(sizes[query]) // 100)
        query_slice = slice(*offsets[query : query + 2])
        candidate_range = range(sizes.searchsorted(min_overlap), query)
        candidates, overlap = index.divide_skip(
            dense_list_ids[query_slice],
            weights[query_slice],
            min_overlap,
            candidate_range,
        )
        matches = candidates[
            100 * overlap
            >= threshold_percent * (sizes[query] + sizes[candidates] - overlap)
        ]
        link_counts[query] += copies[matches].sum()
        link_counts[matches] += copies[query]
        is_merged_root = np.zeros(len(tile), bool)
        is_merged_root[roots[matches]] = True
        roots[is_merged_root[roots]] = roots[query]
    has_links = link_counts > 0
    return pa.table(
        {
            "signature": ids[has_links],
            "tree": ids[roots][has_links],
            "links": link_counts[has_links],
        }
    )
