"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with the same shingle set are deduplicated into one *set*, so copies add no more work.
2. One shuffle builds an inverted index of the sets. Lists with a single set are dropped, and
   identical lists, such as those for the shingles of a shared passage, merge into one weighted list.
3. Most sets have too many unshared shingles to match anything and are pruned. Remaining sets that
   differ only in unshared shingles, such as pages from one template, collapse into one *signature*.
4. Prefix filtering: a match must appear in one of a signature's shortest lists.
   :mod:`rxgradient.llm.overlap_search` searches those candidates with DivideSkip.

Shingles, sets, lists and signatures are identified by 64-bit hashes. Nothing else is approximate.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxgradient.functions.sql import named_exprs
from rxgradient.llm import overlap_search, postings
from rxgradient.llm.arrays import (
    HashSet,
    sizes_to_offsets,
    run_start_mask,
    build_list_array,
    mix64,
    concat_ranges,
    segment_sums,
)
from rxgradient.llm.frames import (
    annotate,
    restore_columns,
    stash_columns,
    with_bitmap_match,
    text_slices,
)
from rxgradient.llm.overlap_search import TilingConfig
from rxgradient.llm.words import LOWERCASE_TABLE, Words, window_hashes
from rxgradient.operators.joins import join_null_safe
from rxgradient.runtime import materialize_table

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

# A shingle in about this many documents is a hot key: its list is salted across all tasks.
HOT_LIST_THRESHOLD = 16_384

# Minimum count in the sample for a shingle to be hot, and maximum number of them to broadcast.
# The choice of hot shingles only affects how postings are partitioned, never the result.
_HOT_SAMPLE_COUNT = 16
_MAX_HOT_SHINGLES = 1 << 20


def find_jaccard_clusters(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    count_links: bool = True,
    hot_list: int = HOT_LIST_THRESHOLD,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their shingle sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``text_hash`` for each row.

    Words are split on ASCII whitespace, with A-Z lower-cased. A document's set contains its
    distinct sequences of ``shingle_words`` words, or a single shingle of all its words if it has
    fewer. Two rows are linked if their intersection is at least ``min_percent`` of their union.
    ``n_links`` counts a row's neighbours, including exact duplicates, and ``component_id`` is the
    minimum ``doc_id`` in its connected component. Disabling ``count_links`` omits ``n_links`` and
    makes large groups of near duplicates much cheaper. ``hot_list`` and ``tiling`` only affect
    performance.

    A null, empty or blank text has an empty set and no links. Repeated rows count as duplicates of
    each other. Links depend only on the text, even if ids are null or equal; a component whose ids
    are all null has a null ``component_id``. Other columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100.")
    texts = docs.selectExpr("doc_id", "string(text) AS text")
    doc_summaries = materialize_table(
        annotate(
            texts.withColumn("text_hash", F.xxhash64("text")),
            "set_id BIGINT, size BIGINT, sampled ARRAY<BIGINT>",
            partial(
                _summarise_shingles,
                shingle_words,
                max(1, hot_list // _HOT_SAMPLE_COUNT),
            ),
        ).drop("text")
    )
    sets = materialize_table(
        doc_summaries.filter("size > 0")
        .groupBy("set_id")
        .agg(*named_exprs(size="max(size)", copies="count(*)", first_id="min(doc_id)"))
    )
    entries = _build_inverted_lists(texts, doc_summaries, sets, shingle_words)
    set_signatures = materialize_table(
        _build_set_signatures(entries, sets, min_percent)
    )
    signature_cols = ("size", "entries", "sought", "offered", "home", "alike")
    signatures = materialize_table(
        set_signatures.groupBy("signature").agg(
            *named_exprs(
                copies="sum(copies)",
                **{name: f"any_value({name})" for name in signature_cols},
            )
        )
    )
    edges = overlap_search.find_similarity_edges(
        signatures, min_percent, count_links, tiling
    )
    clusters = join_null_safe(
        doc_summaries,
        _assign_clusters(edges, signatures, set_signatures, sets),
        ["set_id"],
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "IF(links IS NULL, doc_id, component_id) AS component_id",
        "coalesce(links, 0L) AS n_links",
        "text_hash",
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the lowest-id document of each :func:`find_jaccard_clusters` component, unchanged.

    Rows with the same id and text are deduplicated. Distinct texts that share the lowest id are
    all kept. Only candidates for removal are shuffled.
    """
    grouped_docs = find_jaccard_clusters(docs, count_links=False, **options).groupBy(
        "doc_id", "text_hash"
    )
    duplicates = materialize_table(
        grouped_docs.agg(
            *named_exprs(stays="bool_or(doc_id <=> component_id)", repeats="count(*)")
        )
        .filter("NOT stays OR repeats > 1")
        .selectExpr("doc_id", "xxhash64(doc_id, text_hash) AS row_hash", "stays")
    )
    join_keys = {
        "doc_id": F.col("doc_id"),
        "row_hash": F.xxhash64("doc_id", F.xxhash64("text")),
    }
    flagged = with_bitmap_match(
        stash_columns(docs, **join_keys), duplicates, "row_hash"
    )
    retained = join_null_safe(
        flagged.filter("suspect"),
        duplicates.filter("NOT stays"),
        [*join_keys],
        "left_anti",
    )
    return restore_columns(
        flagged.filter("NOT suspect").union(retained.dropDuplicates([*join_keys]))
    )


def _build_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles (concatenated), set size and set id."""
    words = Words(texts, LOWERCASE_TABLE)
    # Zero-pad each text so that one with fewer than ``width`` words still fills a single window.
    text_starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    padded[concat_ranges(text_starts, words.counts)] = words.hashes()
    window_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = mix64(
        window_hashes(padded, width)[concat_ranges(text_starts, window_counts)]
    )

    offsets = sizes_to_offsets(window_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = run_start_mask(shingles)
    is_distinct[offsets[:-1][window_counts > 0]] = True
    shingles = shingles[is_distinct]
    sizes = segment_sums(is_distinct, offsets)
    return (
        shingles,
        sizes,
        segment_sums(shingles, sizes_to_offsets(sizes)).view(np.int64),
    )


def _summarise_shingles(width: int, sample_every: int, texts: pa.Array) -> Sequence:
    shingles, sizes, set_ids = _build_shingle_sets(texts, width)
    sample_hashes = mix64(shingles ^ np.repeat(mix64(set_ids.view(np.uint64)), sizes))
    sampled_idx = np.flatnonzero(
        sample_hashes <= np.iinfo(np.uint64).max // sample_every
    )
    text_idx = np.searchsorted(sizes_to_offsets(sizes), sampled_idx, "right") - 1
    return (
        set_ids,
        sizes,
        build_list_array(shingles[sampled_idx].view(np.int64), text_idx, len(texts)),
    )


def _find_hot_shingles(doc_summaries: DataFrame) -> np.ndarray:
    samples = doc_summaries.select(
        "set_id", F.explode("sampled").alias("shingle")
    ).distinct()
    frequent = (
        samples.groupBy("shingle").count().filter(F.col("count") >= _HOT_SAMPLE_COUNT)
    )
    top_shingles = frequent.orderBy(F.desc("count"), "shingle").limit(_MAX_HOT_SHINGLES)
    return np.sort(top_shingles.toArrow()["shingle"].to_numpy().view(np.uint64))


def _build_inverted_lists(
    texts: DataFrame, doc_summaries: DataFrame, sets: DataFrame, width: int
) -> DataFrame:
    """Return ``set_id``, ``list_id``, ``tier`` and ``weight`` for each shared list of each set.

    A list's tier grows with the logarithm of its length; hot lists have the highest tier.
    """
    hot_shingles = texts.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(doc_summaries)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[postings.Postings]:
        hot_set, seen = HashSet(hot_shingles.value), set()
        for batch in batches:
            for row_slice in text_slices(batch["text"], 2 << 20):
                shingles, sizes, set_ids = _build_shingle_sets(
                    batch["text"][row_slice], width
                )
                is_new = np.zeros(len(sizes), bool)
                for i, set_id in enumerate(set_ids.tolist()):
                    is_new[i] = set_id not in seen
                    seen.add(set_id)
                shingles = shingles[np.repeat(is_new, sizes)]
                owners = np.repeat(set_ids[is_new], sizes[is_new])
                partition_keys, (hot_idx, _) = shingles.copy(), hot_set.matches(
                    shingles
                )
                partition_keys[hot_idx] ^= owners[hot_idx].view(np.uint64)
                yield shingles, owners, partition_keys

    def reduce_postings(
        shingles: np.ndarray, owners: np.ndarray
    ) -> Sequence[np.ndarray]:
        hot_idx, _ = HashSet(hot_shingles.value).matches(shingles)
        hot_postings = np.unique(
            np.stack((owners[hot_idx], shingles[hot_idx].view(np.int64))), axis=1
        )
        # Assign all hot postings the same owner so that they are excluded from the regular lists.
        owners[hot_idx] = 0
        members, lengths = postings.find_shared_lists(shingles, owners)
        list_ids = segment_sums(
            mix64(members.view(np.uint64)), sizes_to_offsets(lengths)
        ).view(np.int64)
        tiers = (np.frexp(lengths)[1] // 2).astype(np.int8)
        return (
            np.append(members, hot_postings[0]),
            np.append(np.repeat(list_ids, lengths), hot_postings[1]),
            np.append(
                np.repeat(tiers, lengths), np.full(hot_postings.shape[1], 127, np.int8)
            ),
        )

    estimated_postings = sets.agg(F.sum("size")).first()[0] or 0
    schema = "set_id BIGINT, list_id BIGINT, tier TINYINT"
    entries = postings.shuffle_postings(
        texts.select("text"), emit_postings, reduce_postings, schema, estimated_postings
    )
    return entries.groupBy("set_id", "tier", "list_id").agg(
        *named_exprs(weight="int(count(*))")
    )


def _build_set_signatures(
    entries: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return one row, with all its lists, for each set that shares enough shingles to have a match.

    This is prefix filtering. With lists in one global order, shortest first, the entire overlap of
    two matching sets lies at or after their first common list. That list must therefore be in the
    larger set's probe prefix (``sought``) and the smaller set's index prefix (``offered``).
    ``home`` is one of the longest lists in the probe prefix, chosen so that similar sets tend to
    pick the same one and can share one copy of their candidates. ``alike`` is true if two sets
    with this ``signature`` match each other.
    """
    longest_first = Window.partitionBy("set_id").orderBy(
        F.desc("tier"), F.desc("list_id")
    )
    suffix_weight = F.sum("weight").over(
        longest_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    in_probe_prefix = f"100 * onward >= {min_percent} * size"
    in_index_prefix = f"{100 + min_percent} * onward >= {2 * min_percent} * size"
    return (
        entries.withColumn("onward", suffix_weight)
        .join(sets.drop("first_id"), "set_id")
        .groupBy("set_id", "size", "copies")
        .agg(
            *named_exprs(
                entries="sort_array(collect_list(struct(list_id, weight)))",
                sought=f"collect_list(list_id) FILTER (WHERE {in_probe_prefix})",
                offered=f"collect_list(list_id) FILTER (WHERE {in_index_prefix})",
                home=f"min_by(list_id, struct(-tier, list_id)) FILTER (WHERE {in_probe_prefix})",
            )
        )
        .filter("home IS NOT NULL")
        .select(
            "*",
            *named_exprs(
                signature="xxhash64(size, entries)", alike="size(offered) > 0"
            ),
        )
    )


def _assign_clusters(
    edges: DataFrame, signatures: DataFrame, set_signatures: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return ``set_id``, ``component_id`` and ``links`` for sets with an exact or near duplicate."""
    neighbour_counts = edges.groupBy("signature").agg(
        *named_exprs(partners="sum(links)")
    )
    linked_signatures = (
        signatures.selectExpr("signature", "IF(alike, copies, 0) AS among_own")
        .join(neighbour_counts, "signature", "left")
        .join(overlap_search.find_signature_roots(edges), "signature", "left")
        .filter("among_own > 0 OR partners > 0")
    )
    set_links = join_null_safe(
        set_signatures.select("set_id", "signature"),
        linked_signatures,
        ["signature"],
        "inner",
    )
    linked_sets = materialize_table(
        sets.join(set_links, "set_id", "left")
        .selectExpr(
            "set_id",
            "first_id",
            "coalesce(root, signature, set_id) AS root",
            "greatest(copies, among_own) - 1 + coalesce(partners, 0) AS links",
        )
        .filter("links > 0")
    )
    component_ids = linked_sets.groupBy("root").agg(
        *named_exprs(component_id="min(first_id)")
    )
    return join_null_safe(linked_sets, component_ids, ["root"]).select(
        "set_id", "component_id", "links"
    )
