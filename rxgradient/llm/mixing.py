"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Sizes are word counts. Sampling uses only the sizes and produces one sampling rule per source, from
which each row computes its own copy count. Document text is therefore not shuffled, unless there
are too many sources for Spark to broadcast.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxgradient.functions.sql import named_exprs
from rxgradient.llm.frames import annotate, restore_columns, stash_columns
from rxgradient.llm.words import Words
from rxgradient.operators.joins import join_null_safe
from rxgradient.runtime import materialize_table

# Priorities are quantized to this many levels per doubling, and ranks are bucketed into
# progressively finer bands per doubling. Window functions therefore run over a source's levels,
# its bands or a single band, never over all of its documents.
_PRIORITY_LEVELS = 32
_BAND_SCALES = (1, 128, 128**2)


def cycle_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, cycling ``pattern`` over the sorted sources (nulls last)."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.lit([float(value) for value in pattern]), source_index % len(pattern)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies``, the number of times each document appears in the mix.

    A total of ``budget`` times the corpus size is allocated to sources in proportion to ``weights``
    (``source``, ``weight``). Each target is capped at ``max_copies`` times the source size, and the
    excess is redistributed by weight. Every document gets as many copies as its source fits fully
    into the target. The remainder is filled by a sample with a fixed word count, with inclusion
    probabilities proportional to ``priority`` (document size by default). Documents whose
    probability reaches 1 are always selected. The others are ranked by the ratio of random odds to
    inclusion odds and selected in order until the total is closest to the target, so a source
    misses its target by at most half a document.

    Also adds ``size``, ``source_size``, ``target`` and ``inclusion``. The random draw is a hash of
    ``seed`` and ``doc_id``, so results are deterministic regardless of partitioning.

    A null source is treated as its own source. Missing, null or negative weights count as 0, and
    multiple weights for one source are summed. A null or non-positive priority is treated as the
    lowest. Null or empty text has size 0 and gets only the full copies. Rows that tie on rank and
    ID, such as duplicate rows, are selected together.
    """
    priority_col = F.lit(None) if priority is None else priority
    input_df = stash_columns(
        docs, "doc_id", "source", "text", priority=priority_col.cast("double")
    )
    sized_df = annotate(input_df, "size BIGINT", _count_words)
    priority_sql = "size" if priority is None else "nanvl(priority, 0D)"
    level_sql = f"int(round(log2(least(greatest({priority_sql}, 1e-30), 1e30)) * {_PRIORITY_LEVELS}))"
    sized_df = sized_df.withColumn("level", F.expr(level_sql)).drop("text", "priority")

    doc_sizes = materialize_table(sized_df.select("doc_id", "source", "size", "level"))
    levels = materialize_table(
        doc_sizes.groupBy("source", "level").agg(*named_exprs(words="sum(size)"))
    )
    sources = materialize_table(
        _with_scale(
            _compute_source_targets(levels, weights, budget, max_copies), levels
        )
    )
    cutoffs = _find_rank_cutoffs(
        _with_sampling_rank(join_null_safe(doc_sizes, sources, ["source"]), seed)
    )
    sampling_rules = materialize_table(join_null_safe(sources, cutoffs, ["source"]))

    is_sampled_sql = "inclusion > 0 AND (rank < band_start OR struct(rank, doc_id) <= cutoff) IS TRUE"
    return restore_columns(
        _with_sampling_rank(join_null_safe(sized_df, sampling_rules, ["source"]), seed),
        *("size", "source_size", "target", "inclusion"),
        copies=F.expr(f"int(whole) + int({is_sampled_sql})"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each document unchanged, once per copy assigned by :func:`plan_mix`."""
    plan_df = plan_mix(stash_columns(docs, "*"), weights, **options)
    return restore_columns(
        plan_df.select("*", F.explode(F.array_repeat(F.lit(1), "copies")))
    )


def _count_words(texts: pa.Array) -> Sequence:
    return (Words(texts).counts,)


def _water_fill_level(
    total: str, limit: str, weight: str, partition_clause: str, order_by: str
) -> str:
    """Build SQL whose maximum is the level at which ``min(limit, level * weight)`` sums to ``total``.

    ``order_by`` must sort rows in the order they reach their limits. Each row computes a candidate
    level, assuming exactly the preceding rows are saturated. Incorrect candidates are always too low.
    """
    preceding_window = f"{partition_clause} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    reverse_order = ", ".join(f"{key} DESC" for key in order_by.split(", "))
    remaining_window = (
        f"{partition_clause} ORDER BY {reverse_order} ROWS UNBOUNDED PRECEDING"
    )
    saturated_total = f"coalesce(sum({limit}) OVER ({preceding_window}), 0)"
    return f"({total} - {saturated_total}) / sum({weight}) OVER ({remaining_window})"


def _compute_source_targets(
    levels: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, target, full copy count (``whole``) and remainder (``rest``)."""
    weights = weights.groupBy("source").agg(
        *named_exprs(weight="sum(greatest(nanvl(double(weight), 0D), 0D))")
    )
    sources = levels.groupBy("source").agg(*named_exprs(source_size="sum(words)"))
    sources = join_null_safe(sources, weights, ["source"]).selectExpr(
        "source",
        "source_size",
        "nullif(weight, 0D) AS weight",
        f"double({max_copies} * source_size) AS most",
        f"{float(budget)}D * sum(source_size) OVER () AS total",
    )
    limit_sql = "IF(weight > 0, most, 0)"
    fill_level_sql = _water_fill_level(
        "total", limit_sql, "weight", "", "most / weight, source"
    )
    target_sql = "IF(weight > 0, least(most, weight * max(proposal) OVER ()), 0D)"
    return (
        sources.withColumn("proposal", F.expr(fill_level_sql))
        .select("source", "source_size", *named_exprs(target=target_sql))
        .withColumn(
            "whole", F.expr("floor(coalesce(try_divide(target, source_size), 0))")
        )
        .withColumn("rest", F.expr("target - whole * source_size"))
    )


def _with_scale(sources: DataFrame, levels: DataFrame) -> DataFrame:
    """Add ``scale``, which converts priorities to probabilities that sample ``rest`` words on average."""
    weight_sql = f"words * pow(2, level / {_PRIORITY_LEVELS})"
    fill_level_sql = _water_fill_level(
        "rest", "words", weight_sql, "PARTITION BY source", "-level"
    )
    candidate_scales = join_null_safe(
        levels.filter("words > 0"), sources, ["source"]
    ).select("source", *named_exprs(proposal=fill_level_sql))
    scales = candidate_scales.groupBy("source").agg(*named_exprs(scale="max(proposal)"))
    return join_null_safe(sources, scales, ["source"])


def _with_sampling_rank(df: DataFrame, seed: int) -> DataFrame:
    """Add ``inclusion`` and ``rank``, the base-2 log of the ratio of random odds to inclusion odds.

    Documents with probability 1 rank first, but keep a random order to avoid skewing a single band.
    """
    draw_sql = (
        f"(shiftrightunsigned(xxhash64({int(seed)}L, doc_id), 12) + 0.5D) / {2**52}"
    )
    inclusion_sql = f"IF(size > 0 AND scale > 0, least(1D, scale * pow(2, level / {_PRIORITY_LEVELS})), 0D)"
    log_odds_sql = "IF(inclusion < 1, log2(inclusion / (1 - inclusion)), 256)"
    rank_sql = f"log2(draw / (1 - draw)) - {log_odds_sql}"
    return df.select("*", *named_exprs(draw=draw_sql, inclusion=inclusion_sql)).select(
        "*", *named_exprs(rank=rank_sql)
    )


def _find_rank_cutoffs(ranked_df: DataFrame) -> DataFrame:
    """Find each source's last selected row and the lowest rank of the band where its sample ends.

    Each pass sums the words per band and narrows the search to the band that exhausts the
    remaining word budget (``room``).
    """
    preceding_words_sql = "sum(words) OVER (PARTITION BY source ORDER BY {}) - words"
    eligible_df = ranked_df.filter("inclusion > 0")
    candidates_df = eligible_df.withColumn("room", F.col("rest"))
    for band_scale in _BAND_SCALES:
        band = F.floor(F.col("rank") * band_scale).alias("band")
        cutoff_bands = materialize_table(
            candidates_df.groupBy("source", "room", band)
            .agg(*named_exprs(words="sum(size)"))
            .withColumn("before", F.expr(preceding_words_sql.format("band")))
            .filter("before < room")
            .groupBy("source")
            .agg(*named_exprs(band="max(band)", room="min(room - before)"))
        )
        candidates_df = join_null_safe(
            eligible_df.select("*", band), cutoff_bands, ["source", "band"], "inner"
        )

    is_selected_sql = (
        f"{preceding_words_sql.format('rank, doc_id')} + words / 2 <= room"
    )
    return (
        candidates_df.groupBy("source", "room", "rank", "doc_id")
        .agg(*named_exprs(words="sum(size)"))
        .withColumn("taken", F.expr(is_selected_sql))
        .groupBy("source")
        .agg(
            *named_exprs(
                cutoff="max(struct(rank, doc_id)) FILTER (WHERE taken)",
                band_start="min(rank)",
            )
        )
    )
