"""Predictions and Shapley attributions from a table of trees.

Many practice-months have identical features, so the feature vectors are deduplicated, scored on the
executors, and joined back to the input rows.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient import schemas
from rxgradient.errors import UnusableInputError
from rxgradient.functions.sql import named_exprs, quote
from rxgradient.model.features import FEATURES
from rxgradient.model.trees import TreeEnsemble
from rxgradient.operators.joins import join_null_safe

# Trees are serialised to every task, so this limit is enforced when they are loaded.
MAX_TREES = 10_000

_FEATURE_NAMES = f"array({', '.join(map(quote, FEATURES))})"
_ATTRIBUTION_COLUMNS = [f"{feature}_attribution" for feature in FEATURES]


def with_prediction(
    df: DataFrame, trees_df: DataFrame, by: str | None = None
) -> DataFrame:
    """Add a ``prediction`` column. If ``by`` is set, score each row with the trees matching that key."""
    return _with_model_outputs(
        df,
        _load_ensembles(trees_df, by),
        by,
        [TreeEnsemble.predictions],
        ["prediction"],
    )


def attributions(df: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Return one row per input row and ``feature``, with ``feature_value`` and exact ``attribution``.

    An input row's attributions plus the ``base_value`` sum to its ``prediction``.
    """
    ensembles = _load_ensembles(trees_df)
    methods = [TreeEnsemble.attributions, TreeEnsemble.predictions]
    output_cols = [*_ATTRIBUTION_COLUMNS, "prediction"]
    scored_df = _with_model_outputs(df, ensembles, None, methods, output_cols)
    feature_structs = ", ".join(
        f"struct({quote(feature)} AS feature, {feature} AS feature_value, {column} AS attribution)"
        for feature, column in zip(FEATURES, _ATTRIBUTION_COLUMNS)
    )
    return scored_df.selectExpr(
        f"* EXCEPT ({', '.join([*FEATURES, *output_cols])})",
        f"inline(array({feature_structs}))",
        f"{ensembles[None].base_value!r}D AS base_value",
        "prediction",
    )


def rank_feature_importance(attributions_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank features by mean absolute attribution and flag the first ``top_n``."""
    importance_df = attributions_df.groupBy("feature").agg(
        *named_exprs(mean_abs_attribution="avg(abs(attribution))")
    )
    ranking_expr = f"""sort_array(collect_list(struct(
        -mean_abs_attribution, array_position({_FEATURE_NAMES}, feature),
        feature, mean_abs_attribution)))"""
    return (
        importance_df.agg(*named_exprs(ranking=ranking_expr))
        .selectExpr("posexplode(ranking) AS (place, entry)")
        .selectExpr(
            "entry.feature",
            "entry.mean_abs_attribution",
            "place + 1 AS position",
            f"place < {top_n} AS is_top",
        )
    )


def error_curve(df: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Compute RMSE and MAE on ``df`` after each boosting stage.

    Each partition emits partial sums per tree, which avoids exploding every input row by tree.
    """
    sorted_trees = _collect_trees(trees_df)
    ensemble = TreeEnsemble([tree.nodes for tree in sorted_trees], FEATURES)

    def sum_partition_errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row_count = 0
        squared_sum = np.zeros(ensemble.size)
        absolute_sum = np.zeros(ensemble.size)
        for batch in batches:
            values, labels, counts = (
                batch[key].to_numpy() for key in ([*FEATURES], "label", "n")
            )
            for chunk in ensemble.slices(len(batch)):
                unique_vectors, inverse = np.unique(
                    values[chunk], axis=0, return_inverse=True
                )
                errors = (
                    ensemble.leaf_values(unique_vectors).cumsum(axis=1)[inverse]
                    - labels[chunk, None]
                )
                squared_sum += counts[chunk] @ errors**2
                absolute_sum += counts[chunk] @ np.abs(errors)
            row_count += counts.sum()
        stages = np.arange(ensemble.size)
        yield pd.DataFrame(
            {
                "stage": stages,
                "n": row_count,
                "squared": squared_sum,
                "absolute": absolute_sum,
            }
        )

    example_counts_df = df.groupBy(*FEATURES, "label").agg(*named_exprs(n="count(*)"))
    errors_df = (
        example_counts_df.orderBy(*FEATURES, "label")
        .mapInPandas(
            sum_partition_errors, "stage INT, n LONG, squared DOUBLE, absolute DOUBLE"
        )
        .groupBy("stage")
        .agg(
            *named_exprs(
                rmse="sqrt(try_divide(sum(squared), sum(n)))",
                mae_log="try_divide(sum(absolute), sum(n))",
            )
        )
    )
    tree_ids_expr = f"CAST(array({', '.join(f'{tree.tree_id}L' for tree in sorted_trees)}) AS ARRAY<LONG>)"
    stages_df = df.sparkSession.sql(
        f"SELECT posexplode({tree_ids_expr}) AS (stage, tree_id)"
    )
    return stages_df.join(errors_df, "stage", "left").selectExpr(
        "tree_id", "stage + 1 AS trees_used", "rmse", "mae_log"
    )


def _collect_trees(trees_df: DataFrame) -> list:
    sorted_trees = trees_df.orderBy("tree_id").take(MAX_TREES + 1)
    if len(sorted_trees) > MAX_TREES:
        raise UnusableInputError(f"A model may have at most {MAX_TREES:,} trees.")
    return sorted_trees


def _load_ensembles(
    trees_df: DataFrame, by: str | None = None
) -> dict[object, TreeEnsemble]:
    """Load one ensemble per value of ``by``, or a single ensemble keyed by None if ``by`` is unset."""
    trees_by_key: dict[object, list] = {} if by else {None: []}
    for tree in _collect_trees(trees_df):
        trees_by_key.setdefault(tree[by] if by else None, []).append(tree.nodes)
    return {key: TreeEnsemble(trees, FEATURES) for key, trees in trees_by_key.items()}


def _with_model_outputs(
    df: DataFrame,
    ensembles: dict[object, TreeEnsemble],
    by: str | None,
    methods: Sequence[Callable[[TreeEnsemble, np.ndarray], np.ndarray]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply ``methods`` to each distinct feature vector and join the results back to ``df``."""

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group in batch.groupby(by) if by else [(None, batch)]:
                ensemble, values = ensembles[key], group[list(FEATURES)].to_numpy()
                outputs = [
                    np.column_stack(
                        [method(ensemble, values[chunk]) for method in methods]
                    )
                    for chunk in ensemble.slices(len(group))
                ]
                yield group.assign(**dict(zip(output_cols, np.concatenate(outputs).T)))

    join_keys = [by, *FEATURES] if by else list(FEATURES)
    vectors_df = df.select(*join_keys).dropna().distinct()
    if by:
        vectors_df = vectors_df.where(F.col(by).isin(list(ensembles)))
    output_schema = schemas.table(
        vectors_df.schema, **dict.fromkeys(output_cols, schemas.DOUBLE)
    )
    return join_null_safe(
        df, vectors_df.mapInPandas(score_batches, output_schema), join_keys
    )
