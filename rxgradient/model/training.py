"""Train gradient-boosted trees with MLlib in a single pass over the training data.

Boosting on binned features only needs the row count and mean label of each combination of bins.
Spark computes these aggregates once and MLlib trains on them as weighted rows, which avoids
rescanning the training data for each level of each tree.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxgradient import schemas
from rxgradient.errors import UnusableInputError
from rxgradient.functions.exact import quantize
from rxgradient.functions.sql import named_exprs, quote
from rxgradient.model.features import FEATURES
from rxgradient.operators.joins import union_by_name
from rxgradient.runtime import run_concurrently, materialize, new_scratch_path
from rxgradient.sources.store import create_empty_table

# At this accuracy percentile_approx is exact, and so deterministic, for up to 50,000 distinct values.
_BIN_EDGE_ACCURACY = 100_000

# Labels are quantized to this many fractional bits so that summation order cannot affect tied splits.
_LABEL_BITS = 32

_BIN_COLUMNS = [f"{feature}_bin" for feature in FEATURES]


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. No row or feature subsampling is applied."""

    trees: int = 200
    depth: int = 3
    learning_rate: float = 0.05
    seed: int = 42
    bins: int = 256


def fit_model(df: DataFrame, params: Boosting = Boosting()) -> DataFrame:
    """Fit one model to predict ``label`` on all of ``df`` and return its trees."""
    return _fit_trees(materialize(_aggregate_by_features(df)), params)


def fit_models(df: DataFrame, by: str, params: Boosting = Boosting()) -> DataFrame:
    """Concurrently fit one model per value of the low-cardinality column ``by`` and return the trees."""
    spark = df.sparkSession
    group_type = df.schema[by].dataType
    vectors_df = materialize(_aggregate_by_features(df, by))

    def fit_group(value: object) -> DataFrame:
        trees_df = _fit_trees(vectors_df.filter(F.col(by) == value), params)
        return trees_df.select(F.lit(value).cast(group_type).alias(by), "*")

    fit_jobs = [
        partial(fit_group, value)
        for (value,) in vectors_df.select(by).distinct().collect()
    ]
    if not fit_jobs:
        return create_empty_table(
            spark, schemas.table(schemas.table(**{by: group_type}), schemas.MODEL_TREES)
        )
    return union_by_name(run_concurrently(spark, *fit_jobs))


def _aggregate_by_features(df: DataFrame, *by: str) -> DataFrame:
    agg_exprs = named_exprs(
        row_count="count(*)", label_sum=f"sum({quantize('label', _LABEL_BITS)})"
    )
    return df.groupBy(*by, *FEATURES).agg(*agg_exprs)


def _fit_trees(vectors_df: DataFrame, params: Boosting) -> DataFrame:
    edges = _compute_bin_edges(vectors_df, params.bins)
    gbt = GBTRegressor(
        weightCol="row_count",
        maxIter=params.trees,
        maxDepth=params.depth,
        # Halve the learning rate because MLlib's squared-error gradient is twice the residual.
        stepSize=params.learning_rate / 2,
        maxBins=params.bins,
        seed=params.seed,
    )
    return _build_tree_table(
        vectors_df.sparkSession, gbt.fit(_aggregate_by_bins(vectors_df, edges)), edges
    )


def _compute_bin_edges(vectors_df: DataFrame, max_bins: int) -> list[list[float]]:
    """Return the upper edges of up to ``max_bins`` quantile bins over each feature's distinct values."""
    probs = f"array({', '.join(f'{i / max_bins!r}D' for i in range(1, max_bins + 1))})"
    quantiles_df = (
        vectors_df.unpivot([], list(FEATURES), "feature", "value")
        .distinct()
        .groupBy("feature")
        .agg(
            *named_exprs(
                edges=f"array_distinct(percentile_approx(value, {probs}, {_BIN_EDGE_ACCURACY}))"
            )
        )
    )
    edges_by_feature = dict(quantiles_df.collect())
    if not edges_by_feature:
        raise UnusableInputError(
            "There are no training rows: no ranked practice has a rate in a month with air quality."
        )
    return [edges_by_feature[feature] for feature in FEATURES]


def _aggregate_by_bins(vectors_df: DataFrame, edges: list[list[float]]) -> DataFrame:
    """Compute the row count and mean label per combination of bin indices, in deterministic order."""
    # Bucketizer's upper bounds are exclusive, whereas bin edges are inclusive.
    splits = [
        [-math.inf, *(math.nextafter(e, math.inf) for e in col_edges), math.inf]
        for col_edges in edges
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(FEATURES), outputCols=_BIN_COLUMNS
    )
    aggs = named_exprs(
        row_count="double(sum(row_count))", label="sum(label_sum) / sum(row_count)"
    )
    binned_df = materialize(
        bucketizer.transform(vectors_df)
        .groupBy(*_BIN_COLUMNS)
        .agg(*aggs)
        .orderBy(*_BIN_COLUMNS)
    )
    # Bucketizer marks its output as categorical, but the trees must treat bin indices as ordered.
    for column in _BIN_COLUMNS:
        binned_df = binned_df.withMetadata(column, {"ml_attr": {"type": "numeric"}})
    return VectorAssembler(inputCols=_BIN_COLUMNS, outputCol="features").transform(
        binned_df
    )


def _build_tree_table(
    spark: SparkSession, model: GBTRegressionModel, edges: list[list[float]]
) -> DataFrame:
    """Convert a model to the ``model_trees`` schema, mapping bin thresholds back to feature values."""
    model_path = new_scratch_path(spark, "mllib-model")
    model.save(model_path)

    feature_names = f"array({', '.join(map(quote, FEATURES))})"
    edge_literals = (
        ", ".join(f"{edge!r}D" for edge in col_edges) for col_edges in edges
    )
    thresholds = f"array({', '.join(f'array({values})' for values in edge_literals)})"
    last_left_bin = "int(get(split.leftCategoriesOrThreshold, 0))"
    node_struct = f"""struct(
        id AS node,
        get({feature_names}, split.featureIndex) AS feature,
        get(get({thresholds}, split.featureIndex), {last_left_bin}) AS threshold,
        nullif(leftChild, -1) AS left_node,
        nullif(rightChild, -1) AS right_node,
        IF(leftChild = -1, prediction * weight, NULL) AS leaf_value,
        bigint(rint(impurityStats[0])) AS cover)"""
    weights_df = spark.read.parquet(f"{model_path}/treesMetadata").toDF(
        "treeID", "metadata", "weight"
    )
    return materialize(
        spark.read.parquet(f"{model_path}/data")
        .join(weights_df, "treeID")
        .selectExpr("nodeData.*", "weight", "treeID")
        .groupBy(*named_exprs(tree_id="bigint(treeID + 1)"))
        .agg(*named_exprs(nodes=f"sort_array(collect_list({node_struct}))"))
    )
