import itertools
import math

import numpy as np
import pandas as pd
import pytest

from rxgradient import schemas
from rxgradient.errors import UnusableInputError
from rxgradient.model import evaluation, scoring, splits
from rxgradient.model.features import FEATURES
from rxgradient.model.training import Boosting, fit_model
from rxgradient.sources.inputs import read_input
from tests.support import (
    assert_rows_equal,
    brute_force_shapley,
    get_test_data_dir,
    make_df,
    to_sorted_tuples,
    coalition_value,
)

FEATURES_SCHEMA = ", ".join(f"{feature} DOUBLE" for feature in FEATURES)


def make_practice_months(spark, num_practices: int, months: int = 6):
    """Generate rows with a noisy label that decreases with IMD rank and steps up at an NO2 threshold."""
    rng = np.random.default_rng(num_practices)
    ranks = rng.integers(1, 30_000, num_practices)
    rows = []
    for practice, month in itertools.product(
        range(num_practices), range(1, months + 1)
    ):
        rank, no2 = float(ranks[practice]), 20.0 + month
        label = 4 - rank / 20_000 + 0.3 * (no2 > 23) + rng.normal(0, 0.05)
        rows.append(
            (2025, month, f"P{practice:03}", rank, rank // 6000 + 1, no2, 9.0, label)
        )
    return make_df(
        spark,
        f"year INT, month INT, practice_code STRING, {FEATURES_SCHEMA}, label DOUBLE",
        rows,
    )


def brute_force_boosting(pdf: pd.DataFrame, params: Boosting) -> pd.Series:
    """Run gradient boosting on raw rows with exhaustive split search. The first tree has no shrinkage."""

    def fit_predict_tree(residuals: pd.Series, depth: int) -> pd.Series:
        subset = pdf.loc[residuals.index]
        masks = [
            subset[name] <= threshold
            for name in FEATURES
            for threshold in sorted(set(subset[name]))[:-1]
        ]
        if not depth or not masks:
            return residuals * 0 + residuals.mean()
        values = residuals.to_numpy()
        left = max(
            (mask.to_numpy() for mask in masks),
            key=lambda m: values[m].sum() ** 2 / m.sum()
            + values[~m].sum() ** 2 / (~m).sum(),
        )
        return pd.concat(
            [
                fit_predict_tree(residuals[left], depth - 1),
                fit_predict_tree(residuals[~left], depth - 1),
            ]
        )

    predictions = fit_predict_tree(pdf.label, params.depth).sort_index()
    for _ in range(params.trees - 1):
        predictions += params.learning_rate * fit_predict_tree(
            pdf.label - predictions, params.depth
        )
    return predictions


def test_histogram_boosting_matches_brute_force(spark):
    df = make_practice_months(spark, 15)
    df = df.unionByName(
        df.where("month = 1").selectExpr("* EXCEPT (label)", "2D AS label")
    )
    params = Boosting(trees=8, learning_rate=0.3)

    pdf = scoring.with_prediction(df, fit_model(df, params)).toPandas()

    np.testing.assert_allclose(
        pdf.prediction, brute_force_boosting(pdf, params), atol=1e-9
    )


def test_model_predicts_unseen_practices_with_additive_attributions(spark):
    split_df = splits.hold_out_practices(make_practice_months(spark, 400))
    params = Boosting()
    trees_df = fit_model(split_df.where("NOT is_test"), params)

    pdf = scoring.attributions(split_df, trees_df).toPandas()

    test_rows = pdf[pdf.is_test]
    train_rows = pdf[~pdf.is_test]
    assert trees_df.count() == params.trees
    assert (
        (test_rows.label - test_rows.prediction) ** 2
    ).mean() < 0.05 * test_rows.label.var()
    assert pdf.base_value[0] == pytest.approx(train_rows.prediction.mean())
    totals = pdf.groupby(["month", "practice_code"]).attribution.transform("sum")
    np.testing.assert_allclose(pdf.base_value + totals, pdf.prediction, atol=1e-9)
    assert not pdf[pdf.feature == "mean_pm25"].attribution.any()


def test_model_is_independent_of_partitioning(spark, many_partitions):
    df = make_practice_months(spark, 300)
    params = Boosting(trees=20)
    first, second = (
        fit_model(input_df, params) for input_df in (df, df.repartition(7, "label"))
    )
    assert to_sorted_tuples(first) == to_sorted_tuples(second)


def test_attributions_match_brute_force_shapley_values(spark):
    trees_df = read_input(spark, get_test_data_dir("sf0.001"), "model_trees")
    trees = [row.nodes for row in trees_df.collect()]
    thresholds = {node.feature: node.threshold for tree in trees for node in tree}
    vectors = [
        (1.0, 1.0, 0.0, 0.0),
        (2e4, 4.0, 25.0, 11.0),
        tuple(map(thresholds.get, FEATURES)),
    ]
    df = make_df(
        spark,
        f"n INT, {FEATURES_SCHEMA}",
        [(n, *vector) for n, vector in enumerate(vectors)],
    )

    expected = []
    for n, vector in enumerate(vectors):
        feature_values = dict(zip(FEATURES, vector))
        prediction = coalition_value(trees, feature_values)
        base_value = coalition_value(trees, {})
        for feature, attribution in brute_force_shapley(trees, feature_values).items():
            expected.append(
                (
                    n,
                    feature,
                    feature_values[feature],
                    attribution,
                    base_value,
                    prediction,
                )
            )
    assert_rows_equal(scoring.attributions(df, trees_df), expected)


def test_interacting_features_get_equal_attribution(spark):
    nodes = [
        (0, "mean_pm25", 0.5, 7, 3, None, 4),
        (7, None, None, None, None, 0.0, 2),
        (3, "imd_quintile", 0.5, 1, 2, None, 2),
        (2, None, None, None, None, 4.0, 1),
        (1, None, None, None, None, 0.0, 1),
    ]
    trees_df = make_df(spark, schemas.MODEL_TREES, [(1, nodes[::-1])])
    attributions_df = scoring.attributions(
        make_df(spark, FEATURES_SCHEMA, [(1.0, 1.0, 1.0, 1.0)]), trees_df
    )
    assert_rows_equal(
        scoring.rank_feature_importance(attributions_df),
        [("imd_quintile", 1.5, 1, True), ("mean_pm25", 1.5, 2, True)]
        + [("imd19", 0.0, 3, True), ("mean_no2", 0.0, 4, False)],
    )


def test_regression_metrics_match_hand_computed_values(spark):
    rows = [
        ("fit", 1.0, 1.0),
        ("fit", 2.0, 2.0),
        ("fit", 3.0, 4.0),
        ("flat", 0.1, 0.1),
    ] * 3
    predictions_df = make_df(
        spark, "kind STRING, label DOUBLE, prediction DOUBLE", rows
    )
    assert_rows_equal(
        evaluation.regression_metrics(predictions_df, ["kind"]),
        [
            ("fit", 9, 0.5, 1 / 3, (math.e**4 - math.e**3) / 3),
            ("flat", 3, None, 0.0, 0.0),
        ],
    )
    assert_rows_equal(
        evaluation.regression_metrics(predictions_df.where("false")),
        [(0, None, None, None)],
    )


def test_holdout_has_exact_size_and_is_independent_of_row_order(spark, many_partitions):
    df = make_practice_months(spark, 31)
    first, second = (
        splits.hold_out_rows(input_df) for input_df in (df, df.repartition(5, "label"))
    )
    assert first.where("is_test").count() == math.ceil(31 * 6 / 5)
    assert_rows_equal(first, second)


def test_cross_validates_small_datasets_and_raises_on_too_few_rows(spark):
    params = Boosting(trees=5)
    predictions_df, metrics_df = evaluation.evaluate(
        make_practice_months(spark, 8), params
    )
    assert predictions_df.where("test_prediction IS NOT NULL").count() == 48
    assert metrics_df.first().mae_rate > 0

    with pytest.raises(UnusableInputError, match="Too few"):
        evaluation.evaluate(make_practice_months(spark, 1, months=4), params)
    with pytest.raises(UnusableInputError, match="no training rows"):
        fit_model(make_practice_months(spark, 0), params)
