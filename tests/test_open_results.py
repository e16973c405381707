"""Invariant checks on the sample tables for jobs that have no reference SQL query."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from rxgradient.cli import discover_jobs
from rxgradient.defaults import DASHBOARD_CATEGORIES
from rxgradient.model.features import FEATURES, ROW_KEY
from tests.support import (
    assert_rows_equal,
    brute_force_shapley,
    get_test_data_dir,
    run_sql,
    run_named_query,
)

KEY_COLUMNS = list(ROW_KEY)


@pytest.fixture(scope="module")
def inputs() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture
def result(results, job) -> pd.DataFrame:
    return results[job].result().to_pandas()


def parametrize_jobs(*job_names: str):
    return pytest.mark.parametrize("job", job_names)


@parametrize_jobs("export_map_geojson")
def test_geojson_export_preserves_geometries_and_metric_values(result, inputs):
    layer = run_named_query(inputs, "area_map_layer").to_pandas()
    layer = layer.query(
        "drug_category == 'antidepressants' and metric == 'items_per_1000'"
    )
    columns = ["lsoa21cd", "lsoa21nm", "metric_value"]
    assert_rows_equal(result[columns].to_numpy(), layer[columns].to_numpy())

    exported_geometries = {
        row.lsoa21cd: json.loads(row.feature)["geometry"] for row in result.itertuples()
    }
    boundaries = run_named_query(inputs, "read_boundaries").to_pylist()
    assert exported_geometries == {
        row["lsoa21cd"]: json.loads(row["geometry"] or "null") for row in boundaries
    }


@parametrize_jobs("approx_practice_quintiles")
def test_approx_quintiles_differ_from_exact_only_near_cut_points(result, inputs):
    exact = run_named_query(inputs, "practice_deprivation").to_pandas()
    joined = result.merge(
        exact, on=["organisation_code", "imd19"], suffixes=("", "_exact")
    )
    assert len(joined) == len(exact)
    assert (joined[joined.imd19.isna()].imd_quintile == 3).all()

    ranked = joined.dropna(subset="imd19").sort_values("imd19", ignore_index=True)
    assert ranked.imd_quintile.is_monotonic_increasing
    cut_points = len(ranked) * np.arange(1, 5) / 5
    distance = np.abs(np.subtract.outer(ranked.index.to_numpy() + 1, cut_points))
    borderline_ranks = ranked.imd19[distance.min(axis=1) <= 2]
    assert (
        ranked[ranked.imd_quintile != ranked.imd_quintile_exact]
        .imd19.isin(borderline_ranks)
        .all()
    )


@parametrize_jobs("approx_coverage_counts")
def test_approx_distinct_counts_are_within_tolerance(result, inputs):
    group_keys = ["icb_code", "year", "month"]
    exact = (
        run_named_query(inputs, "enrich_prescribing")
        .to_pandas()
        .groupby(group_keys, dropna=False)
    )
    exact = exact.agg(
        row_count=("items", "size"),
        practices=("practice_code", "nunique"),
        substances=("bnf_chemical_substance_code", "nunique"),
        products=("snomed_code", "nunique"),
    )
    joined = result.merge(
        exact.reset_index(), on=group_keys, how="outer", suffixes=("", "_exact")
    )
    assert (joined.row_count == joined.row_count_exact).all()
    for column in ("practices", "substances", "products"):
        np.testing.assert_allclose(joined[column], joined[f"{column}_exact"], rtol=0.03)


@parametrize_jobs("approx_rate_quantiles")
def test_approx_quantiles_are_observed_rates_within_rank_tolerance(result, inputs):
    cohort = (
        run_named_query(inputs, "cohort").to_pandas().dropna(subset="items_per_1000")
    )
    groups = cohort.groupby(["imd_quintile", "drug_category"]).items_per_1000
    assert len(result) == groups.ngroups
    for row in result.itertuples():
        rates = np.sort(groups.get_group((row.imd_quintile, row.drug_category)))
        assert row.n == len(rates)
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert (
                np.abs(np.flatnonzero(rates == value) + 1 - quantile * row.n).min() <= 1
            )


def with_features(result: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    """Join a job result to the model features, asserting that the rows match one-to-one."""
    features = run_named_query(data_dir, "model_features").to_pandas()
    joined = result.merge(
        features, on=KEY_COLUMNS, validate="one_to_one", suffixes=("_returned", "")
    )
    assert len(joined) == len(features) == len(result)
    np.testing.assert_allclose(joined.get("label_returned", joined.label), joined.label)
    return joined


def sum_squared_errors(rows: pd.DataFrame, predictions) -> float:
    return ((rows.label - predictions) ** 2).sum()


def r2(rows: pd.DataFrame, predictions: pd.Series) -> float:
    return 1 - sum_squared_errors(rows, predictions) / sum_squared_errors(
        rows, rows.label.mean()
    )


def predict_quintile_means(
    train_rows: pd.DataFrame, test_rows: pd.DataFrame
) -> pd.Series:
    return test_rows.imd_quintile.map(train_rows.groupby("imd_quintile").label.mean())


def assert_model_fits(rows: pd.DataFrame) -> None:
    assert sum_squared_errors(rows, rows.prediction) <= sum_squared_errors(
        rows, predict_quintile_means(rows, rows)
    )
    assert (rows.groupby(list(FEATURES)).prediction.nunique() == 1).all()


@parametrize_jobs("holdout_split")
def test_row_and_practice_splits_hold_out_20_percent(result, inputs):
    rows = with_features(result, inputs)
    per_practice = rows.groupby("practice_code").test_by_practice
    assert rows.test_by_row.sum() == math.ceil(len(rows) / 5)
    assert (
        per_practice.all().sum()
        == per_practice.any().sum()
        == math.ceil(len(per_practice) / 5)
    )


@parametrize_jobs("fit_rate_model")
def test_saved_model_beats_quintile_mean_baseline(result, inputs):
    assert_model_fits(with_features(result, inputs))
    np.testing.assert_allclose(result.predicted_rate, np.exp(result.prediction) - 1)


@parametrize_jobs("cross_validate_rate_model")
def test_folds_are_contiguous_and_scored_out_of_sample(result, inputs):
    rows = with_features(result, inputs).sort_values(KEY_COLUMNS, ignore_index=True)
    fold_indices = np.array_split(np.arange(len(rows)), 5)
    assert list(rows.fold) == [
        fold for fold, indices in enumerate(fold_indices, 1) for _ in indices
    ]

    r2_scores, baseline_sse = [], 0
    for fold, test_rows in rows.groupby("fold"):
        r2_scores.append(r2(test_rows, test_rows.prediction))
        baseline_sse += sum_squared_errors(
            test_rows, predict_quintile_means(rows[rows.fold != fold], test_rows)
        )
        np.testing.assert_allclose(test_rows.fold_r2, r2_scores[-1])
    np.testing.assert_allclose(rows.mean_r2, np.mean(r2_scores))
    assert sum_squared_errors(rows, rows.prediction) < baseline_sse


@parametrize_jobs("evaluate_on_unseen_practices")
def test_holdout_practices_do_not_leak_into_training_set(result, inputs):
    rows = with_features(result, inputs)
    test_rows = rows[rows.is_test]
    train_rows = rows[~rows.is_test]
    assert test_rows.practice_code.nunique() == math.ceil(
        rows.practice_code.nunique() / 5
    )
    assert not test_rows.practice_code.isin(train_rows.practice_code).any()
    assert_model_fits(train_rows)
    np.testing.assert_allclose(rows.r2, r2(test_rows, test_rows.prediction))
    np.testing.assert_allclose(
        rows.mae_log, (test_rows.label - test_rows.prediction).abs().mean()
    )


@parametrize_jobs("train_and_explain_model")
def test_training_scores_holdout_rows_then_refits(result, inputs):
    rows = with_features(result, inputs)
    test_rows = rows.dropna(subset="test_prediction")
    assert len(test_rows) == math.ceil(len(rows) / 5)
    assert_model_fits(rows)
    assert sum_squared_errors(test_rows, test_rows.prediction) < sum_squared_errors(
        test_rows, test_rows.test_prediction
    )
    np.testing.assert_allclose(rows.r2, r2(test_rows, test_rows.test_prediction))
    abs_errors = (np.exp(test_rows.label) - np.exp(test_rows.test_prediction)).abs()
    np.testing.assert_allclose(rows.mae_rate, abs_errors.mean())
    (top_features,) = rows.top_features.unique()
    assert top_features.startswith("imd19,")
    assert len(set(top_features.split(",")) & {*FEATURES}) == 3


@parametrize_jobs("findings_with_model")
def test_findings_include_model_metrics_and_provenance(result, inputs):
    findings = run_named_query(inputs, "analysis_summary")
    assert_rows_equal(result[findings.column_names].itertuples(index=False), findings)
    assert 0 < result.r2.item() < 1 and result.top_features.item().startswith("imd19,")
    total_count = run_named_query(inputs, "model_features").num_rows
    test_count = math.ceil(total_count / 5)
    provenance = result[
        ["evaluation", "train_rows", "test_rows", "r_no2_synthetic", "model_synthetic"]
    ]
    assert provenance.iloc[0].tolist() == [
        "80/20 split",
        total_count - test_count,
        test_count,
        False,
        False,
    ]


@parametrize_jobs("category_rate_models")
def test_fits_one_model_per_category(result, inputs):
    rows = run_named_query(inputs, "category_features").to_pandas()
    rows = rows[rows.drug_category.isin(DASHBOARD_CATEGORIES)]
    joined = result.drop(columns="label").merge(
        rows, on=["drug_category", *KEY_COLUMNS]
    )
    assert len(joined) == len(rows) == len(result)
    for _, category_rows in joined.groupby("drug_category"):
        assert_model_fits(category_rows)


@parametrize_jobs("explain_fitted_model")
def test_attributions_sum_to_fitted_prediction(result, inputs):
    rows = result.groupby(
        [*KEY_COLUMNS, "base_value", "prediction"], as_index=False
    ).attribution.sum()
    assert len(result) == len(FEATURES) * len(rows)
    assert_model_fits(with_features(rows, inputs))
    np.testing.assert_allclose(
        rows.base_value + rows.attribution, rows.prediction, atol=1e-9
    )
    np.testing.assert_allclose(rows.base_value, rows.prediction.mean())


@parametrize_jobs("saved_model_attributions")
def test_saved_model_attributions_match_exact_shapley_values(result, inputs):
    totals = result.groupby(
        [*KEY_COLUMNS, "base_value"], as_index=False
    ).attribution.sum()
    rows = totals.merge(
        run_named_query(inputs, "score_saved_model").to_pandas(),
        on=KEY_COLUMNS,
        how="outer",
    )
    np.testing.assert_allclose(
        rows.base_value + rows.attribution, rows.prediction, atol=1e-9
    )

    trees = run_sql(inputs, "SELECT nodes FROM model_trees")["nodes"].to_pylist()
    first_sample = result.merge(totals[KEY_COLUMNS].head(1)).set_index("feature")
    expected = brute_force_shapley(trees, first_sample.feature_value.to_dict())
    assert first_sample.attribution.to_dict() == pytest.approx(expected)


@parametrize_jobs("saved_model_importance")
def test_importance_ranks_mean_absolute_attributions(spark, result, inputs):
    attributions = discover_jobs()["saved_model_attributions"](spark, inputs).toPandas()
    importances = attributions.attribution.abs().groupby(attributions.feature).mean()
    ranked = enumerate(importances.sort_values(ascending=False).items(), start=1)
    assert_rows_equal(
        result.to_numpy(), [(*entry, rank, rank <= 3) for rank, entry in ranked]
    )
