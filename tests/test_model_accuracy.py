"""Tests for model accuracy and split balance bounds that only apply to the largest sample dataset."""

import pytest

from tests.support import get_test_data_dir
from tests.test_open_results import (
    assert_model_fits,
    predict_quintile_means,
    sum_squared_errors,
    with_features,
)


@pytest.fixture(scope="module")
def inputs() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture
def rows(results, inputs, job):
    return with_features(results[job].result().to_pandas(), inputs)


@pytest.mark.parametrize("job", ["evaluate_on_unseen_practices"])
def test_model_beats_mean_baseline_on_unseen_practices(rows):
    test_rows = rows[rows.is_test]
    train_rows = rows[~rows.is_test]
    assert rows.practice_code.nunique() >= 300
    assert sum_squared_errors(test_rows, test_rows.prediction) < sum_squared_errors(
        test_rows, train_rows.label.mean()
    )
    assert_model_fits(train_rows)


@pytest.mark.parametrize("job", ["train_and_explain_model"])
def test_model_beats_quintile_mean_baseline_on_holdout_rows(rows):
    test_rows = rows[rows.test_prediction.notna()]
    train_rows = rows[rows.test_prediction.isna()]
    assert len(rows) >= 3000
    baseline_sse = sum_squared_errors(
        test_rows, predict_quintile_means(train_rows, test_rows)
    )
    assert sum_squared_errors(test_rows, test_rows.test_prediction) < baseline_sse
    assert_model_fits(rows)


@pytest.mark.parametrize("job", ["holdout_split"])
def test_row_holdout_is_balanced_across_quintiles(rows):
    assert rows.groupby("imd_quintile").test_by_row.mean().between(0.14, 0.26).all()
