"""Out-of-sample model evaluation using a holdout set or cross-validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rxgradient.functions.sql import named_exprs
from rxgradient.model.scoring import with_prediction
from rxgradient.model.splits import NUM_FOLDS, TEST_FRACTION, hold_out_rows, with_folds
from rxgradient.model.training import Boosting, fit_model, fit_models
from rxgradient.runtime import materialize

# Below this row count a single holdout set is unreliable, so cross-validation is used instead.
MIN_ROWS_FOR_HOLDOUT = 50


def regression_metrics(
    predictions_df: DataFrame,
    group_cols: Sequence[str] = (),
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute ``r2`` and the mean absolute error, both in label units and in items per 1,000."""
    error_expr = f"(label - {prediction_col})"
    variance_expr = "IF(min(label) < max(label), var_pop(label), NULL)"
    return predictions_df.groupBy(*group_cols).agg(
        *named_exprs(
            n="count(*)",
            r2=f"1 - avg({error_expr} * {error_expr}) / {variance_expr}",
            mae_log=f"avg(abs({error_expr}))",
            mae_rate=f"avg(abs(expm1(label) - expm1({prediction_col})))",
        )
    )


def predict_out_of_fold(
    df: DataFrame, params: Boosting = Boosting(), num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add each row's ``fold`` and the ``prediction`` of the model trained on the other folds."""
    folds_df = with_folds(df, num_folds)
    train_df = folds_df.selectExpr(
        "* EXCEPT (fold)",
        f"explode(array_remove(sequence(1, {num_folds}), fold)) AS fold",
    )
    return materialize(
        with_prediction(folds_df, fit_models(train_df, "fold", params), by="fold")
    )


def predict_with_holdout(
    split_df: DataFrame, params: Boosting = Boosting()
) -> DataFrame:
    """Train on the rows where ``is_test`` is false, and add a ``prediction`` to every row."""
    return materialize(
        with_prediction(split_df, fit_model(split_df.filter("NOT is_test"), params))
    )


def evaluation_plan(row_count_expr: str) -> dict[str, str]:
    """Build SQL for the method and train/test sizes that :func:`evaluate` uses at a given row count."""
    uses_holdout = f"{row_count_expr} >= {MIN_ROWS_FOR_HOLDOUT}"
    test_size = f"ceil({row_count_expr} * {TEST_FRACTION.numerator} / {TEST_FRACTION.denominator})"
    return {
        "evaluation": f"""
            CASE WHEN {uses_holdout} THEN '{100 * (1 - TEST_FRACTION)}/{100 * TEST_FRACTION} split'
                 WHEN {row_count_expr} >= {NUM_FOLDS} THEN '{NUM_FOLDS}-fold CV'
            END""",
        "train_rows": f"IF({uses_holdout}, {row_count_expr} - {test_size}, NULL)",
        "test_rows": f"IF({uses_holdout}, {test_size}, NULL)",
    }


def evaluate(
    df: DataFrame, params: Boosting = Boosting()
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with ``test_prediction`` (null unless held out) and one row of test metrics."""
    row_count = df.count()
    if row_count < MIN_ROWS_FOR_HOLDOUT:
        predictions_df = predict_out_of_fold(df, params)
    else:
        scored_df = predict_with_holdout(hold_out_rows(df, seed=params.seed), params)
        predictions_df = scored_df.selectExpr(
            "* EXCEPT (is_test)", "IF(is_test, 1, NULL) AS fold"
        )
    fold_metrics_df = regression_metrics(
        predictions_df.filter("fold IS NOT NULL"), ["fold"]
    )
    mean_exprs = {metric: f"avg({metric})" for metric in ("r2", "mae_log", "mae_rate")}
    metrics_df = fold_metrics_df.agg(
        *named_exprs(**mean_exprs, **evaluation_plan(f"{row_count}L"))
    )
    test_prediction_expr = "IF(fold IS NULL, NULL, prediction) AS test_prediction"
    return (
        predictions_df.selectExpr("* EXCEPT (fold, prediction)", test_prediction_expr),
        metrics_df,
    )
