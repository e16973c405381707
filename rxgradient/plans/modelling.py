"""Jobs that train, evaluate, score and explain prescribing rate models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxgradient.defaults import DASHBOARD_CATEGORIES, FOCUS_CATEGORY
from rxgradient.functions.sql import named_exprs
from rxgradient.model import evaluation, features, scoring, splits
from rxgradient.model.features import FEATURES, ROW_KEY
from rxgradient.model.training import Boosting, fit_model, fit_models
from rxgradient.operators.joins import join_null_safe
from rxgradient.plans import stages
from rxgradient.plans.study import Study
from rxgradient.runtime import run_concurrently, materialize
from rxgradient.sources.store import Store


def model_features(
    spark: SparkSession, data_dir: str, category: str = FOCUS_CATEGORY
) -> DataFrame:
    """Build deprivation and air quality features with a log-rate label per practice and month."""
    features_df, _ = stages.build_training_set(
        Study(spark, data_dir).rates_with_air(category)
    )
    return features_df.drop("drug_category")


def training_set_profile(
    spark: SparkSession, data_dir: str, category: str = FOCUS_CATEGORY
) -> DataFrame:
    """Return the size and target range of the training set without fitting a model."""
    features_df, screening = stages.build_training_set(
        Study(spark, data_dir).rates_with_air(category)
    )
    return features.profile_training_set(features_df, screening)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign reproducible 20% test splits, one sampled by row and one grouped by practice."""
    row_split = splits.hold_out_rows(
        model_features(spark, data_dir).select(*ROW_KEY), "test_by_row"
    )
    split_df = splits.hold_out_practices(row_split, "test_by_practice")
    return split_df.select(*ROW_KEY, "test_by_row", "test_by_practice")


def fit_rate_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Fit the model on all rows, save it, and score every row with the saved model."""
    features_df = _materialize_features(spark, data_dir)
    saved_model = Store(spark, store_dir).replace(
        stages.MODEL, fit_model(features_df, settings)
    )
    return scoring.with_prediction(features_df, saved_model).selectExpr(
        *ROW_KEY, "label", "prediction", "expm1(prediction) AS predicted_rate"
    )


def cross_validate_rate_model(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Return out-of-fold predictions with the per-fold and mean R-squared."""
    predictions = evaluation.predict_out_of_fold(
        model_features(spark, data_dir), settings
    )
    metrics = evaluation.regression_metrics(predictions, ["fold"])
    fold_r2 = metrics.selectExpr("fold", "r2 AS fold_r2")
    mean_r2 = fold_r2.agg(*named_exprs(mean_r2="avg(fold_r2)"))
    rows = predictions.select(*ROW_KEY, "fold", "label", "prediction")
    return join_null_safe(join_null_safe(rows, fold_r2, ["fold"]), mean_r2)


def evaluate_on_unseen_practices(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Train with 20% of practices held out and return the predictions and test metrics."""
    split_df = splits.hold_out_practices(
        _materialize_features(spark, data_dir), seed=settings.seed
    )
    predictions = evaluation.predict_with_holdout(split_df, settings)
    metrics = evaluation.regression_metrics(predictions.filter("is_test")).drop("n")
    return join_null_safe(
        predictions.select(*ROW_KEY, "label", "is_test", "prediction"), metrics
    )


def explain_fitted_model(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Fit the model on all rows and attribute each prediction to the four features."""
    features_df = _materialize_features(spark, data_dir)
    return scoring.attributions(
        features_df.select(*ROW_KEY, *FEATURES), fit_model(features_df, settings)
    )


def category_rate_models(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    categories: Sequence[str] = DASHBOARD_CATEGORIES,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Fit and save one model per drug category and score each row with its category's model."""
    features_df, _ = stages.build_training_set(
        Study(spark, data_dir).rates_with_air(*categories)
    )
    features_df = materialize(features_df)
    trees = fit_models(features_df, "drug_category", settings)
    model_store = Store(spark, store_dir).folder("category_models")

    def save_model(category: str) -> None:
        category_trees = trees.filter(F.col("drug_category") == category).drop(
            "drug_category"
        )
        if model_store.exists(category) or not category_trees.isEmpty():
            model_store.replace(category, category_trees)

    run_concurrently(spark, *(partial(save_model, category) for category in categories))
    predictions = scoring.with_prediction(features_df, trees, by="drug_category")
    return predictions.select("drug_category", *ROW_KEY, "label", "prediction")


def train_and_explain_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    category: str = FOCUS_CATEGORY,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Evaluate the model on held-out rows, then refit it on all rows, explain it and save it."""
    rates = Study(spark, data_dir).rates_with_air(category)
    return stages.train_and_save_model(Store(spark, store_dir), rates, settings).select(
        *ROW_KEY,
        "label",
        "test_prediction",
        "prediction",
        "r2",
        "mae_rate",
        "top_features",
    )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each practice-month's predicted rate and residual using the ``model_trees`` input."""
    predictions = scoring.with_prediction(
        _materialize_features(spark, data_dir), _read_model_trees(spark, data_dir)
    )
    return predictions.selectExpr(
        *ROW_KEY,
        "label",
        "prediction",
        "expm1(prediction) AS predicted_rate",
        "label - prediction AS residual",
    )


def saved_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the saved model on the current data."""
    return evaluation.regression_metrics(score_saved_model(spark, data_dir))


def saved_model_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley feature attributions for each of the saved model's predictions."""
    features_df = _materialize_features(spark, data_dir).select(*ROW_KEY, *FEATURES)
    return scoring.attributions(features_df, _read_model_trees(spark, data_dir)).drop(
        "prediction"
    )


def saved_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved model's features by their Shapley importance."""
    return scoring.rank_feature_importance(saved_model_attributions(spark, data_dir))


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's error as a function of the number of trees."""
    return scoring.error_curve(
        model_features(spark, data_dir), _read_model_trees(spark, data_dir)
    )


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(model_features(spark, data_dir))


def _read_model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).table("model_trees")
