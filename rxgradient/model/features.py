"""Training data preparation for the prescribing rate model."""

from pyspark.sql import DataFrame

from rxgradient.functions.sql import named_exprs
from rxgradient.operators.joins import join_null_safe

FEATURES = ("imd19", "imd_quintile", "mean_no2", "mean_pm25")
ROW_KEY = ("year", "month", "practice_code")

# SQL predicate for rows with a valid label and no null features.
IS_COMPLETE = " AND ".join(
    ["items_per_1000 > -1", *(f"{name} IS NOT NULL" for name in FEATURES)]
)


def build_feature_rows(cohort_df: DataFrame, outlier_flags_df: DataFrame) -> DataFrame:
    """Return features and labels for complete practice-months, dropping excluded outlier practices.

    Rates are right-skewed, so the ``label`` is ``log1p`` of the rate.
    """
    excluded_df = outlier_flags_df.filter("excluded").select(
        "practice_code", "drug_category"
    )
    return (
        cohort_df.join(excluded_df, ["practice_code", "drug_category"], "left_anti")
        .filter(IS_COMPLETE)
        .selectExpr(
            "drug_category",
            *ROW_KEY,
            *(f"double({feature}) AS {feature}" for feature in FEATURES),
            "items_per_1000",
            "log1p(items_per_1000) AS label",
        )
    )


def profile_training_set(
    features_df: DataFrame, outlier_flags_df: DataFrame
) -> DataFrame:
    """Return a single-row summary of the training set's size and target range."""
    count_exprs = {
        "row_count": "count(*)",
        "practices": "count(DISTINCT practice_code)",
        "feature_count": str(len(FEATURES)),
    }
    range_exprs = {
        "min_rate": "min(items_per_1000)",
        "max_rate": "max(items_per_1000)",
        "min_label": "min(label)",
        "max_label": "max(label)",
    }
    excluded_count_df = outlier_flags_df.agg(
        *named_exprs(excluded_practices="count_if(excluded)")
    )
    profile_df = join_null_safe(
        features_df.agg(*named_exprs(**count_exprs, **range_exprs)), excluded_count_df
    )
    return profile_df.select(*count_exprs, "excluded_practices", *range_exprs)
