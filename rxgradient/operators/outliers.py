"""Z-score outlier detection for high-prescribing practices. Low prescribers are never flagged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rxgradient.functions.sql import named_exprs
from rxgradient.operators.inequality import practice_means
from rxgradient.operators.joins import join_null_safe
from rxgradient.runtime import materialize

# A practice is an outlier when its z-score is strictly above this threshold.
Z_THRESHOLD = 2.0


def with_z_score(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Add a per-group ``z_score`` using the sample standard deviation; null for constant groups."""
    df = materialize(df)
    with_stats_df = join_null_safe(
        df, df.groupBy(*by).agg(*named_exprs(**_mean_stddev_exprs(column))), by
    )
    return with_stats_df.selectExpr(
        "* EXCEPT (centre, deviation)", f"({column} - centre) / deviation AS z_score"
    )


def find_outlier_practices(
    cohort_df: DataFrame, by: Sequence[str] = (), threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return the outlier practices in a single-category cohort, for reporting.

    Rows are grouped by practice code and name, so a renamed practice is scored once per name.
    """
    named_df = cohort_df.filter("practice_name IS NOT NULL")
    scored_df = with_z_score(
        practice_means(named_df, [*by, "practice_name"]), "mean_rate", by
    )
    return scored_df.filter(f"z_score > {threshold}D").selectExpr(
        *by,
        "practice_code",
        "practice_name",
        "mean_rate AS antidep_rate_per_1000",
        "z_score",
        "imd19",
        "imd_quintile",
    )


def flag_outliers(cohort_df: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Compute z-scores per practice code and category; flag outliers as ``excluded`` from models."""
    means_df = practice_means(cohort_df).select(
        "drug_category", "practice_code", "mean_rate"
    )
    scored_df = with_z_score(means_df, "mean_rate", ["drug_category"])
    return scored_df.selectExpr("*", f"(z_score > {threshold}D) IS TRUE AS excluded")


def flag_outliers_iteratively(
    cohort_df: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Flag outliers in one category, rescoring the remaining practices until no more are found.

    Only the highest rates are removed, so a single cut-off identifies the remaining rows. Each
    iteration is one filtered aggregate over the same checkpoint, so the query plan does not grow.
    """
    means_df = materialize(
        practice_means(cohort_df).select("practice_code", "mean_rate")
    )
    stats_exprs = named_exprs(
        **_mean_stddev_exprs("mean_rate"), highest="max(mean_rate)"
    )

    round_stats, inlier_filter = [], "true"
    while True:
        mean, stddev, max_rate = (
            means_df.filter(inlier_filter).agg(*stats_exprs).collect()[0]
        )
        if not stddev or (max_rate - mean) / stddev <= threshold:
            break
        round_stats.append(f"array({mean!r}D, {stddev!r}D)")
        inlier_filter = f"(mean_rate - {mean!r}D) / {stddev!r}D <= {threshold}D"

    round_stats_expr = f"CAST(array({', '.join(round_stats)}) AS ARRAY<ARRAY<DOUBLE>>)"
    z_scores_expr = (
        f"transform({round_stats_expr}, spread -> (mean_rate - spread[0]) / spread[1])"
    )
    removal_round_expr = (
        f"array_position(transform(scores, z -> z > {threshold}D), true)"
    )
    return (
        means_df.selectExpr(
            "*", f"IF({inlier_filter}, NULL, {z_scores_expr}) AS scores"
        )
        .selectExpr("*", f"int({removal_round_expr}) AS removed_in_round")
        .selectExpr("* EXCEPT (scores)", "get(scores, removed_in_round - 1) AS z_score")
    )


def _mean_stddev_exprs(column: str) -> dict[str, str]:
    # Floating-point error can give equal values a tiny non-zero stddev, so compare min and max.
    stddev_expr = f"IF(min({column}) < max({column}), stddev_samp({column}), NULL)"
    return {"centre": f"avg({column})", "deviation": stddev_expr}
