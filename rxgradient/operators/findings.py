"""Headline findings for a single fact table or for all regions at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient.defaults import FOCUS_CATEGORY, POLLUTION_CATEGORY
from rxgradient.functions.exact import mean_rate
from rxgradient.functions.sql import named_exprs, quote
from rxgradient.operators.correlation import (
    NO2_EXPOSURE,
    deprivation_correlation,
    spearman,
)
from rxgradient.operators.deprivation import with_quintile
from rxgradient.operators.facts import cohort, with_practice
from rxgradient.operators.inequality import inequality_ratios, practice_means
from rxgradient.operators.joins import join_null_safe
from rxgradient.operators.outliers import (
    Z_THRESHOLD,
    find_outlier_practices,
    with_z_score,
)
from rxgradient.operators.prescribing import with_rate
from rxgradient.runtime import run_concurrently, materialize, materialize_lookup


def headline_findings(facts_df: DataFrame) -> DataFrame:
    """Return one row with the inequality ratio and the correlations with deprivation and NO2."""
    is_focus = f"drug_category = {quote(FOCUS_CATEGORY)}"
    cohort_df = cohort(facts_df).filter(
        F.col("drug_category").isin(FOCUS_CATEGORY, POLLUTION_CATEGORY)
    )
    pairs_df = practice_means(cohort_df).selectExpr(
        "*", f"IF({is_focus}, imd19, {NO2_EXPOSURE}) AS cause"
    )
    correlations_df = spearman(pairs_df, "cause", "mean_rate", ["drug_category"]).agg(
        *named_exprs(
            r_imd=f"max(r) FILTER (WHERE {is_focus})",
            p_imd=f"max(p) FILTER (WHERE {is_focus})",
            r_no2=f"max(r) FILTER (WHERE NOT {is_focus})",
            p_no2=f"max(p) FILTER (WHERE NOT {is_focus})",
        )
    )
    return join_null_safe(
        inequality_ratios(cohort_df.filter(is_focus), by=()), correlations_df
    )


def list_size_sensitivity(rates_df: DataFrame) -> DataFrame:
    """Compare the findings for ``estimated`` and ``registered`` rates per drug category.

    ``rates_df`` holds ranked practice-months with both rates. ``rank_agreement`` is the rank
    correlation between the two mean rates across practices.
    """
    keys = ["drug_category"]
    rate_cols = ("estimated", "registered")
    rates_df = materialize(
        rates_df.select(*keys, "practice_code", "imd19", "imd_quintile", *rate_cols)
    )
    means_df = rates_df.groupBy(*keys, "practice_code").agg(
        *named_exprs(
            imd19="double(min(imd19))",
            **{basis: mean_rate(basis) for basis in rate_cols},
        )
    )
    for basis in rate_cols:
        is_outlier = f"z_score > {Z_THRESHOLD}D AS high_{basis}"
        means_df = with_z_score(means_df, basis, keys).selectExpr(
            "* EXCEPT (z_score)", is_outlier
        )
    outlier_aggs = {
        f"outliers_{basis}": f"count_if(high_{basis})" for basis in rate_cols
    }
    outlier_aggs["outliers_both"] = "count_if(high_estimated AND high_registered)"
    counts_df = means_df.groupBy(*keys).agg(
        *named_exprs(practices="count(*)", **outlier_aggs)
    )

    corr_pairs = {f"r_{basis}": f"imd19, {basis}" for basis in rate_cols}
    corr_pairs["rank_agreement"] = "estimated, registered"
    stack_args = ", ".join(f"'{name}', {pair}" for name, pair in corr_pairs.items())
    pairs_df = means_df.selectExpr(
        *keys, f"stack({len(corr_pairs)}, {stack_args}) AS (figure, x, y)"
    )
    unpivoted_df = rates_df.unpivot(
        [*keys, "imd_quintile"], list(rate_cols), "basis", "items_per_1000"
    )
    ratios_df = inequality_ratios(unpivoted_df, [*keys, "basis"])
    metrics_df = ratios_df.selectExpr(
        *keys, "'ratio_' || basis AS figure", "ratio AS value"
    ).union(
        spearman(pairs_df, "x", "y", [*keys, "figure"]).select(*keys, "figure", "r")
    )
    metric_names = [*(f"ratio_{basis}" for basis in rate_cols), *corr_pairs]
    pivoted_df = metrics_df.groupBy(*keys).pivot("figure", metric_names).max("value")
    output_cols = [
        *keys,
        "practices",
        *metric_names[:-1],
        *outlier_aggs,
        "rank_agreement",
    ]
    return join_null_safe(counts_df, pivoted_df, keys).select(*output_cols)


def regional_findings(monthly_df: DataFrame, practices_df: DataFrame) -> DataFrame:
    """Compute the inequality ratio, correlation and outlier count within each integrated care board.

    ``monthly_df`` holds one category's monthly items with practice names, and ``practices_df`` each
    practice's board, list size and rank. Boards are grouping keys rather than separate runs, so a
    large board's rows are still distributed across tasks.
    """
    keys = ["icb_code"]
    practices_df = materialize_lookup(
        with_quintile(practices_df.filter("icb_code IS NOT NULL"), keys)
    )
    rates_df = materialize(with_rate(cohort(with_practice(monthly_df, practices_df))))
    correlations_df, outliers_df = run_concurrently(
        monthly_df.sparkSession,
        lambda: deprivation_correlation(practice_means(rates_df, keys), keys),
        lambda: find_outlier_practices(rates_df, keys),
    )
    findings_df = practices_df.groupBy(*keys).agg(
        *named_exprs(practices="count(*)", ranked_practices="count(imd19)")
    )
    for metrics_df in (
        inequality_ratios(rates_df, keys),
        correlations_df.select(*keys, "r", "p"),
        outliers_df.groupBy(*keys).agg(*named_exprs(outliers="count(*)")),
    ):
        findings_df = join_null_safe(findings_df, metrics_df, keys)
    return findings_df.fillna({"outliers": 0})
