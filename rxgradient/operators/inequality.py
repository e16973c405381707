"""Compare prescribing rates across deprivation quintiles, weighting practice-months equally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rxgradient.functions.exact import (
    divide_half_away,
    divide_half_even,
    to_hundredths,
    mean_rate,
    mean_rate_fraction,
    deterministic_mean,
    whole,
)
from rxgradient.functions.sql import named_exprs
from rxgradient.operators.joins import join_null_safe

MOST_DEPRIVED_QUINTILE = 1
LEAST_DEPRIVED_QUINTILE = 5

_RATE_COLUMN = "items_per_1000"


def rate_profile(facts_df: DataFrame) -> DataFrame:
    """Return the practice count and mean, min and max rate per quintile, including fallback practices."""

    def round_to_one_decimal(rate_expr: str) -> str:
        return divide_half_away(whole(to_hundredths(rate_expr)), "100", 1)

    profile_df = facts_df.groupBy("imd_quintile").agg(
        *named_exprs(
            practices="count(DISTINCT practice_code)",
            avg_rate=divide_half_away(*mean_rate_fraction(_RATE_COLUMN), 1),
            min_rate=round_to_one_decimal(f"min({_RATE_COLUMN})"),
            max_rate=round_to_one_decimal(f"max({_RATE_COLUMN})"),
        )
    )
    return profile_df.orderBy("imd_quintile")


def inequality_ratios(
    cohort_df: DataFrame, by: Sequence[str] = ("drug_category",)
) -> DataFrame:
    """Return the mean rates of the most and least deprived quintiles, and their ratio.

    The ratio is computed from the unrounded means.
    """
    q1 = mean_rate_fraction(
        f"IF(imd_quintile = {MOST_DEPRIVED_QUINTILE}, {_RATE_COLUMN}, NULL)"
    )
    q5 = mean_rate_fraction(
        f"IF(imd_quintile = {LEAST_DEPRIVED_QUINTILE}, {_RATE_COLUMN}, NULL)"
    )
    totals_df = cohort_df.groupBy(*by).agg(
        *named_exprs(sum_1=q1[0], count_1=q1[1], sum_5=q5[0], count_5=q5[1])
    )
    return totals_df.select(
        *by,
        *named_exprs(
            q1_mean=divide_half_even("sum_1", "count_1", 1),
            q5_mean=divide_half_even("sum_5", "count_5", 1),
            ratio=divide_half_even("(sum_1 * count_5)", "(sum_5 * count_1)", 2),
        ),
    )


def quintile_category_rates(cohort_df: DataFrame) -> DataFrame:
    """Compute the mean rate per quintile and drug category."""
    mean_expr = divide_half_even(*mean_rate_fraction(_RATE_COLUMN), 2)
    return cohort_df.groupBy("imd_quintile", "drug_category").agg(
        *named_exprs(avg_rate=mean_expr)
    )


def gradient(quintile_rates_df: DataFrame) -> DataFrame:
    """Return bar chart data for one category: each quintile's rate and its ratio to the least deprived."""
    baseline_df = quintile_rates_df.agg(
        *named_exprs(
            baseline=f"max(avg_rate) FILTER (WHERE imd_quintile = {LEAST_DEPRIVED_QUINTILE})"
        )
    )
    ratio_expr = divide_half_even(
        whole(to_hundredths("avg_rate")), whole(to_hundredths("baseline")), 2
    )
    chart_df = join_null_safe(quintile_rates_df, baseline_df).selectExpr(
        "imd_quintile",
        "'Q' || imd_quintile AS label",
        "avg_rate",
        f"{ratio_expr} AS times_q5",
    )
    return chart_df.orderBy("imd_quintile")


def rate_quantiles(cohort_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentile rates to within ``n / accuracy`` positions."""
    pct_expr = f"percentile_approx({_RATE_COLUMN}, array(0.1D, 0.5D, 0.9D), {accuracy})"
    return (
        cohort_df.filter(f"{_RATE_COLUMN} IS NOT NULL")
        .groupBy("imd_quintile", "drug_category")
        .agg(
            *named_exprs(
                n="count(*)",
                p10=f"{pct_expr}[0]",
                p50=f"{pct_expr}[1]",
                p90=f"{pct_expr}[2]",
            )
        )
    )


def practice_means(cohort_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Average the monthly rates per practice, drug category and any additional ``by`` columns.

    The practice's rank, quintile and mean NO2 are included if the input has those columns.
    Groups with no non-null rate are dropped.
    """
    agg_exprs = {
        "rated_rows": f"count({_RATE_COLUMN})",
        "mean_rate": mean_rate(_RATE_COLUMN),
    }
    optional_exprs = {
        "mean_no2": deterministic_mean("mean_no2"),
        "imd19": "min(imd19)",
        "imd_quintile": "min(imd_quintile)",
    }
    agg_exprs.update(
        {
            name: expr
            for name, expr in optional_exprs.items()
            if name in cohort_df.columns
        }
    )
    means_df = cohort_df.groupBy("practice_code", "drug_category", *by).agg(
        *named_exprs(**agg_exprs)
    )
    return means_df.filter("rated_rows > 0")


def quintile_overview(facts_df: DataFrame) -> DataFrame:
    """Return practice counts, total items, cohort mean rate and mean NO2 per quintile and drug category."""
    cohort_rate = f"IF(imd19 IS NULL, NULL, {_RATE_COLUMN})"
    keys = ("imd_quintile", "drug_category")
    practice_totals_df = facts_df.groupBy(*keys, "practice_code").agg(
        *named_exprs(
            imd19="min(imd19)",
            items="sum(items)",
            rate_sum=f"sum({to_hundredths(cohort_rate)})",
            rates=f"count({cohort_rate})",
            no2_sum="sum(mean_no2)",
            no2_months="count(mean_no2)",
        )
    )
    return practice_totals_df.groupBy(*keys).agg(
        *named_exprs(
            practices="count(practice_code)",
            ranked_practices="count(imd19)",
            items="sum(items)",
            avg_rate=divide_half_even(
                whole("sum(rate_sum)"), whole("100 * sum(rates)"), 2
            ),
            mean_no2="try_divide(sum(no2_sum), sum(no2_months))",
        )
    )
