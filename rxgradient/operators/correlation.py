"""Spearman rank correlation and simple linear regression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rxgradient.functions.sql import named_exprs
from rxgradient.functions.stats import correlation_p_value
from rxgradient.operators.ranking import with_average_ranks

SIGNIFICANCE_LEVEL = 0.05

# Round so that mean exposures equal to nine decimal places are treated as ties.
NO2_EXPOSURE = "round(mean_no2, 9)"


def spearman(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Compute Spearman's ``r`` of two numeric columns per group, with ``n``, ``p`` and ``significant``.

    ``is_negative`` and ``significant`` are evaluated before ``r`` and ``p`` are rounded. Ranks are
    doubled to make them integers, so the sums are exact and correlations of 0 or 1 have no
    floating-point error.
    """
    pairs_df = df.select(*by, x, y).dropna(subset=[x, y])
    ranked_df = with_average_ranks(pairs_df, {"x_rank": x, "y_rank": y}, by)
    u, v = (
        f"CAST(bigint(2 * {rank_col}) AS DECIMAL(12, 0))"
        for rank_col in ("x_rank", "y_rank")
    )
    n = "CAST(count(*) AS DECIMAL(11, 0))"
    mean = "CAST(count(*) + 1 AS DECIMAL(11, 0))"

    def co_moment(left: str, right: str) -> str:
        return f"double(sum({left} * {right}) - {n} * {mean} * {mean})"

    r = f"try_divide({co_moment(u, v)}, sqrt({co_moment(u, u)} * {co_moment(v, v)}))"
    return (
        ranked_df.groupBy(*by)
        .agg(*named_exprs(n="count(*)", r=r))
        .selectExpr("*", f"{correlation_p_value('r', 'n')} AS p")
        .selectExpr(
            *by,
            "n",
            "bround(r, 3) AS r",
            "bround(p, 4) AS p",
            f"p < {alpha}D AS significant",
            "r < 0 AS is_negative",
        )
    )


def deprivation_correlation(
    means_df: DataFrame, by: Sequence[str] = ("drug_category",)
) -> DataFrame:
    """Correlate practices' mean rates with their IMD rank.

    A higher rank means less deprivation, so a negative correlation is the 'expected' direction.
    """
    direction_expr = "CASE WHEN is_negative THEN 'expected' WHEN NOT is_negative THEN 'unexpected' END"
    correlation_df = spearman(means_df, "imd19", "mean_rate", by)
    return correlation_df.selectExpr(
        "* EXCEPT (is_negative)", f"{direction_expr} AS direction"
    )


def pollution_correlation(means_df: DataFrame) -> DataFrame:
    """Correlate practices' mean rates in one category with mean NO2 exposure, returning one row."""
    exposure_df = means_df.selectExpr("*", f"{NO2_EXPOSURE} AS exposure")
    correlation_df = spearman(exposure_df, "exposure", "mean_rate", ["drug_category"])
    return correlation_df.agg(
        *named_exprs(
            n="coalesce(max(n), 0)",
            r="max(r)",
            p="max(p)",
            significant="max(significant)",
        )
    )


def fit_trendlines(
    points_df: DataFrame, x: str, y: str, by: Sequence[str]
) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group. The fit is null where ``x`` is constant."""
    moments_df = (
        points_df.dropna(subset=[x, y])
        .groupBy(*by)
        .agg(
            *named_exprs(
                n="count(*)",
                mean_x=f"avg({x})",
                mean_y=f"avg({y})",
                var_x=f"IF(min({x}) < max({x}), var_pop({x}), NULL)",
                var_y=f"IF(min({y}) < max({y}), var_pop({y}), NULL)",
                covariance=f"IF(min({y}) < max({y}), covar_pop({x}, {y}), 0D)",
            )
        )
    )
    return moments_df.selectExpr(
        *by,
        "n",
        "covariance / var_x AS slope",
        "mean_y - covariance / var_x * mean_x AS intercept",
        "IF(var_x IS NULL, NULL, coalesce(covariance * covariance / (var_x * var_y), 1D)) AS r2",
    )
