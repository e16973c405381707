"""Aggregate sensor readings into monthly means per pollutant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rxgradient.functions.exact import divide_half_even, deterministic_mean, whole
from rxgradient.functions.sql import named_exprs, quote
from rxgradient.runtime import materialize

STATION_MONTH_KEY = ("station", "pollutant", "year", "month")
POLLUTANTS = ("NO2", "PM25")

# Very large readings are divided by this before summing, so even the largest doubles cannot overflow.
_OVERFLOW_UNIT = f"{2**40}D"


def station_months(readings_df: DataFrame) -> DataFrame:
    """Compute the reading count and exact mean per station, pollutant and month.

    Accepts a batch or streaming DataFrame. Months with no non-null readings are omitted.
    """
    return station_means(station_totals(readings_df))


def station_totals(readings_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count and sum readings per station-month. Values too large for a decimal are summed separately."""
    period_cols = named_exprs(year="year(reading_date)", month="month(reading_date)")
    return readings_df.groupBy("station", "pollutant", *period_cols, *by).agg(
        *named_exprs(
            readings="count(concentration)",
            total="coalesce(sum(as_written), 0)",
            outsized=f"sum(IF(as_written IS NULL, concentration / {_OVERFLOW_UNIT}, 0D))",
        )
    )


def station_means(totals_df: DataFrame) -> DataFrame:
    """Compute the :func:`station_months` result from the output of :func:`station_totals`."""
    exact_mean = divide_half_even("total", whole("readings"), 2)
    approx_mean = (
        f"bround(double(total) / readings + outsized / readings * {_OVERFLOW_UNIT}, 2)"
    )
    return totals_df.filter("readings > 0").selectExpr(
        *STATION_MONTH_KEY,
        "readings",
        f"IF(outsized = 0, {exact_mean}, {approx_mean}) AS mean_concentration",
    )


def with_fallback(measured_df: DataFrame, fallback_df: DataFrame) -> DataFrame:
    """Return the measured station-months, or the synthetic fallback data if there are none.

    ``is_synthetic`` records the source. The two are never mixed, so gaps in real data are not filled.
    """
    measured_df = materialize(
        measured_df.selectExpr(
            *STATION_MONTH_KEY, "mean_concentration", "false AS is_synthetic"
        )
    )
    if not measured_df.isEmpty():
        return measured_df
    return fallback_df.selectExpr(
        *STATION_MONTH_KEY,
        "concentration AS mean_concentration",
        "true AS is_synthetic",
    )


def aggregate_air_by_month(
    stations_df: DataFrame, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Average each pollutant across stations per month, flagging means that include synthetic data."""
    agg_exprs = {}
    for pollutant in pollutants:
        name = pollutant.lower()
        condition = f"pollutant = {quote(pollutant)}"
        agg_exprs[f"mean_{name}"] = deterministic_mean(
            f"IF({condition}, mean_concentration, NULL)"
        )
        agg_exprs[f"{name}_synthetic"] = (
            f"bool_or(is_synthetic) FILTER (WHERE {condition})"
        )
    return stations_df.groupBy("year", "month").agg(*named_exprs(**agg_exprs))


def count_by_provenance(stations_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total and synthetic station-months per group."""
    count_exprs = named_exprs(
        total_rows="count(*)", synthetic_rows="count_if(is_synthetic)"
    )
    return stations_df.groupBy(*by).agg(*count_exprs)
