"""The fact table: monthly rates per practice and category, with deprivation and air quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient import schemas
from rxgradient.operators.deprivation import overall_context
from rxgradient.operators.prescribing import (
    estimate_list_sizes,
    compute_monthly_rates,
    with_rate,
)


def with_practice(monthly_df: DataFrame, practices_df: DataFrame) -> DataFrame:
    """Left join practice attributes onto monthly rows. Rows without a practice code get nulls.

    Each practice has one row per month and category here, so the join key is not skewed.
    """
    practice_dim_df = practices_df.withColumnRenamed(
        "organisation_code", "practice_code"
    )
    return monthly_df.join(practice_dim_df, "practice_code", "left")


def with_air(monthly_df: DataFrame, air_df: DataFrame) -> DataFrame:
    """Left join the monthly air quality metrics, which are the same for all practices.

    ``air_df`` has one row per month, and prescribing data only has four-digit years and two-digit
    months. This bounds the size of the broadcast, which avoids a shuffle on a few hot keys.
    """
    valid_air_df = air_df.filter("year BETWEEN 0 AND 9999 AND month BETWEEN 0 AND 99")
    return monthly_df.join(F.broadcast(valid_air_df), ["year", "month"], "left")


def monthly_facts(
    totals_df: DataFrame, practices_df: DataFrame, air_df: DataFrame
) -> DataFrame:
    """Build the fact table: monthly totals with each practice's list size, area, rank and quintile."""
    rates_df = with_rate(with_practice(totals_df, practices_df.drop("postcode")))
    return with_air(rates_df, air_df).select(*schemas.FACTS.names)


def replace_air_metrics(facts_df: DataFrame, air_df: DataFrame) -> DataFrame:
    """Replace the air quality columns of standard or proxy facts. Months not in ``air_df`` get nulls."""
    return with_air(facts_df.drop(*schemas.AIR_COLUMNS.names), air_df).select(
        *facts_df.columns
    )


def proxy_facts(
    totals_df: DataFrame, areas_df: DataFrame, air_df: DataFrame
) -> DataFrame:
    """Build the proxy fact table, used when practices cannot be mapped to areas.

    All rows share one deprivation context computed over ``areas_df``. If ``areas_df`` is empty, so
    is the result.
    """
    context = overall_context(areas_df).first()
    rates_df = compute_monthly_rates(totals_df, estimate_list_sizes(totals_df))
    enriched_df = rates_df.filter(F.lit(context.area_rows > 0)).withColumns(
        {
            "imd_quintile": F.lit(context.imd_quintile).cast("int"),
            "median_imd19": F.lit(context.median_imd19).cast("double"),
            "lsoa21cd": F.lit(context.most_deprived_area).cast("string"),
        }
    )
    return with_air(enriched_df, air_df).select(*schemas.PROXY_FACTS.names)


def cohort(facts_df: DataFrame) -> DataFrame:
    """Filter to the cohort used for statistics and models: practices with a non-null IMD rank."""
    return facts_df.filter("imd19 IS NOT NULL")


def filter_facts(
    facts_df: DataFrame,
    category: str | None = None,
    quintile: int | None = None,
    practice: str | None = None,
) -> DataFrame:
    """Filter facts by any combination of drug category, quintile and practice."""
    filters = {
        "drug_category": category,
        "imd_quintile": quintile,
        "practice_code": practice,
    }
    for column, value in filters.items():
        if value is not None:
            facts_df = facts_df.filter(F.col(column) == value)
    return facts_df
