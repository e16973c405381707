"""Datasets for the dashboard's practice explorer and scatter chart."""

from pyspark.sql import DataFrame

from rxgradient.functions.sql import named_exprs
from rxgradient.operators.ranking import with_row_number


def resolve_practice_names(practices_df: DataFrame) -> DataFrame:
    """Return the lowest organisation code and the practice count for each practice name."""
    return (
        practices_df.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(
            *named_exprs(
                organisation_code="min(organisation_code)", practices="count(*)"
            )
        )
    )


def practice_directory(practices_df: DataFrame) -> DataFrame:
    """Return the selectable practice names with their ``position`` in code point order."""
    directory_df, _ = with_row_number(resolve_practice_names(practices_df), ["name"])
    return directory_df.select("name", "position", "organisation_code", "practices")


def practice_trends(practices_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Return monthly rates per drug category for the practice that each name resolves to."""
    names_df = resolve_practice_names(practices_df).selectExpr(
        "name", "organisation_code AS practice_code"
    )
    return (
        rates_df.filter("year IS NOT NULL AND month IS NOT NULL")
        .join(names_df, "practice_code")
        .select(
            "name", "practice_code", "year", "month", "drug_category", "items_per_1000"
        )
    )


def scatter_points(cohort_df: DataFrame) -> DataFrame:
    """Return a labelled point of IMD rank against rate for each practice-month of one category."""
    return cohort_df.selectExpr(
        "year",
        "month",
        "practice_code",
        "practice_name",
        "imd19",
        "items_per_1000",
        "'Q' || imd_quintile AS quintile_label",
    )
