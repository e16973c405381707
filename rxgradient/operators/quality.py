"""Data quality checks on load coverage and lookup match rates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rxgradient.functions.sql import named_exprs, quote
from rxgradient.operators.joins import union_by_name
from rxgradient.operators.prescribing import SUBSTANCE_COLUMN, with_period

# The theta sketch retains the 2 ** 14 smallest hashes. It is exact up to that many distinct values,
# has a 0.8% standard error beyond that, and is unaffected by input order or duplicates.
_HLL_PRECISION_BITS = 14


def count_lookup_matches(stage: str, df: DataFrame, column: str) -> DataFrame:
    """Return one row of match counts, based on whether the looked-up ``column`` is non-null."""
    return df.agg(
        *named_exprs(
            stage=quote(stage),
            total="count(*)",
            matched=f"count({column})",
            unmatched=f"count(*) - count({column})",
        )
    )


def unmatched_keys(kind: str, df: DataFrame, key: str, owner: str) -> DataFrame:
    """Return the ``key`` of each row without a 2021 LSOA, and the ``owner`` who can correct it."""
    unmatched_df = df.filter("lsoa21cd IS NULL")
    return unmatched_df.select(
        *named_exprs(kind=quote(kind), unmatched_key=key, owner=owner)
    )


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, column count and column names of each table."""
    return union_by_name(
        df.agg(
            *named_exprs(
                table_name=quote(name),
                row_count="count(*)",
                column_count=str(len(df.columns)),
                column_names=quote(",".join(df.columns)),
            )
        )
        for name, df in tables.items()
    )


def coverage_counts(facts_df: DataFrame) -> DataFrame:
    """Return one row of coverage counts for the fact table and its deprivation-ranked cohort."""
    practice_months_df = facts_df.groupBy(
        "practice_code", "lsoa21cd", "imd19", "year", "month"
    ).count()
    return practice_months_df.agg(
        *named_exprs(
            fact_rows="coalesce(sum(count), 0)",
            practices="count(DISTINCT practice_code)",
            areas="count(DISTINCT lsoa21cd)",
            months="count(DISTINCT year, month)",
            cohort_rows="coalesce(sum(count) FILTER (WHERE imd19 IS NOT NULL), 0)",
            cohort_practices="count(DISTINCT practice_code) FILTER (WHERE imd19 IS NOT NULL)",
        )
    )


def estimate_coverage(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct practices, substances and products per board and month."""
    distinct_columns = {
        "practices": "practice_code",
        "substances": SUBSTANCE_COLUMN,
        "products": "snomed_code",
    }
    # Theta sketches ignore empty strings, which count as values here, so hash the input first.
    estimate_exprs = {
        name: f"""theta_sketch_estimate(
            theta_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_HLL_PRECISION_BITS}))"""
        for name, column in distinct_columns.items()
    }
    grouped = with_period(df).groupBy("icb_code", "year", "month")
    return grouped.agg(*named_exprs(row_count="count(*)", **estimate_exprs))
