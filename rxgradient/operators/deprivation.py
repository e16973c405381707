"""Index of Multiple Deprivation (IMD) ranks and quintiles for practices and areas.

``imd19`` is a national rank, where 1 is the most deprived of about 33,000 areas. Medians and
quintile edges are computed from counts per rank, whose size is bounded regardless of input size.

The two quintile scales run in opposite directions: quintile 1 is the most deprived for practices
but the least deprived for areas. All findings use the practice quintile.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxgradient.functions.sql import named_exprs
from rxgradient.operators.joins import join_null_safe, join_lookup
from rxgradient.operators.ranking import with_ntile
from rxgradient.runtime import materialize_lookup

QUINTILES = 5

# Quintile assigned to practices with no IMD rank.
FALLBACK_QUINTILE = 3

_QUINTILE_PERCENTILES = (
    f"array({', '.join(f'{k / QUINTILES}D' for k in range(1, QUINTILES))})"
)


def area_ranks(deprivation_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
    """Return one rank per 2021 area: the minimum over the 2011 areas that map to it."""
    min_rank = named_exprs(imd19="min(imd19)")
    ranks_2011_df = deprivation_df.groupBy("lsoa11cd").agg(*min_rank)
    pairs_df = crosswalk_df.select("lsoa11cd", "lsoa21cd")
    return (
        join_lookup(pairs_df, ranks_2011_df, "lsoa11cd", "inner")
        .groupBy("lsoa21cd")
        .agg(*min_rank)
    )


def with_imd_rank(located_df: DataFrame, ranks_df: DataFrame) -> DataFrame:
    """Add the ``imd19`` of each practice's area from :func:`area_ranks`, or null if unmatched."""
    return join_lookup(located_df, ranks_df, "lsoa21cd")


def with_quintile(practices_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``imd_quintile``: 1 plus the number of quintile edges strictly below the rank.

    Edges are interpolated over the ranked practices of each ``by`` group, so tied ranks share a
    quintile and a quintile may be empty.
    """
    practices_df = materialize_lookup(practices_df)
    counts_df = practices_df.filter("imd19 IS NOT NULL").groupBy(*by, "imd19").count()
    # Exact edges are multiples of 1/5, so rounding to the nearest one removes floating-point error.
    round_edge = f"edge -> rint(edge * {QUINTILES}) / {QUINTILES}"
    edges = (
        f"transform(percentile(imd19, {_QUINTILE_PERCENTILES}, count), {round_edge})"
    )
    return _assign_quintile(
        join_null_safe(
            practices_df, counts_df.groupBy(*by).agg(*named_exprs(edges=edges)), by
        )
    )


def with_approximate_quintile(
    practices_df: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Like :func:`with_quintile`, but with approximate edges accurate to ``n / accuracy`` positions."""
    practices_df = materialize_lookup(practices_df)
    edges = f"percentile_approx(imd19, {_QUINTILE_PERCENTILES}, {accuracy})"
    return _assign_quintile(
        join_null_safe(practices_df, practices_df.agg(*named_exprs(edges=edges)))
    )


def quintile_distribution(practices_df: DataFrame) -> DataFrame:
    """Return the practice count, fallback practice count and rank range per quintile."""
    counts_df = practices_df.groupBy("imd_quintile").agg(
        *named_exprs(
            practices="count(*)",
            fallback_practices="count_if(imd19 IS NULL)",
            min_imd19="min(imd19)",
            max_imd19="max(imd19)",
        )
    )
    return counts_df.orderBy("imd_quintile")


def with_area_quintile(crosswalked_df: DataFrame) -> DataFrame:
    """Add ``imd_quintile`` to crosswalked areas as five equal-sized buckets, least deprived first."""
    return with_ntile(crosswalked_df, area_sort_order(), QUINTILES, "imd_quintile")


def area_quintiles(crosswalked_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Build the area summary: crosswalked areas with their 2021 names and quintiles."""
    areas_df = crosswalked_df.select("fid", "lsoa11cd", "lsoa11nm", "lsoa21cd", "imd19")
    summary_df = join_lookup(
        with_area_quintile(areas_df),
        names_df.select("lsoa21cd", "lsoa21nm"),
        "lsoa21cd",
    )
    return summary_df.selectExpr("* EXCEPT (imd_quintile)", "imd_quintile")


def area_sort_order() -> list[Column]:
    """Return sort keys that put least deprived areas first and unranked last, breaking ties by code."""
    tiebreakers = [
        F.asc_nulls_last(column) for column in ("lsoa11cd", "lsoa21cd", "fid")
    ]
    return [F.desc_nulls_last("imd19"), *tiebreakers]


def deprivation_context(areas_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count, median and minimum rank, and most deprived 2021 area per group."""
    counts_df = areas_df.groupBy(*by, "imd19").agg(
        *named_exprs(areas="count(*)", area="min(lsoa21cd)")
    )
    return counts_df.groupBy(*by).agg(
        *named_exprs(
            area_rows="coalesce(sum(areas), 0)",
            median_imd19="percentile(imd19, 0.5D, areas)",
            lowest_imd19="min(imd19)",
            most_deprived_area="min_by(area, struct(imd19 IS NULL, imd19))",
        )
    )


def median_quintile(areas_df: DataFrame) -> DataFrame:
    """Return one row with the median ``imd_quintile`` of ``areas_df``, rounded half to even."""
    counts_df = areas_df.groupBy("imd_quintile").count()
    return counts_df.agg(
        *named_exprs(imd_quintile="int(rint(percentile(imd_quintile, 0.5D, count)))")
    )


def overall_context(areas_df: DataFrame) -> DataFrame:
    """Return one row with the :func:`deprivation_context` and :func:`median_quintile` of all areas."""
    return join_null_safe(deprivation_context(areas_df), median_quintile(areas_df))


def coverage_by_authority(
    practices_df: DataFrame, area_authorities_df: DataFrame
) -> DataFrame:
    """Count practices, unranked practices and their distinct areas per local authority.

    An area listed under several authorities is assigned to the lowest code. Practices that match
    no authority are grouped under a null code.
    """
    authorities_df = area_authorities_df.groupBy("lsoa21cd").agg(
        *named_exprs(ltla22cd="min(ltla22cd)")
    )
    area_counts_df = practices_df.groupBy("lsoa21cd").agg(
        *named_exprs(practices="count(*)", unranked="count_if(imd19 IS NULL)")
    )
    return (
        join_lookup(area_counts_df, authorities_df, "lsoa21cd")
        .groupBy("ltla22cd")
        .agg(
            *named_exprs(
                practices="sum(practices)",
                unranked_practices="sum(unranked)",
                unranked_areas="count_if(unranked > 0 AND lsoa21cd IS NOT NULL)",
            )
        )
    )


def _assign_quintile(practices_df: DataFrame) -> DataFrame:
    num_edges_below = " + ".join(
        f"int(imd19 > edges[{index}])" for index in range(QUINTILES - 1)
    )
    quintile_expr = f"coalesce(1 + {num_edges_below}, {FALLBACK_QUINTILE})"
    return practices_df.selectExpr(
        "* EXCEPT (edges)", f"{quintile_expr} AS imd_quintile"
    )
