"""Mappings between postcodes, 2011 and 2021 census areas (LSOAs) and local authorities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient import schemas
from rxgradient.defaults import AUTHORITIES
from rxgradient.functions.sql import named_exprs
from rxgradient.functions.text import normalise_postcode
from rxgradient.operators.components import find_component_roots
from rxgradient.operators.joins import join_null_safe, join_lookup, semi_join
from rxgradient.runtime import materialize, materialize_lookup


def filter_by_authority(
    df: DataFrame, column: str, codes: Sequence[str] = AUTHORITIES
) -> DataFrame:
    """Filter to rows whose ``column`` exactly matches one of the authority ``codes``."""
    return df.filter(F.col(column).isin(list(codes)))


def normalise_directory(directory_df: DataFrame) -> DataFrame:
    """Select the normalised ``postcode`` and the ``lsoa21cd`` of every postcode directory row."""
    return directory_df.selectExpr(
        f"{normalise_postcode('pcds')} AS postcode", "lsoa21cd"
    )


def deduplicate_postcodes(directory_df: DataFrame) -> DataFrame:
    """Return one row per postcode, keeping the lowest area code on conflict."""
    return _min_area_per_postcode(
        normalise_directory(directory_df).filter("postcode IS NOT NULL")
    )


def filter_to_practice_postcodes(
    directory_df: DataFrame, practices_df: DataFrame
) -> DataFrame:
    """Filter the directory to practice postcodes, keeping duplicate and conflicting rows."""
    return semi_join(
        normalise_directory(directory_df),
        _with_normalised_postcode(practices_df),
        "postcode",
    )


def locate_practices(practices_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Normalise each practice's ``postcode`` and add its 2021 area, or null if unmatched.

    The national directory is much larger than the practice table, so it is filtered first.
    """
    practices_df = materialize_lookup(practices_df)
    areas_df = _min_area_per_postcode(
        filter_to_practice_postcodes(directory_df, practices_df)
    )
    return join_lookup(_with_normalised_postcode(practices_df), areas_df, "postcode")


def distinct_crosswalk_pairs(crosswalk_df: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of 2011 and 2021 area codes."""
    return crosswalk_df.select("lsoa11cd", "lsoa21cd").dropna().distinct()


def apply_crosswalk(deprivation_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
    """Return one row per ranked 2011 area and 2021 code. Unmatched areas get a null code.

    Any existing 2021 codes are dropped and joined again, so the operation is idempotent.
    """
    ranks_df = deprivation_df.select(*schemas.DEPRIVATION.names).distinct()
    return join_null_safe(
        ranks_df, distinct_crosswalk_pairs(crosswalk_df), ["lsoa11cd"]
    )


def summarise_area_groups(
    crosswalk_df: DataFrame, deprivation_df: DataFrame
) -> DataFrame:
    """Summarise, for each 2021 area, the connected component of areas linked by boundary changes.

    A wide range of ranks in a group means that the rank carried over from 2011 is ambiguous.
    """
    pairs_df = distinct_crosswalk_pairs(crosswalk_df)
    anchors_df = pairs_df.groupBy("lsoa21cd").agg(*named_exprs(anchor="min(lsoa11cd)"))
    edges_df = materialize(join_null_safe(pairs_df, anchors_df, ["lsoa21cd"]))

    # Only merges create edges between 2011 areas, so the graph is much smaller than the crosswalk.
    roots_df = find_component_roots(edges_df, "lsoa11cd", "anchor").withColumnRenamed(
        "node", "lsoa11cd"
    )
    members_df = join_null_safe(edges_df, roots_df, ["lsoa11cd"]).selectExpr(
        "lsoa11cd",
        "lsoa21cd",
        "lsoa11cd = anchor AS is_anchor",
        "coalesce(root, lsoa11cd) AS group_code",
    )

    lsoa11_df = members_df.groupBy("group_code", "lsoa11cd").agg(
        *named_exprs(became="count_if(is_anchor)")
    )
    ranks_df = deprivation_df.groupBy("lsoa11cd").agg(
        *named_exprs(low="min(imd19)", high="max(imd19)")
    )
    group_stats_df = (
        join_lookup(lsoa11_df, ranks_df, "lsoa11cd")
        .groupBy("group_code")
        .agg(
            *named_exprs(
                areas_2011="count(*)",
                areas_2021="sum(became)",
                change="""
                    CASE WHEN count(*) = 1 THEN IF(sum(became) = 1, 'unchanged', 'split')
                         ELSE IF(sum(became) = 1, 'merged', 'redrawn')
                    END""",
                min_imd19="min(low)",
                max_imd19="max(high)",
            )
        )
    )
    lsoa21_df = members_df.filter("is_anchor").select("lsoa21cd", "group_code")
    return join_null_safe(lsoa21_df, group_stats_df, ["group_code"])


def _with_normalised_postcode(practices_df: DataFrame) -> DataFrame:
    return practices_df.withColumn("postcode", F.expr(normalise_postcode("postcode")))


def _min_area_per_postcode(postcodes_df: DataFrame) -> DataFrame:
    return postcodes_df.groupBy("postcode").agg(*named_exprs(lsoa21cd="min(lsoa21cd)"))
