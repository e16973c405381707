"""Idempotent merges of newly fetched features into the stored lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient import schemas
from rxgradient.functions.sql import named_exprs
from rxgradient.functions.text import normalise_postcode
from rxgradient.operators.joins import join_null_safe, join_lookup
from rxgradient.sources.service_pages import FEATURE_RECENCY_KEY


def upsert_ranks(deprivation: DataFrame, features: DataFrame) -> DataFrame:
    """Upsert the latest fetched rank of each 2011 LSOA, replacing all of its stored rows."""
    columns = ", ".join(schemas.DEPRIVATION.names)
    latest_df = (
        features.filter("lsoa11cd IS NOT NULL AND imd19 IS NOT NULL")
        .groupBy("lsoa11cd")
        .agg(*named_exprs(newest=f"max_by(struct({columns}), {FEATURE_RECENCY_KEY})"))
    )
    unchanged_df = join_lookup(
        deprivation, latest_df.select("lsoa11cd"), "lsoa11cd", "left_anti"
    )
    return unchanged_df.select(*schemas.DEPRIVATION.names).unionByName(
        latest_df.select("newest.*")
    )


def add_pairs(crosswalk: DataFrame, features: DataFrame) -> DataFrame:
    """Append the fetched LSOA pairs missing from the crosswalk, keeping all existing rows."""
    key_columns = ["lsoa11cd", "lsoa21cd"]
    fetched_df = features.select(*key_columns).distinct()
    stored_df = crosswalk.select(*key_columns).distinct()
    return crosswalk.unionByName(
        join_null_safe(fetched_df, stored_df, key_columns, "left_anti")
    )


def upsert_postcodes(directory: DataFrame, features: DataFrame) -> DataFrame:
    """Upsert the latest fetched LSOA of each postcode into a directory with one row per postcode.

    The ``action`` column records whether a postcode was 'inserted', 'updated' or 'unchanged'.
    """
    updates_df = (
        features.withColumn("postcode", F.expr(normalise_postcode("postcode")))
        .filter("postcode IS NOT NULL AND lsoa21cd IS NOT NULL")
        .groupBy("postcode")
        .agg(*named_exprs(fetched_area=f"max_by(lsoa21cd, {FEATURE_RECENCY_KEY})"))
    )
    stored_df = directory.selectExpr(
        "postcode", "lsoa21cd AS stored_area", "true AS is_stored"
    )
    action_expr = """
        CASE WHEN is_stored IS NULL THEN 'inserted'
             WHEN fetched_area IS NULL OR fetched_area = stored_area THEN 'unchanged'
             ELSE 'updated'
        END"""
    return stored_df.join(updates_df, "postcode", "full").select(
        "postcode",
        *named_exprs(
            lsoa21cd="coalesce(fetched_area, stored_area)", action=action_expr
        ),
    )
