"""Parse paginated geography service responses: attribute lookups and GeoJSON boundaries."""

from pyspark.sql import DataFrame

from rxgradient.functions import json
from rxgradient.functions.sql import named_exprs, eval_once

# Sort key for deduplicating features: the highest value is the latest.
FEATURE_RECENCY_KEY = "struct(fetched_at, page_id, position)"

# Maps each service attribute to its output column name and data type.
_ATTRIBUTES = {
    "FID": ("fid", "BIGINT"),
    "LSOA11CD": ("lsoa11cd", "STRING"),
    "LSOA11NM": ("lsoa11nm", "STRING"),
    "LAD19CD": ("lad19cd", "STRING"),
    "LAD19NM": ("lad19nm", "STRING"),
    "IMD19": ("imd19", "INT"),
    "LSOA21CD": ("lsoa21cd", "STRING"),
    "LTLA22CD": ("ltla22cd", "STRING"),
    "pcds": ("postcode", "STRING"),
    "lsoa21cd": ("postcode_area", "STRING"),
}

_PROPERTIES_SCHEMA = "properties: STRUCT<LSOA21CD: STRING, LSOA21NM: STRING>"


def with_page_status(pages_df: DataFrame) -> DataFrame:
    """Replace each page's ``body`` with its ``status``, ``features`` count and ``error``."""
    features_expr = json.parse_array_field("body", "features", "STRUCT<type: STRING>")
    error_expr = json.parse_json("body", "error STRING") + ".error"
    passthrough_columns = [name for name in pages_df.columns if name != "body"]
    summary_expr = eval_once(
        readable=json.is_json_object("body"),
        found=f"array_size({features_expr})",
        error=error_expr,
    )
    return pages_df.selectExpr(*passthrough_columns, summary_expr).select(
        *passthrough_columns,
        *named_exprs(
            status="""
                CASE WHEN NOT readable THEN 'unreadable'
                     WHEN found > 0 THEN 'ok'
                     WHEN error IS NOT NULL THEN 'error'
                     ELSE 'empty'
                END""",
            features="bigint(IF(readable AND found > 0, found, 0))",
            error="IF(readable, error, NULL)",
        ),
    )


def find_pages_without_features(pages_df: DataFrame) -> DataFrame:
    """Return the pages that have no features, with their status and any service error."""
    return (
        with_page_status(pages_df)
        .filter("status != 'ok'")
        .select("page_id", "status", "error")
    )


def parse_lookup_features(pages_df: DataFrame) -> DataFrame:
    """Return one typed row per feature, including duplicates, with the page's ``fetched_at``."""
    source_fields = ", ".join(
        f"{attribute}: {data_type}" for attribute, (_, data_type) in _ATTRIBUTES.items()
    )
    # Two attributes differ only in case, so rename the struct fields by position before using them.
    renamed_fields = ", ".join(
        f"{column}: {data_type}" for column, data_type in _ATTRIBUTES.values()
    )
    column_exprs = {
        column: f"attributes.{column}" for column, _ in _ATTRIBUTES.values()
    }
    column_exprs["lsoa21cd"] = (
        f"coalesce(attributes.lsoa21cd, {column_exprs.pop('postcode_area')})"
    )
    return (
        _explode_features(pages_df, f"STRUCT<attributes: STRUCT<{source_fields}>>")
        .selectExpr(
            "*", f"CAST(feature.attributes AS STRUCT<{renamed_fields}>) AS attributes"
        )
        .select(
            "page_id",
            *named_exprs(position="position + 1", layer="layer", **column_exprs),
            "fetched_at",
        )
    )


def parse_layer_features(pages_df: DataFrame, layer: str) -> DataFrame:
    """Apply :func:`parse_lookup_features` to one layer, without parsing the other pages."""
    return parse_lookup_features(pages_df.filter(pages_df.layer == layer))


def parse_boundaries(pages_df: DataFrame) -> DataFrame:
    """Return the latest name and geometry for each 2021 area, with the geometry as GeoJSON text."""
    features_df = _explode_features(
        pages_df, f"STRUCT<{_PROPERTIES_SCHEMA}, geometry: STRING>"
    )
    return _get_latest_per_area(features_df).select(
        "lsoa21cd",
        *named_exprs(
            lsoa21nm="feature.properties.LSOA21NM",
            geometry_type=json.parse_json("feature.geometry", "type STRING") + ".type",
            geometry="feature.geometry",
        ),
    )


def parse_area_names(pages_df: DataFrame) -> DataFrame:
    """Return the codes and names from :func:`parse_boundaries`, skipping the costly geometries."""
    latest_df = _get_latest_per_area(
        _explode_features(pages_df, f"STRUCT<{_PROPERTIES_SCHEMA}>")
    )
    return latest_df.selectExpr("lsoa21cd", "feature.properties.LSOA21NM AS lsoa21nm")


def _explode_features(pages_df: DataFrame, feature_type: str) -> DataFrame:
    features_expr = json.parse_array_field("body", "features", feature_type)
    valid_features_expr = (
        f"CASE WHEN {json.is_json_object('body')} THEN {features_expr} END"
    )
    return pages_df.selectExpr(
        "* EXCEPT (body)", f"posexplode({valid_features_expr}) AS (position, feature)"
    )


def _get_latest_per_area(features_df: DataFrame) -> DataFrame:
    return (
        features_df.filter("feature.properties.LSOA21CD IS NOT NULL")
        .groupBy(*named_exprs(lsoa21cd="feature.properties.LSOA21CD"))
        .agg(*named_exprs(feature=f"max_by(feature, {FEATURE_RECENCY_KEY})"))
    )
