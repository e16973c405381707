"""Parsing of the publisher's catalogue: JSON responses that list the available monthly resources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient.defaults import MONTHS_PER_INGEST
from rxgradient.functions import json
from rxgradient.functions.sql import named_exprs
from rxgradient.functions.text import month_key

_ENVELOPE_EXPR = json.parse_json("body", "success BOOLEAN, result STRING, error STRING")
_RESOURCE_SCHEMA = (
    "STRUCT<name: STRING, format: STRING, url: STRING, download_url: STRING>"
)
_IS_SUCCESSFUL_EXPR = (
    f"({json.is_json_object('body')} AND {_ENVELOPE_EXPR}.success IS TRUE)"
)


def get_failed_responses(responses_df: DataFrame) -> DataFrame:
    """Return the 'unreadable' and 'unsuccessful' responses with the publisher's error."""
    return responses_df.filter(f"NOT {_IS_SUCCESSFUL_EXPR}").select(
        "response_id",
        *named_exprs(
            status=f"IF({json.is_json_object('body')}, 'unsuccessful', 'unreadable')",
            error=f"{_ENVELOPE_EXPR}.error",
        ),
    )


def get_latest_response(responses_df: DataFrame) -> DataFrame:
    """Return the latest successful response, or an empty DataFrame if there is none."""
    latest_first = F.desc("fetched_at"), F.desc("response_id")
    return responses_df.filter(_IS_SUCCESSFUL_EXPR).orderBy(*latest_first).limit(1)


def extract_csv_resources(responses_df: DataFrame) -> DataFrame:
    """Explode successful responses into one row per CSV resource, with its array index."""
    resources_expr = json.parse_array_field(
        f"{_ENVELOPE_EXPR}.result", "resources", _RESOURCE_SCHEMA
    )
    name_expr = "coalesce(resource.name, '')"
    return (
        responses_df.filter(_IS_SUCCESSFUL_EXPR)
        .selectExpr(
            "response_id", f"posexplode({resources_expr}) AS (listed_at, resource)"
        )
        .filter(r"resource.format RLIKE '(?i)\\Acsv\\z'")
        .select(
            "response_id",
            "listed_at",
            *named_exprs(
                name=name_expr,
                url="coalesce(nullif(resource.url, ''), resource.download_url, '')",
                month_key=month_key(name_expr),
            ),
        )
    )


def get_latest_resources(
    responses_df: DataFrame, limit: int = MONTHS_PER_INGEST
) -> DataFrame:
    """Return the latest ``limit`` CSV resources per response, ranked by name (names sort by date)."""
    row_number_expr = (
        "row_number() OVER (PARTITION BY response_id ORDER BY name DESC, listed_at)"
    )
    return (
        extract_csv_resources(responses_df)
        .select(
            "response_id",
            *named_exprs(position=row_number_expr),
            "name",
            "url",
            "month_key",
        )
        .filter(f"position <= {limit}")
    )
