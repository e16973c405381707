"""CSV and GeoJSON exports for external tools, written to a store's ``exports`` directory."""

from pyspark.sql import DataFrame

from rxgradient.functions import json
from rxgradient.functions.sql import named_exprs
from rxgradient.sources.store import Store

_FEATURE_SCHEMA = """
    properties STRUCT<LSOA21CD: STRING, LSOA21NM: STRING, metric_value: DOUBLE>,
    geometry STRUCT<type: STRING>"""


def export_csv(store: Store, name: str, df: DataFrame) -> str:
    """Write ``df`` as CSV with a header and return the output path.

    Commas, quotes, line breaks and surrounding whitespace are preserved. Nulls are written as
    empty fields and empty strings as ``""``.
    """
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    return store.folder("exports").write(
        name, df, "csv", header=True, escape='"', **whitespace_options
    )


def export_geojson(store: Store, name: str, areas_df: DataFrame) -> str:
    """Write areas and their ``metric_value`` as newline-delimited GeoJSON and return the path."""
    properties_expr = """
        to_json(
            named_struct('LSOA21CD', lsoa21cd, 'LSOA21NM', lsoa21nm, 'metric_value', metric_value),
            map('ignoreNullFields', 'false'))"""
    # Unescaped line breaks only occur between JSON tokens, so replacing them with spaces is safe.
    single_line_expr = r"regexp_replace(geometry, '[\\r\\n]', ' ')"
    geometry_expr = f"IF(startswith(geometry, '{{'), {single_line_expr}, 'null')"
    feature_expr = f"""
        concat('{{"type":"Feature","properties":', {properties_expr}, ',"geometry":', {geometry_expr}, '}}')
    """
    return store.folder("exports").write(
        name, areas_df.select(*named_exprs(value=feature_expr)), "text"
    )


def read_geojson(store: Store, name: str) -> DataFrame:
    """Read the features written by :func:`export_geojson`, with their properties and raw JSON."""
    export_store = store.folder("exports")
    export_store.require(name)
    lines_df = store.spark.read.text(export_store.path(name))
    return lines_df.selectExpr(
        "value", f"{json.parse_json('value', _FEATURE_SCHEMA)} AS parsed"
    ).select(
        *named_exprs(
            lsoa21cd="parsed.properties.LSOA21CD",
            lsoa21nm="parsed.properties.LSOA21NM",
            metric_value="parsed.properties.metric_value",
            geometry_type="parsed.geometry.type",
            feature="value",
        )
    )
