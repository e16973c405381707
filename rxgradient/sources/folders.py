"""Readers that load raw downloaded files from a directory using the input table schemas.

Each reader returns a batch DataFrame, or a streaming DataFrame with ``stream=True``.
"""

from pyspark.sql import DataFrame, SparkSession

from rxgradient.functions import csv
from rxgradient.functions.sql import named_exprs

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
)
_FILE_ID_EXPR = "xxhash64(path)"
_FILE_NAME_EXPR = "element_at(split(path, '/'), -1)"
_FOLDER_NAME_EXPR = "element_at(split(path, '/'), -2)"


def prescribing_files(
    spark: SparkSession, folder: str, stream: bool = False
) -> DataFrame:
    """Read prescribing CSV files laid out as ``folder/RESOURCE NAME/*.csv``."""
    return _files(spark, folder, "*.csv", stream).select(
        *named_exprs(
            file_id=_FILE_ID_EXPR,
            resource_name=_FOLDER_NAME_EXPR,
            fetched_at="modificationTime",
        ),
        "content"
    )


def sensor_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Read sensor files named ``STATION_YEAR.csv``."""
    return _files(spark, folder, "*.csv", stream).select(
        *named_exprs(
            file_name=_FILE_NAME_EXPR,
            fetched_at="modificationTime",
            content=csv.decoded("content"),
        )
    )


def service_pages(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Read lookup or boundary pages laid out as ``folder/LAYER/*.json`` or ``*.geojson``."""
    return _files(spark, folder, "*.{json,geojson}", stream).select(
        *named_exprs(
            page_id=_FILE_ID_EXPR,
            layer=_FOLDER_NAME_EXPR,
            fetched_at="modificationTime",
            body=csv.decoded("content"),
        )
    )


def catalogue_responses(
    spark: SparkSession, folder: str, stream: bool = False
) -> DataFrame:
    """Read saved catalogue responses, one per ``*.json`` file."""
    pages_df = service_pages(spark, folder, stream)
    return pages_df.selectExpr("page_id AS response_id", "fetched_at", "body")


# Maps each input table name to its reader.
READERS = {
    "catalogue_responses": catalogue_responses,
    "prescribing_files": prescribing_files,
    "lookup_pages": service_pages,
    "boundary_pages": service_pages,
    "sensor_files": sensor_files,
}


def _files(
    spark: SparkSession, folder: str, glob_pattern: str, stream: bool
) -> DataFrame:
    reader = spark.readStream if stream else spark.read
    options = {"recursiveFileLookup": "true", "pathGlobFilter": glob_pattern}
    return (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**options)
        .load(str(folder))
    )
