"""Locate and read a job's input tables.

``data_dir`` is a comma-separated list of directories, and the first one containing a table is
used. A table is a Parquet file or directory named ``NAME.parquet``, or a store table ``NAME``.
Listing a store before the source data therefore lets a job reuse the output of earlier jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from rxgradient import schemas
from rxgradient.errors import MissingTableError
from rxgradient.sources.filesystem import FileSystem
from rxgradient.sources.store import Store

# Below this on-disk size per core, a scan may produce too few partitions to use every core.
_SMALL_INPUT_BYTES_PER_CORE = 16 * 1024 * 1024


def find_input(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    for directory in str(data_dir).split(","):
        store = Store(spark, directory)
        if store.files.exists(f"{store.path(name)}.parquet"):
            return f"{store.path(name)}.parquet"
        if store.exists(name):
            return store.location(name)
    raise MissingTableError(f"The input table '{name}' is missing from {data_dir}.")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(
        find_input(spark, data_dir, name)
    )


def read_downloads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with one download per row, partitioned for parallel parsing.

    The text compresses so well that a few file splits can hold most of a job's work. Small tables
    are therefore repartitioned by their unique first column; large ones are not shuffled.
    """
    path = find_input(spark, data_dir, name)
    schema = schemas.INPUT_SCHEMAS[name]
    downloads_df = spark.read.schema(schema).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if FileSystem(spark, path).size(path) > num_cores * _SMALL_INPUT_BYTES_PER_CORE:
        return downloads_df
    return downloads_df.repartition(num_cores, schema.names[0])
