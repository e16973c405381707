"""Backfill the streaming jobs from existing input tables in micro-batches.

If ``store_dir`` is given, an interrupted run resumes from its checkpoint.
"""

import math
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxgradient import schemas
from rxgradient.defaults import REGION_TERMS
from rxgradient.operators.prescribing import (
    MONTHLY_LABEL_COLUMNS,
    REGISTER_LABEL_COLUMNS,
    SUBSTANCE_COLUMN,
)
from rxgradient.plans.landing import LANDED_COLUMNS
from rxgradient.plans.study import Study
from rxgradient.sources.filesystem import FileSystem
from rxgradient.sources.inputs import find_input
from rxgradient.sources.store import Store
from rxgradient.streaming import jobs

DEFAULT_NUM_BATCHES = 3

# Split a large backlog into more micro-batches to limit the work lost on failure.
_MAX_FILES_PER_BATCH = 10_000

_ITEM_COLUMNS = ("year_month", "practice_code", SUBSTANCE_COLUMN, "items")

# By default, Spark ignores files more than a week older than the latest one it has seen.
_MAX_FILE_AGE = "36500d"


def stream_input(
    store: Store,
    data_dir: str,
    name: str,
    columns: Sequence[str] = (),
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream an input table, or selected ``columns``, in about ``num_batches`` micro-batches.

    A directory is streamed in place, so files added later are also picked up. A single-file table
    cannot be read incrementally, so it is first split into multiple files in the store.
    """
    spark = store.spark
    full_schema = schemas.INPUT_SCHEMAS[name]
    schema = StructType(
        [full_schema[column] for column in columns or full_schema.names]
    )
    path = find_input(spark, data_dir, name)
    if not FileSystem(spark, path).is_folder(path):
        path = _write_batch_files(
            spark.read.schema(schema).parquet(path), store, name, num_batches
        )

    input_files = spark.read.schema(schema).parquet(path).inputFiles()
    files_per_batch = (
        min(math.ceil(len(input_files) / num_batches), _MAX_FILES_PER_BATCH) or 1
    )
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _MAX_FILE_AGE}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def stream_land_prescribing(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    terms: Sequence[str] = REGION_TERMS,
) -> DataFrame:
    """Land the regional records of every downloaded CSV file exactly once."""
    store = Store(spark, store_dir)
    files_df = stream_input(store, data_dir, "prescribing_files")
    return (
        jobs.land_prescribing(files_df, store, terms).catch_up().select(*LANDED_COLUMNS)
    )


def stream_monthly_prescribing(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly totals per practice and drug category."""
    store = Store(spark, store_dir)
    columns = (*_ITEM_COLUMNS, *MONTHLY_LABEL_COLUMNS, "nic", "actual_cost")
    prescribing_df = stream_input(store, data_dir, "prescribing", columns)
    return jobs.monthly_prescribing(prescribing_df, store).catch_up()


def stream_practice_dimension(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally update the practice register."""
    store = Store(spark, store_dir)
    columns = ("practice_code", *REGISTER_LABEL_COLUMNS.values())
    prescribing_df = stream_input(store, data_dir, "prescribing", columns)
    return jobs.stream_practice_register(prescribing_df, store).catch_up()


def stream_monthly_rates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update monthly rates, recomputing a practice's rates when new rows change its list size."""
    store = Store(spark, store_dir)
    prescribing_df = stream_input(store, data_dir, "prescribing", _ITEM_COLUMNS)
    return jobs.monthly_rates(prescribing_df, store).catch_up()


def stream_quintile_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update item and cost totals per month, quintile and category, using precomputed quintiles."""
    store = Store(spark, store_dir)
    lookup_table = "fixed_practice_deprivation"
    if not store.exists(lookup_table):
        store.replace(lookup_table, Study(spark, data_dir).practice_deprivation())
    prescribing_df = stream_input(
        store, data_dir, "prescribing", (*_ITEM_COLUMNS, "actual_cost")
    )
    return jobs.quintile_totals(
        prescribing_df, store.read(lookup_table), store
    ).catch_up()


def stream_air_quality(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly station means from sensor files."""
    store = Store(spark, store_dir)
    return jobs.air_quality(
        stream_input(store, data_dir, "sensor_files"), store
    ).catch_up()


def _write_batch_files(df: DataFrame, store: Store, name: str, num_batches: int) -> str:
    """Copy ``df`` once, without a shuffle, into enough files for each batch to use all cores."""
    staging_store = store.folder("parts")
    table_name = f"{name}_{zlib.crc32(' '.join(df.columns).encode()):08x}"
    if not staging_store.exists(table_name):
        num_files = num_batches * store.spark.sparkContext.defaultParallelism
        staging_store.write(
            table_name, df, maxRecordsPerFile=math.ceil(df.count() / num_files)
        )
    return staging_store.path(table_name)
