"""Helpers that add columns to documents without changing or needlessly moving the other columns."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rxgradient.functions.sql import quote_identifier
from rxgradient.llm.arrays import slices_by_size

# Bytes of text a task processes at a time. Bounds memory use and fits the CPU cache.
SLICE_BYTES = 1 << 18

# Bytes per Arrow batch sent to Python. The JVM and the worker each hold several off-heap copies.
BATCH_BYTES = 4_000_000
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maximum number of 64-bit rows in a bitmap filter, regardless of input size.
_BITMAP_FILTER_ROWS = 1 << 21

_STASH_PREFIX = "aside:"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to :data:`BATCH_BYTES`, unless a limit is already set.

    Spark's default suits short rows, and lets a batch of documents grow to tens of megabytes.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split ``texts`` into slices of about ``max_bytes``, without splitting any single text."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 16, max_bytes
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, evaluating it once however they are used."""
    other_cols = (
        quote_identifier(name) for name in df.columns if name.lower() not in field_names
    )
    return df.select(*other_cols, F.inline(F.array(struct_col)))


def annotate(
    docs: DataFrame,
    schema_ddl: str,
    func: Callable[..., Sequence],
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``schema_ddl`` columns by calling ``func(texts, *inputs)`` on slices of documents.

    Only the text and ``inputs`` are sent to the Python worker, and no shuffle is needed.
    """
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def annotate_batch(*arrays: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in text_slices(arrays[0], slice_bytes):
            results = func(*(array[row_slice] for array in arrays))
            typed_arrays = [
                pa.array(values).cast(field.type)
                for values, field in zip(results, arrow_fields)
            ]
            chunks.append(pa.StructArray.from_arrays(typed_arrays, fields=arrow_fields))
        _release_memory()
        return pa.chunked_array(chunks, pa.struct(arrow_fields)).combine_chunks()

    return with_struct_fields(
        docs, annotate_batch(F.col("text").cast("string"), *inputs), schema.names
    )


def stash_columns(docs: DataFrame, *names: str, **keys: Column) -> DataFrame:
    """Prefix all columns to avoid name collisions, and add ``names`` and ``keys`` unprefixed."""
    stashed_cols = (
        F.col(quote_identifier(name)).alias(_STASH_PREFIX + name)
        for name in docs.columns
    )
    return docs.select(
        *stashed_cols, *names, *(column.alias(name) for name, column in keys.items())
    )


def stashed_column(name: str) -> Column:
    """Return a column stashed by :func:`stash_columns`."""
    return F.col(quote_identifier(_STASH_PREFIX + name))


def restore_columns(df: DataFrame, *names: str, **overrides: Column) -> DataFrame:
    """Undo :func:`stash_columns`, replacing or adding the columns in ``names`` and ``overrides``."""
    stashed_names = (name for name in df.columns if name.startswith(_STASH_PREFIX))
    columns = {
        name.removeprefix(_STASH_PREFIX): F.col(quote_identifier(name))
        for name in stashed_names
    }
    columns |= {name: F.col(name) for name in names} | overrides
    by_name = {name.lower(): column.alias(name) for name, column in columns.items()}
    return df.select(*by_name.values())


def with_bitmap_match(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Add ``suspect``, which is false only if the row's 64-bit hash ``key`` is not in ``keys_df``.

    The keys are aggregated into a bitmap of bounded size and broadcast, so only possible matches
    need to be shuffled for an exact join. The false positive rate grows with the number of keys.
    """
    slot = F.expr(f"shiftright({key}, 6) & {_BITMAP_FILTER_ROWS - 1}")
    bit = F.expr(f"shiftleft(1L, int({key} & 63))")
    bitmap = keys_df.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    joined = df.withColumn("slot", slot).join(F.broadcast(bitmap), "slot", "left")
    might_match = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return joined.withColumn("suspect", might_match).drop("slot", "bits")


def _release_memory() -> None:
    """Return freed memory to the OS; a reused worker would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
