"""Shuffle postings (pairs of a 64-bit hash and an owner ID) as packed binary batches instead of rows.

A corpus has one posting per word or character. A packed posting costs about ten bytes of shuffle
data, and most postings have a hash that no other owner shares, so they are dropped before being
materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxgradient.llm.arrays import (
    run_start_mask,
    to_buffer_and_offsets,
    duplicate_run_mask,
)

# Target number of postings that each task receives and sorts in memory, at 16 bytes each.
POSTINGS_PER_TASK = 2_000_000

# Hashes (unsigned), owner IDs (signed) and partition keys (unsigned).
Postings = tuple[np.ndarray, np.ndarray, np.ndarray]


def shuffle_postings(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Postings]],
    reduce_fn: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
    output_schema: str,
    expected_postings: int,
) -> DataFrame:
    """Shuffle the postings ``map_fn`` emits per partition, then apply ``reduce_fn(hashes, owners)``.

    The partition count scales with ``expected_postings``, so memory per task does not grow with the
    corpus. ``reduce_fn`` returns one array per column of ``output_schema`` (a DDL string).
    """
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        expected_postings // POSTINGS_PER_TASK + 1, default_parallelism
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, owners, partition_keys in map_fn(batches):
            partition_ids = (partition_keys % np.uint64(num_partitions)).astype(
                np.min_scalar_type(num_partitions)
            )
            order = np.argsort(partition_ids, kind="stable")
            partition_ids = partition_ids[order]
            run_starts = np.flatnonzero(run_start_mask(partition_ids))
            packed_columns = [
                _pack_values(values[order], run_starts) for values in (hashes, owners)
            ]
            target_partitions = pa.array(partition_ids[run_starts].astype(np.int32))
            yield pa.record_batch(
                [target_partitions, *packed_columns], ["task", "hashes", "owners"]
            )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if unpacked_batches := [
            [_unpack_values(column) for column in batch.columns[1:]]
            for batch in batches
        ]:
            hashes, owners = (
                np.concatenate(chunks) for chunks in zip(*unpacked_batches)
            )
            unpacked_batches.clear()
            results = reduce_fn(hashes, owners.view(np.int64))
            yield from pa.table(list(results), schema=arrow_schema).to_batches(1 << 16)

    packed_df = df.mapInArrow(map_partition, "task INT, hashes BINARY, owners BINARY")
    return packed_df.repartitionById(num_partitions, "task").mapInArrow(
        reduce_partition, output_schema
    )


def find_shared_lists(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted owners and the lengths of inverted lists with at least two distinct owners."""
    order = np.argsort(hashes)
    order = order[duplicate_run_mask(run_start_mask(hashes[order]))]
    order = order[np.lexsort((owners[order], hashes[order]))]
    order = order[run_start_mask(hashes[order], owners[order])]
    order = order[duplicate_run_mask(run_start_mask(hashes[order]))]
    list_starts = np.flatnonzero(run_start_mask(hashes[order]))
    return owners[order], np.diff(list_starts, append=len(order))


def _pack_values(values: np.ndarray, run_starts: np.ndarray) -> pa.Array:
    offsets = (8 * np.append(run_starts, len(values))).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(run_starts), buffers)


def _unpack_values(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(to_buffer_and_offsets(packed)[0], np.uint64)
