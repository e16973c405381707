"""Read and write token ids as Arrow files of fixed-length sequences that a trainer can memory-map.

A dataset is a directory of shards plus a ``manifest`` table that records their order. Each shard is
an Arrow IPC file (the stream format with a footer for random access) with two fixed-size-list
columns: ``input_ids``, and a ``mask`` that is false for the padding at the end of the shard.
Documents are packed contiguously, and a sidecar index file stores their offsets.

Every task attempt writes to a unique file name, and readers only use files listed in the manifest.
A lost executor can therefore leave orphaned files, but never a corrupt or duplicate shard.
"""

import math
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxgradient.llm.arrays import sizes_to_offsets, slices_by_size
from rxgradient.llm.encoding import Encoder, Vocabulary
from rxgradient.llm.frames import limit_arrow_batch_size, text_slices
from rxgradient.sources.filesystem import FileSystem

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 128

# Target input text size per shard, which also limits how much data each task sorts.
SHARD_TEXT_BYTES = 32 << 20

_INDEX_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64())]
)
_MANIFEST_SCHEMA = "shard BIGINT, name STRING, documents BIGINT, tokens BIGINT"


def write_token_files(
    docs_df: DataFrame,
    dataset_dir: str,
    vocabulary: Vocabulary,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_batch: int = SEQUENCES_PER_BATCH,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Tokenise each document in full, append the EOS token, and write shards in ``doc_id`` order.

    ``dataset_dir`` must be accessible to Spark and to PyArrow on every executor, and must not
    already contain a dataset. Returns the manifest: ``shard``, ``name``, ``documents``, ``tokens``
    and ``start`` (the token count of all earlier shards). Ids are 16-bit if the vocabulary fits.

    Null or empty text produces only the EOS token. Rows are not deduplicated. Rows with the same
    ``doc_id`` are ordered by a hash of their text, null ids sort last, and other columns are ignored.
    Empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    filesystem = FileSystem(spark, dataset_dir)
    dataset_dir = filesystem.qualified(dataset_dir)
    if filesystem.exists(f"{dataset_dir}/manifest"):
        raise FileExistsError(f"{dataset_dir} already holds token files.")

    limit_arrow_batch_size(spark)
    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    num_shards = max(
        math.ceil(total_bytes / shard_text_bytes), spark.sparkContext.defaultParallelism
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    # Python workers cache broadcast values, so an encoder stored in the list is reused across tasks.
    encoder_broadcast = spark.sparkContext.broadcast((vocabulary.definition(), []))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in text_slices(batch["text"], 4 << 20)
        )
        first_chunk = next(chunks, None)
        if first_chunk is None:
            return
        definition, encoder_cache = encoder_broadcast.value
        if not encoder_cache:
            encoder_cache.append(Encoder(vocabulary, definition, []))
        encoder = encoder_cache[0]
        shard_id = TaskContext.get().partitionId()
        shard_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
        encoded_chunks = (
            (chunk["doc_id"], *encoder.encode(chunk["text"]))
            for chunk in chain([first_chunk], chunks)
        )
        batch_shape = sequences_per_batch, sequence_length
        counts = _write_shard(
            f"{dataset_dir}/{shard_name}", encoded_chunks, encoder.dtype, batch_shape
        )
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard_id, "name": shard_name, **counts}]
        )

    sorted_df = texts_df.repartitionByRange(
        num_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    manifest_df = sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    start_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(
        f"{dataset_dir}/manifest"
    )
    return spark.read.parquet(f"{dataset_dir}/manifest")


def read_token_files(
    spark: SparkSession, dataset_dir: str, checksums: bool = False
) -> DataFrame:
    """Read a dataset as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``input_ids``.

    ``start`` is the document's global token offset. With ``checksums``, ``input_ids`` is replaced by
    ``ids_crc32``, the CRC-32 of the ids encoded as little-endian unsigned 32-bit integers.
    """
    dataset_dir = FileSystem(spark, dataset_dir).qualified(dataset_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(f"{dataset_dir}/{entry['name']}")
            offsets = shard.index["offset"].to_numpy()
            token_counts = shard.index["n_tokens"].to_numpy()
            for rows in slices_by_size(token_counts, 1 << 20):
                chunk_offsets = sizes_to_offsets(token_counts[rows])
                token_ids = shard.tokens(
                    int(offsets[rows.start]), int(chunk_offsets[-1])
                ).astype("<i4")
                if checksums:
                    content = [
                        zlib.crc32(doc_tokens)
                        for doc_tokens in np.split(token_ids, chunk_offsets[1:-1])
                    ]
                else:
                    content = pa.ListArray.from_arrays(
                        pa.array(chunk_offsets, pa.int32()), token_ids
                    )
                doc_ids = shard.index["doc_id"][rows].combine_chunks()
                columns = [
                    doc_ids,
                    entry["start"] + offsets[rows],
                    token_counts[rows],
                    content,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "content"]
                )

    manifest_df = spark.read.parquet(f"{dataset_dir}/manifest")
    num_partitions = (manifest_df.agg(F.max("shard")).first()[0] or 0) + 1
    content_ddl = "ids_crc32 BIGINT" if checksums else "input_ids ARRAY<INT>"
    return manifest_df.repartitionById(
        num_partitions, F.col("shard").cast("int")
    ).mapInArrow(
        read_shards, f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, {content_ddl}"
    )


class TokenShard:
    """Random-access reader for the shard at ``dataset_dir/name``. Local files are memory-mapped.

    ``shard[i]`` returns the token ids and mask of sequence ``i`` as zero-copy Arrow arrays.
    """

    def __init__(self, path: str):
        filesystem, path = _storage(path)
        self._sequences = pa.ipc.open_file(filesystem.open_input_file(f"{path}.arrow"))
        self.index = pa.ipc.open_file(
            filesystem.open_input_file(f"{path}.index.arrow")
        ).read_all()
        self.sequence_length = self._sequences.schema.field("input_ids").type.list_size
        self._batch_rows = self._sequences.get_batch(0).num_rows

    def __len__(self) -> int:
        last_index = self._sequences.num_record_batches - 1
        return (
            last_index * self._batch_rows
            + self._sequences.get_batch(last_index).num_rows
        )

    def __getitem__(self, sequence_index: int) -> tuple[pa.Array, pa.Array]:
        batch_index, row_index = divmod(sequence_index, self._batch_rows)
        if not 0 <= batch_index < self._sequences.num_record_batches:
            raise IndexError(sequence_index)
        batch = self._sequences.get_batch(batch_index)
        return batch["input_ids"][row_index].values, batch["mask"][row_index].values

    def tokens(self, offset: int, count: int) -> np.ndarray:
        """Read ``count`` token ids starting at ``offset``, crossing sequence boundaries as needed."""
        tokens_per_batch = self._batch_rows * self.sequence_length
        batch_indices = range(
            offset // tokens_per_batch, (offset + count - 1) // tokens_per_batch + 1
        )
        chunks = [
            self._sequences.get_batch(i)["input_ids"].flatten().to_numpy()
            for i in batch_indices
        ]
        return np.concatenate(chunks)[offset % tokens_per_batch :][:count]


def _write_shard(
    path: str,
    encoded_chunks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    dtype: np.dtype,
    batch_shape: tuple[int, int],
) -> dict[str, int]:
    """Write ``(doc_ids, token_ids, token_counts)`` chunks, buffering at most one chunk and one batch."""
    filesystem, path = _storage(path)
    filesystem.create_dir(os.path.dirname(path))
    tokens_per_batch = math.prod(batch_shape)
    sequence_length = batch_shape[1]
    buffer = np.zeros(0, dtype)
    num_docs = 0
    num_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}.arrow") as sequence_file,
        filesystem.open_output_stream(f"{path}.index.arrow") as index_file,
        pa.ipc.new_file(
            sequence_file, _sequences(buffer, sequence_length).schema
        ) as sequence_writer,
        pa.ipc.new_file(index_file, _INDEX_SCHEMA) as index_writer,
    ):
        for doc_ids, token_ids, token_counts in encoded_chunks:
            index_writer.write(
                pa.record_batch(
                    [
                        doc_ids,
                        num_tokens + sizes_to_offsets(token_counts)[:-1],
                        token_counts,
                    ],
                    _INDEX_SCHEMA,
                )
            )
            num_docs, num_tokens = num_docs + len(token_counts), num_tokens + len(
                token_ids
            )
            buffer = np.concatenate((buffer, token_ids))
            while len(buffer) >= tokens_per_batch:
                sequence_writer.write(
                    _sequences(buffer[:tokens_per_batch], sequence_length)
                )
                buffer = buffer[tokens_per_batch:]
        if len(buffer):
            sequence_writer.write(_sequences(buffer, sequence_length))
    return {"documents": num_docs, "tokens": num_tokens}


def _sequences(token_ids: np.ndarray, sequence_length: int) -> pa.RecordBatch:
    padded = np.pad(token_ids, (0, -len(token_ids) % sequence_length))
    columns = padded, np.arange(len(padded)) < len(token_ids)
    list_arrays = [
        pa.FixedSizeListArray.from_arrays(pa.array(values), sequence_length)
        for values in columns
    ]
    return pa.record_batch(list_arrays, ["input_ids", "mask"])


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and path."""
    if path.startswith("file:") or "://" not in path:
        local_path = os.path.abspath(path.removeprefix("file:"))
        return fs.LocalFileSystem(use_mmap=True), local_path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
