"""An idempotent upsert sink on plain Parquet."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rxgradient import schemas
from rxgradient.errors import JobError
from rxgradient.operators.joins import join_null_safe
from rxgradient.sources.store import Store, create_empty_table

# Compact into a full snapshot once readers would have to scan this many batches, or once their
# total size exceeds this multiple of the largest one.
BATCHES_PER_SNAPSHOT = 16
SNAPSHOT_GROWTH_FACTOR = 3

_BATCH_DIR_PATTERN = re.compile(r"(changes|snapshot)_\d+")


class UpsertTable:
    """A keyed merge-on-read table in which each micro-batch writes only its changed rows.

    Each batch writes its own ``changes_N`` directory, which is visible only once committed, so
    retrying a batch after a failure is idempotent. Reads return the latest row for each key.
    Periodic compaction into ``snapshot_N`` limits the number of directories scanned, and anything
    older than the latest snapshot can be expired by the storage retention policy.
    """

    def __init__(self, store: Store, name: str, schema: StructType, key: Sequence[str]):
        self._store = store.folder(name)
        self._schema = schema
        self._key = list(key)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Insert ``changes_df``, replacing any existing rows with the same key."""
        parts = self._current_parts()
        latest_batch_id = _parse_batch_id(parts[-1]) if parts else -1
        if batch_id < latest_batch_id:
            raise JobError(
                f"{self._store.root} is ahead of the stream; was its checkpoint lost?"
            )
        if batch_id == latest_batch_id:
            # The batch is already committed, but a stateful query must still run it to save its state.
            changes_df.write.format("noop").mode("append").save()
            return
        changes_df = changes_df.select(*self._schema.names).selectExpr(
            "*", f"{batch_id}L AS batch_id"
        )
        if self._needs_snapshot(parts):
            snapshot_df = self._newest(self._scan(parts).union(changes_df))
            self._store.write(f"snapshot_{batch_id}", snapshot_df)
        else:
            self._store.write(f"changes_{batch_id}", changes_df)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally filtered to the key values in ``among``."""
        versions_df = self._scan(self._current_parts())
        if among is not None:
            versions_df = join_null_safe(
                versions_df, among.distinct(), among.columns, "left_semi"
            )
        return self._newest(versions_df).drop("batch_id")

    def _current_parts(self) -> list[str]:
        """Return the directory names of the latest snapshot, if any, and later committed changes."""
        parts = []
        dir_names = self._store.files.children(self._store.root)
        for name in sorted(
            filter(_BATCH_DIR_PATTERN.fullmatch, dir_names),
            key=_parse_batch_id,
            reverse=True,
        ):
            if self._store.exists(name):
                parts.insert(0, name)
                if name.startswith("snapshot"):
                    break
        return parts

    def _needs_snapshot(self, parts: Sequence[str]) -> bool:
        sizes = [self._store.files.size(self._store.path(part)) for part in parts]
        exceeds_growth_limit = sum(sizes) > SNAPSHOT_GROWTH_FACTOR * max(
            sizes, default=0
        )
        return exceeds_growth_limit or len(parts) >= BATCHES_PER_SNAPSHOT

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        spark = self._store.spark
        schema = schemas.table(self._schema, batch_id=schemas.LONG)
        if not parts:
            return create_empty_table(spark, schema)
        return spark.read.schema(schema).parquet(*map(self._store.path, parts))

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self._key)} ORDER BY batch_id DESC)"
        return (
            versions_df.selectExpr("*", f"{row_number_expr} AS age")
            .filter("age = 1")
            .drop("age")
        )


def _parse_batch_id(part: str) -> int:
    return int(part.rpartition("_")[2])
