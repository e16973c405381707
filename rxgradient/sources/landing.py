"""A Parquet table partitioned by source month, with each partition committed atomically."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxgradient import schemas
from rxgradient.runtime import ROW_GROUP_BYTES, bounded_writes
from rxgradient.sources.store import Store, create_empty_table

COMPLETE_MARKER = "_LANDED"

# The partition name Spark uses when the partition value is an empty string.
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


class MonthlyTable:
    """A Parquet table partitioned by ``key``. Only partitions with a completion marker are visible.

    The marker is created after the write commits. Partial output from an interrupted run is never
    read, and the next write of that month overwrites it.
    """

    def __init__(
        self,
        store: Store,
        name: str = "landed_months",
        schema: StructType = schemas.LANDED_PRESCRIBING,
        key: str = "month_key",
    ):
        self.path = store.path(name)
        self.key = key
        self._schema = schema
        self._spark = store.spark
        self._files = store.files

    def months(self) -> list[str]:
        """Return the month keys of the complete partitions."""
        return [
            month
            for month, partition_dir in self._folders().items()
            if self._is_complete(partition_dir)
        ]

    def read(self) -> DataFrame:
        """Read all complete partitions. Columns missing from a partition are read as null."""
        months = self.months()
        if not months:
            return create_empty_table(self._spark, self._schema)
        df = (
            self._spark.read.schema(self._schema)
            .parquet(self.path)
            .fillna({self.key: ""})
        )
        return df.filter(F.col(self.key).isin(months))

    def write(self, df: DataFrame) -> list[str]:
        """Overwrite only the partitions present in ``df`` and return their month keys.

        The write does not shuffle. A task sorts only if it sees more months than its limit on open
        writers, and then only its own small input split.
        """
        stale_files = {
            month: self._files.children(partition_dir)
            for month, partition_dir in self._folders().items()
            if not self._is_complete(partition_dir)
        }
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        with bounded_writes(df.sparkSession):
            writer.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
                self.key
            ).parquet(self.path)

        written_months = []
        for month, partition_dir in self._folders().items():
            is_stale = month in stale_files and stale_files[
                month
            ] == self._files.children(partition_dir)
            if not is_stale and not self._is_complete(partition_dir):
                self._files.touch(f"{partition_dir}/{COMPLETE_MARKER}")
                written_months.append(month)
        return written_months

    def add(self, df: DataFrame) -> list[str]:
        """Like :meth:`write`, but skip months that are already complete."""
        return self.write(df.filter(~F.col(self.key).isin(self.months())))

    def _folders(self) -> dict[str, str]:
        partition_dirs = {}
        for child in self._files.children(self.path):
            column, _, value = child.partition("=")
            if column == self.key:
                partition_dirs[
                    "" if value == _DEFAULT_PARTITION_NAME else unquote(value)
                ] = f"{self.path}/{child}"
        return partition_dirs

    def _is_complete(self, partition_dir: str) -> bool:
        return self._files.exists(f"{partition_dir}/{COMPLETE_MARKER}")
