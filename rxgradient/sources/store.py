"""A directory of named Parquet tables that jobs overwrite in full and downstream jobs read."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxgradient.errors import JobError, MissingTableError
from rxgradient.reporting import log, warn
from rxgradient.runtime import ROW_GROUP_BYTES, new_scratch_path
from rxgradient.sources.filesystem import FileSystem

# Name prefixes of Spark's data files, markers, checksums and staging directories.
_SPARK_OUTPUT_PREFIXES = ("part-", "_", ".part-", "._", ".spark-")


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of ``schema``."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


class Store:
    """Tables stored as subdirectories of ``root``. A table exists once its write has committed.

    If ``root`` is omitted, the store uses a new directory in the shared scratch space.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "store")
        self.files = FileSystem(spark, self.root)
        self._written: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        """Return the path of table ``name``, validating the name to prevent path traversal."""
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise ValueError(
                f"A table name is a letter, then letters, digits or _: {name!r}"
            )
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self.files.exists(f"{self.location(name)}/_SUCCESS")

    def location(self, name: str) -> str:
        """Return the path to read ``name`` from: its latest committed version, or the table path."""
        version_paths = (
            f"{self._versions(name)}/{n}" for n in reversed(self._version_numbers(name))
        )
        return next(
            (path for path in version_paths if self.files.exists(f"{path}/_SUCCESS")),
            self.path(name),
        )

    def names(self) -> list[str]:
        """Return the sorted names of the committed tables."""
        children = self.files.children(self.root)
        return [
            name
            for name in children
            if self.files.exists(f"{self.root}/{name}/_SUCCESS")
        ]

    def folder(self, name: str) -> "Store":
        """Return a nested store rooted at the subdirectory ``name``."""
        return Store(self.spark, self.path(name))

    def require(self, *names: str) -> None:
        """Raise ``MissingTableError`` listing any of ``names`` that do not exist."""
        missing = [name for name in names if not self.exists(name)]
        if missing:
            raise MissingTableError(
                f"Missing from {self.root}: {', '.join(missing)}. Run the job that builds it first."
            )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a committed table using ``schema`` if given, otherwise its stored schema."""
        self.require(name)
        schema = schema or self._written.get(name)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.location(name))

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist yet."""
        if self.exists(name):
            return self.read(name, schema)
        log.warning(
            "Table '%s' is not in %s yet; it is read as empty.", name, self.root
        )
        return create_empty_table(self.spark, schema)

    def replace(
        self, name: str, df: DataFrame, order: Sequence[str | Column] = ()
    ) -> DataFrame:
        """Create or overwrite a table, optionally with a global sort, and read it back.

        If the table is versioned or ``df`` reads from it, write a new version instead.
        """
        reads_from_target = self.exists(name) and any(
            f"/{name}/" in file for file in df.inputFiles()
        )
        if reads_from_target or self._version_numbers(name):
            return self.revise(name, df, order)
        self.write(name, df.orderBy(*order) if order else df)
        self._written[name] = df.schema
        return self.read(name)

    def revise(
        self, name: str, df: DataFrame, order: Sequence[str | Column] = ()
    ) -> DataFrame:
        """Like :meth:`replace`, for a table that could not be rebuilt after a failed overwrite.

        The data is first written to a new directory under ``_versions``, and readers use the latest
        committed version. It is then copied to the table path, for tools that expect it there.
        """
        next_version = max(self._version_numbers(name), default=0) + 1
        _writer_with_success_marker(df).parquet(
            f"{self._versions(name)}/{next_version}"
        )
        self._written[name] = df.schema
        stored_df = self.read(name)
        self.write(name, stored_df.orderBy(*order) if order else stored_df)
        return stored_df

    def report(self, name: str, title: str, issues_df: DataFrame) -> DataFrame:
        """Write all of ``issues_df`` under ``reports`` and log its first rows as a warning."""
        report_store = self.folder("reports")
        stored_df = report_store.replace(name, issues_df)
        if warn(title, stored_df):
            log.warning("%s: the whole list is in %s", title, report_store.path(name))
        return stored_df

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet", **options
    ) -> str:
        """Write ``df`` as ``name``, overwriting any previous output, and return the path.

        Raises ``JobError`` rather than overwrite a directory containing files not written by Spark.
        """
        path = self.path(name)
        if not all(
            child.startswith(_SPARK_OUTPUT_PREFIXES)
            for child in self.files.children(path)
        ):
            raise JobError(
                f"{path} holds files that no job wrote, so it is not replaced."
            )
        _writer_with_success_marker(df).format(file_format).mode("overwrite").options(
            **options
        ).save(path)
        return path

    def _versions(self, name: str) -> str:
        return f"{self.root}/_versions/{name}"

    def _version_numbers(self, name: str) -> list[int]:
        return sorted(
            map(int, filter(str.isdigit, self.files.children(self._versions(name))))
        )


def _writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    writer = df.write.option("parquet.block.size", ROW_GROUP_BYTES)
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
