"""A directory of Parquet tables on a local disk, HDFS or an object store."""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from tillhouse.sources import files
from tillhouse.sources.areas import BASE_TABLE, TableStore, TableNotFoundError

PARQUET_SUFFIX = ".parquet"

# The partition column of date-partitioned tables, and Spark's directory name for a null partition value.
PARTITION_COLUMN = "tillhouse_period"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A table that contains this directory is still being written.
_TEMPORARY_DIR = "_temporary"

_RESERVED_PATH_CHARS = frozenset("/\\:*?[]{}")


class ParquetStore(TableStore):
    """Tables stored as ``<root>/<name>.parquet``. Paths without the suffix can also be read."""

    def __init__(self, spark: SparkSession, root: str):
        if not root.strip("/"):
            raise ValueError("a table folder needs a path below the file system's root")
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def location(self) -> str:
        return files.qualify_path(self.spark, self.root)

    def path(self, name: str) -> str:
        """Return the table's write path, rejecting names that could resolve to another location."""
        if (
            not name
            or name.startswith(files.HIDDEN_PREFIXES)
            or _RESERVED_PATH_CHARS.intersection(name)
        ):
            raise ValueError(f"not a usable table name: {name!r}")
        return f"{self.root}/{name}{PARQUET_SUFFIX}"

    def find(self, name: str) -> str:
        """Return the table's read path, falling back to the unsuffixed path if only that one exists."""
        path = self.path(name)
        unsuffixed_path = path.removesuffix(PARQUET_SUFFIX)
        return (
            unsuffixed_path
            if not files.exists(self.spark, path)
            and files.exists(self.spark, unsuffixed_path)
            else path
        )

    def has(self, name: str) -> bool:
        """Return whether the table is fully written. An interrupted write leaves ``_temporary`` or no data."""
        path = self.find(name)
        is_incomplete = files.is_directory(self.spark, path) and files.exists(
            self.spark, f"{path}/{_TEMPORARY_DIR}"
        )
        return (
            not is_incomplete
            and files.find_first_visible_path(self.spark, path) is not None
        )

    def relations(self) -> dict[str, str]:
        return {
            entry.removesuffix(PARQUET_SUFFIX): BASE_TABLE
            for entry in files.list_visible_names(self.spark, self.root)
        }

    def read(self, name: str) -> DataFrame:
        if not self.has(name):
            raise TableNotFoundError(f"no complete table {name} in {self.root}")
        return self.spark.read.parquet(self.find(name)).drop(PARTITION_COLUMN)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table, partitioning it if ``rows`` comes from ``with_partition_column`` or ``rebalance_by_period``."""
        if PARTITION_COLUMN in rows.columns:
            return self.replace_partitioned(name, rows, PARTITION_COLUMN).drop(
                PARTITION_COLUMN
            )
        create_table_writer(rows).parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def replace_when_complete(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table without partitioning, preserving the existing data if computing ``rows`` fails.

        Files are written once to a staging directory, then moved into place. The table is treated as
        missing during the move.
        """
        path = self.path(name)
        staging_path = f"{self.root}/_incoming-{uuid.uuid4().hex}"
        file_system, staging_dir = files.get_filesystem_and_path(
            self.spark, staging_path
        )
        _, in_progress_marker = files.get_filesystem_and_path(
            self.spark, f"{path}/{_TEMPORARY_DIR}"
        )
        try:
            create_table_writer(rows).parquet(staging_path)
            # An empty partitioned write clears the path and leaves no file that could be read as an empty table.
            create_table_writer(
                self.spark.range(0).selectExpr("id", f"id as {PARTITION_COLUMN}")
            ).partitionBy(PARTITION_COLUMN).parquet(path)
            file_system.mkdirs(in_progress_marker)
            files.move_files(self.spark, staging_path, path)
            file_system.delete(in_progress_marker, False)
        finally:
            file_system.delete(staging_dir, True)
        self.spark.catalog.refreshByPath(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def replace_partitioned(
        self, name: str, rows: DataFrame, partition_column: str
    ) -> DataFrame:
        """Overwrite the whole table, partitioned by ``partition_column``."""
        path = self.path(name)
        create_table_writer(rows).partitionBy(partition_column).parquet(path)
        if not self.has(name):
            # Spark writes no partitions for an empty DataFrame, so add an empty file to preserve the schema.
            rows.drop(partition_column).limit(0).write.parquet(
                f"{path}/{partition_column}={NULL_PARTITION}"
            )
        return self.spark.read.schema(rows.schema).parquet(path)


def create_table_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a full-table overwrite writer. Zstandard compresses keys and names far better than Spark's default."""
    return rows.write.mode("overwrite").options(
        compression="zstd", partitionOverwriteMode="static"
    )


def with_partition_column(rows: DataFrame, period: Column) -> DataFrame:
    """Add the date ``period`` as the partition column of rows that are already clustered by it."""
    return rows.withColumn(PARTITION_COLUMN, period)


def rebalance_by_period(rows: DataFrame, period: Column) -> DataFrame:
    """Rebalance rows for a partitioned write, coalescing small partitions and splitting large ones across tasks."""
    return with_partition_column(rows, period).hint("rebalance", PARTITION_COLUMN)
