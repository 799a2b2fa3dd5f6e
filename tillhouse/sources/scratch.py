"""Scratch storage that is shared by all executors and survives executor loss.

Intermediate results are written rather than cached. This gives Spark accurate sizes for choosing a join
strategy, and lets AQE, which does not optimize the last stage of a cached plan, still split skewed partitions.
"""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files
from tillhouse.sources.folder import ParquetStore

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_lock = threading.Lock()

# Small row groups, with size checks from the first row, limit reader and writer memory for multi-megabyte rows.
_INTERMEDIATE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique scratch directory that is deleted when the application exits."""
    path = _generate_scratch_path(spark, purpose)
    file_system, scratch_dir = files.get_filesystem_and_path(spark, path)
    file_system.mkdirs(scratch_dir)
    file_system.deleteOnExit(scratch_dir)
    return path


def create_scratch_store(spark: SparkSession, purpose: str) -> ParquetStore:
    """Create an empty Parquet store that is deleted when the application exits."""
    return ParquetStore(spark, create_scratch_dir(spark, purpose))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a scratch table and read them back, truncating their lineage."""
    return _write_and_reload(
        rows, f"{create_scratch_dir(rows.sparkSession, purpose)}/rows"
    )


@contextmanager
def materialize_temporarily(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on context exit so that streaming jobs don't accumulate files."""
    path = _generate_scratch_path(rows.sparkSession, purpose)
    file_system, scratch_dir = files.get_filesystem_and_path(rows.sparkSession, path)
    try:
        yield _write_and_reload(rows, path)
    finally:
        file_system.delete(scratch_dir, True)


class Workspace:
    """Storage for the intermediate tables of a multi-step job, designed to minimize disk usage.

    Each step's shuffle files are deleted as soon as its table is written. The tables are deleted when the
    workspace is closed, e.g. at the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._root = create_scratch_dir(spark, purpose)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the rows to an intermediate table and read them back."""
        with enable_shuffle_cleanup(rows.sparkSession):
            return _write_and_reload(
                rows, f"{self._root}/{uuid.uuid4().hex}", **_INTERMEDIATE_WRITE_OPTIONS
            )

    def close(self) -> None:
        """Delete the workspace directory and all its tables."""
        file_system, scratch_dir = files.get_filesystem_and_path(
            self._spark, self._root
        )
        file_system.delete(scratch_dir, True)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *error: object) -> None:
        self.close()


@contextmanager
def enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as each action in the context finishes, without waiting for garbage collection."""
    with _cleanup_lock:
        manages_config = (
            spark in _cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY) != "true"
        )
        if manages_config:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if manages_config:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def _write_and_reload(rows: DataFrame, path: str, **options: str | int) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    return (
        f"{_get_scratch_root(spark).rstrip('/')}/tillhouse-{purpose}-{uuid.uuid4().hex}"
    )


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
