"""Helpers for running this package's Python code on executors, in batches of bounded size."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.sources import files
from tillhouse.sources.scratch import create_scratch_dir

# Text is processed in chunks of about this size, so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_library_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, even if it is not installed there."""
    with _ship_library_lock:
        if spark.sparkContext in _contexts_with_library:
            return
        root = Path(tillhouse.__file__).parent
        buffer = io.BytesIO()
        # If the library was loaded from an archive, ``--py-files`` has already distributed it.
        if root.is_dir():
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in sorted(root.rglob("*.py")):
                    archive.writestr(
                        module.relative_to(root.parent).as_posix(), module.read_bytes()
                    )
            path = f"{create_scratch_dir(spark, 'code')}/tillhouse-llm.zip"
            files.write_bytes(spark, path, buffer.getvalue())
            spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _contexts_with_library.add(spark.sparkContext)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema. Needs a session, so call it on the driver, not in a task."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def chunk_bounds(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` each. Texts are never split, so an oversized text ends its chunk."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows, sized by their ``text``. It must yield column dicts matching ``schema``."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for bounds in chunk_bounds(batch["text"], chunk_bytes):
                yield from func(batch[bounds])

    return map_batches(df, apply_in_chunks, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It must yield column dicts matching ``schema``."""
    ship_library(df.sparkSession)
    pa_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(result, pa_schema) for result in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each group to get a column dict matching ``schema``. The caller must bound the group size."""
    ship_library(df.sparkSession)
    pa_schema = arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(func(group), pa_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``keys``."""
    ship_library(left.sparkSession)
    pa_schema = arrow_schema(schema)
    # Re-alias every column to avoid ambiguous references when one side is derived from the other.
    left, right = (
        side.select(*(F.col(name).alias(name) for name in side.columns))
        for side in (left, right)
    )
    groups = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return groups.applyInArrow(
        lambda left_group, right_group: pa.table(
            func(left_group, right_group), pa_schema
        ),
        schema,
    )


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of texts and any extra columns, returning one value per text."""
    ship_library(spark)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[bounds] for column in columns))
                for bounds in chunk_bounds(columns[0])
            ]
        )

    # Mark as nondeterministic, or Spark evaluates it once for a filter on its result and again for the rows that pass.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def pack_byte_planes(values: np.ndarray) -> bytes:
    """Encode non-negative integers as byte planes, which Spark compresses well. All-zero high planes are dropped."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return (
        bytes([width])
        + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    )


def unpack_byte_planes(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_byte_planes`` into ``uint64`` values."""
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_idx, plane in enumerate(planes):
        values[:, byte_idx] = plane
    return values.view("<u8").ravel()
