"""SparkSession setup and helpers for jobs that submit multiple Spark actions."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
R = TypeVar("R")

CONCURRENT_ACTIONS = 8

_STARTUP_CONFIG = {
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_TUNING_CONFIG = {
    # Receipt lines are narrow rows, so a partition at Spark's default 256 MB threshold already causes a straggler task.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Prefer a shuffled hash join to a sort-merge join when AQE finds every partition on one side within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def get_session(options: dict[str, str] | None = None) -> SparkSession:
    """Return a session with tuning defaults that ``options`` and ``spark-submit`` can override.

    The Spark UI is disabled unless enabled in ``options``. Job results do not depend on these settings.
    """
    spark = (
        SparkSession.builder.appName("tillhouse")
        .config(map=_STARTUP_CONFIG | (options or {}))
        .getOrCreate()
    )
    for key, value in _TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, options: dict[str, str]) -> SparkSession:
    """Create a separate session with the configuration of ``spark`` and job-specific overrides from ``options``."""
    session = spark.newSession()
    runtime_overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in (runtime_overrides | options).items():
        # A second ``getOrCreate`` leaves application-wide settings on a session, and those can't be set at runtime.
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark action per item concurrently, so that small tables don't leave the cluster idle.

    Results are returned in the order of ``items``. The actions inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_actions_concurrently(spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small report DataFrame from local rows without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def summarize_error(error: Exception) -> str:
    """Return the exception type and first message line for a report; the full traceback belongs in the log."""
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"
