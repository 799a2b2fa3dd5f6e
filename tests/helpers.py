"""Helpers for building test DataFrames and comparing results against DuckDB or other DataFrames."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.session import create_report_df
from tillhouse.sources.raw import RAW_SCHEMAS

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def sample_data_dir(name: str) -> str:
    """Return the path to a directory of sample raw tables under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame, casting values such as ``"2025-01-31 08:00"`` or ``"1.50"`` to the schema's types."""
    schema = StructType.fromDDL(schema_ddl)
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    string_df = create_report_df(
        spark, string_rows, ", ".join(f"{name} string" for name in schema.names)
    )
    return string_df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )


def create_raw_df(spark: SparkSession, table: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame with a raw table's schema, padding omitted trailing columns with nulls."""
    num_columns = len(StructType.fromDDL(RAW_SCHEMAS[table]))
    return create_df(
        spark,
        RAW_SCHEMAS[table],
        [(*row, *[None] * (num_columns - len(row))) for row in rows],
    )


def texts(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect and sort rows, converting dates, timestamps and decimals to strings for readable assertions."""
    primitive_types = (int, float, str, type(None))
    rows = _sort_rows((df.select(*columns) if columns else df).collect())
    return [
        tuple(
            value if isinstance(value, primitive_types) else str(value) for value in row
        )
        for row in rows
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(actual.collect(), expected.fetchall())


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, including duplicates, in any row order."""
    assert actual.dtypes == expected.dtypes
    assert_rows_equal(actual.collect(), expected.collect())


def assert_rows_equal(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for ours, theirs in zip(actual, expected):
        assert ours == theirs or all(
            map(_values_equal, ours, theirs)
        ), f"{ours} != {theirs}"


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str, str], None]
) -> dict[tuple, Future]:
    """Run ``check`` concurrently with the query name and data directory of each selected test in the module.

    Running tiny queries serially leaves most cores idle. Each test looks up its future by its ``name`` and
    ``tables`` parameters.
    """
    spark = request.getfixturevalue("spark")
    tests = [
        test
        for test in request.session.items
        if test.path == request.path and "tables" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    with ThreadPoolExecutor(os.cpu_count()) as pool:
        return {
            (name, tables): pool.submit(
                inheritable_thread_target(spark)(check),
                name,
                request.getfixturevalue(tables),
            )
            for name, tables in cases
        }


def list_data_files(path: str | Path) -> set[str]:
    """Return the relative paths of non-hidden Parquet files under ``path``. Each write generates new file names."""
    files = (file.relative_to(path) for file in Path(path).rglob("part-*.parquet"))
    return {
        str(file)
        for file in files
        if not any(part.startswith(("_", ".")) for part in file.parts)
    }


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def override_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-11)
    return ours == theirs
