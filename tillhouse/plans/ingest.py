"""Full-table loads between stores: from the source to the raw layer, and on to a hosted copy.

A table is overwritten only after its source has been fully read, so a failed read preserves the last good copy.
"""

import logging
from collections import Counter
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from tillhouse.operators.profiling import fingerprint
from tillhouse.session import summarize_error, create_report_df, map_concurrently
from tillhouse.sources.areas import TableStore
from tillhouse.sources.folder import ParquetStore
from tillhouse.sources.scratch import materialize_temporarily

log = logging.getLogger(__name__)

LOADED = "loaded"
FAILED = "failed"

REPORT_COLUMNS = "table_name string, status string, replaced boolean, row_count bigint, column_names string, error string"


def extract_load(
    source: TableStore,
    target: TableStore,
    skip: Collection[str] = (),
    only: Collection[str] | None = None,
) -> DataFrame:
    """Overwrite the raw copy of every source table, lowercasing table and column names.

    ``skip`` lists exact source table names to exclude. ``only`` limits the load to the given raw table
    names; any missing from the source are reported as failed. Returns one report row per table attempted.
    """
    table_names = [name for name in source.table_names() if name not in skip]
    if only is not None:
        missing_tables = set(only) - {name.lower() for name in (*table_names, *skip)}
        table_names = [name for name in table_names if name.lower() in only] + sorted(
            missing_tables
        )
    return _copy_tables(source, target, table_names, str.lower)


def publish(
    source: TableStore, target: TableStore, tables: Collection[str] | None = None
) -> DataFrame:
    """Overwrite ``tables`` (default: all source tables) in the target, leaving its other tables unchanged."""
    return _copy_tables(
        source, target, source.table_names() if tables is None else tables, str
    )


def verify_copy(source: TableStore, target: TableStore) -> DataFrame:
    """Compare every source table with its copy by row count and checksum, scanning each once.

    ``error`` is null when they match. Differences in database-specific numeric and date types are ignored.
    """

    def compare_table(name: str) -> tuple:
        try:
            source_df = source.read(name)
            expected, actual = (
                fingerprint(df).first()
                for df in (source_df, target.read(name).to(source_df.schema))
            )
        except Exception as error:
            log.exception("could not compare %s", name)
            return name, None, None, summarize_error(error)
        return (
            name,
            expected.row_count,
            actual.row_count,
            None if expected == actual else "the rows differ",
        )

    results = map_concurrently(source.spark, compare_table, source.table_names())
    return create_report_df(
        source.spark,
        results,
        "table_name string, row_count bigint, copied_rows bigint, error string",
    )


def _copy_tables(
    source: TableStore,
    target: TableStore,
    table_names: Collection[str],
    rename: Callable[[str], str],
) -> DataFrame:
    if source.location == target.location:
        raise ValueError(f"source and target are the same place: {source.location}")
    existing_tables = set(target.table_names())
    target_name_counts = Counter(map(rename, table_names))

    def copy_table(source_name: str) -> tuple:
        target_name = rename(source_name)
        try:
            if target_name_counts[target_name] > 1:
                raise ValueError(
                    f"several source tables would be stored as {target_name}"
                )
            df = _with_renamed_columns(source.read(source_name), rename)
            stored_df = (
                _replace_table(target, target_name, df)
                if target_name in existing_tables
                else target.replace(target_name, df)
            )
            row_count = stored_df.count()
        except Exception as error:
            log.exception("could not copy %s", source_name)
            return (
                target_name,
                FAILED,
                target_name in existing_tables,
                None,
                None,
                summarize_error(error),
            )
        log.info("copied %s: %d rows", source_name, row_count)
        return (
            target_name,
            LOADED,
            target_name in existing_tables,
            row_count,
            ",".join(stored_df.columns),
            None,
        )

    return create_report_df(
        source.spark,
        map_concurrently(source.spark, copy_table, table_names),
        REPORT_COLUMNS,
    )


def _replace_table(target: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a table after fully reading ``df``. Only a ``ParquetStore`` can do so without a second write."""
    if isinstance(target, ParquetStore):
        return target.replace_when_complete(name, df)
    with materialize_temporarily(df, "incoming") as materialized_df:
        return target.replace(name, materialized_df)


def _with_renamed_columns(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    column_names = [rename(column) for column in df.columns]
    duplicate_names = sorted(
        name for name, count in Counter(column_names).items() if count > 1
    )
    if duplicate_names:
        raise ValueError(f"several columns would be named {', '.join(duplicate_names)}")
    return df.toDF(*column_names)
