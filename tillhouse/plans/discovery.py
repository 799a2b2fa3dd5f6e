"""Profile an unknown source and detect schema drift against the declared schemas."""

import logging
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions import named_column
from tillhouse.session import summarize_error, create_report_df, map_concurrently
from tillhouse.sources.areas import TableStore

log = logging.getLogger(__name__)

REPORT_COLUMNS = (
    "table_name string, column_name string, declared_type string, found_type string, finding string,"
    " row_count bigint, size_rank int, null_count bigint, error string"
)


class _TableProfile(NamedTuple):
    """Profiling results from a single table scan. Mappings are keyed by column name."""

    types: Mapping[str, str]
    nulls: Mapping[str, int]
    rows: int | None = None
    error: str | None = None


def discover(
    source: TableStore, declared_schemas: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one report row per table and column in ``source`` or ``declared_schemas`` (DDL by table name).

    ``finding`` is ``new_table``, ``missing_table``, ``new_column``, ``missing_column``, ``type_changed`` or
    ``as_declared``. Each source table is scanned once for exact row and null counts, and ranked by row count.
    Names match case-insensitively, as they do during a load. An unreadable table gets a single ``unreadable`` row.
    """
    table_names = source.table_names()
    profiles = dict(
        zip(
            table_names,
            map_concurrently(
                source.spark, lambda name: _profile_table(source, name), table_names
            ),
        )
    )
    tables_by_size = sorted(
        (-profile.rows, name) for name, profile in profiles.items() if not profile.error
    )
    size_ranks = {name: rank for rank, (_, name) in enumerate(tables_by_size, start=1)}
    schemas = {
        name: _column_types(StructType.fromDDL(ddl))
        for name, ddl in (declared_schemas or {}).items()
    }

    report_rows = []
    for name, schema, profile in _align_by_name(schemas, profiles):
        if profile and profile.error:
            report_rows.append(
                (name, None, None, None, "unreadable", None, None, None, profile.error)
            )
            continue
        table_finding = (
            "new_table"
            if schema is None
            else "missing_table" if profile is None else None
        )
        profile = profile or _TableProfile({}, {})
        for column, expected, actual in _align_by_name(schema or {}, profile.types):
            stats = profile.rows, size_ranks.get(name), profile.nulls.get(column)
            report_rows.append(
                (
                    name,
                    column,
                    expected,
                    actual,
                    table_finding or _classify_schema_change(expected, actual),
                    *stats,
                    None,
                )
            )
    return create_report_df(source.spark, report_rows, REPORT_COLUMNS)


def _profile_table(source: TableStore, table_name: str) -> _TableProfile:
    try:
        df = source.read(table_name)
        row_count, *non_null_counts = df.agg(
            F.count("*"), *(F.count(named_column(column)) for column in df.columns)
        ).first()
    except Exception as error:
        log.exception("could not read %s", table_name)
        return _TableProfile({}, {}, error=summarize_error(error))
    return _TableProfile(
        _column_types(df.schema),
        {
            column: row_count - count
            for column, count in zip(df.columns, non_null_counts)
        },
        row_count,
    )


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _align_by_name(declared: Mapping, found: Mapping) -> Iterator[tuple]:
    """Yield ``(name, declared value, found value)`` for names in either mapping, ignoring case, with None if absent."""
    declared_lookup = {name.lower(): value for name, value in declared.items()}
    found_names = set(map(str.lower, found))
    yield from (
        (name, declared_lookup.get(name.lower()), value)
        for name, value in found.items()
    )
    yield from (
        (name, value, None)
        for name, value in declared.items()
        if name.lower() not in found_names
    )


def _classify_schema_change(declared_type: str | None, found_type: str | None) -> str:
    if declared_type is None:
        return "new_column"
    if found_type is None:
        return "missing_column"
    return "as_declared" if declared_type == found_type else "type_changed"
