"""Helpers that write deliberately dirty or empty copies of the sample tables for tests."""

from pathlib import Path

from tests.helpers import connect_duckdb
from tillhouse.sources.raw import RAW_SCHEMAS

# Constraints guaranteed by the source; any other column may be corrupted.
_UNIQUE_KEYS = {
    "pos_documents": "document_id",
    "pos_items": "item_id",
    "pos_document_feed": "record_no",
    "pos_dailypossum": "closing_no",
}
_NEVER_NULL = "extract_date"

# To simulate skew, each of these columns is set to its hot value in a third of the rows.
_HOT_VALUES = {
    "pos_documents": {"recordingdate": "timestamp '2025-06-12'"},
    "pos_documentlines": {
        "document_id": "100010",
        "item_id": "(select min(item_id) from pos_items)",
    },
    "pos_receiptlines": {"receipt_id": "100020"},
    "pos_split_payments": {"receipt_id": "100020"},
    "pos_cash_receipts": {"business_date": "date '2025-06-12'"},
    "pos_document_feed": {"document_id": "100010"},
    "pos_inventory": {"item_id": "(select min(item_id) from pos_items)"},
    "pos_inventory_nightly": {"item_id": "(select min(item_id) from pos_items)"},
    "pos_employeesattendance": {"emplyee_id": "999"},
    "pos_fact_attendance_event": {"employee_id": "999"},
}


def write_dirty_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, injecting hot keys, nulls and duplicate rows."""
    with connect_duckdb(source_dir) as connection:
        for table in RAW_SCHEMAS:
            columns_sql = ", ".join(
                f"{_dirty_column_sql(table, column)} as {column}"
                for column in connection.table(table).columns
            )
            copies_sql = (
                "1"
                if table in _UNIQUE_KEYS
                else f"if({_sample_predicate_sql(20, 'copies')}, 3, 1)"
            )
            numbered_sql = f"select *, row_number() over () as n from {table}"
            rows = connection.sql(
                f"select {columns_sql} from (select *, unnest(range({copies_sql})) from ({numbered_sql}))"
            )
            rows.write_parquet(str(target_dir / f"{table}.parquet"))
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the tables without any rows."""
    with connect_duckdb(source_dir) as connection:
        for table in RAW_SCHEMAS:
            connection.table(table).limit(0).write_parquet(
                str(target_dir / f"{table}.parquet")
            )
    return str(target_dir)


def _dirty_column_sql(table: str, column: str) -> str:
    if column in (_UNIQUE_KEYS.get(table), _NEVER_NULL):
        return column
    hot_value = _HOT_VALUES.get(table, {}).get(column, column)
    return f"case when {_sample_predicate_sql(30, 'null ' + column)} then null when {_sample_predicate_sql(3, column)} then {hot_value} else {column} end"


def _sample_predicate_sql(n_buckets: int, seed: str) -> str:
    return f"hash(n || '{seed}') % {n_buckets} = 0"
