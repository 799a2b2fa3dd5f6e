"""Jobs that quarantine invalid rows for repair, intact and with a rejection reason, and pass valid rows through."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import header_feed, reconciliation, staging
from tillhouse.operators.quality import Check
from tillhouse.session import (
    create_report_df,
    map_concurrently,
    run_actions_concurrently,
)
from tillhouse.sources.areas import TableStore, TableReader
from tillhouse.sources.dated_table import DatePartitionedTable, collect_partition_values
from tillhouse.sources.folder import ParquetStore


class ValidationTables(NamedTuple):
    """The accepted and quarantined tables written by a validation job."""

    accepted: DataFrame
    quarantined: DataFrame


def validate_sales(
    warehouse: ParquetStore,
    raw_documents_df: DataFrame,
    raw_lines_df: DataFrame,
    raw_payments_df: DataFrame,
    run_date: date,
) -> ValidationTables:
    """Write every raw sales line with its validation result to either the accepted or the quarantine table.

    The two tables are the ``outcome=accepted`` and ``outcome=quarantined`` partitions of ``validated_lines``.
    Both are written in one pass, so they always come from the same run and a rerun overwrites them together.
    """
    documents_df = staging.documents(raw_documents_df)
    payments_df = staging.receipt_lines(raw_payments_df)
    outcome = F.when(F.col("verdict") == reconciliation.ACCEPTED, "accepted").otherwise(
        "quarantined"
    )
    validated_df = reconciliation.validate_lines(
        raw_lines_df, documents_df, payments_df, run_date
    ).withColumn("outcome", outcome)
    stored_df = warehouse.replace_partitioned(
        "validated_lines", validated_df, "outcome"
    )
    return ValidationTables(
        *(
            stored_df.filter(F.col("outcome") == field).drop("outcome")
            for field in ValidationTables._fields
        )
    )


def ingest_feed(warehouse: ParquetStore, feed_df: DataFrame) -> ValidationTables:
    """Write parsed header feed records to ``feed_records`` and raw invalid ones to ``feed_quarantine``.

    Both are partitioned by extract date. Redelivery overwrites a partition, so each date's input must be complete.
    """
    parsed_df = header_feed.parse(feed_df)
    extract_dates = collect_partition_values(feed_df, F.col("extract_date"))
    records_table = DatePartitionedTable(
        warehouse, "feed_records", F.col("extract_date")
    )
    quarantine_table = feed_quarantine(warehouse)
    run_actions_concurrently(
        warehouse.spark,
        lambda: records_table.replace_periods(
            header_feed.valid_records(parsed_df), extract_dates
        ),
        lambda: quarantine_table.replace_periods(
            header_feed.invalid_records(parsed_df), extract_dates
        ),
    )
    return ValidationTables(records_table.read(), quarantine_table.read())


def feed_quarantine(warehouse: ParquetStore) -> DatePartitionedTable:
    """Return the table of unparseable feed records, partitioned by extract date."""
    return DatePartitionedTable(warehouse, "feed_quarantine", F.col("extract_date"))


def store_failing_rows(
    checks: Sequence[Check], read: TableReader, target: TableStore
) -> DataFrame:
    """Overwrite one table per data test with its failing rows, and report each table's row count."""

    def write_failures(check: Check) -> tuple[str, int]:
        table_name = f"{check.table}__{check.column}__{check.name}"
        return table_name, target.replace(table_name, check.failing_rows(read)).count()

    results = map_concurrently(target.spark, write_failures, checks)
    return create_report_df(
        target.spark, results, "table_name string, row_count bigint"
    )
