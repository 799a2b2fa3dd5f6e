"""Source profiling queries: row counts, a preview, column profiles and freshness."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import profiling
from tillhouse.queries import RUN_DATE
from tillhouse.sources.folder import ParquetStore
from tillhouse.sources.raw import EXTRACT_TABLES, FEED_TABLES, read_raw

_ROW_COUNTS_SQL = " union all ".join(
    f"select '{name}' as table_name, count(*) as row_count from {name}"
    for name in EXTRACT_TABLES + FEED_TABLES
)

TABLE_VOLUMES_SQL = f"""
select *, (row_number() over (order by row_count desc, table_name))::int as size_rank from ({_ROW_COUNTS_SQL})
"""


def table_volumes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the source tables by row count."""
    return profiling.table_volumes(
        ParquetStore(spark, sf_dir).read_all(EXTRACT_TABLES + FEED_TABLES)
    )


PREVIEW_ITEMS_SQL = "select * from pos_items order by item_id limit 5"


def preview_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the product master."""
    return profiling.preview(ParquetStore(spark, sf_dir).read("pos_items"), "item_id")


def source_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every column of the extracted tables."""
    return profiling.column_profile(
        ParquetStore(spark, sf_dir).read_all(EXTRACT_TABLES)
    )


# Date column used to check the freshness of each table that should receive rows daily.
_DATE_COLUMNS = {
    "pos_documents": "recordingdate",
    "pos_employeesattendance": "datesetting",
    "pos_fact_attendance_event": "attendancedatetime",
    "pos_inventory_nightly": "extract_date",
}

SOURCE_FRESHNESS_SQL = " union all ".join(f"""
select '{name}' as table_name, max(d) filter (d <= date '{RUN_DATE}' + 1) as latest_date,
       (date '{RUN_DATE}' + 1 - latest_date)::int as age_days,
       count(*) filter (d > date '{RUN_DATE}' + 1) as future_rows, count(*) - count(d) as undated_rows,
       (30 - count(distinct d) filter (date '{RUN_DATE}' - d between 0 and 29))::int as missing_days,
       if(age_days <= 1, 'fresh', 'stale') as status
from (select {column}::date as d from {name})
""" for name, column in _DATE_COLUMNS.items())


def source_freshness(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report freshness and missing days for each daily source, as of the morning after the run date."""
    tables = {
        name: (read_raw(spark, sf_dir, name), column)
        for name, column in _DATE_COLUMNS.items()
    }
    return profiling.freshness(tables, run_date + timedelta(days=1))
