"""Build and export the four CSV deliverables."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import inventory, reports, workforce
from tillhouse.session import summarize_error, create_report_df, map_concurrently
from tillhouse.sources.areas import TableReader
from tillhouse.sources.csv_files import write_csv

log = logging.getLogger(__name__)


def daily_sales_summary(read: TableReader, run_date: date) -> DataFrame:
    """Return revenue, units, ticket count and average ticket amount per trading day."""
    return read("rpt_daily_sales").orderBy("sale_date")


def employee_shift_hours(read: TableReader, run_date: date) -> DataFrame:
    """Return the hours worked in each shift."""
    return workforce.shift_hours(read("workforce_shifts"))


def product_performance(read: TableReader, run_date: date) -> DataFrame:
    """Return sales and stock metrics per product."""
    stock_df = inventory.current_stock(read("pos_inventory"))
    return inventory.product_performance(
        read("stg_items"), read("daily_product_sales"), stock_df, run_date
    )


def calendar_business_insights(read: TableReader, run_date: date) -> DataFrame:
    """Return sales per calendar day, including days the store was closed."""
    return reports.calendar_sales(read("dim_date"), read("daily_store_sales")).orderBy(
        "date_actual"
    )


DELIVERABLES: dict[str, Callable[[TableReader, date], DataFrame]] = {
    "daily_sales_summary": daily_sales_summary,
    "employee_shift_hours": employee_shift_hours,
    "product_performance": product_performance,
    "calendar_business_insights": calendar_business_insights,
}


def export(name: str, read: TableReader, folder: str, run_date: date) -> DataFrame:
    """Overwrite ``<folder>/<name>.csv`` and return the records read back from it."""
    return write_csv(
        DELIVERABLES[name](read, run_date), f"{folder.rstrip('/')}/{name}.csv"
    )


def export_all(
    spark: SparkSession, read: TableReader, folder: str, run_date: date
) -> DataFrame:
    """Export all deliverables, continuing on failure, and report the row count or error for each."""

    def try_export(name: str) -> tuple:
        try:
            return name, export(name, read, folder, run_date).count(), None
        except Exception as error:
            log.exception("could not export %s", name)
            return name, None, summarize_error(error)

    results = map_concurrently(spark, try_export, DELIVERABLES)
    return create_report_df(
        spark, results, "deliverable string, row_count bigint, error string"
    )
