"""Queries that write each CSV deliverable to scratch space and return the records read back from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import exports
from tillhouse.queries import RUN_DATE
from tillhouse.queries.dimensions import DIM_DATE_SQL, dim_date
from tillhouse.queries.inventory import PRODUCT_VELOCITY_SQL
from tillhouse.queries.sales import (
    RPT_DAILY_SALES_SQL,
    SALES_LINE_ITEMS_SQL,
    daily_product_sales,
    daily_store_sales,
    rpt_daily_sales,
)
from tillhouse.queries.staging import stg_items
from tillhouse.queries.workforce import WORKFORCE_SHIFTS_SQL, workforce_shifts
from tillhouse.sources.raw import read_raw
from tillhouse.sources.scratch import create_scratch_dir

EXPORT_DAILY_SALES_SUMMARY_SQL = RPT_DAILY_SALES_SQL


def export_daily_sales_summary(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export the daily sales summary to CSV."""
    return _export(
        spark,
        "daily_sales_summary",
        run_date,
        rpt_daily_sales=rpt_daily_sales(spark, sf_dir),
    )


EXPORT_EMPLOYEE_SHIFT_HOURS_SQL = f"""
select employee_id, employee_name, shiftdate as shift_date, shift_start_time, shift_end_time,
       shiftdurationhours as shift_duration_hours, ismanualcorrection as is_manual_correction
from ({WORKFORCE_SHIFTS_SQL})
"""


def export_employee_shift_hours(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export the hours worked in each shift to CSV."""
    return _export(
        spark,
        "employee_shift_hours",
        run_date,
        workforce_shifts=workforce_shifts(spark, sf_dir),
    )


EXPORT_PRODUCT_PERFORMANCE_SQL = f"""
select item_id, itemdesc as item_name, coalesce(sum(quantity), 0) as sold_qty,
       coalesce(sum(line_total_inc_vat), 0) as net_sales_amount, count(distinct document_id) as tickets_count,
       max(receipt_date) as last_sale_date, current_inventory_qty, velocity_band
from pos_items
left join ({SALES_LINE_ITEMS_SQL}) using (item_id)
left join ({PRODUCT_VELOCITY_SQL}) using (item_id)
group by all
"""


def export_product_performance(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export sales and stock metrics per product to CSV."""
    return _export(
        spark,
        "product_performance",
        run_date,
        stg_items=stg_items(spark, sf_dir),
        daily_product_sales=daily_product_sales(spark, sf_dir),
        pos_inventory=read_raw(spark, sf_dir, "pos_inventory"),
    )


EXPORT_CALENDAR_INSIGHTS_SQL = f"""
with days as (
    select date_actual, day_name, is_weekend, year_week, coalesce(sum(line_total_inc_vat), 0) as total_sales_amount,
           count(distinct document_id) as ticket_count
    from ({DIM_DATE_SQL}) left join ({SALES_LINE_ITEMS_SQL}) on receipt_date = date_actual
    group by all
)
select *, total_sales_amount::double
              / nullif(sum(total_sales_amount) over (partition by date_trunc('month', date_actual)), 0)
              as share_of_month
from days
"""


def export_calendar_insights(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export sales per calendar day to CSV, including days the store was closed."""
    return _export(
        spark,
        "calendar_business_insights",
        run_date,
        dim_date=dim_date(spark, sf_dir, run_date),
        daily_store_sales=daily_store_sales(spark, sf_dir),
    )


def _export(
    spark: SparkSession, name: str, run_date: date, **tables: DataFrame
) -> DataFrame:
    return exports.export(
        name, tables.__getitem__, create_scratch_dir(spark, "exports"), run_date
    )
