"""Queries for the date, product and employee dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import dimensions, staging
from tillhouse.queries import RUN_DATE
from tillhouse.queries.staging import stg_employees, stg_item_types, stg_items
from tillhouse.sources.raw import read_raw

_CALENDAR_SQL = f"""
with days as (
    select unnest(generate_series(first_day, greatest(first_day, date '{RUN_DATE}'), interval 1 day))::date as d
    from (select min({{column}})::date as first_day from {{table}})
)
select d as date_actual, year(d)::int as year, month(d)::int as month_number, monthname(d) as month_name,
       day(d)::int as day_number, dayofweek(d)::int as day_of_week_number, dayname(d) as day_name,
       quarter(d)::int as quarter, (d + ({{first_weekday}} - dayofweek(d))::int)::timestamp as week_start_date,
       week_start_date + interval 6 days as week_end_date, dayname(d) in ('Friday', 'Saturday') as is_weekend,
       strftime(d, '%G-%V') as year_week
from days
"""

DIM_DATE_SQL = _CALENDAR_SQL.format(
    table="pos_documents", column="recordingdate", first_weekday=0
)


def dim_date(spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE) -> DataFrame:
    """Build the date dimension from the first receipt through the run date, with weeks starting on Sunday."""
    return dimensions.calendar(
        read_raw(spark, sf_dir, "pos_documents"), "recordingdate", run_date
    )


DIM_DATE_MONDAY_SQL = _CALENDAR_SQL.format(
    table="pos_employeesattendance", column="datesetting", first_weekday=1
)


def dim_date_monday(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the date dimension from the first clock punch through the run date, with weeks starting on Monday."""
    return dimensions.calendar(
        read_raw(spark, sf_dir, "pos_employeesattendance"),
        "datesetting",
        run_date,
        "monday",
    )


DIM_PRODUCT_SQL = """
select md5(item_id::text) as product_key, item_id, itemdesc as item_name,
       (select min(typedesc) from pos_itemtypes where type_id = itemtype) as category_name
from pos_items
"""


def dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the product dimension: one row per item, with a surrogate key and category name."""
    return dimensions.products(stg_items(spark, sf_dir), stg_item_types(spark, sf_dir))


DIM_EMPLOYEE_SQL = """
with people as (
    select emplyeenumber as employee_id from pos_employees
    union
    select emplyee_id from pos_employeesattendance where datesetting is not null and hourtime is not null
)
select md5(employee_id::text) as employee_key, employee_id,
       (select min(longname) from pos_employees where emplyeenumber = employee_id) as employee_name
from people
where employee_id is not null
"""


def dim_employee(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the employee dimension: one row per employee in the employee master or the clock punches."""
    punches_df = staging.clock_punches(
        read_raw(spark, sf_dir, "pos_employeesattendance")
    )
    return dimensions.employees(stg_employees(spark, sf_dir), punches_df)
