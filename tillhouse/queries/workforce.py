"""Workforce queries for time-clock punches, shifts, hours worked and staffing."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import staging, worked_time, workforce
from tillhouse.queries.sales import (
    DAILY_STORE_SALES_SQL,
    SALES_LINE_ITEMS_SQL,
    daily_store_sales,
    sales_tickets,
)
from tillhouse.queries.staging import (
    STG_ATTENDANCE_EVENTS_SQL,
    stg_attendance_events,
    stg_employees,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.raw import read_raw
from tillhouse.sources.scratch import materialize

ATTENDANCE_EVENT_FACT_SQL = f"""
select attendance_date as attendancedate,
       if(movement_type in (1, 91), ' IN', if(movement_type in (2, 92), ' OUT', 'UNKNOWN')) as action_type,
       attendance_time as attendancetime, attendance_datetime as attendancedatetime, employee_id as emplyee_id,
       employee_name as longname, movement_type as movementtype, hour(attendance_time::time)::int as hourofday,
       (epoch(attendance_time::time)::int // 60) as minuteofday, recording_type as attendancerecordingtype,
       front_office, source_sequence as s__sequence, mark, exceeded
from ({STG_ATTENDANCE_EVENTS_SQL})
"""


def attendance_event_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each staged punch as clock-in or clock-out and add its hour and minute of the day."""
    return workforce.label_events(stg_attendance_events(spark, sf_dir))


ATTENDANCE_EVENTS_CLEAN_SQL = f"""
select employee_id, attendance_datetime, movement_type, min(source_sequence) as source_sequence
from ({STG_ATTENDANCE_EVENTS_SQL})
where movement_type in (1, 2, 91, 92)
group by all
"""


def attendance_events_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return clock-in and clock-out punches, deduplicated by employee, timestamp and movement type."""
    return workforce.clean_events(
        staging.clock_punches(read_raw(spark, sf_dir, "pos_employeesattendance"))
    )


_NEIGHBOURS_SQL = """
select *, lag(movementtype) over in_order as code_before, lead(movementtype) over in_order as code_after,
       lead(attendancedatetime) over in_order as time_after, lead(sourcesequence) over in_order as sequence_after
from {punches}
where employee_id is not null and movementtype in (1, 2, 91, 92)
window in_order as (partition by employee_id order by attendancedatetime, sourcesequence, movementtype, employee_name)
"""

_PAIRS_SQL = f"""
select employee_id, employee_name, attendancedatetime as start_time, time_after as end_time,
       sourcesequence as startsequence, sequence_after as endsequence,
       epoch_us(end_time) - epoch_us(start_time) as microseconds,
       ((microseconds + 18000000) // 36000000 * 0.01)::decimal(18,2) as shiftdurationhours,
       if(movementtype = 91 or code_after = 92, 1, 0) as ismanualcorrection
from ({_NEIGHBOURS_SQL})
where movementtype in (1, 91) and code_after in (2, 92)
"""

PUNCH_PAIRS_SQL = _PAIRS_SQL.format(punches="pos_fact_attendance_event")

_CLOCK_PAIRS_SQL = _PAIRS_SQL.format(punches=f"""(
    select employee_id, null::text as employee_name, movement_type as movementtype,
           attendance_datetime as attendancedatetime, source_sequence as sourcesequence
    from ({ATTENDANCE_EVENTS_CLEAN_SQL})
)""")

_SHIFTS_SQL = """
select employee_id, employee_name, start_time::date as shiftdate, strftime(start_time, '%H:%M') as shift_start_time,
       strftime(end_time, '%H:%M') as shift_end_time,
       printf('%02d', minutes // 60)[:2] || printf(':%02d', minutes % 60) as shiftduration_hhmm,
       hour(start_time)::int as shiftstarttour, hour(end_time)::int as shiftendtour, minutes as shiftdurationminutes,
       shiftdurationhours, startsequence, endsequence, if(start_time::date <> end_time::date, 1, 0) as iscrossmidnight,
       ismanualcorrection
from (select *, (microseconds + 500000) // 60000000 as minutes from ({pairs}))
"""

WORKFORCE_SHIFTS_SQL = _SHIFTS_SQL.format(pairs=PUNCH_PAIRS_SQL)


def workforce_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each employee's clock-in and clock-out punches into shifts, with durations and flags."""
    return workforce.shifts(_read_punches(spark, sf_dir))


CLOCK_SHIFTS_SQL = f"""
select * replace ((select min(longname) from pos_employees where emplyeenumber = employee_id) as employee_name)
from ({_SHIFTS_SQL.format(pairs=_CLOCK_PAIRS_SQL)})
"""


def clock_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build shifts from cleaned time-clock punches, for shops without the attendance fact table."""
    return workforce.shifts_from_clock(
        attendance_events_clean(spark, sf_dir), stg_employees(spark, sf_dir)
    )


UNPAIRED_PUNCHES_SQL = f"""
select employee_id, attendancedatetime, movementtype, sourcesequence,
       if(movementtype in (1, 91), 'missing_out', 'missing_in') as problem
from ({_NEIGHBOURS_SQL.format(punches="pos_fact_attendance_event")})
where if(movementtype in (1, 91), code_after in (2, 92), code_before in (1, 91)) is not true
"""


def unpaired_punches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return punches with no matching clock-in or clock-out so that they can be corrected."""
    return workforce.unpaired_punches(_read_punches(spark, sf_dir))


FCT_EMPLOYEE_SHIFT_SQL = f"""
select md5(concat(employee_id, '||', startsequence, '||', endsequence)) as shift_key, employee_id,
       start_time::date as shift_date, shiftdurationhours as shift_duration_hours
from ({PUNCH_PAIRS_SQL})
"""


def fct_employee_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the shift fact table: one row per shift, with a surrogate key and duration in hours."""
    return workforce.shift_fact(workforce_shifts(spark, sf_dir))


DAILY_EMPLOYEE_HOURS_SQL = f"""
select start_time::date as shift_date, employee_id, sum(shiftdurationhours) as total_shift_hours,
       count(*) as shift_count
from ({PUNCH_PAIRS_SQL})
group by all
"""


def daily_employee_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate hours worked and shift counts by employee and day."""
    return workforce.daily_hours(workforce_shifts(spark, sf_dir))


WEEKLY_TIMESHEET_SQL = f"""
select employee_id, shiftdate - dayofweek(shiftdate)::int as week_start_date,
       coalesce(sum(shiftdurationhours), 0) as hours_worked,
       count(distinct shiftdate)::int as days_worked, count(*) as shift_count,
       count(*) filter (iscrossmidnight = 1) as overnight_shifts,
       count(*) filter (ismanualcorrection = 1) as corrected_shifts,
       count(*) filter (shiftdurationhours > 16) as overlong_shifts,
       coalesce(sum(shiftdurationhours) filter (shiftdurationhours > 16), 0) as overlong_hours,
       count(*) - count(shiftdurationhours) as untimed_shifts
from ({WORKFORCE_SHIFTS_SQL})
group by all
"""


def weekly_timesheet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate hours by employee and week, counting corrected, overlong and untimed shifts for payroll review."""
    return workforce.weekly_timesheet(workforce_shifts(spark, sf_dir))


RPT_EMPLOYEE_PRODUCTIVITY_SQL = f"""
select employee_id, shift_date, total_shift_hours as hours_worked,
       total_sales_amount::double / nullif(sum(total_shift_hours) over (partition by shift_date), 0) as sales_per_hour
from ({DAILY_EMPLOYEE_HOURS_SQL}) left join ({DAILY_STORE_SALES_SQL}) on sale_date = shift_date
"""


def rpt_employee_productivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each employee's daily hours with the shop's sales per labour hour for that day."""
    employee_hours_df, daily_sales_df = map_concurrently(
        spark,
        lambda query: materialize(query(spark, sf_dir), "days"),
        [daily_employee_hours, daily_store_sales],
    )
    return workforce.productivity(employee_hours_df, daily_sales_df)


# Athens is UTC+2. Daylight saving time applies from 04:00 local time on the last Sunday of March
# until 04:00 local time on the last Sunday of October.
_ATHENS_TO_UTC_SQL = """
{0} - to_hours(if(
    {0} >= make_date(year({0}), 3, 31) - dayofweek(make_date(year({0}), 3, 31))::int + interval 4 hours and
    {0} < make_date(year({0}), 10, 31) - dayofweek(make_date(year({0}), 10, 31))::int + interval 4 hours, 3, 2))
"""

WORKED_INTERVALS_SQL = f"""
with shifts as (
    select employee_id, {_ATHENS_TO_UTC_SQL.format("start_time")} as begins, {_ATHENS_TO_UTC_SQL.format("end_time")} as ends
    from (({PUNCH_PAIRS_SQL}) union all ({_CLOCK_PAIRS_SQL}))
    where ends > begins
),
openings as (
    select distinct employee_id, begins as start_utc
    from shifts this
    where not exists (
        from shifts other
        where other.employee_id = this.employee_id and other.begins < this.begins and other.ends >= this.begins
    )
)
select shifts.employee_id, start_utc, max(ends) as end_utc, count(*) as shift_count
from shifts asof join openings on shifts.employee_id = openings.employee_id and begins >= start_utc
group by all
"""


def worked_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge shifts from both punch sources into non-overlapping UTC intervals to avoid double counting."""
    fact_pairs_df = workforce.pair_punches(_read_punches(spark, sf_dir))
    clock_pairs_df = workforce.pair_punches(
        workforce.as_punches(attendance_events_clean(spark, sf_dir))
    )
    return worked_time.merge_shift_intervals(fact_pairs_df.unionByName(clock_pairs_df))


HOURLY_STAFFING_VS_SALES_SQL = f"""
with pieces as (
    select *, unnest(range(date_trunc('hour', start_time), end_time, interval 1 hour)) as hour_start
    from ({PUNCH_PAIRS_SQL})
    where end_time > start_time
),
staff as (
    select hour_start, count(distinct employee_id) as people,
           sum(epoch_us(least(end_time, hour_start + interval 1 hour)) - epoch_us(greatest(start_time, hour_start)))
               / 3.6e9 as hours
    from pieces
    group by all
),
sold as (
    select date_trunc('hour', receipt_datetime) as hour_start, count(distinct document_id) as tickets,
           sum(line_total_inc_vat) as amount
    from ({SALES_LINE_ITEMS_SQL})
    where receipt_datetime is not null
    group by all
)
select hour_start, coalesce(people, 0) as staff_count, coalesce(hours, 0) as worked_hours,
       coalesce(tickets, 0) as ticket_count, coalesce(amount, 0) as sales_amount,
       sales_amount / nullif(worked_hours, 0) as sales_per_hour
from staff full join sold using (hour_start)
"""


def hourly_staffing_vs_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare hourly staffing with sales to identify understaffed and idle hours."""
    return worked_time.hourly_staffing(
        workforce.pair_punches(_read_punches(spark, sf_dir)),
        sales_tickets(spark, sf_dir),
    )


def _read_punches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_raw(spark, sf_dir, "pos_fact_attendance_event")
