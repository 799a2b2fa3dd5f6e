"""Derive shifts, hours worked and productivity from time-clock punches.

*Punches* use the schema of the raw attendance fact: ``employee_id``, ``employee_name``,
``movementtype``, ``attendancedatetime`` and ``sourcesequence``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import settings
from tillhouse.functions.clock import (
    to_calendar_date,
    format_hour_minute,
    hours_between,
    format_minutes,
    seconds_between,
    start_of_sunday_week,
)
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.numbers import (
    HOURS_TOTAL,
    flag,
    zero_if_null,
    safe_divide,
    integer_divide,
)
from tillhouse.operators.skew import adaptive_skew_join, with_adjacent_rows

# Sort by timestamp, with the other columns as tie-breakers so results never depend on input order.
_PUNCH_ORDER = ("attendancedatetime", "sourcesequence", "movementtype", "employee_name")


def label_events(attendance_events: DataFrame) -> DataFrame:
    """Label staged punches as in or out, add the hour and minute of day, and restore source column names."""
    # The leading space in " IN" and " OUT" is intentional.
    label = (
        F.when(_is_clock_in("movement_type"), " IN")
        .when(_is_clock_out("movement_type"), " OUT")
        .otherwise("UNKNOWN")
    )
    hour = F.substring("attendance_time", 1, 2).cast("int")
    minute = F.substring("attendance_time", 4, 2).cast("int")
    return attendance_events.select(
        F.col("attendance_date").alias("attendancedate"),
        label.alias("action_type"),
        F.col("attendance_time").alias("attendancetime"),
        F.col("attendance_datetime").alias("attendancedatetime"),
        F.col("employee_id").alias("emplyee_id"),
        F.col("employee_name").alias("longname"),
        F.col("movement_type").alias("movementtype"),
        hour.alias("hourofday"),
        (hour * 60 + minute).alias("minuteofday"),
        F.col("recording_type").alias("attendancerecordingtype"),
        "front_office",
        F.col("source_sequence").alias("s__sequence"),
        "mark",
        "exceeded",
    )


def clean_events(attendance_events: DataFrame) -> DataFrame:
    """Filter to clock-in and clock-out events and deduplicate them, keeping the lowest source sequence."""
    return (
        attendance_events.filter(F.col("movement_type").isin(*settings.PUNCH_CODES))
        .groupBy("employee_id", "attendance_datetime", "movement_type")
        .agg(F.min("source_sequence").alias("source_sequence"))
    )


def as_punches(cleaned_events: DataFrame) -> DataFrame:
    """Convert cleaned clock events to the punch schema, so that either source can be paired."""
    return cleaned_events.select(
        "employee_id",
        F.lit(None).cast("string").alias("employee_name"),
        F.col("movement_type").alias("movementtype"),
        F.col("attendance_datetime").alias("attendancedatetime"),
        F.col("source_sequence").alias("sourcesequence"),
    )


def filter_pairable_punches(punches: DataFrame) -> DataFrame:
    """Keep clock-in and clock-out punches that have an employee ID."""
    is_pairable = F.col("employee_id").isNotNull() & F.col("movementtype").isin(
        *settings.PUNCH_CODES
    )
    return punches.filter(is_pairable).select("employee_id", *_PUNCH_ORDER)


def pair_punches(punches: DataFrame) -> DataFrame:
    """Pair each clock-in with a directly following clock-out, regardless of the gap, keeping exact timestamps.

    A badge shared by many people is a hot key, so its punches are range-partitioned and paired in parallel.
    """
    is_manual_start = F.col("movementtype").isin(*settings.MANUAL_PUNCH_CODES)
    is_manual_end = F.col("next.movementtype").isin(*settings.MANUAL_PUNCH_CODES)
    return (
        with_adjacent_rows(
            filter_pairable_punches(punches), "employee_id", _PUNCH_ORDER
        )
        .filter(_is_clock_in("movementtype") & _is_clock_out("next.movementtype"))
        .select(
            "employee_id",
            "employee_name",
            F.col("attendancedatetime").alias("start_time"),
            F.col("next.attendancedatetime").alias("end_time"),
            F.col("sourcesequence").alias("startsequence"),
            F.col("next.sourcesequence").alias("endsequence"),
            hours_between("attendancedatetime", "next.attendancedatetime").alias(
                "shiftdurationhours"
            ),
            flag(is_manual_start | is_manual_end).alias("ismanualcorrection"),
        )
    )


def unpaired_punches(punches: DataFrame) -> DataFrame:
    """Return unmatched punches, with ``problem`` set to ``missing_out`` or ``missing_in``."""
    is_clock_in = _is_clock_in("movementtype")
    is_paired = F.when(is_clock_in, _is_clock_out("next.movementtype")).otherwise(
        _is_clock_in("previous.movementtype")
    )
    problem = F.when(is_clock_in, "missing_out").otherwise("missing_in")
    return (
        with_adjacent_rows(
            filter_pairable_punches(punches), "employee_id", _PUNCH_ORDER
        )
        .filter(flag(is_paired) == 0)
        .select(
            "employee_id",
            "attendancedatetime",
            "movementtype",
            "sourcesequence",
            problem.alias("problem"),
        )
    )


def first_and_last_punches(punches: DataFrame, period_col: str) -> DataFrame:
    """Return the first and last punch per employee and ``period_col``. A single-punch group yields one row."""
    punch = F.struct(*_PUNCH_ORDER)
    nulls_last_key = F.struct(
        *(field for name in _PUNCH_ORDER for field in (F.isnull(name), F.col(name)))
    )
    boundary_punches = F.slice(
        F.array(F.min_by(punch, nulls_last_key), F.max_by(punch, nulls_last_key)),
        1,
        flag(F.count("*") > 1) + 1,
    )
    return (
        punches.groupBy("employee_id", period_col)
        .agg(boundary_punches.alias("ends"))
        .select("*", F.inline("ends"))
        .drop("ends")
    )


def shifts(punches: DataFrame) -> DataFrame:
    """Build the shift table by pairing punches and deriving dates, clock times, durations and flags."""
    duration_minutes = integer_divide(
        F.round(seconds_between("start_time", "end_time")).cast("long"), 60
    )
    return pair_punches(punches).select(
        "employee_id",
        "employee_name",
        to_calendar_date("start_time").alias("shiftdate"),
        format_hour_minute("start_time").alias("shift_start_time"),
        format_hour_minute("end_time").alias("shift_end_time"),
        format_minutes(duration_minutes).alias("shiftduration_hhmm"),
        F.hour("start_time").alias("shiftstarttour"),
        F.hour("end_time").alias("shiftendtour"),
        duration_minutes.alias("shiftdurationminutes"),
        "shiftdurationhours",
        "startsequence",
        "endsequence",
        flag(to_calendar_date("start_time") != to_calendar_date("end_time")).alias(
            "iscrossmidnight"
        ),
        "ismanualcorrection",
    )


def shifts_from_clock(cleaned_events: DataFrame, employees: DataFrame) -> DataFrame:
    """Build the shift table from cleaned clock events, using each employee's lexicographically smallest name."""
    employee_names = employees.groupBy("employee_id").agg(
        F.min("employee_name").alias("employee_name")
    )
    shift_table = shifts(as_punches(cleaned_events))
    return adaptive_skew_join(
        shift_table.drop("employee_name"), employee_names, "employee_id", "left"
    ).select(shift_table.columns)


def shift_fact(shift_table: DataFrame) -> DataFrame:
    """Build the shift fact table, with a surrogate key from the employee ID and start and end sequences."""
    return shift_table.select(
        surrogate_key("employee_id", "startsequence", "endsequence").alias("shift_key"),
        "employee_id",
        F.col("shiftdate").alias("shift_date"),
        F.col("shiftdurationhours").alias("shift_duration_hours"),
    )


def shift_hours(shift_table: DataFrame) -> DataFrame:
    """Select the payroll view of shifts: employee, date, times, duration and manual correction flag."""
    return shift_table.select(
        "employee_id",
        "employee_name",
        F.col("shiftdate").alias("shift_date"),
        "shift_start_time",
        "shift_end_time",
        F.col("shiftdurationhours").alias("shift_duration_hours"),
        F.col("ismanualcorrection").alias("is_manual_correction"),
    )


def daily_hours(shift_table: DataFrame) -> DataFrame:
    """Aggregate hours and shift counts per day and employee. Each shift is attributed entirely to its start date."""
    return shift_table.groupBy(
        F.col("shiftdate").alias("shift_date"), "employee_id"
    ).agg(
        F.sum("shiftdurationhours").cast(HOURS_TOTAL).alias("total_shift_hours"),
        F.count("*").alias("shift_count"),
    )


def weekly_timesheet(
    shift_table: DataFrame, overlong_threshold_hours: int = 16
) -> DataFrame:
    """Aggregate hours per employee and week (starting Sunday), with counts of shifts that need payroll review.

    A shift over ``overlong_threshold_hours`` usually means a missed punch, so its hours are also reported separately.
    A shift with a null timestamp adds no hours and counts as untimed. If the start is null, so is its week.
    """
    hours = F.col("shiftdurationhours")
    is_overlong = hours > overlong_threshold_hours
    return shift_table.groupBy(
        "employee_id", start_of_sunday_week("shiftdate").alias("week_start_date")
    ).agg(
        zero_if_null(F.sum(hours)).cast(HOURS_TOTAL).alias("hours_worked"),
        F.countDistinct("shiftdate").cast("int").alias("days_worked"),
        F.count("*").alias("shift_count"),
        F.sum("iscrossmidnight").alias("overnight_shifts"),
        F.sum("ismanualcorrection").alias("corrected_shifts"),
        F.count_if(is_overlong).alias("overlong_shifts"),
        F.sum(F.when(is_overlong, hours).otherwise(0))
        .cast(HOURS_TOTAL)
        .alias("overlong_hours"),
        F.count_if(hours.isNull()).alias("untimed_shifts"),
    )


def productivity(employee_hours: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Join each employee's daily hours to shop-wide sales per hour, since receipts don't identify the seller."""
    shop_hours = employee_hours.groupBy(F.col("shift_date").alias("sale_date")).agg(
        F.sum("total_shift_hours").alias("shop_hours")
    )
    # One row per day, so this is small enough to broadcast. A window partitioned by day would put
    # all of a day's employees in one task.
    sales_rates = shop_hours.join(daily_sales, "sale_date").select(
        F.col("sale_date").alias("shift_date"),
        safe_divide("total_sales_amount", "shop_hours").alias("sales_per_hour"),
    )
    return employee_hours.join(F.broadcast(sales_rates), "shift_date", "left").select(
        "employee_id",
        "shift_date",
        F.col("total_shift_hours").alias("hours_worked"),
        "sales_per_hour",
    )


def _is_clock_in(code_col: str) -> Column:
    return F.col(code_col).isin(*settings.CLOCK_IN_CODES)


def _is_clock_out(code_col: str) -> Column:
    return F.col(code_col).isin(*settings.CLOCK_OUT_CODES)
