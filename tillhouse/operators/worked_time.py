"""Merge worked-time intervals across punch sources and split them into hourly buckets.

Both operators take the output of ``workforce.pair_punches``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import settings
from tillhouse.functions.clock import (
    SECONDS_PER_HOUR,
    hour_start,
    interval_to_seconds,
    start_of_day,
)
from tillhouse.functions.numbers import flag, sum_money, zero_if_null, safe_divide


def merge_shift_intervals(
    punch_pairs: DataFrame, time_zone: str = settings.SHOP_TIME_ZONE
) -> DataFrame:
    """Convert shifts from shop local time to UTC and merge overlapping or adjacent shifts per employee.

    A local time that is nonexistent or ambiguous because of DST uses the offset from before the transition.

    Shifts are merged within each day first. Shifts from one source never overlap, so the clock's resolution
    bounds the rows per employee and day, even for a shared badge. Only the intervals that touch midnight,
    at most two per day, are then merged per employee.
    """
    utc_shifts = punch_pairs.select(
        "employee_id",
        *(
            F.convert_timezone(F.lit(time_zone), F.lit("UTC"), column).alias(column)
            for column in ("start_time", "end_time")
        ),
    )
    one_day = F.expr("INTERVAL 24 HOURS")
    daily_intervals = _split_into_slots(
        utc_shifts, start_of_day("start_time"), one_day
    ).withColumn("shift_count", flag(F.col("is_first")))
    merged_by_day = _merge_overlapping_intervals(daily_intervals)
    is_interior = (F.col("start_time") > F.col("slot")) & (
        F.col("end_time") < F.col("slot") + one_day
    )
    return _merge_overlapping_intervals(
        merged_by_day.withColumn("slot", F.when(is_interior, F.col("slot")))
    ).select(
        "employee_id",
        F.col("start_time").alias("start_utc"),
        F.col("end_time").alias("end_utc"),
        "shift_count",
    )


def hourly_staffing(punch_pairs: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute headcount, hours worked, tickets and sales for each clock hour with staffing or sales."""
    staffing = (
        _split_into_slots(
            punch_pairs, hour_start("start_time"), F.expr("INTERVAL 1 HOUR")
        )
        .groupBy(F.col("slot").alias("hour_start"), "employee_id")
        .agg(F.sum(F.col("end_time") - F.col("start_time")).alias("worked"))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("staff_count"),
            F.sum(interval_to_seconds("worked")).alias("seconds"),
        )
    )
    sales = (
        tickets.filter(F.col("receipt_datetime").isNotNull())
        .groupBy(hour_start("receipt_datetime").alias("hour_start"))
        .agg(
            F.count("*").alias("ticket_count"),
            sum_money("ticket_amount").alias("sales_amount"),
        )
    )
    worked_hours = safe_divide(zero_if_null("seconds"), F.lit(SECONDS_PER_HOUR))
    return staffing.join(sales, "hour_start", "full").select(
        "hour_start",
        zero_if_null("staff_count").alias("staff_count"),
        worked_hours.alias("worked_hours"),
        zero_if_null("ticket_count").alias("ticket_count"),
        zero_if_null("sales_amount").alias("sales_amount"),
        safe_divide(zero_if_null("sales_amount"), worked_hours).alias("sales_per_hour"),
    )


def _split_into_slots(
    intervals: DataFrame, first_slot: Column, slot_length: Column
) -> DataFrame:
    """Split each interval into one row per fixed-length ``slot`` that it overlaps for a positive duration."""
    inclusive_end = F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND")
    slot_offsets = F.sequence(
        F.lit(0),
        F.call_function("div", inclusive_end - first_slot, slot_length).cast("int"),
    )
    slot_start = first_slot + F.col("step") * slot_length
    return (
        intervals.filter(F.col("end_time") > F.col("start_time"))
        .withColumn("step", F.explode(slot_offsets))
        .select(
            "employee_id",
            slot_start.alias("slot"),
            F.greatest("start_time", slot_start).alias("start_time"),
            F.least("end_time", slot_start + slot_length).alias("end_time"),
            (F.col("step") == 0).alias("is_first"),
        )
    )


def _merge_overlapping_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals per employee and slot."""
    slot_window = Window.partitionBy("employee_id", "slot").orderBy("start_time")
    max_prior_end = F.max("end_time").over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opening",
            F.when(max_prior_end >= F.col("start_time"), None).otherwise(
                F.col("start_time")
            ),
        )
        .withColumn("opening", F.max("opening").over(slot_window))
        .groupBy("employee_id", "slot", F.col("opening").alias("start_time"))
        .agg(
            F.max("end_time").alias("end_time"),
            F.sum("shift_count").alias("shift_count"),
        )
    )
