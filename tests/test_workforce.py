"""Tests for pairing clock punches into shifts and deriving worked intervals and hours."""

import random
from datetime import datetime, timedelta

from tests.helpers import assert_rows_equal, create_df, create_raw_df, texts
from tillhouse.operators import worked_time, workforce

PAIR_COLUMNS = "employee_id bigint, start_time timestamp_ntz, end_time timestamp_ntz"


def punches(spark, *rows):
    sequenced_rows = [
        (employee_id, None, code, time, sequence)
        for sequence, (employee_id, code, time) in enumerate(rows)
    ]
    return create_raw_df(spark, "pos_fact_attendance_event", *sequenced_rows)


def test_shift_requires_consecutive_clock_in_and_clock_out(spark):
    codes_by_employee = {1: (1, 1, 2), 2: (1, 2, 2), 3: (1, 7, 2), None: (1, 2, 2)}
    rows = [
        (employee_id, code, f"2025-01-10 1{hour}:00")
        for employee_id, codes in codes_by_employee.items()
        for hour, code in enumerate(codes)
    ]
    punches_df = punches(spark, *rows)
    assert texts(
        workforce.shifts(punches_df),
        "employee_id",
        "shift_start_time",
        "shift_end_time",
    ) == [
        (1, "11:00", "12:00"),
        (2, "10:00", "11:00"),
        (3, "10:00", "12:00"),
    ]
    assert texts(
        workforce.unpaired_punches(punches_df),
        "employee_id",
        "attendancedatetime",
        "problem",
    ) == [
        (1, "2025-01-10 10:00:00", "missing_out"),
        (2, "2025-01-10 12:00:00", "missing_in"),
    ]


def test_shift_durations_and_flags(spark):
    punches_df = punches(
        spark,
        *[(1, 91, "2025-01-10 22:00"), (1, 2, "2025-01-11 02:00")],
        *[(2, 1, "2025-01-10 00:00"), (2, 92, "2025-01-14 06:00")],
        *[(3, 1, "2025-01-10 00:00"), (3, 2, "2025-01-10 04:43:30")],
        *[(4, 1, "2025-01-10 00:00"), (4, 2, "2025-01-10 00:00:59.5")],
        *[(5, 1, "2025-01-10 00:00"), (5, 2, None)],
    )
    columns = (
        "shiftduration_hhmm",
        "shiftdurationminutes",
        "shiftdurationhours",
        "iscrossmidnight",
    )
    assert texts(
        workforce.shifts(punches_df), "employee_id", *columns, "ismanualcorrection"
    ) == [
        (1, "04:00", 240, "4.00", 1, 1),
        (2, "10:00", 6_120, "102.00", 1, 1),
        (3, "04:43", 283, "4.73", 0, 0),
        (4, "00:01", 1, "0.02", 0, 0),
        (5, None, None, None, 0, 0),
    ]


def test_time_in_session_timezone_dst_gap_is_unchanged(spark):
    punches_df = punches(spark, (1, 1, "2025-03-09 02:30"), (1, 2, "2025-03-09 04:00"))
    assert texts(
        workforce.shifts(punches_df), "shift_start_time", "shiftdurationhours"
    ) == [("02:30", "1.50")]


def test_dst_gap_and_overlap_use_earlier_offset(spark):
    pairs = [
        (1, "2025-03-30 02:00", "2025-03-30 03:30"),
        (2, "2024-10-27 03:30", "2024-10-27 04:00"),
        (3, "2025-03-30 03:30", "2025-03-30 04:15"),
    ]
    assert texts(
        worked_time.merge_shift_intervals(create_df(spark, PAIR_COLUMNS, pairs))
    ) == [
        (1, "2025-03-30 00:00:00", "2025-03-30 01:30:00", 1),
        (2, "2024-10-27 00:30:00", "2024-10-27 02:00:00", 1),
    ]


def test_merged_intervals_match_reference_sweep(spark):
    # Multiples of four hours make many shifts adjacent to each other, or start or end at midnight.
    rng, step = random.Random(1), timedelta(hours=4)
    starts = [
        (rng.randrange(8), datetime(2025, 1, 1) + rng.randrange(120) * step)
        for _ in range(200)
    ]
    pairs = [
        (employee_id, start, start + rng.choice((0, 1, 1, 2, 3, 6, 15)) * step)
        for employee_id, start in starts
    ]

    expected = []
    for employee_id, start, end in sorted(pair for pair in pairs if pair[2] > pair[1]):
        if expected and expected[-1][0] == employee_id and start <= expected[-1][2]:
            expected[-1][2:] = max(end, expected[-1][2]), expected[-1][3] + 1
        else:
            expected.append([employee_id, start, end, 1])
    assert_rows_equal(
        worked_time.merge_shift_intervals(
            create_df(spark, PAIR_COLUMNS, pairs), "UTC"
        ).collect(),
        expected,
    )


def test_hourly_staffing_counts_shift_only_in_overlapping_hours(spark):
    pairs = [
        (1, "2025-01-10 08:00", "2025-01-10 08:15"),
        (1, "2025-01-10 08:45", "2025-01-10 10:00"),
        (2, "2025-01-10 12:30", "2025-01-10 12:30"),
    ]
    tickets = create_df(
        spark,
        "receipt_datetime timestamp_ntz, ticket_amount decimal(38,2)",
        [("2025-01-10 08:59:59", 10), ("2025-01-10 10:00", 4), (None, 1)],
    )
    assert texts(
        worked_time.hourly_staffing(create_df(spark, PAIR_COLUMNS, pairs), tickets)
    ) == [
        ("2025-01-10 08:00:00", 1, 0.5, 1, "10.00", 20.0),
        ("2025-01-10 09:00:00", 1, 1.0, 0, "0.00", 0.0),
        ("2025-01-10 10:00:00", 0, 0.0, 1, "4.00", None),
    ]


def test_timesheet_includes_shifts_with_null_timestamps(spark):
    rows = [
        (1, 1, "2025-01-05 08:00"),
        (1, 92, "2025-01-06 04:00"),
        (1, 1, "2025-01-07 08:00"),
        (1, 2, None),
    ]
    shifts = workforce.shifts(punches(spark, *rows, (2, 1, None), (2, 2, None)))
    assert shifts.count() == 3
    assert texts(workforce.weekly_timesheet(shifts)) == [
        (1, "2025-01-05", "20.00", 2, 2, 1, 1, 1, "20.00", 1),
        (2, None, "0.00", 0, 1, 0, 0, 0, "0.00", 1),
    ]


def test_sales_per_hour_is_store_wide_and_null_without_sales_or_hours(spark):
    hours_rows = [
        (1, "2025-01-01", 6),
        (2, "2025-01-01", 2),
        (3, "2025-01-01", None),
        (1, "2025-01-02", 0),
    ]
    hours_rows += [(1, "2025-01-03", 5), (1, None, 5)]
    hours_df = create_df(
        spark,
        "employee_id bigint, shift_date date, total_shift_hours decimal(38,2)",
        hours_rows,
    )
    sales_rows = [("2025-01-01", 100), ("2025-01-02", 50), (None, 70)]
    result = workforce.productivity(
        hours_df,
        create_df(
            spark, "sale_date date, total_sales_amount decimal(38,2)", sales_rows
        ),
    )
    assert [row[-1] for row in texts(result)] == [12.5, None, None, None, 12.5, 12.5]
