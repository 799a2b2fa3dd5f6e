"""Edge case tests for the staging layer and the dimensions."""

from datetime import date, datetime

import pytest

from tests.helpers import create_raw_df, texts
from tillhouse.operators import staging


def test_print_time_offsets_timestamp_and_time_string_wraps_at_midnight(spark):
    raw_df = create_raw_df(
        spark,
        "pos_documents",
        (1, "2025-01-10 10:00", 90_061),
        (2, "2025-01-10", -1),
        (3, "2025-01-10", None),
        (4, None, 60),
    )
    assert texts(
        staging.documents(raw_df),
        "document_id",
        "receipt_date",
        "receipt_datetime",
        "receipt_time",
    ) == [
        (1, "2025-01-10", "2025-01-11 01:01:01", "01:01:01"),
        (2, "2025-01-10", "2025-01-09 23:59:59", "23:59:59"),
        (3, "2025-01-10", None, None),
        (4, None, None, "00:01:00"),
    ]


def test_totals_round_half_away_from_zero(spark):
    totals = ("1.005", "-1.005", "-0.004")
    raw_df = create_raw_df(
        spark,
        "pos_documents",
        *[(n, None, None, None, total) for n, total in enumerate(totals)],
    )
    rounded = texts(staging.documents(raw_df), "document_id", "total_amount_inc_vat")
    assert rounded == [(0, "1.01"), (1, "-1.01"), (2, "0.00")]


def test_unit_profit_uses_unrounded_inputs(spark):
    staged_df = staging.items(
        create_raw_df(
            spark,
            "pos_items",
            (1, "tea", 5, "0.25", "1.00"),
            (2, "bag", 5, None, "0.10"),
        )
    )
    assert texts(
        staged_df,
        "item_id",
        "cost_per_unit_inc_vat",
        "sale_price",
        "profit_per_unit_inc_vat",
    ) == [
        (1, "0.30", "1.00", "0.71"),
        (2, None, "0.10", None),
    ]


def test_inventory_filters_to_own_stock_and_fans_out_on_duplicate_category(spark):
    stock = create_raw_df(
        spark,
        "pos_inventory",
        (1, 0, 5, 0, 11, 3),
        (1, 0, 6, 0, 12, 3),
        (1, 0, 7, 0, 11, 4),
        (9, 0, 8, 0, 11, 3),
    )
    items = staging.items(create_raw_df(spark, "pos_items", (1, "tea", 5)))
    item_types = staging.item_types(
        create_raw_df(
            spark, "pos_itemtypes", (5, "Drinks"), (5, "DRINKS"), (None, "Other")
        )
    )
    staged_df = staging.inventory(stock, items, item_types)
    assert texts(
        staged_df, "item_id", "inventory_balance_qty", "product_category_name"
    ) == [
        (1, "5.000", "DRINKS"),
        (1, "5.000", "Drinks"),
        (9, "8.000", None),
    ]


def test_attendance_keeps_time_component_of_date_and_fans_out_on_duplicate_employee_id(
    spark,
):
    punches = create_raw_df(
        spark,
        "pos_employeesattendance",
        (7, "2025-01-10 10:00", 3_600),
        (7, "2025-01-10", None),
    )
    employees = staging.employees(
        create_raw_df(spark, "pos_employees", (7, "A"), (7, "B"))
    )
    staged_df = staging.attendance_events(punches, employees)
    assert texts(
        staged_df, "employee_name", "attendance_time", "attendance_datetime"
    ) == [
        ("A", "01:00:00", "2025-01-10 11:00:00"),
        ("B", "01:00:00", "2025-01-10 11:00:00"),
    ]


def test_passthrough_adds_only_audit_columns(spark):
    raw_df = create_raw_df(
        spark, "pos_items", (1, " tea ", None, "0.1234"), (None, "keyless")
    )
    assert texts(staging.items_passthrough(raw_df, datetime(2025, 3, 9, 2, 30))) == [
        (1, " tea ", None, "0.1234", None, "2025-03-09 02:30:00", "items_passthrough")
    ]
