"""Tests for management reports against hand-calculated results, covering date gaps, ties and nulls."""

from datetime import date, timedelta

from tests.helpers import create_df, create_raw_df, texts
from tillhouse.operators import reports, seasonality, staging

DAY_COLUMNS = "sale_date date, total_sales_amount decimal(38,2), total_units_sold decimal(38,3), ticket_count bigint"
LINE_COLUMNS = "item_id bigint, receipt_date date, quantity decimal(18,3), line_total_inc_vat decimal(18,2), is_return int"


def days(spark, amounts):
    return create_df(
        spark, DAY_COLUMNS, [(day, amount, 1, 1) for day, amount in amounts.items()]
    )


def test_period_over_period_change_requires_consecutive_periods(spark):
    daily_df = days(
        spark,
        {
            "2025-01-25": 10,
            "2025-01-26": 15,
            "2025-02-09": 50,
            "2025-04-01": 5,
            None: 99,
        },
    )
    assert texts(reports.weekly_sales(daily_df), "week_start_date", "sales_change") == [
        ("2025-01-19", None),
        ("2025-01-26", "5.00"),
        ("2025-02-09", None),
        ("2025-03-30", None),
    ]
    monthly_rows = texts(
        reports.monthly_sales(daily_df),
        "month_start",
        "month_growth",
        "year_to_date_amount",
    )
    assert monthly_rows == [
        ("2025-01-01", None, "25.00"),
        ("2025-02-01", 1.0, "75.00"),
        ("2025-04-01", None, "80.00"),
    ]
    multi_year_df = reports.monthly_sales(
        days(spark, {"2024-01-27": 100, "2024-12-01": 5, "2025-01-05": 25})
    )
    assert texts(multi_year_df.dropna(), "year_growth", "year_to_date_amount") == [
        (-0.75, "25.00")
    ]


def test_daily_trend_fills_missing_days_with_zero(spark):
    trend_df = reports.daily_trend(days(spark, {"2025-01-30": 7, "2025-02-01": 14}))
    assert texts(trend_df, "sale_date", "avg_7d", "month_to_date_amount") == [
        ("2025-01-30", 1.0, "7.00"),
        ("2025-01-31", 1.0, "7.00"),
        ("2025-02-01", 3.0, "14.00"),
    ]


def test_item_starting_at_abc_threshold_is_assigned_to_next_class(spark):
    amounts = {1: 80, 2: 15, 4: "2.50", 3: "2.50", 5: 0, 6: -9}
    lines_df = create_df(
        spark,
        LINE_COLUMNS,
        [(item, None, 1, amount, 0) for item, amount in amounts.items()],
    )
    assert texts(
        reports.revenue_classes(lines_df),
        "revenue_rank",
        "item_id",
        "cumulative_share",
        "revenue_class",
    ) == [
        (1, 1, 0.8, "A"),
        (2, 2, 0.95, "B"),
        (3, 3, 0.975, "C"),
        (4, 4, 1.0, "C"),
    ]


def test_best_sellers_are_net_of_returns_and_break_ties_by_lowest_item_id(spark):
    lines = [(3, None, 5, 10, 0), (2, None, 7, 14, 0), (2, None, -2, -4, 1)]
    lines += [(9, None, 6, None, 0), (1, None, None, 99, 0)]
    items_df = staging.items(create_raw_df(spark, "pos_items", (2, "Tea"), (3, "Jam")))
    assert texts(
        reports.best_sellers(create_df(spark, LINE_COLUMNS, lines), items_df, top=3)
    ) == [
        (1, 9, None, "6.000", "0.00"),
        (2, 2, "Tea", "5.000", "10.00"),
        (3, 3, "Jam", "5.000", "10.00"),
    ]


def test_peak_hours_break_ties_by_earliest_hour_and_exclude_null_timestamps(spark):
    sundays = [
        ("2025-01-05 17:00", 1),
        ("2025-01-12 17:59", None),
        ("2025-01-05 12:00", 9),
        ("2025-01-05 09:30", 3),
    ]
    rows = [*sundays, ("2025-01-06 00:00", None), (None, 99)]
    tickets_df = create_df(
        spark, "receipt_datetime timestamp_ntz, ticket_amount decimal(38,2)", rows
    )
    assert texts(reports.peak_hours(tickets_df)) == [
        (0, 9, 1, "3.00", 2),
        (0, 12, 1, "9.00", 3),
        (0, 17, 2, "1.00", 1),
        (1, 0, 1, "0.00", 1),
    ]


def test_profit_excludes_lines_with_null_cost_or_amount(spark):
    # Item 1 costs 1.18 including VAT, item 2 has a null cost, and item 9 is missing from the items table.
    items_df = staging.items(
        create_raw_df(spark, "pos_items", (1, "", 7, 1), (2, "", 7, None))
    )
    lines = [(1, "2025-01-05", 10, 20, 0), (1, "2025-01-06", 5, None, 0)]
    lines += [(2, "2025-01-07", 1, 4, 0), (9, None, 1, 3, 0)]
    assert texts(
        reports.category_margin(create_df(spark, LINE_COLUMNS, lines), items_df)
    ) == [
        ("category", 7, None, "24.00", "11.80", "8.20", 2),
        ("category", None, None, "3.00", "0.00", "0.00", 1),
        ("category_month", 7, "2025-01-01", "24.00", "11.80", "8.20", 2),
        ("category_month", None, None, "3.00", "0.00", "0.00", 1),
        ("total", None, None, "27.00", "11.80", "8.20", 3),
    ]


def test_payment_mix_deduplicates_card_names_and_keeps_unknown_payment_types(spark):
    schema = "receipt_date date, payment_type int, credit_card_type bigint, is_credit int, ticket_amount decimal(38,2)"
    rows = [
        ("2025-01-05", 3, 4, 1, 10),
        ("2025-01-31", 3, 4, 1, None),
        ("2025-01-05", 1, 8, 1, 2),
    ]
    tickets_df = create_df(
        spark,
        schema,
        [*rows, ("2025-01-05", None, None, 0, None), (None, 1, None, 0, 99)],
    )
    card_types_df = create_raw_df(
        spark, "pos_creditcardstypes", (4, "Gold"), (4, "GOLD"), (None, "Blank")
    )
    assert texts(
        reports.payment_mix(tickets_df, card_types_df).drop("month_start")
    ) == [
        (1, 8, None, 1, 1, "2.00", 0.25),
        (3, 4, "GOLD", 2, 2, "10.00", 0.5),
        (None, None, None, 1, 0, "0.00", 0.25),
    ]


def test_summary_keeps_sales_only_and_labour_only_months_and_breaks_ties_by_lowest_item_id(
    spark,
):
    lines = [
        (5, "2025-01-05", 1, 30, 0, 1, 1),
        (4, "2025-01-05", 1, 20, 0, 1, 1),
        (5, "2025-01-09", -1, -10, 1, 2, 0),
    ]
    lines += [(5, "2025-02-01", 1, None, 0, 3, 0), (5, None, 1, 99, 0, 4, 0)]
    lines_df = create_df(
        spark, f"{LINE_COLUMNS}, document_id bigint, is_credit int", lines
    )
    shifts = [
        (1, "2025-01-05", 5),
        (1, "2025-01-06", 3),
        (2, "2025-01-06", None),
        (1, "2025-03-01", 2),
        (3, None, 9),
    ]
    shifts_df = create_df(
        spark,
        "employee_id bigint, shiftdate date, shiftdurationhours decimal(18,2)",
        shifts,
    )
    assert texts(reports.executive_summary(lines_df, shifts_df)) == [
        ("2025-01-01", "40.00", "-10.00", 2, 1, 2, "8.00", 2, 4, 5.0),
        ("2025-02-01", "0.00", "0.00", 1, 0, 1, "0.00", 0, 5, None),
        ("2025-03-01", "0.00", "0.00", 0, 0, 0, "2.00", 1, None, 0.0),
    ]


def test_return_rates_count_positive_and_negative_return_quantities(spark):
    lines = [
        (1, None, 8, 16, 0),
        (1, None, -1, -2, 1),
        (1, None, 1, -2, 1),
        (2, None, 3, 3, 0),
        (3, None, -1, -5, 1),
    ]
    rates_df = reports.return_rates(create_df(spark, LINE_COLUMNS, lines))
    assert texts(rates_df, "item_id", "refunded_amount", "return_rate") == [
        (1, "4.00", 0.25),
        (3, "5.00", None),
    ]


def test_seasonal_index_averages_over_store_trading_days(spark):
    # Two Sundays and a Monday. The category sells on one of the Sundays only, and not at all in February.
    lines = [
        (1, "2025-01-05", 1, 40, 0),
        (2, "2025-02-02", 1, 0, 0),
        (1, "2025-01-13", 1, 80, 0),
    ]
    items_df = staging.items(create_raw_df(spark, "pos_items", (1, "Tea", 7)))
    assert texts(
        seasonality.category_indexes(create_df(spark, LINE_COLUMNS, lines), items_df)
    ) == [
        (7, "month", 1, 2, "120.00", 1.5),
        (7, "month", 2, 1, "0.00", 0.0),
        (7, "weekday", 0, 2, "40.00", 0.5),
        (7, "weekday", 1, 1, "80.00", 2.0),
        (None, "month", 1, 2, "0.00", None),
        (None, "month", 2, 1, "0.00", None),
        (None, "weekday", 0, 2, "0.00", None),
        (None, "weekday", 1, 1, "0.00", None),
    ]


def test_anomaly_detection_uses_same_weekday_baseline_and_is_robust_to_outliers(spark):
    start_date = date(2025, 1, 6)
    metrics = {offset: (100, 10) if offset % 7 else (900, 90) for offset in range(70)}
    metrics |= {8: (1, 1), 35: (300, 30), 43: (5_000, 10), 44: (200, 20)}
    del metrics[52]
    rows = [
        (start_date + timedelta(offset), amount, 1, ticket_count)
        for offset, (amount, ticket_count) in metrics.items()
    ]
    assert texts(
        seasonality.detect_anomalous_days(create_df(spark, DAY_COLUMNS, rows)),
        "sale_date",
        "finding",
    ) == [
        ("2025-02-10", "few_tickets"),
        ("2025-02-18", "high_revenue"),
        ("2025-02-19", "many_tickets"),
        ("2025-02-27", "no_sales"),
    ]
