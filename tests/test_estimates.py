"""Tests for sketches, forecasts and segmentation: exact columns match SQL and estimates stay within error bounds."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    create_df,
    sample_data_dir,
    texts,
)
from tillhouse.operators import forecasts, profiling, segments
from tillhouse.queries import estimates
from tillhouse.queries.discovery import source_column_profile
from tillhouse.queries.sales import (
    SALES_LINE_ITEMS_SQL,
    SALES_TICKETS_SQL,
    sales_line_items,
)
from tillhouse.sources.raw import EXTRACT_TABLES

CUTOFF_DATE = date(2025, 6, 3)

TICKET_COLUMNS = "document_id bigint, is_return int, receipt_datetime timestamp_ntz, ticket_amount decimal(38,2), line_count bigint"


@pytest.fixture(scope="module")
def sample():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def large_sample():
    return sample_data_dir("sf0.1")


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("tables", ["sample", "random_folder"])
def test_column_profile(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profile = source_column_profile(spark, data_dir).collect()
    with connect_duckdb(data_dir) as connection:
        assert len(profile) == sum(
            len(connection.table(table).columns) for table in EXTRACT_TABLES
        )
        for table, column, row_count, null_count, approx_distinct in profile:
            counts_sql = f"select count(*), count({column}), count(distinct {column}) from {table}"
            [exact] = connection.sql(counts_sql).fetchall()
            assert (row_count, row_count - null_count) == exact[:2]
            assert is_close(approx_distinct, exact[2])


def test_column_profile_distinguishes_empty_string_from_null(spark):
    df = create_df(
        spark,
        "text string, nothing int",
        [("", None), (" ", None), ("a", None), ("A", None), (None, None)],
    )
    assert texts(profiling.column_profile({"t": df})) == [
        ("t", "nothing", 5, 5, 0),
        ("t", "text", 5, 1, 4),
    ]


@pytest.mark.parametrize("tables", ["sample", "random_folder"])
def test_distinct_counts_at_every_grain(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        select ['category_month', 'category', 'month', 'total'][grouping(itemtype, month) + 1], itemtype, month,
               count(*), count(distinct document_id), count(distinct item_id)
        from (select *, date_trunc('month', receipt_date)::date as month from ({SALES_LINE_ITEMS_SQL}))
        left join pos_items using (item_id)
        where month is not null
        group by cube (itemtype, month)
    """
    with connect_duckdb(data_dir) as connection:
        exact = {row[:4]: row[4:] for row in connection.sql(sql).fetchall()}
    estimated = {
        row[:4]: row[4:]
        for row in estimates.approx_ticket_counts(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(all(map(is_close, estimated[group], exact[group])) for group in exact)


@pytest.mark.parametrize("tables", ["large_sample", "random_folder"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        select date_trunc('month', receipt_date)::date, list(coalesce(ticket_amount, 0))
        from ({SALES_TICKETS_SQL}) where is_return = 0 and receipt_date is not null group by all
    """
    with connect_duckdb(data_dir) as connection:
        amounts = dict(connection.sql(sql).fetchall())
    monthly_rows = estimates.approx_ticket_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in monthly_rows} == {
        month: len(values) for month, values in amounts.items()
    }
    for month, count, *quantiles in monthly_rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in amounts[month]
            assert (
                sum(amount < value for amount in amounts[month])
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(amount <= value for amount in amounts[month])
                >= (probability - 0.005) * count - 1
            )


@pytest.mark.parametrize("tables", ["sample", "dirty_folder", "random_folder"])
def test_item_forecast_error_is_within_tolerance_of_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = estimates.item_demand_forecast(spark, data_dir)
    sql = f"""
        select item_id, week_start,
               coalesce(sum(quantity) filter (receipt_date - week_start between 0 and 6), 0) as actual_qty,
               coalesce(sum(quantity) filter (date '{CUTOFF_DATE}' - receipt_date between 1 and 56), 0) / 8 as baseline_qty
        from (select *, date '{CUTOFF_DATE}' + unnest([0, 7, 14, 21]) as week_start from ({SALES_LINE_ITEMS_SQL}))
        where is_return = 0 and quantity > 0
        group by all
        having min(receipt_date) < date '{CUTOFF_DATE}'
    """
    assert_matches_sql(result.drop("forecast_qty"), sql, data_dir)
    actual, baseline, forecast = np.array(
        [row[2:] for row in result.collect()], dtype=float
    ).T
    assert forecast.min() >= 0
    assert np.abs(forecast - actual).sum() <= 1.1 * np.abs(baseline - actual).sum()


def test_hourly_forecast_outperforms_baseline(spark, sample):
    result = estimates.hourly_traffic_forecast(spark, sample)
    sql = f"""
        with sold as (select date_trunc('hour', receipt_datetime) as sold_at from ({SALES_TICKETS_SQL}))
        select hour_start, count(*) filter (sold_at = hour_start) as actual_tickets,
               count(*) filter (date '{CUTOFF_DATE}' - sold_at::date between 1 and 28) / 4 as baseline_tickets
        from (select timestamp '{CUTOFF_DATE}' + to_hours(range) as hour_start from range(672))
        left join sold on hour(sold_at) = hour(hour_start) and dayofweek(sold_at) = dayofweek(hour_start)
        group by all
    """
    assert_matches_sql(result.drop("forecast_tickets"), sql, sample)
    actual, baseline, forecast = np.array(
        [row[1:] for row in result.collect()], dtype=float
    ).T
    assert forecast.min() >= 0
    assert math.dist(forecast, actual) < math.dist(baseline, actual)


@pytest.mark.parametrize("tables", ["dirty_folder", "random_folder"])
def test_hourly_forecast_is_robust_to_dirty_data(spark, request, tables):
    result = estimates.hourly_traffic_forecast(spark, request.getfixturevalue(tables))
    actual, baseline, forecast = np.array(
        [row[1:] for row in result.collect()], dtype=float
    ).T
    assert math.dist(forecast, actual) <= 1.2 * math.dist(baseline, actual)


def test_fit_and_forecast_use_full_three_year_history(spark):
    rows = [(1, week, 30 + 40 * (week // 4 % 2)) for week in range(-156, 0)]
    rows += [(2, week, 100 - value) for _, week, value in rows] + [(3, -156, 1)]
    weekly_df = create_df(spark, "series bigint, week int, value bigint", rows)
    model = forecasts.fit(weekly_df, flat_weeks=4, error_power=2)
    assert min(model.totals) == -156
    assert weekly_df.filter("series = 3").agg(model.forecast()).first()[0] > 0


def test_item_forecast_does_not_leak_holdout_data(spark, dirty_folder):
    lines_df = sales_line_items(spark, dirty_folder)
    with_holdout, without_holdout = (
        forecasts.forecast_item_demand(input_df, CUTOFF_DATE)
        .drop("actual_qty")
        .collect()
        for input_df in (lines_df, lines_df.filter(F.col("receipt_date") < CUTOFF_DATE))
    )
    assert_rows_equal(with_holdout, without_holdout)


def test_item_forecast_learns_constant_demand_despite_outliers_and_invalid_lines(spark):
    weeks = [CUTOFF_DATE + timedelta(weeks=offset) for offset in range(-40, 4)]
    lines = [
        (item, week, quantity, 0)
        for week in weeks
        for item, quantity in ((1, 30), (2, 10))
    ]
    lines += [(1, weeks[37], 3_000, 0), (2, weeks[37], 1_000, 0)]
    lines += [
        (1, None, 99, 0),
        (1, weeks[39], None, 0),
        (1, weeks[39], -99, 0),
        (2, weeks[39], 99, 1),
    ]
    lines += [(3, weeks[41], 5, 0)]
    lines_df = create_df(
        spark,
        "item_id bigint, receipt_date date, quantity decimal(18,3), is_return int",
        lines,
    )
    result = texts(
        forecasts.forecast_item_demand(lines_df, CUTOFF_DATE),
        "item_id",
        "actual_qty",
        "baseline_qty",
        "forecast_qty",
    )
    assert (
        result
        == [(1, "30.000", 405, pytest.approx(30))] * 4
        + [(2, "10.000", 135, pytest.approx(10))] * 4
    )


def test_hourly_forecast_learns_weekly_peak_and_predicts_zero_for_other_hours(spark):
    times = [
        f"{CUTOFF_DATE + timedelta(weeks=week)} 09:{minute}"
        for week in range(-20, 4)
        for minute in ("00", "59")
    ]
    tickets_df = create_df(
        spark,
        TICKET_COLUMNS,
        [(n, n % 2, time, None, 1) for n, time in enumerate([*times, None])],
    )
    nonzero_df = forecasts.forecast_hourly_traffic(tickets_df, CUTOFF_DATE).filter(
        "forecast_tickets > 0 or actual_tickets > 0"
    )
    assert (
        texts(nonzero_df, "actual_tickets", "forecast_tickets")
        == [(2, pytest.approx(2))] * 4
    )


def test_hourly_forecast_is_zero_without_history(spark):
    result = forecasts.forecast_hourly_traffic(
        create_df(spark, TICKET_COLUMNS, [(1, 0, None, 1, 1)]), CUTOFF_DATE
    )
    assert texts(
        result.groupBy("actual_tickets", "baseline_tickets", "forecast_tickets").count()
    ) == [(0, 0, 0, 672)]


@pytest.mark.parametrize("tables", ["sample", "dirty_folder"])
def test_segmentation_converges_to_compact_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = estimates.receipt_segments(spark, data_dir)
    sql = f"""
        select document_id, ticket_amount, line_count, hour(receipt_datetime)::int as hour_of_day
        from ({SALES_TICKETS_SQL}) where is_return = 0 and receipt_datetime is not null and ticket_amount > 0
    """
    assert_matches_sql(result.drop("segment"), sql, data_dir)

    amounts, line_counts, hours, labels = np.array(
        [row[1:] for row in result.collect()], dtype=float
    ).T
    features = np.column_stack([np.log(amounts), np.log(line_counts), hours])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3, 4}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert ((features - centroids[labels.astype(int)]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95


@pytest.mark.parametrize("trips", [0, 7])
def test_identical_trips_form_one_segment(spark, trips):
    tickets_df = create_df(
        spark,
        TICKET_COLUMNS,
        [(n, 0, "2025-01-10 09:00", "3.30", 3) for n in range(trips)],
    )
    assert texts(segments.trip_segments(tickets_df), "segment") == [(0,)] * trips
