"""Sketch, forecast and segmentation queries. These have no reference SQL; the tests check error bounds."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import forecasts, segments, sketches
from tillhouse.operators.skew import find_hot_keys
from tillhouse.queries import RUN_DATE
from tillhouse.queries.sales import sales_line_items, sales_tickets
from tillhouse.queries.staging import stg_document_lines, stg_items
from tillhouse.sources.scratch import create_scratch_store


def approx_ticket_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct ticket and item counts by month and category, using only stored daily summaries."""
    hot_keys = find_hot_keys(stg_document_lines(spark, sf_dir), "item_id")
    summaries_df = sketches.daily_category_summaries(
        sales_line_items(spark, sf_dir), stg_items(spark, sf_dir), hot_keys
    )
    stored_df = create_scratch_store(spark, "summaries").replace(
        "daily_category_summaries", summaries_df
    )
    return sketches.estimate_distinct_counts(stored_df)


def approx_ticket_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the monthly median and upper percentiles of ticket amounts, which the average doesn't capture."""
    return sketches.ticket_quantiles(sales_tickets(spark, sf_dir))


def item_demand_forecast(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast demand per item for the four-week holdout ending on the run date, using only earlier data."""
    return forecasts.forecast_item_demand(
        sales_line_items(spark, sf_dir), _holdout_start_date(run_date)
    )


def hourly_traffic_forecast(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast hourly ticket counts for the four-week holdout ending on the run date, using only earlier data."""
    return forecasts.forecast_hourly_traffic(
        sales_tickets(spark, sf_dir), _holdout_start_date(run_date)
    )


def receipt_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster shopping trips into five segments by spend, basket size and time of day."""
    return segments.trip_segments(sales_tickets(spark, sf_dir))


def _holdout_start_date(run_date: date) -> date:
    return run_date - timedelta(weeks=forecasts.HORIZON_WEEKS, days=-1)
