"""Weekday and monthly seasonal indexes, and anomaly detection for daily sales."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.functions.clock import weekday_number
from tillhouse.functions.numbers import sum_money, zero_if_null, safe_divide
from tillhouse.operators import union_by_name
from tillhouse.sources.scratch import materialize


def category_indexes(sold_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each category's seasonal index by weekday and month of the year, where 1 is its daily average.

    ``cycle`` is ``weekday`` (``position`` 0 is Sunday) or ``month``. Averages cover trading days, meaning days
    with any sale in the store. Each category has a row for every position with a trading day, zero-filled if
    needed. The index is null for a category whose revenue isn't positive.
    """
    # Pre-aggregate by item and day to keep high-volume items from skewing the category join.
    daily_category_sales = (
        sold_lines.filter(F.col("receipt_date").isNotNull())
        .groupBy("item_id", "receipt_date")
        .agg(F.sum("line_total_inc_vat").alias("amount"))
        .join(items.select("item_id", "item_type_id"), "item_id", "left")
        .groupBy("item_type_id", "receipt_date")
        .agg(F.sum("amount").alias("amount"))
    )
    cycle_positions = F.create_map(
        F.lit("weekday"),
        weekday_number("receipt_date"),
        F.lit("month"),
        F.month("receipt_date"),
    )
    seasonal_sales = materialize(daily_category_sales, "category-days").select(
        "*", F.explode(cycle_positions).alias("cycle", "position")
    )

    # The collected list and window partitions stay small: at most seven weekdays and twelve months.
    seasons = seasonal_sales.groupBy("cycle", "position").agg(
        F.countDistinct("receipt_date").alias("trading_days")
    )
    seasons_json = json.dumps([season.asDict() for season in seasons.collect()])
    exploded_seasons = F.inline(
        F.from_json(F.lit(seasons_json), ArrayType(seasons.schema))
    )
    category_season_grid = (
        seasonal_sales.select("item_type_id").distinct().select("*", exploded_seasons)
    )

    cycle_window = Window.partitionBy("item_type_id", "cycle")
    avg_daily_sales = safe_divide(
        F.sum("sales_amount").over(cycle_window),
        F.sum("trading_days").over(cycle_window),
    )
    return (
        union_by_name(category_season_grid, seasonal_sales)
        .groupBy("item_type_id", "cycle", "position")
        .agg(
            F.max("trading_days").alias("trading_days"),
            sum_money("amount").alias("sales_amount"),
        )
        .withColumn(
            "seasonal_index",
            F.when(
                avg_daily_sales > 0,
                safe_divide("sales_amount", "trading_days") / avg_daily_sales,
            ),
        )
    )


def detect_anomalous_days(
    daily_sales: DataFrame, weeks: int = 8, factor: float = 1.5
) -> DataFrame:
    """Return days whose ticket count or revenue is above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the median for the same weekday over the preceding ``weeks``; at least half of those days must
    have sales. A truncated or duplicated extract affects the ticket count, while a mistyped amount affects only
    revenue. A day without sales between two trading days is flagged ``no_sales``, whether the store was closed
    or the data is missing.
    """
    # The input has one row per day, so window sizes are bounded by the date range.
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("sale_date").over(Window.orderBy("sale_date")), 1),
        "sale_date",
    )
    is_trading_day = F.col("day") == F.col("sale_date")
    gap_filled_sales = (
        daily_sales.filter(F.col("sale_date").isNotNull())
        .withColumn("until", gap_end_date)
        .withColumn("day", F.explode(F.sequence("sale_date", "until")))
        .select(
            F.col("day").alias("sale_date"),
            F.when(is_trading_day, F.col("ticket_count")).alias("tickets"),
            F.when(is_trading_day, zero_if_null("total_sales_amount")).alias("amount"),
        )
    )
    weekday_window = Window.partitionBy(weekday_number("sale_date")).orderBy(
        F.unix_date("sale_date")
    )
    baseline_window = weekday_window.rangeBetween(-7 * weeks, -7)

    def classify_deviation(
        metric_column: str, baseline_column: str, low_label: str, high_label: str
    ) -> Column:
        return F.when(
            F.col(metric_column) * factor < F.col(baseline_column), low_label
        ).when(F.col(metric_column) > F.col(baseline_column) * factor, high_label)

    anomaly_type = F.coalesce(
        F.when(F.col("ticket_count") == 0, "no_sales"),
        classify_deviation(
            "ticket_count", "usual_tickets", "few_tickets", "many_tickets"
        ),
        classify_deviation(
            "sales_amount", "usual_amount", "low_revenue", "high_revenue"
        ),
    )
    return (
        gap_filled_sales.select(
            "sale_date",
            zero_if_null("tickets").alias("ticket_count"),
            zero_if_null("amount").alias("sales_amount"),
            F.percentile("tickets", 0.5).over(baseline_window).alias("usual_tickets"),
            F.percentile("amount", 0.5).over(baseline_window).alias("usual_amount"),
            F.count("tickets").over(baseline_window).alias("weeks_compared"),
        )
        .withColumn("finding", anomaly_type)
        .filter(F.col("finding").isNotNull() & (F.col("weeks_compared") * 2 >= weeks))
    )
