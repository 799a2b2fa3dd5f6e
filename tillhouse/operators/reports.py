"""Management reports over sold lines and tickets.

Window functions run only on rows already aggregated by day, week, month or hour, so their input size is
bounded by the date range. Item rankings are computed in parallel.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.clock import month_start, start_of_sunday_week, weekday_number
from tillhouse.functions.numbers import (
    HOURS_TOTAL,
    sum_money,
    zero_if_null,
    sum_quantity,
    safe_divide,
)
from tillhouse.operators.skew import with_running_total


def weekly_sales(daily_sales: DataFrame) -> DataFrame:
    """Aggregate sales by week (starting on Sunday), with the week-over-week change."""
    weekly_totals = (
        _drop_undated(daily_sales)
        .groupBy(start_of_sunday_week("sale_date").alias("week_start_date"))
        .agg(*_period_totals(), F.count("*").cast("int").alias("trading_days"))
    )
    previous_week_sales = _value_at_offset(
        "total_sales_amount", Window.orderBy(F.unix_date("week_start_date")), -7
    )
    return weekly_totals.withColumn(
        "sales_change", F.col("total_sales_amount") - previous_week_sales
    )


def monthly_sales(daily_sales: DataFrame) -> DataFrame:
    """Aggregate sales by month, with month-over-month and year-over-year growth and the year-to-date total."""
    monthly_totals = (
        _drop_undated(daily_sales)
        .groupBy(month_start("sale_date").alias("month_start"))
        .agg(*_period_totals())
    )
    month_window = Window.orderBy(F.year("month_start") * 12 + F.month("month_start"))
    ytd_window = Window.partitionBy(F.year("month_start")).orderBy("month_start")

    def compute_growth(lag_months: int) -> Column:
        prior_sales = _value_at_offset("total_sales_amount", month_window, -lag_months)
        return F.when(
            prior_sales > 0,
            safe_divide(F.col("total_sales_amount") - prior_sales, prior_sales),
        )

    return monthly_totals.withColumns(
        {
            "month_growth": compute_growth(1),
            "year_growth": compute_growth(12),
            "year_to_date_amount": F.sum("total_sales_amount").over(ytd_window),
        }
    )


def daily_trend(daily_sales: DataFrame) -> DataFrame:
    """Return sales for every date from the first sale to the last, with moving averages and a 52-week lag."""
    # Fill date gaps by expanding each trading day to include the closed days that follow it.
    gap_end_date = F.date_sub(F.lead("sale_date").over(Window.orderBy("sale_date")), 1)
    gap_filled_sales = (
        _drop_undated(daily_sales)
        .withColumn("until", F.coalesce(gap_end_date, "sale_date"))
        .withColumn("day", F.explode(F.sequence("sale_date", "until")))
        .select(
            F.col("day").alias("sale_date"),
            zero_if_null(
                F.when(F.col("day") == F.col("sale_date"), F.col("total_sales_amount"))
            ).alias("sales_amount"),
        )
    )
    date_window = Window.orderBy("sale_date")

    def compute_moving_average(window_days: int) -> Column:
        return safe_divide(
            F.sum("sales_amount").over(date_window.rowsBetween(1 - window_days, 0)),
            F.lit(window_days),
        )

    return gap_filled_sales.withColumns(
        {
            "avg_7d": compute_moving_average(7),
            "avg_28d": compute_moving_average(28),
            "month_to_date_amount": F.sum("sales_amount").over(
                date_window.partitionBy(month_start("sale_date"))
            ),
            "last_year_amount": F.lag("sales_amount", 52 * 7).over(date_window),
        }
    )


def calendar_sales(calendar: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Return sales, ticket count and share of monthly sales for every date in the calendar dimension."""
    amount = zero_if_null("total_sales_amount")
    month_amount = F.sum(amount).over(Window.partitionBy("year", "month_number"))
    return calendar.join(
        daily_sales, F.col("date_actual") == F.col("sale_date"), "left"
    ).select(
        "date_actual",
        "day_name",
        "is_weekend",
        "year_week",
        amount.alias("total_sales_amount"),
        zero_if_null("ticket_count").alias("ticket_count"),
        safe_divide(amount, month_amount).alias("share_of_month"),
    )


def peak_hours(tickets: DataFrame) -> DataFrame:
    """Aggregate tickets and sales by weekday and hour, ranking each weekday's hours by ticket count."""
    rank_window = Window.partitionBy("day_of_week_number").orderBy(
        F.desc("ticket_count"), "hour_of_day"
    )
    return (
        tickets.filter(F.col("receipt_datetime").isNotNull())
        .groupBy(
            weekday_number("receipt_datetime").alias("day_of_week_number"),
            F.hour("receipt_datetime").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("ticket_count"),
            sum_money("ticket_amount").alias("sales_amount"),
        )
        .withColumn("rank_in_day", F.row_number().over(rank_window))
    )


def best_sellers(sold_lines: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """Return the ``top`` items by units sold, breaking ties by lowest ID. Items not in ``items`` get a null name."""
    sort_order = (F.desc("sold_qty"), F.asc("item_id"))
    return (
        _item_totals(sold_lines)
        .join(items, "item_id", "left")
        .select("item_id", "item_name", "sold_qty", "net_sales_amount")
        .orderBy(*sort_order)
        .limit(top)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("sales_rank"), "*"
        )
    )


def revenue_classes(
    sold_lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank items with positive revenue and assign ABC classes by the cumulative share of higher-ranked items."""
    items_with_revenue = (
        _item_totals(sold_lines).drop("sold_qty").filter(F.col("net_sales_amount") > 0)
    )
    ranked_items = with_running_total(
        items_with_revenue,
        [F.desc("net_sales_amount"), F.asc("item_id")],
        "net_sales_amount",
    )

    def is_prior_share_below(percent: int) -> Column:
        return (F.col("running_total") - F.col("net_sales_amount")) * 100 < F.col(
            "grand_total"
        ) * percent

    revenue_class = (
        F.when(is_prior_share_below(a_percent), "A")
        .when(is_prior_share_below(b_percent), "B")
        .otherwise("C")
    )
    return ranked_items.select(
        "item_id",
        "net_sales_amount",
        F.col("position").alias("revenue_rank"),
        safe_divide("running_total", "grand_total").alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )


def return_rates(sold_lines: DataFrame) -> DataFrame:
    """Compute the ratio of units returned to units bought for each item with at least one return.

    Registers record return lines with either sign, so absolute values are used.
    """
    is_returned = F.col("is_return") == 1
    return (
        sold_lines.groupBy("item_id")
        .agg(
            sum_quantity(F.when(~is_returned, F.col("quantity"))).alias("bought_qty"),
            sum_quantity(F.when(is_returned, F.abs("quantity"))).alias("returned_qty"),
            sum_money(F.when(is_returned, F.abs("line_total_inc_vat"))).alias(
                "refunded_amount"
            ),
            F.count_if(is_returned).alias("returned_lines"),
        )
        .filter(F.col("returned_lines") > 0)
        .withColumn(
            "return_rate",
            F.when(F.col("bought_qty") > 0, safe_divide("returned_qty", "bought_qty")),
        )
    )


def executive_summary(sold_lines: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return one row per month with sales, returns, credit usage, the top item and labour metrics."""
    dated_lines = sold_lines.withColumn(
        "month_start", month_start("receipt_date")
    ).filter("receipt_date is not null")
    # Joined lines are already partitioned by receipt, so counting tickets separately from items avoids an extra shuffle.
    monthly_tickets = (
        dated_lines.select("month_start", "document_id", "is_credit", "is_return")
        .distinct()
        .groupBy("month_start")
        .agg(
            F.count("document_id").alias("ticket_count"),
            F.sum("is_credit").alias("credit_tickets"),
        )
    )
    item_totals = dated_lines.groupBy("month_start", "item_id").agg(
        sum_money("line_total_inc_vat").alias("amount"),
        sum_money(F.when(F.col("is_return") == 1, F.col("line_total_inc_vat"))).alias(
            "returned"
        ),
    )
    has_item_id = F.col("item_id").isNotNull()
    sales_totals = item_totals.groupBy("month_start").agg(
        F.sum(F.when(has_item_id, F.col("amount"))).alias("net_sales_amount"),
        F.sum("returned").alias("return_amount"),
        F.count("item_id").alias("items_sold"),
        F.min(F.when(has_item_id, F.struct(-F.col("amount"), "item_id")))[
            "item_id"
        ].alias("top_item_id"),
    )
    monthly_labour = (
        shifts.filter(F.col("shiftdate").isNotNull())
        .groupBy(month_start("shiftdate").alias("month_start"))
        .agg(
            F.sum("shiftdurationhours").cast(HOURS_TOTAL).alias("hours_worked"),
            F.countDistinct("employee_id").alias("active_employees"),
        )
    )
    monthly_metrics = sales_totals.join(monthly_tickets, "month_start").join(
        monthly_labour, "month_start", "full"
    )
    sales_columns = (
        "net_sales_amount",
        "return_amount",
        "ticket_count",
        "credit_tickets",
        "items_sold",
    )
    return monthly_metrics.select(
        "month_start",
        *(
            zero_if_null(name).alias(name)
            for name in (*sales_columns, "hours_worked", "active_employees")
        ),
        "top_item_id",
        safe_divide(zero_if_null("net_sales_amount"), "hours_worked").alias(
            "sales_per_hour"
        ),
    )


def category_margin(sold_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Roll up revenue, cost and gross profit by category and month, with category subtotals and a grand total.

    Profit covers only the lines that have both a cost and an amount; ``uncosted_lines`` counts the rest.
    """
    # Cost is linear in quantity, so pre-aggregate by item and month to keep high-volume items from skewing the join.
    is_complete = (
        F.col("quantity").isNotNull() & F.col("line_total_inc_vat").isNotNull()
    )
    item_totals = sold_lines.groupBy(
        "item_id", month_start("receipt_date").alias("month_start")
    ).agg(
        F.count("*").alias("lines"),
        F.sum("line_total_inc_vat").alias("amount"),
        F.count_if(is_complete).alias("complete_lines"),
        F.sum(F.when(is_complete, F.col("line_total_inc_vat"))).alias(
            "complete_amount"
        ),
        F.sum(F.when(is_complete, F.col("quantity"))).alias("complete_qty"),
    )
    unit_cost = F.col("cost_per_unit_inc_vat")
    cost = sum_money(F.col("complete_qty") * unit_cost)
    costed_amount = sum_money(F.when(unit_cost.isNotNull(), F.col("complete_amount")))
    costed_lines = F.when(unit_cost.isNotNull(), F.col("complete_lines")).otherwise(0)
    return (
        item_totals.join(items, "item_id", "left")
        .rollup("item_type_id", "month_start")
        .agg(
            category_month_grain().alias("grain"),
            sum_money("amount").alias("sales_amount"),
            cost.alias("cost_amount"),
            (costed_amount - cost).alias("gross_profit"),
            F.sum(F.col("lines") - costed_lines).alias("uncosted_lines"),
        )
        .select(
            "grain",
            "item_type_id",
            "month_start",
            "sales_amount",
            "cost_amount",
            "gross_profit",
            "uncosted_lines",
        )
    )


def category_month_grain() -> Column:
    """Return the name of a row's grouping set in a rollup or cube of ``item_type_id`` and ``month_start``."""
    by_category = F.grouping("item_type_id") == 0
    by_month = F.grouping("month_start") == 0
    return (
        F.when(by_category & by_month, "category_month")
        .when(by_category, "category")
        .when(by_month, "month")
        .otherwise("total")
    )


def payment_mix(tickets: DataFrame, raw_cards: DataFrame) -> DataFrame:
    """Aggregate tickets and revenue by month, payment type and card type. A split payment counts once."""
    card_names = raw_cards.groupBy(
        F.col("creditcardtype").alias("credit_card_type")
    ).agg(F.min("carddesc").alias("card_name"))
    # Each window partition has only one row per payment type and card type used that month.
    monthly_ticket_count = F.sum("ticket_count").over(Window.partitionBy("month_start"))
    return (
        tickets.filter(F.col("receipt_date").isNotNull())
        .groupBy(
            month_start("receipt_date").alias("month_start"),
            "payment_type",
            "credit_card_type",
        )
        .agg(
            F.count("*").alias("ticket_count"),
            F.sum("is_credit").alias("credit_tickets"),
            sum_money("ticket_amount").alias("sales_amount"),
        )
        .join(card_names, "credit_card_type", "left")
        .select(
            "month_start",
            "payment_type",
            "credit_card_type",
            "card_name",
            "ticket_count",
            "credit_tickets",
            "sales_amount",
            safe_divide("ticket_count", monthly_ticket_count).alias("ticket_share"),
        )
    )


def _drop_undated(daily_sales: DataFrame) -> DataFrame:
    return daily_sales.filter(F.col("sale_date").isNotNull())


def _period_totals() -> list[Column]:
    return [
        sum_money("total_sales_amount").alias("total_sales_amount"),
        sum_quantity("total_units_sold").alias("total_units_sold"),
        F.sum("ticket_count").alias("ticket_count"),
    ]


def _item_totals(sold_lines: DataFrame) -> DataFrame:
    return sold_lines.groupBy("item_id").agg(
        sum_quantity("quantity").alias("sold_qty"),
        sum_money("line_total_inc_vat").alias("net_sales_amount"),
    )


def _value_at_offset(column: str, window: WindowSpec, offset: int) -> Column:
    """Return the column's value at a range offset of exactly ``offset``, or null if there is no such row."""
    return F.max(column).over(window.rangeBetween(offset, offset))
