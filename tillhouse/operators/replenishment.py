"""Inventory replenishment: reorder suggestions and estimates of sales lost to stockouts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY_TOTAL, zero_if_null, safe_divide
from tillhouse.operators import union_by_name
from tillhouse.operators.inventory import SALES_WINDOW_DAYS, sold_within
from tillhouse.settings import DEFAULT_STOCK_POLICY, StockPolicy

# Lookback for an item's baseline sales before a stockout; whole weeks, so weekdays are weighted equally.
BASELINE_DAYS = 28


def suggest_reorders(
    stock: DataFrame,
    daily_product: DataFrame,
    items: DataFrame,
    run_date: date,
    policy: StockPolicy = DEFAULT_STOCK_POLICY,
) -> DataFrame:
    """Suggest order quantities for stocked items projected to fall below safety stock within the lead time.

    Safety stock is the item's highest daily quantity sold in the last 30 days. An order restores stock to that
    level plus ``policy.order_up_to_days`` of average sales, rounded up to whole units. A negative balance is a
    booking error and is treated as zero.
    """
    recent_sales = (
        daily_product.filter(sold_within(SALES_WINDOW_DAYS, run_date))
        .groupBy("item_id")
        .agg(
            F.sum("sold_qty").alias("sold_qty_30d"),
            F.max("sold_qty").alias("safety_qty"),
        )
        .filter(F.col("sold_qty_30d") > 0)
    )
    surplus_qty = F.greatest("current_inventory_qty", F.lit(0)) - F.col("safety_qty")

    def estimate_shortfall(days: int) -> Column:
        return (
            F.col("sold_qty_30d") * days - surplus_qty * SALES_WINDOW_DAYS
        ) / SALES_WINDOW_DAYS

    order_qty = F.ceil(estimate_shortfall(policy.order_up_to_days)).cast("bigint")
    return (
        stock.join(recent_sales, "item_id")
        .filter(estimate_shortfall(policy.lead_time_days) > 0)
        .join(items, "item_id", "left")
        .select(
            "item_id",
            "item_name",
            "current_inventory_qty",
            "sold_qty_30d",
            "safety_qty",
            order_qty.alias("order_qty"),
            (order_qty * F.col("cost_per_unit")).cast(MONEY_TOTAL).alias("order_cost"),
        )
    )


def estimate_lost_sales(
    stockout_periods: DataFrame, daily_product: DataFrame
) -> DataFrame:
    """Estimate the revenue lost in each stockout, relative to the item's daily average over the prior 28 days.

    Nightly snapshots record closing stock, so ``first_night`` is the day the item sold out. That day is
    excluded from both periods: the loss starts the day after, and the baseline ends the day before.
    Cumulative revenue is read at four boundary dates per stockout, which avoids a range join between
    stockouts and daily sales.
    """
    key_columns = ("item_id", "first_night", "last_night")
    boundary_dates = F.array(
        *(F.date_sub("first_night", days) for days in (BASELINE_DAYS + 1, 1, 0)),
        "last_night"
    )
    boundaries = stockout_periods.select(
        *key_columns, F.posexplode(boundary_dates).alias("mark", "sale_date")
    )
    revenue = daily_product.filter(F.col("sale_date").isNotNull()).select(
        "item_id", "sale_date", "net_sales_amount"
    )
    cumulative_revenue = zero_if_null(
        F.sum("net_sales_amount").over(
            Window.partitionBy("item_id").orderBy("sale_date")
        )
    )
    boundary_totals = [
        F.max(F.when(F.col("mark") == index, F.col("so_far"))) for index in range(4)
    ]

    stockout_days = F.datediff("last_night", "first_night")
    scaled_loss = (
        F.col("baseline_amount") * stockout_days - F.col("spell_amount") * BASELINE_DAYS
    )
    return (
        union_by_name(boundaries, revenue)
        .withColumn("so_far", cumulative_revenue)
        .filter(F.col("mark").isNotNull())
        .groupBy(*key_columns)
        .agg(
            (boundary_totals[1] - boundary_totals[0]).alias("baseline_amount"),
            (boundary_totals[3] - boundary_totals[2]).alias("spell_amount"),
        )
        .withColumns(
            {
                "days_out": stockout_days,
                "lost_amount": safe_divide(
                    F.greatest(scaled_loss, F.lit(0)), F.lit(BASELINE_DAYS)
                ),
            }
        )
    )
