"""Stock levels, sales velocity and inventory health per item."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import month_start
from tillhouse.functions.numbers import (
    QUANTITY_TOTAL,
    sum_money,
    zero_if_null,
    sum_quantity,
    safe_divide,
)
from tillhouse.operators import union_by_name
from tillhouse.operators.skew import sort_by_key
from tillhouse.operators.staging import own_stock_rows
from tillhouse.settings import DEFAULT_STOCK_POLICY, StockPolicy

# Length of the trailing sales window used to assess stock levels.
SALES_WINDOW_DAYS = 30


def window_start(end_date: date, days: int = SALES_WINDOW_DAYS) -> date:
    """Return the start date of the ``days``-day window ending on ``end_date``, inclusive."""
    return end_date - timedelta(days=days - 1)


def sold_within(days: int, end_date: date) -> Column:
    """Return a predicate matching daily sales in the ``days``-day window ending on ``end_date``, inclusive."""
    return F.col("sale_date").between(window_start(end_date, days), end_date)


def current_stock(raw_inventory: DataFrame) -> DataFrame:
    """Return each item's stock balance and its variance from the physical count, where available."""
    return (
        own_stock_rows(raw_inventory)
        .groupBy("item_id")
        .agg(
            sum_quantity("inventorybalance").alias("current_inventory_qty"),
            F.sum("countedinventory")
            .cast(QUANTITY_TOTAL)
            .alias("counted_inventory_qty"),
        )
        .withColumn(
            "inventory_gap_qty",
            F.col("current_inventory_qty") - F.col("counted_inventory_qty"),
        )
    )


def nightly_stock(raw_extracts: DataFrame) -> DataFrame:
    """Return ``stock_qty`` per item and ``night``. One row per date keeps per-item window partitions bounded."""
    return (
        own_stock_rows(raw_extracts)
        .groupBy("item_id", F.col("extract_date").alias("night"))
        .agg(sum_quantity("inventorybalance").alias("stock_qty"))
    )


def velocity(
    stock: DataFrame,
    daily_product: DataFrame,
    run_date: date,
    policy: StockPolicy = DEFAULT_STOCK_POLICY,
) -> DataFrame:
    """Compute each stocked item's trailing 7- and 30-day sales and days of cover as of the run date."""
    recent_sales = (
        daily_product.filter(sold_within(SALES_WINDOW_DAYS, run_date))
        .groupBy("item_id")
        .agg(
            F.sum(F.when(sold_within(7, run_date), F.col("sold_qty"))).alias(
                "sold_qty_7d"
            ),
            F.sum("sold_qty").alias("sold_qty_30d"),
        )
    )
    on_hand = F.col("current_inventory_qty")
    sold_qty = zero_if_null("sold_qty_30d")
    return stock.join(recent_sales, "item_id", "left").select(
        "item_id",
        on_hand,
        zero_if_null("sold_qty_7d").alias("sold_qty_7d"),
        sold_qty.alias("sold_qty_30d"),
        safe_divide(sold_qty, F.lit(SALES_WINDOW_DAYS)).alias("avg_daily_sales_30d"),
        safe_divide(sold_qty, on_hand).alias("sales_inventory_ratio_30d"),
        safe_divide(on_hand * SALES_WINDOW_DAYS, sold_qty).alias("days_of_cover_30d"),
        _velocity_band(sold_qty, policy).alias("velocity_band"),
    )


def health(
    item_velocity: DataFrame, policy: StockPolicy = DEFAULT_STOCK_POLICY
) -> DataFrame:
    """Classify each stocked item as ``stockout``, ``dead_stock``, ``at_risk``, ``overstock`` or ``healthy``."""
    status = _stock_status(
        F.col("current_inventory_qty"), F.col("sold_qty_30d"), policy
    )
    return item_velocity.select(
        "item_id",
        status.alias("stock_status"),
        "current_inventory_qty",
        "days_of_cover_30d",
    )


def velocity_report(item_velocity: DataFrame) -> DataFrame:
    """Select stock, recent sales, days of cover and velocity band for the purchasing report."""
    return item_velocity.select(
        "item_id",
        "current_inventory_qty",
        "sold_qty_30d",
        "days_of_cover_30d",
        "velocity_band",
    )


def risk_report(item_health: DataFrame) -> DataFrame:
    """Return items whose stock status is not ``healthy``."""
    return item_health.filter(F.col("stock_status") != "healthy")


def snapshots(
    raw_extracts: DataFrame,
    daily_product: DataFrame,
    policy: StockPolicy = DEFAULT_STOCK_POLICY,
) -> DataFrame:
    """Build nightly stock snapshots per item, with status based on the trailing 30 days of sales.

    Stock and sales rows are unioned into one time series per item, and trailing sales are the difference of
    two cumulative sums. A backfill of any length therefore takes one pass, with no range join.
    """
    item_window = Window.partitionBy("item_id").orderBy(F.unix_date("day"))

    def sum_sales_through(day_offset: int) -> Column:
        return zero_if_null(
            F.sum("sold_qty").over(
                item_window.rangeBetween(Window.unboundedPreceding, day_offset)
            )
        )

    return (
        _stock_and_sales(raw_extracts, daily_product)
        .withColumn(
            "recent_qty", sum_sales_through(0) - sum_sales_through(-SALES_WINDOW_DAYS)
        )
        .filter(F.col("stock_qty").isNotNull())
        .select(
            F.col("day").alias("snapshot_date"),
            "item_id",
            F.col("stock_qty").alias("current_inventory_qty"),
            _stock_status(F.col("stock_qty"), F.col("recent_qty"), policy).alias(
                "stock_status"
            ),
        )
    )


def turnover(raw_extracts: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Compute monthly turnover per stocked item: units sold divided by mean stock over the extracts it appears in."""
    monthly_stock = (
        nightly_stock(raw_extracts)
        .groupBy(month_start("night").alias("month_start"), "item_id")
        .agg(
            F.count("*").cast("int").alias("nights_present"),
            F.sum("stock_qty").alias("stock_sum"),
        )
    )
    monthly_sales = sales_lines.groupBy(
        month_start("receipt_date").alias("month_start"), "item_id"
    ).agg(sum_quantity("quantity").alias("sold_qty"))
    mean_stock = safe_divide("stock_sum", "nights_present")
    return monthly_stock.join(monthly_sales, ["month_start", "item_id"], "left").select(
        "month_start",
        "item_id",
        "nights_present",
        mean_stock.alias("avg_stock_qty"),
        zero_if_null("sold_qty").alias("sold_qty"),
        F.when(
            F.col("stock_sum") > 0, safe_divide(zero_if_null("sold_qty"), mean_stock)
        ).alias("turnover"),
    )


def unexplained_movements(
    raw_extracts: DataFrame, daily_product: DataFrame
) -> DataFrame:
    """Return stock changes between an item's consecutive snapshots that its sales don't explain.

    No table records deliveries or write-offs. A positive ``unexplained_qty`` indicates goods received; a
    negative one indicates waste, theft or a booking error.
    """
    item_window = Window.partitionBy("item_id").orderBy("day")
    sold_qty = F.col("sold_so_far") - F.lag("sold_so_far").over(item_window)
    stock_change = F.col("stock_qty") - F.lag("stock_qty").over(item_window)
    return (
        _stock_and_sales(raw_extracts, daily_product)
        .withColumn("sold_so_far", zero_if_null(F.sum("sold_qty").over(item_window)))
        .filter(F.col("stock_qty").isNotNull())
        .select(
            "item_id",
            F.lag("day").over(item_window).alias("from_night"),
            F.col("day").alias("to_night"),
            stock_change.alias("stock_change_qty"),
            sold_qty.alias("sold_qty"),
            (stock_change + sold_qty).alias("unexplained_qty"),
        )
        .filter(F.col("unexplained_qty") != 0)
    )


def valuation(stock: DataFrame, items: DataFrame) -> DataFrame:
    """Value each category's stock on hand at cost and at retail, and its physical count variance at cost.

    Negative balances are booking errors and add no value. Unknown items are grouped under a null category.
    """
    on_hand = F.when(F.col("current_inventory_qty") > 0, F.col("current_inventory_qty"))
    unit_cost = F.col("cost_per_unit")
    return (
        stock.join(items, "item_id", "left")
        .groupBy("item_type_id")
        .agg(
            F.count(on_hand).alias("items_on_hand"),
            F.count(F.when(unit_cost.isNull(), on_hand)).alias("uncosted_items"),
            sum_money(on_hand * unit_cost).alias("cost_value"),
            sum_money(on_hand * F.col("sale_price")).alias("retail_value"),
            sum_money(F.col("inventory_gap_qty") * unit_cost).alias("count_gap_cost"),
        )
    )


def product_performance(
    items: DataFrame,
    daily_product: DataFrame,
    stock: DataFrame,
    run_date: date,
    policy: StockPolicy = DEFAULT_STOCK_POLICY,
) -> DataFrame:
    """Return lifetime sales for every staged item, plus stock level and velocity band for stocked items."""
    # Each receipt has one date, so summing an item's daily ticket counts gives its distinct ticket count.
    sales = daily_product.groupBy("item_id").agg(
        sum_quantity("sold_qty").alias("sold_qty"),
        sum_money("net_sales_amount").alias("net_sales_amount"),
        F.sum("tickets_count").alias("tickets_count"),
        F.max("sale_date").alias("last_sale_date"),
        F.sum(
            F.when(sold_within(SALES_WINDOW_DAYS, run_date), F.col("sold_qty"))
        ).alias("recent_qty"),
    )
    velocity_band = F.when(
        F.col("current_inventory_qty").isNotNull(),
        _velocity_band(F.col("recent_qty"), policy),
    )
    return (
        items.join(sales, "item_id", "left")
        .join(stock, "item_id", "left")
        .select(
            "item_id",
            "item_name",
            *(
                zero_if_null(name).alias(name)
                for name in ("sold_qty", "net_sales_amount", "tickets_count")
            ),
            "last_sale_date",
            "current_inventory_qty",
            velocity_band.alias("velocity_band"),
        )
    )


def stock_list(staged_inventory: DataFrame) -> DataFrame:
    """Build the printed stock list from staged inventory, using the report's column names and sorting by item."""
    report = staged_inventory.select(
        "item_id",
        F.col("opening_inventory_qty").alias("openinginventory"),
        F.col("inventory_balance_qty").alias("inventorybalance"),
        F.col("counted_inventory_qty").alias("countedinventory"),
        F.col("product_category_name").alias("category"),
        F.col("item_name").alias("itemdesc"),
        F.col("profit_per_unit_inc_vat").alias("profit_per_unit_incvat"),
        F.col("unit_cost").alias("cost"),
        F.col("unit_cost_inc_vat").alias("costperunit_incvat"),
        F.col("unit_sale_price").alias("sale_price"),
        F.col("product_category_id").alias("category_id"),
    )
    return sort_by_key(report, "item_id")


def lookup_by_name(
    raw_inventory: DataFrame, raw_items: DataFrame, item_name: str
) -> DataFrame:
    """Return raw inventory rows, across all accounts, for items whose name exactly matches ``item_name``."""
    matching_items = raw_items.filter(F.col("itemdesc") == item_name).select(
        "item_id", "itemdesc"
    )
    return raw_inventory.join(matching_items, "item_id")


def _stock_and_sales(raw_extracts: DataFrame, daily_product: DataFrame) -> DataFrame:
    """Union nightly stock and daily sales into rows of item, ``day`` and either ``stock_qty`` or ``sold_qty``."""
    daily_sales = daily_product.select(
        "item_id", F.col("sale_date").alias("day"), "sold_qty"
    ).filter("day is not null")
    return union_by_name(
        nightly_stock(raw_extracts).withColumnRenamed("night", "day"), daily_sales
    )


def _velocity_band(sold_qty: Column, policy: StockPolicy) -> Column:
    return (
        F.when(sold_qty >= policy.fast_from_qty, "fast")
        .when(sold_qty >= policy.medium_from_qty, "medium")
        .when(sold_qty > 0, "slow")
        .otherwise("no_sales")
    )


def _stock_status(on_hand: Column, sold_qty: Column, policy: StockPolicy) -> Column:
    # Cross-multiply instead of dividing, so that days of cover exactly at a threshold count as healthy.
    stock_days = on_hand * SALES_WINDOW_DAYS
    return (
        F.when(on_hand <= 0, "stockout")
        .when(sold_qty <= 0, "dead_stock")
        .when(stock_days < sold_qty * policy.at_risk_below_days, "at_risk")
        .when(stock_days > sold_qty * policy.overstock_above_days, "overstock")
        .otherwise("healthy")
    )
