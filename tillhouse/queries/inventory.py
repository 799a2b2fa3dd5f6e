"""Inventory level, sales velocity and stock health queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import month_start
from tillhouse.operators import inventory, replenishment, sales, stock_history
from tillhouse.queries import RUN_DATE
from tillhouse.queries.sales import (
    DAILY_PRODUCT_SALES_SQL,
    SALES_LINE_ITEMS_SQL,
    daily_sales_between,
    staged_receipts,
)
from tillhouse.queries.staging import (
    STG_INVENTORY_SQL,
    STG_ITEMS_SQL,
    stg_inventory,
    stg_items,
)
from tillhouse.sources.raw import read_raw

CURRENT_STOCK_SQL = """
select item_id, sum(coalesce(inventorybalance, 0)) as current_inventory_qty,
       sum(countedinventory) as counted_inventory_qty,
       current_inventory_qty - counted_inventory_qty as inventory_gap_qty
from pos_inventory
where card_id = 11 and cardsgroup = 3 and item_id is not null
group by item_id
"""


def current_stock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the canonical stock level per item and its variance from the physical count."""
    return inventory.current_stock(read_raw(spark, sf_dir, "pos_inventory"))


STOCK_VALUATION_SQL = f"""
select item_type_id, count(*) filter (on_hand > 0) as items_on_hand,
       count(*) filter (on_hand > 0 and cost_per_unit is null) as uncosted_items,
       round(coalesce(sum(on_hand * cost_per_unit), 0), 2) as cost_value,
       round(coalesce(sum(on_hand * sale_price), 0), 2) as retail_value,
       round(coalesce(sum(inventory_gap_qty * cost_per_unit), 0), 2) as count_gap_cost
from (select *, greatest(current_inventory_qty, 0) as on_hand from ({CURRENT_STOCK_SQL}))
left join ({STG_ITEMS_SQL}) using (item_id)
group by item_type_id
"""


def stock_valuation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inventory value and the cost of the physical count variance per category."""
    return inventory.valuation(current_stock(spark, sf_dir), stg_items(spark, sf_dir))


PRODUCT_VELOCITY_SQL = f"""
with recent as (
    select item_id, current_inventory_qty,
           coalesce(sum(quantity) filter (date '{RUN_DATE}' - receipt_date between 0 and 6), 0) as sold_qty_7d,
           coalesce(sum(quantity) filter (date '{RUN_DATE}' - receipt_date between 0 and 29), 0) as sold_qty_30d
    from ({CURRENT_STOCK_SQL}) left join ({SALES_LINE_ITEMS_SQL}) using (item_id)
    group by all
)
select *, sold_qty_30d::double / 30 as avg_daily_sales_30d,
       sold_qty_30d::double / nullif(current_inventory_qty, 0) as sales_inventory_ratio_30d,
       current_inventory_qty::double / nullif(avg_daily_sales_30d, 0) as days_of_cover_30d,
       case when sold_qty_30d >= 150 then 'fast' when sold_qty_30d >= 30 then 'medium'
            when sold_qty_30d > 0 then 'slow' else 'no_sales' end as velocity_band
from recent
"""


def product_velocity(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the sales velocity and days of cover for each stocked item."""
    recent_sales = daily_sales_between(
        spark, sf_dir, inventory.window_start(run_date), run_date
    )
    return inventory.velocity(current_stock(spark, sf_dir), recent_sales, run_date)


STOCK_STATUS_CASE = """
case when current_inventory_qty <= 0 then 'stockout' when sold_qty_30d <= 0 then 'dead_stock'
     when 30 * current_inventory_qty < 7 * sold_qty_30d then 'at_risk'
     when 30 * current_inventory_qty > 90 * sold_qty_30d then 'overstock' else 'healthy' end
"""

STOCK_HEALTH_SQL = f"""
select item_id, {STOCK_STATUS_CASE} as stock_status, current_inventory_qty, days_of_cover_30d
from ({PRODUCT_VELOCITY_SQL})
"""


def stock_health(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Classify each stocked item as out of stock, dead stock, at risk, overstocked or healthy."""
    return inventory.health(product_velocity(spark, sf_dir, run_date))


RPT_PRODUCT_VELOCITY_SQL = f"""
select item_id, current_inventory_qty, sold_qty_30d, days_of_cover_30d, velocity_band from ({PRODUCT_VELOCITY_SQL})
"""


def rpt_product_velocity(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return recent sales, days of cover and the velocity band for each stocked item."""
    return inventory.velocity_report(product_velocity(spark, sf_dir, run_date))


RPT_INVENTORY_RISK_SQL = (
    f"select * from ({STOCK_HEALTH_SQL}) where stock_status <> 'healthy'"
)


def rpt_inventory_risk(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return items classified as out of stock, dead stock, at risk or overstocked."""
    return inventory.risk_report(stock_health(spark, sf_dir, run_date))


REORDER_SUGGESTIONS_SQL = f"""
with recent as (
    select item_id, sum(sold_qty) as sold_qty_30d, max(sold_qty) as safety_qty
    from ({DAILY_PRODUCT_SALES_SQL})
    where date '{RUN_DATE}' - sale_date between 0 and 29
    group by all
)
select item_id, item_name, current_inventory_qty, sold_qty_30d, safety_qty,
       ceil((28 * sold_qty_30d + 30 * (safety_qty - greatest(current_inventory_qty, 0))) / 30)::bigint as order_qty,
       (order_qty * cost_per_unit)::decimal(38,2) as order_cost
from ({CURRENT_STOCK_SQL}) join recent using (item_id) left join ({STG_ITEMS_SQL}) using (item_id)
where sold_qty_30d > 0 and 30 * greatest(current_inventory_qty, 0) < 7 * sold_qty_30d + 30 * safety_qty
"""


def reorder_suggestions(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return items below their reorder point, with the suggested order quantity and cost."""
    recent_sales = daily_sales_between(
        spark, sf_dir, inventory.window_start(run_date), run_date
    )
    return replenishment.suggest_reorders(
        current_stock(spark, sf_dir), recent_sales, stg_items(spark, sf_dir), run_date
    )


INVENTORY_FACT_SQL = f"""
select item_id, opening_inventory_qty as openinginventory, inventory_balance_qty as inventorybalance,
       counted_inventory_qty as countedinventory, product_category_name as category, item_name as itemdesc,
       profit_per_unit_inc_vat as profit_per_unit_incvat, unit_cost as cost, unit_cost_inc_vat as costperunit_incvat,
       unit_sale_price as sale_price, product_category_id as category_id
from ({STG_INVENTORY_SQL})
order by item_id
"""


def inventory_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return inventory rows with categories and unit economics, sorted by item."""
    return inventory.stock_list(stg_inventory(spark, sf_dir))


_DEFAULT_LOOKUP_NAME = "Velmo Oat Latte Large"

INVENTORY_LOOKUP_SQL = f"""
select pos_inventory.*, itemdesc from pos_inventory join pos_items using (item_id) where itemdesc = '{_DEFAULT_LOOKUP_NAME}'
"""


def inventory_lookup(
    spark: SparkSession, sf_dir: str, name: str = _DEFAULT_LOOKUP_NAME
) -> DataFrame:
    """Return all inventory rows for items whose name exactly matches ``name``."""
    stock = read_raw(spark, sf_dir, "pos_inventory")
    items = read_raw(spark, sf_dir, "pos_items")
    return inventory.lookup_by_name(stock, items, name)


# Stock level per item and night; ``night_no`` numbers the distinct extract dates across the whole table.
NIGHTLY_STOCK_CTES = """
nights as (
    select night, row_number() over (order by night) as night_no
    from (select distinct extract_date as night from pos_inventory_nightly)
),
nightly_stock as (
    select item_id, night, night_no, sum(coalesce(inventorybalance, 0)) as stock_qty
    from pos_inventory_nightly join nights on night = extract_date
    where card_id = 11 and cardsgroup = 3 and item_id is not null
    group by all
)
"""

INVENTORY_TURNOVER_SQL = f"""
with {NIGHTLY_STOCK_CTES},
stocked as (
    select date_trunc('month', night)::date as month_start, item_id, count(*)::int as nights_present,
           sum(stock_qty)::double / count(*) as avg_stock_qty
    from nightly_stock
    group by all
),
sold as (
    select date_trunc('month', receipt_date)::date as month_start, item_id, sum(quantity) as units
    from ({SALES_LINE_ITEMS_SQL})
    group by all
)
select stocked.*, coalesce(units, 0) as sold_qty, if(avg_stock_qty > 0, sold_qty / avg_stock_qty, null) as turnover
from stocked left join sold using (month_start, item_id)
"""


def inventory_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly turnover per item as units sold divided by average nightly stock."""
    snapshots = read_raw(spark, sf_dir, "pos_inventory_nightly")
    start_date, end_date = snapshots.agg(
        month_start(F.min("extract_date")), F.last_day(F.max("extract_date"))
    ).first()
    return inventory.turnover(
        snapshots,
        sales.line_items_between(*staged_receipts(spark, sf_dir), start_date, end_date),
    )


STOCK_MOVEMENTS_SQL = f"""
with {NIGHTLY_STOCK_CTES},
steps as (
    select item_id, lag(night) over by_night as from_night, night as to_night,
           stock_qty - lag(stock_qty) over by_night as stock_change_qty
    from nightly_stock
    window by_night as (partition by item_id order by night)
)
select *, stock_change_qty + sold_qty as unexplained_qty
from (
    select steps.*, coalesce(sum(quantity), 0) as sold_qty
    from steps
    left join ({SALES_LINE_ITEMS_SQL}) sold
        on sold.item_id = steps.item_id and receipt_date > from_night and receipt_date <= to_night
    group by all
)
where unexplained_qty <> 0
"""


def stock_movements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return changes between nightly snapshots that sales don't explain, such as deliveries and shrinkage."""
    snapshots = read_raw(spark, sf_dir, "pos_inventory_nightly")
    start_date, end_date = snapshots.agg(
        F.min("extract_date"), F.max("extract_date")
    ).first()
    return inventory.unexplained_movements(
        snapshots, daily_sales_between(spark, sf_dir, start_date, end_date)
    )


STOCKOUT_SPELLS_SQL = f"""
with {NIGHTLY_STOCK_CTES},
empty_nights as (
    select *, night_no - row_number() over (partition by item_id order by night) as spell
    from nightly_stock
    where stock_qty <= 0
)
select item_id, min(night) as first_night, max(night) as last_night, count(*)::int as night_count,
       min(stock_qty) as lowest_stock_qty, max(night) = (select max(night) from nights) as is_ongoing
from empty_nights
group by item_id, spell
"""


def stockout_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per item and contiguous stockout period."""
    return stock_history.stockout_spells(
        read_raw(spark, sf_dir, "pos_inventory_nightly")
    )


STOCKOUT_LOST_SALES_SQL = f"""
with amounts as (
    select item_id, first_night, last_night,
           coalesce(sum(line_total_inc_vat) filter (first_night - receipt_date between 1 and 28), 0) as baseline_amount,
           coalesce(sum(line_total_inc_vat) filter (receipt_date between first_night + 1 and last_night), 0)
               as spell_amount
    from ({STOCKOUT_SPELLS_SQL}) left join ({SALES_LINE_ITEMS_SQL}) using (item_id)
    group by all
)
select *, (last_night - first_night)::int as days_out,
       greatest(baseline_amount / 28 * days_out - spell_amount, 0) as lost_amount
from amounts
"""


def stockout_lost_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the revenue lost during each stockout period."""
    nights = read_raw(spark, sf_dir, "pos_inventory_nightly").select(
        F.col("extract_date").alias("night")
    )
    start_date, end_date = nights.agg(
        F.date_sub(F.min("night"), replenishment.BASELINE_DAYS), F.max("night")
    ).first()
    daily_sales = daily_sales_between(spark, sf_dir, start_date, end_date)
    return replenishment.estimate_lost_sales(
        stockout_spells(spark, sf_dir), daily_sales
    )
