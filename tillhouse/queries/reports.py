"""Management reports on sales, products and payments."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import reports, seasonality
from tillhouse.queries.sales import (
    SALES_LINE_ITEMS_SQL,
    daily_store_sales,
    sales_line_items,
    sales_tickets,
)
from tillhouse.queries.staging import STG_ITEMS_SQL, stg_items
from tillhouse.queries.workforce import WORKFORCE_SHIFTS_SQL, workforce_shifts
from tillhouse.sources.raw import read_raw

# Sales line items with their month; null amounts and quantities are coalesced to 0.
_SOLD_CTE = f"""
sold as (
    select *, date_trunc('month', receipt_date)::date as month_start,
           coalesce(line_total_inc_vat, 0) as amount, coalesce(quantity, 0) as units
    from ({SALES_LINE_ITEMS_SQL})
)
"""

WEEKLY_SALES_SQL = f"""
with {_SOLD_CTE},
weeks as (
    select receipt_date - dayofweek(receipt_date)::int as week_start_date, sum(amount) as total_sales_amount,
           sum(units) as total_units_sold, count(distinct document_id) as ticket_count,
           count(distinct receipt_date)::int as trading_days
    from sold
    where receipt_date is not null
    group by all
)
select this.*, this.total_sales_amount - prior.total_sales_amount as sales_change
from weeks this left join weeks prior on prior.week_start_date = this.week_start_date - 7
"""


def weekly_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly revenue, units and tickets, with the week-over-week revenue change."""
    return reports.weekly_sales(daily_store_sales(spark, sf_dir))


MONTHLY_SALES_SQL = f"""
with {_SOLD_CTE},
months as (
    select month_start, sum(amount) as total_sales_amount, sum(units) as total_units_sold,
           count(distinct document_id) as ticket_count
    from sold
    where receipt_date is not null
    group by all
),
bases as (select month_start, total_sales_amount as base from months where total_sales_amount > 0)
select months.*, (total_sales_amount - last_month.base)::double / last_month.base as month_growth,
       (total_sales_amount - last_year.base)::double / last_year.base as year_growth,
       sum(total_sales_amount) over (partition by year(months.month_start) order by months.month_start)
           as year_to_date_amount
from months
left join bases last_month on last_month.month_start = months.month_start - interval 1 month
left join bases last_year on last_year.month_start = months.month_start - interval 1 year
"""


def monthly_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly revenue, units and tickets, with month-over-month and year-over-year growth."""
    return reports.monthly_sales(daily_store_sales(spark, sf_dir))


DAILY_SALES_TREND_SQL = f"""
with {_SOLD_CTE},
span as (select unnest(generate_series(min(receipt_date), max(receipt_date), interval 1 day))::date as d from sold),
days as (select d, coalesce(sum(amount), 0) as amount from span left join sold on receipt_date = d group by d)
select this.d as sale_date, this.amount as sales_amount,
       (sum(past.amount) filter (this.d - past.d < 7))::double / 7 as avg_7d,
       (sum(past.amount) filter (this.d - past.d < 28))::double / 28 as avg_28d,
       sum(past.amount) filter (this.d - past.d < day(this.d)) as month_to_date_amount,
       sum(past.amount) filter (this.d - past.d = 364) as last_year_amount
from days this join days past on past.d between this.d - 364 and this.d
group by all
"""


def daily_sales_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily revenue with moving averages and the revenue on the same weekday a year earlier."""
    return reports.daily_trend(daily_store_sales(spark, sf_dir))


UNUSUAL_SALES_DAYS_SQL = f"""
with {_SOLD_CTE},
days as (select receipt_date as d, count(distinct document_id) as tickets, sum(amount) as total from sold group by all),
calendar as (select unnest(generate_series(min(d), max(d), interval 1 day))::date as d from days),
every_day as (
    select d, coalesce(tickets, 0) as tickets, coalesce(total, 0) as total from calendar left join days using (d)
),
compared as (
    select this.d as sale_date, this.tickets as ticket_count, this.total as sales_amount,
           median(past.tickets) as usual_tickets, median(past.total::double) as usual_amount, count(*) as weeks_compared
    from every_day this join days past on this.d - past.d in (7, 14, 21, 28, 35, 42, 49, 56)
    group by all
)
select *, case when ticket_count = 0 then 'no_sales'
               when ticket_count * 1.5 < usual_tickets then 'few_tickets'
               when ticket_count > usual_tickets * 1.5 then 'many_tickets'
               when sales_amount::double * 1.5 < usual_amount then 'low_revenue'
               when sales_amount > usual_amount * 1.5 then 'high_revenue' end as finding
from compared
where weeks_compared >= 4 and finding is not null
"""


def unusual_sales_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return days with tickets or revenue far from the weekday median, e.g. due to a truncated or missing extract."""
    return seasonality.detect_anomalous_days(daily_store_sales(spark, sf_dir))


CATEGORY_SEASONALITY_SQL = f"""
with {_SOLD_CTE},
placed as (
    select itemtype as item_type_id, receipt_date, amount, unnest(['weekday', 'month']) as cycle,
           unnest([dayofweek(receipt_date), month(receipt_date)])::int as "position"
    from sold left join pos_items using (item_id)
    where receipt_date is not null
),
seasons as (select cycle, "position", count(distinct receipt_date) as trading_days from placed group by all),
average_days as (
    select item_type_id as category, sum(amount)::double / (select count(distinct receipt_date) from sold) as average
    from placed
    where cycle = 'month'
    group by item_type_id
)
select category as item_type_id, season.cycle, season."position", season.trading_days,
       coalesce(sum(amount), 0) as sales_amount,
       if(average > 0, sales_amount::double / season.trading_days / average, null) as seasonal_index
from (select *, unnest((select list(seasons) from seasons)) as season from average_days)
left join placed on item_type_id is not distinct from category
    and placed.cycle = season.cycle and placed."position" = season."position"
group by category, season, average
"""


def category_seasonality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each category's weekday and monthly seasonal indexes relative to its average daily revenue."""
    return seasonality.category_indexes(
        sales_line_items(spark, sf_dir), stg_items(spark, sf_dir)
    )


PEAK_HOURS_SQL = f"""
with {_SOLD_CTE},
hours as (
    select dayofweek(receipt_datetime)::int as day_of_week_number, hour(receipt_datetime)::int as hour_of_day,
           count(distinct document_id) as ticket_count, sum(amount) as sales_amount
    from sold
    where receipt_datetime is not null
    group by all
)
select *, (row_number() over (partition by day_of_week_number order by ticket_count desc, hour_of_day))::int
              as rank_in_day
from hours
"""


def peak_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tickets and revenue by weekday and hour, ranked by ticket count within each weekday."""
    return reports.peak_hours(sales_tickets(spark, sf_dir))


BEST_SELLERS_SQL = f"""
with {_SOLD_CTE},
totals as (select item_id, sum(units) as sold_qty, sum(amount) as net_sales_amount from sold group by all)
select (row_number() over (order by sold_qty desc, item_id))::int as sales_rank, item_id, itemdesc as item_name,
       sold_qty, net_sales_amount
from totals left join pos_items using (item_id)
qualify sales_rank <= 20
"""


def best_sellers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 items by units sold."""
    return reports.best_sellers(
        sales_line_items(spark, sf_dir), stg_items(spark, sf_dir)
    )


PRODUCT_REVENUE_CLASSES_SQL = f"""
with {_SOLD_CTE},
earning as (select item_id, sum(amount) as net_sales_amount from sold group by all having sum(amount) > 0),
ranked as (
    select *, row_number() over by_revenue as revenue_rank, sum(net_sales_amount) over by_revenue as so_far,
           sum(net_sales_amount) over () as total
    from earning
    window by_revenue as (order by net_sales_amount desc, item_id)
)
select item_id, net_sales_amount, revenue_rank, so_far::double / total as cumulative_share,
       case when so_far - net_sales_amount < 0.80 * total then 'A'
            when so_far - net_sales_amount < 0.95 * total then 'B' else 'C' end as revenue_class
from ranked
"""


def product_revenue_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank items with positive net revenue and assign ABC classes by cumulative revenue share."""
    return reports.revenue_classes(sales_line_items(spark, sf_dir))


PRODUCT_RETURN_RATES_SQL = f"""
with {_SOLD_CTE}
select item_id, sum(units * (1 - is_return)) as bought_qty, sum(abs(units) * is_return) as returned_qty,
       sum(abs(amount) * is_return) as refunded_amount, sum(is_return)::bigint as returned_lines,
       if(bought_qty > 0, returned_qty::double / bought_qty, null) as return_rate
from sold
group by item_id
having returned_lines > 0
"""


def product_return_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the return rate of each returned item to help identify defective products."""
    return reports.return_rates(sales_line_items(spark, sf_dir))


MONTHLY_EXECUTIVE_SUMMARY_SQL = f"""
with {_SOLD_CTE},
trade as (
    select month_start, sum(amount) as net, sum(amount * is_return) as returned, count(distinct document_id) as tickets,
           count(distinct document_id) filter (is_credit = 1) as on_credit, count(distinct item_id) as items
    from sold
    where month_start is not null
    group by all
),
leaders as (
    select month_start, first(item_id order by amount desc, item_id) as top_item_id
    from (select month_start, item_id, sum(amount) as amount from sold group by all)
    group by all
),
labour as (
    select date_trunc('month', shiftdate)::date as month_start, sum(shiftdurationhours) as hours,
           count(distinct employee_id) as people
    from ({WORKFORCE_SHIFTS_SQL})
    where shiftdate is not null
    group by all
)
select month_start, coalesce(net, 0) as net_sales_amount, coalesce(returned, 0) as return_amount,
       coalesce(tickets, 0) as ticket_count, coalesce(on_credit, 0) as credit_tickets, coalesce(items, 0) as items_sold,
       coalesce(hours, 0) as hours_worked, coalesce(people, 0) as active_employees, top_item_id,
       net_sales_amount::double / nullif(hours_worked, 0) as sales_per_hour
from trade join leaders using (month_start) full join labour using (month_start)
"""


def monthly_executive_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per month summarizing sales, returns, credit usage, the top item and labour."""
    return reports.executive_summary(
        sales_line_items(spark, sf_dir), workforce_shifts(spark, sf_dir)
    )


CATEGORY_MARGIN_SQL = f"""
with {_SOLD_CTE},
lines as (
    select item_type_id, month_start, amount,
           if(line_total_inc_vat is null, null, quantity::decimal(28,3) * cost_per_unit_inc_vat) as cost
    from sold left join ({STG_ITEMS_SQL}) using (item_id)
)
select case grouping(item_type_id, month_start) when 0 then 'category_month' when 1 then 'category' else 'total' end
           as grain,
       item_type_id, month_start, sum(amount) as sales_amount, round(coalesce(sum(cost), 0), 2) as cost_amount,
       sum(if(cost is null, 0, amount)) - cost_amount as gross_profit, count(*) - count(cost) as uncosted_lines
from lines
group by rollup (item_type_id, month_start)
having count(*) > 0
"""


def category_margin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue, cost and gross profit per category and month, with subtotals and a grand total."""
    return reports.category_margin(
        sales_line_items(spark, sf_dir), stg_items(spark, sf_dir)
    )


PAYMENT_MIX_SQL = f"""
with {_SOLD_CTE},
mix as (
    select month_start, payment_type, credit_card_type, count(distinct document_id) as ticket_count,
           count(distinct document_id) filter (is_credit = 1) as credit_tickets, sum(amount) as sales_amount
    from sold
    where month_start is not null
    group by all
)
select month_start, payment_type, credit_card_type,
       (select min(carddesc) from pos_creditcardstypes where creditcardtype = credit_card_type) as card_name,
       ticket_count, credit_tickets, sales_amount,
       ticket_count / sum(ticket_count) over (partition by month_start) as ticket_share
from mix
"""


def payment_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly tickets and revenue by payment type and card brand."""
    return reports.payment_mix(
        sales_tickets(spark, sf_dir), read_raw(spark, sf_dir, "pos_creditcardstypes")
    )
