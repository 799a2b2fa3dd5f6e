"""Queries for sales line items, tickets, daily aggregates and the sales fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import sales
from tillhouse.operators.skew import estimate_partition_count
from tillhouse.queries.staging import (
    STG_DOCUMENT_LINES_SQL,
    STG_DOCUMENTS_SQL,
    stg_document_lines,
    stg_documents,
    stg_receipt_lines,
)
from tillhouse.sources.raw import read_raw

PAYMENT_CONTEXT_SQL = """
select receipt_id as document_id, min(paymenttype) as payment_type, max(if(paymenttype = 3, 1, 0)) as is_credit,
       min(creditcardtype) as credit_card_type
from pos_receiptlines
where receipt_id is not null and accountnumber_moreinfo is distinct from '2'
group by receipt_id
"""


def payment_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each receipt's valid payments into one payment type, credit flag and card type."""
    return sales.payment_context(stg_receipt_lines(spark, sf_dir))


SALES_LINE_ITEMS_SQL = f"""
select document_id, receipt_datetime, receipt_date, receipt_time as sale_time, document_type, item_id, item_name,
       quantity, line_total_inc_vat, total_amount_inc_vat as receipt_total_inc_vat, payment_type, is_credit,
       credit_card_type, if(total_amount_inc_vat < 0, 1, 0) as is_return, source_sequence
from ({STG_DOCUMENT_LINES_SQL})
join ({STG_DOCUMENTS_SQL}) using (document_id)
join ({PAYMENT_CONTEXT_SQL}) using (document_id)
"""


def sales_line_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sales line items with their receipt's date, total, payment context and return flag."""
    return sales.line_items(*staged_receipts(spark, sf_dir))


SALES_TICKETS_SQL = f"""
select document_id, receipt_date, receipt_datetime, payment_type, is_credit, credit_card_type, is_return,
       sum(line_total_inc_vat) as ticket_amount, sum(quantity) as ticket_units, count(*) as line_count
from ({SALES_LINE_ITEMS_SQL})
group by all
"""


def sales_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per sales receipt with its amount, units, line count and payment context."""
    return sales.tickets(*staged_receipts(spark, sf_dir))


DAILY_PRODUCT_SALES_SQL = f"""
select receipt_date as sale_date, item_id, sum(quantity) as sold_qty, sum(line_total_inc_vat) as net_sales_amount,
       sum(if(is_return = 1, quantity, 0)) as return_qty, count(distinct document_id) as tickets_count
from ({SALES_LINE_ITEMS_SQL})
group by all
"""


def daily_product_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate quantity, revenue, returns and tickets by item and day."""
    return sales.daily_product(
        sales_line_items(spark, sf_dir),
        estimate_partition_count(stg_document_lines(spark, sf_dir)),
    )


DAILY_STORE_SALES_SQL = f"""
select receipt_date as sale_date, sum(line_total_inc_vat) as total_sales_amount, sum(quantity) as total_units_sold,
       count(distinct document_id) as ticket_count
from ({SALES_LINE_ITEMS_SQL})
group by all
"""


def daily_store_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate store-wide revenue, units and tickets by day."""
    return sales.daily_store(sales_tickets(spark, sf_dir))


RPT_DAILY_SALES_SQL = f"""
select *, total_sales_amount::double / ticket_count as avg_ticket_amount from ({DAILY_STORE_SALES_SQL})
"""


def rpt_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the main sales report: daily revenue, units, tickets and average ticket amount."""
    return sales.daily_report(daily_store_sales(spark, sf_dir))


FCT_SALES_SQL = f"""
select md5(concat(document_id, '||', item_id, '||', receipt_date, '||', source_sequence, '||', line_total_inc_vat))
           as sales_key,
       document_id, receipt_datetime, receipt_date, item_id, quantity, line_total_inc_vat as net_sales_amount,
       receipt_total_inc_vat as gross_sales_amount, is_return, payment_type, is_credit, source_sequence
from ({SALES_LINE_ITEMS_SQL})
"""


def fct_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sales fact table: one row per line item, with a surrogate key."""
    return sales.sales_fact(sales_line_items(spark, sf_dir))


SALES_RETURNS_SQL = f"""
select document_id, item_id, sum(quantity) as return_qty, sum(line_total_inc_vat) as return_amount
from ({SALES_LINE_ITEMS_SQL})
where is_return = 1
group by all
"""


def sales_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate returned quantity and amount by return receipt and item."""
    return sales.returns(sales_line_items(spark, sf_dir))


SALES_BY_PAYMENT_ROW_SQL = """
with timed as (
    select *, lpad((printtime // 3600)::text, 2, '0') || ':' || lpad((printtime // 60 % 60)::text, 2, '0') as hhmm
    from pos_documents
)
select document_id, concat(recordingdate::date, ' ', hhmm) as receiptdatetime, recordingdate::date as receiptdate,
       hhmm as sale_time, documenttype, item_id, details as itemname, itemsqty as quantity,
       totalperline_incvat as linetotal_incvat, generaltotalincludevat as receipttotal_incvat, paymenttype,
       if(paymenttype = 3, 1, 0) as iscredit, creditcardtype, carddesc,
       if(generaltotalincludevat < 0, 1, 0) as isreturn, s__sequence as sourcedocumentsequence
from timed
join pos_documentlines using (document_id)
join pos_receiptlines on receipt_id = document_id and accountnumber_moreinfo <> '2'
left join pos_creditcardstypes using (creditcardtype)
"""


def sales_by_payment_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the denormalized extract: one row per line item and payment row, with the card name."""
    table_names = (
        "pos_documents",
        "pos_documentlines",
        "pos_receiptlines",
        "pos_creditcardstypes",
    )
    return sales.lines_by_payment_row(
        *(read_raw(spark, sf_dir, name) for name in table_names)
    )


def staged_receipts(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the staged headers, lines and payments from which all sales are computed."""
    return (
        stg_documents(spark, sf_dir),
        stg_document_lines(spark, sf_dir),
        stg_receipt_lines(spark, sf_dir),
    )


def daily_sales_between(
    spark: SparkSession, sf_dir: str, start_date: date, end_date: date
) -> DataFrame:
    """Compute ``daily_product_sales`` for a date range without reading line items outside it."""
    return sales.daily_product(
        sales.line_items_between(*staged_receipts(spark, sf_dir), start_date, end_date)
    )
