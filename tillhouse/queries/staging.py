"""Staging queries built directly on the raw tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import staging
from tillhouse.sources.folder import ParquetStore
from tillhouse.sources.raw import read_raw

STG_DOCUMENTS_SQL = """
select document_id,
       recordingdate::date as receipt_date,
       recordingdate::date + to_seconds(printtime) as receipt_datetime,
       strftime(timestamp '2000-01-01' + to_seconds(printtime), '%H:%M:%S') as receipt_time,
       documenttype as document_type,
       round(generaltotalincludevat, 2)::decimal(18,2) as total_amount_inc_vat,
       s__sequence as source_sequence
from pos_documents
where document_id is not null
"""


def stg_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return receipt headers with a typed date, timestamp, formatted time and rounded total."""
    return staging.documents(read_raw(spark, sf_dir, "pos_documents"))


STG_DOCUMENT_LINES_SQL = """
select document_id, item_id, details as item_name, itemsqty as quantity, totalperline_incvat as line_total_inc_vat
from pos_documentlines
where document_id is not null and item_id is not null
"""


def stg_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return line items with non-null document and item IDs, using standardized column names."""
    return staging.document_lines(read_raw(spark, sf_dir, "pos_documentlines"))


STG_RECEIPT_LINES_SQL = """
select receipt_id as document_id, paymenttype as payment_type, if(paymenttype = 3, 1, 0) as is_credit,
       creditcardtype as credit_card_type, accountnumber_moreinfo as account_number_moreinfo
from pos_receiptlines
where receipt_id is not null
"""


def stg_receipt_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return payment rows with a flag for credit payments."""
    return staging.receipt_lines(read_raw(spark, sf_dir, "pos_receiptlines"))


STG_ITEMS_SQL = """
select item_id, itemdesc as item_name, itemtype as item_type_id,
       round(costperunit, 2)::decimal(18,2) as cost_per_unit,
       round(costperunit::decimal(28,4) * 1.18, 2)::decimal(18,2) as cost_per_unit_inc_vat,
       round(price1, 2)::decimal(18,2) as sale_price,
       round(price1 - costperunit::decimal(28,4) * 1.18, 2)::decimal(18,2) as profit_per_unit_inc_vat
from pos_items
where item_id is not null
"""


def stg_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product master with unit cost, VAT-inclusive cost, price and unit profit."""
    return staging.items(read_raw(spark, sf_dir, "pos_items"))


STG_ITEM_TYPES_SQL = """
select type_id as item_type_id, typedesc as item_type_name from pos_itemtypes where type_id is not null
"""


def stg_item_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return product categories with standardized column names."""
    return staging.item_types(read_raw(spark, sf_dir, "pos_itemtypes"))


STG_EMPLOYEES_SQL = """
select emplyeenumber as employee_id, longname as employee_name from pos_employees where emplyeenumber is not null
"""


def stg_employees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return employees with standardized column names."""
    return staging.employees(read_raw(spark, sf_dir, "pos_employees"))


STG_INVENTORY_SQL = f"""
select stock.item_id, openinginventory as opening_inventory_qty, inventorybalance as inventory_balance_qty,
       countedinventory as counted_inventory_qty, items.item_type_id as product_category_id,
       item_type_name as product_category_name, item_name, cost_per_unit as unit_cost,
       cost_per_unit_inc_vat as unit_cost_inc_vat, sale_price as unit_sale_price, profit_per_unit_inc_vat
from pos_inventory stock
left join ({STG_ITEMS_SQL}) items on items.item_id = stock.item_id
left join ({STG_ITEM_TYPES_SQL}) kinds on kinds.item_type_id = items.item_type_id
where card_id = 11 and cardsgroup = 3 and stock.item_id is not null
"""


def stg_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the store's own inventory rows with product name, category and unit economics."""
    raw_df = read_raw(spark, sf_dir, "pos_inventory")
    return staging.inventory(
        raw_df, stg_items(spark, sf_dir), stg_item_types(spark, sf_dir)
    )


STG_ATTENDANCE_EVENTS_SQL = """
select emplyee_id as employee_id, longname as employee_name, datesetting::date as attendance_date,
       strftime(timestamp '2000-01-01' + to_seconds(hourtime), '%H:%M:%S') as attendance_time,
       datesetting + to_seconds(hourtime) as attendance_datetime, movementtype as movement_type,
       attendancerecordingtype as recording_type, front_office, mark, exceeded, s__sequence as source_sequence
from pos_employeesattendance
left join pos_employees on emplyeenumber = emplyee_id
where emplyee_id is not null and datesetting is not null and hourtime is not null
"""


def stg_attendance_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return time-clock punches with timestamps and employee names."""
    raw_df = read_raw(spark, sf_dir, "pos_employeesattendance")
    return staging.attendance_events(raw_df, stg_employees(spark, sf_dir))


def items_passthrough(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product master with all raw columns plus the current UTC timestamp."""
    return staging.items_passthrough(
        ParquetStore(spark, sf_dir).read("pos_items"), datetime.now(timezone.utc)
    )
