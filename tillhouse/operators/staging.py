"""Staging layer: standardise raw column names and types, and drop rows with null keys.

Duplicates and implausible values are kept. The data quality checks are responsible for detecting them.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import settings
from tillhouse.functions.clock import (
    to_calendar_date,
    start_of_day,
    add_seconds,
    format_time_of_day,
    timestamp_ntz_literal,
)
from tillhouse.functions.numbers import flag, round_money
from tillhouse.operators.skew import adaptive_skew_join


def documents(raw: DataFrame) -> DataFrame:
    """Stage receipt headers with their business date, print time and total rounded to cents."""
    return raw.filter(F.col("document_id").isNotNull()).select(
        "document_id",
        to_calendar_date("recordingdate").alias("receipt_date"),
        add_seconds(start_of_day("recordingdate"), "printtime").alias(
            "receipt_datetime"
        ),
        format_time_of_day("printtime").alias("receipt_time"),
        F.col("documenttype").alias("document_type"),
        round_money("generaltotalincludevat").alias("total_amount_inc_vat"),
        F.col("s__sequence").alias("source_sequence"),
    )


def document_lines(raw: DataFrame) -> DataFrame:
    """Stage receipt lines that have both a document ID and an item ID."""
    return raw.filter(
        F.col("document_id").isNotNull() & F.col("item_id").isNotNull()
    ).select(
        "document_id",
        "item_id",
        F.col("details").alias("item_name"),
        F.col("itemsqty").alias("quantity"),
        F.col("totalperline_incvat").alias("line_total_inc_vat"),
    )


def receipt_lines(raw: DataFrame) -> DataFrame:
    """Stage payment rows and flag credit payments."""
    return raw.filter(F.col("receipt_id").isNotNull()).select(
        F.col("receipt_id").alias("document_id"),
        F.col("paymenttype").alias("payment_type"),
        flag(F.col("paymenttype") == settings.CREDIT_PAYMENT).alias("is_credit"),
        F.col("creditcardtype").alias("credit_card_type"),
        F.col("accountnumber_moreinfo").alias("account_number_moreinfo"),
    )


def items(raw: DataFrame, vat_factor: Decimal = settings.VAT_FACTOR) -> DataFrame:
    """Stage the product master with unit economics, rounding each metric once from unrounded inputs."""
    cost_inc_vat = F.col("costperunit") * F.lit(vat_factor)
    return raw.filter(F.col("item_id").isNotNull()).select(
        "item_id",
        F.col("itemdesc").alias("item_name"),
        F.col("itemtype").alias("item_type_id"),
        round_money("costperunit").alias("cost_per_unit"),
        round_money(cost_inc_vat).alias("cost_per_unit_inc_vat"),
        round_money("price1").alias("sale_price"),
        round_money(F.col("price1") - cost_inc_vat).alias("profit_per_unit_inc_vat"),
    )


def items_passthrough(raw: DataFrame, loaded_at: datetime) -> DataFrame:
    """Stage the product master with all source columns unchanged, plus the audit columns."""
    return with_audit_columns(
        raw.filter(F.col("item_id").isNotNull()), "items_passthrough", loaded_at
    )


def item_types(raw: DataFrame) -> DataFrame:
    """Stage product categories."""
    return raw.filter(F.col("type_id").isNotNull()).select(
        F.col("type_id").alias("item_type_id"),
        F.col("typedesc").alias("item_type_name"),
    )


def employees(raw: DataFrame) -> DataFrame:
    """Stage employee IDs and names."""
    return raw.filter(F.col("emplyeenumber").isNotNull()).select(
        F.col("emplyeenumber").alias("employee_id"),
        F.col("longname").alias("employee_name"),
    )


def own_stock_rows(
    raw: DataFrame,
    card: int = settings.OWN_STOCK_CARD,
    group: int = settings.OWN_STOCK_GROUP,
) -> DataFrame:
    """Filter raw stock to rows that have an item ID and belong to the shop's own account."""
    return raw.filter(
        (F.col("card_id") == card)
        & (F.col("cardsgroup") == group)
        & F.col("item_id").isNotNull()
    )


def inventory(
    raw: DataFrame,
    staged_items: DataFrame,
    staged_item_types: DataFrame,
    card: int = settings.OWN_STOCK_CARD,
    group: int = settings.OWN_STOCK_GROUP,
) -> DataFrame:
    """Enrich the shop's own stock rows with product, category and unit economics.

    Duplicate categories cause join fan-out, so stock totals are computed from ``own_stock_rows`` instead.
    """
    products = staged_items.join(staged_item_types, "item_type_id", "left")
    return adaptive_skew_join(
        own_stock_rows(raw, card, group), products, "item_id", "left"
    ).select(
        "item_id",
        F.col("openinginventory").alias("opening_inventory_qty"),
        F.col("inventorybalance").alias("inventory_balance_qty"),
        F.col("countedinventory").alias("counted_inventory_qty"),
        F.col("item_type_id").alias("product_category_id"),
        F.col("item_type_name").alias("product_category_name"),
        "item_name",
        F.col("cost_per_unit").alias("unit_cost"),
        F.col("cost_per_unit_inc_vat").alias("unit_cost_inc_vat"),
        F.col("sale_price").alias("unit_sale_price"),
        "profit_per_unit_inc_vat",
    )


def clock_punches(raw: DataFrame) -> DataFrame:
    """Stage time-clock punches that have an employee ID, a date and a time.

    Unlike for receipts, any time component in the date column is included in the timestamp.
    """
    is_complete = (
        F.col("emplyee_id").isNotNull()
        & F.col("datesetting").isNotNull()
        & F.col("hourtime").isNotNull()
    )
    return raw.filter(is_complete).select(
        F.col("emplyee_id").alias("employee_id"),
        to_calendar_date("datesetting").alias("attendance_date"),
        format_time_of_day("hourtime").alias("attendance_time"),
        add_seconds("datesetting", "hourtime").alias("attendance_datetime"),
        F.col("movementtype").alias("movement_type"),
        F.col("attendancerecordingtype").alias("recording_type"),
        "front_office",
        "mark",
        "exceeded",
        F.col("s__sequence").alias("source_sequence"),
    )


def attendance_events(raw: DataFrame, staged_employees: DataFrame) -> DataFrame:
    """Join employee names to punches. Duplicate IDs in ``staged_employees`` produce duplicate punches."""
    punches = clock_punches(raw)
    detail_cols = [column for column in punches.columns if column != "employee_id"]
    return punches.join(staged_employees, "employee_id", "left").select(
        "employee_id", "employee_name", *detail_cols
    )


def with_audit_columns(
    df: DataFrame, model_name: str, loaded_at: datetime
) -> DataFrame:
    """Add audit columns for the load timestamp and model name."""
    return df.withColumns(
        {
            "loaded_at": timestamp_ntz_literal(loaded_at),
            "source_relation": F.lit(model_name),
        }
    )
