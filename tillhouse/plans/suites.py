"""Data quality test suites for the raw tables and warehouse models."""

from tillhouse import settings
from tillhouse.operators.quality import AcceptedValues, NotNull, Relationship, Unique


def _not_null(table: str, *columns: str) -> list[NotNull]:
    return [NotNull(table, column) for column in columns]


SOURCE_NOT_NULL = (
    *_not_null("pos_items", "item_id"),
    *_not_null("pos_documents", "document_id", "recordingdate"),
    *_not_null("pos_documentlines", "document_id", "item_id"),
    *_not_null("pos_receiptlines", "receipt_id"),
    *_not_null("pos_inventory", "item_id"),
    *_not_null("pos_employeesattendance", "emplyee_id", "datesetting", "hourtime"),
)

SOURCE_KEYS = (Unique("pos_items", "item_id"), Unique("pos_documents", "document_id"))

SOURCE_RELATIONSHIPS = (
    Relationship("pos_documentlines", "document_id", "pos_documents", "document_id"),
    Relationship("pos_documentlines", "item_id", "pos_items", "item_id"),
    Relationship("pos_receiptlines", "receipt_id", "pos_documents", "document_id"),
    Relationship("pos_inventory", "item_id", "pos_items", "item_id"),
)

SOURCE_SUITE = (*SOURCE_NOT_NULL, *SOURCE_KEYS, *SOURCE_RELATIONSHIPS)

MODEL_FLAGS = (
    AcceptedValues("stg_receipt_lines", "is_credit", (0, 1)),
    AcceptedValues("sales_line_items", "is_credit", (0, 1)),
    AcceptedValues("sales_line_items", "is_return", (0, 1)),
)

MODEL_SUITE = (
    *_not_null("stg_documents", "document_id", "receipt_date"),
    *_not_null("stg_document_lines", "document_id", "item_id"),
    *_not_null("stg_receipt_lines", "document_id"),
    *_not_null("stg_items", "item_id"),
    *_not_null("stg_inventory", "item_id"),
    *_not_null("stg_item_types", "item_type_id"),
    *_not_null("stg_employees", "employee_id"),
    *_not_null(
        "stg_attendance_events", "employee_id", "attendance_date", "attendance_datetime"
    ),
    *_not_null("sales_line_items", "document_id", "receipt_date", "item_id"),
    *_not_null("daily_product_sales", "sale_date", "item_id"),
    *_not_null("daily_store_sales", "sale_date"),
    *_not_null("workforce_shifts", "employee_id", "shiftdate"),
    *_not_null("dim_date", "date_actual"),
    *_not_null("fct_sales", "sales_key", "receipt_date", "item_id"),
    *_not_null("rpt_daily_sales", "sale_date"),
    Unique("stg_items", "item_id"),
    Unique("dim_date", "date_actual"),
    *MODEL_FLAGS,
)

EXTENDED_SUITE = (
    *_not_null("current_stock", "item_id"),
    *_not_null("product_velocity", "item_id"),
    *_not_null("stock_health", "item_id"),
    *_not_null("sales_returns", "document_id", "item_id"),
    *_not_null("attendance_events_clean", "employee_id", "attendance_datetime"),
    *_not_null("daily_employee_hours", "shift_date", "employee_id"),
    *_not_null("dim_product", "item_id"),
    *_not_null("dim_employee", "employee_id"),
    *_not_null("fct_inventory_snapshot", "snapshot_date", "item_id"),
    *_not_null("fct_employee_shift", "employee_id", "shift_date"),
    *_not_null("rpt_product_velocity", "item_id"),
    *_not_null("rpt_inventory_risk", "item_id"),
    *_not_null("rpt_employee_productivity", "employee_id", "shift_date"),
)

# Not in the nightly suites: checks for duplicate keys that cause join fan-out, and codes that shift pairing ignores.
MONITORED_KEYS = (
    Unique("pos_employees", "emplyeenumber"),
    Unique("pos_itemtypes", "type_id"),
    Unique("pos_creditcardstypes", "creditcardtype"),
    Unique("fct_sales", "sales_key"),
)

MONITORED_CODES = (
    AcceptedValues("pos_employeesattendance", "movementtype", settings.PUNCH_CODES),
    AcceptedValues("pos_fact_attendance_event", "movementtype", settings.PUNCH_CODES),
)
