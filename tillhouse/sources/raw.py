"""Schemas and readers for the raw point-of-sale tables. Misspelt column names match the source system."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources import files
from tillhouse.sources.areas import TableStore
from tillhouse.sources.folder import ParquetStore

_STOCK_COLUMNS = (
    "item_id bigint, openinginventory decimal(18,3), inventorybalance decimal(18,3),"
    " countedinventory decimal(18,3), card_id int, cardsgroup int"
)

RAW_SCHEMAS = {
    "pos_cash_receipts": "receipt_id bigint, register_id bigint, business_date date, cash_amount decimal(18,2)",
    "pos_creditcardstypes": "creditcardtype bigint, carddesc string",
    "pos_dailypossum": "closing_no bigint, register_id bigint, business_date date, cash_amount decimal(18,2)",
    "pos_document_feed": "record_no bigint, extract_date date, document_id bigint, payload string",
    "pos_documentlines": (
        "document_id bigint, item_id bigint, details string, itemsqty decimal(18,3),"
        " totalperline_incvat decimal(18,2)"
    ),
    "pos_documents": (
        "document_id bigint, recordingdate timestamp_ntz, printtime int, documenttype int,"
        " generaltotalincludevat decimal(18,4), s__sequence bigint"
    ),
    "pos_employees": "emplyeenumber bigint, longname string",
    "pos_employeesattendance": (
        "emplyee_id bigint, datesetting timestamp_ntz, hourtime int, movementtype int,"
        " attendancerecordingtype int, front_office int, mark int, exceeded int, s__sequence bigint"
    ),
    "pos_fact_attendance_event": (
        "employee_id bigint, employee_name string, movementtype int, attendancedatetime timestamp_ntz,"
        " sourcesequence bigint"
    ),
    "pos_inventory": _STOCK_COLUMNS,
    "pos_inventory_nightly": f"extract_date date, {_STOCK_COLUMNS}",
    "pos_items": "item_id bigint, itemdesc string, itemtype bigint, costperunit decimal(18,4), price1 decimal(18,4)",
    "pos_itemtypes": "type_id bigint, typedesc string",
    "pos_receiptlines": "receipt_id bigint, paymenttype int, creditcardtype bigint, accountnumber_moreinfo string",
    "pos_split_payments": "receipt_id bigint, paymenttype int, amount decimal(18,2)",
}

# Feed tables are appended nightly, and register tables are maintained by the registers. The warehouse is built from the rest.
FEED_TABLES = ("pos_document_feed", "pos_inventory_nightly")
REGISTER_TABLES = ("pos_cash_receipts", "pos_dailypossum", "pos_split_payments")
EXTRACT_TABLES = tuple(
    name for name in RAW_SCHEMAS if name not in FEED_TABLES + REGISTER_TABLES
)


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Lazily read a raw Parquet table that matches its declared schema, without triggering a Spark job.

    Raises ``ValueError`` if a declared column is missing, since Spark would silently fill it with nulls.
    """
    path = ParquetStore(spark, raw_dir).find(name)
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
    actual_columns = files.read_parquet_column_names(spark, path)
    if actual_columns and (
        missing_columns := [
            column
            for column in df.columns
            if column not in map(str.lower, actual_columns)
        ]
    ):
        raise ValueError(f"{name} lacks {', '.join(missing_columns)}")
    return df


def read_conformed(store: TableStore, name: str) -> DataFrame:
    """Read a raw table with its source schema and cast it to its declared schema.

    Jobs that write results use this reader to accept database-specific numeric and date types.
    A column missing from the source fails the job.
    """
    df = store.read(name)
    expected_dtypes = [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(RAW_SCHEMAS[name])
    ]
    if df.dtypes == expected_dtypes:
        return df
    return df.select(
        *(F.col(column).cast(dtype).alias(column) for column, dtype in expected_dtypes)
    )


def filter_by_delivery_date(
    feed: DataFrame, start_date: date | None, end_date: date | None = None
) -> DataFrame:
    """Filter a feed to an inclusive ``extract_date`` range.

    ``start_date`` alone selects that single date. If neither date is given, all rows are returned.
    """
    if start_date is None:
        return (
            feed if end_date is None else feed.filter(F.col("extract_date") <= end_date)
        )
    return feed.filter(
        F.col("extract_date").between(start_date, end_date or start_date)
    )


def stream_raw(
    spark: SparkSession, inbox: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream a raw table's incoming Parquet files, at most ``max_files`` per micro-batch."""
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(ParquetStore(spark, inbox).find(name))
