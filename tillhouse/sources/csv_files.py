"""Spreadsheet-compatible CSV exports that round-trip without data loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting, preserving leading and trailing whitespace. A null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, the parser defaults this to the NUL character and strips it from strings.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files aren't splittable, so keep each file within a spreadsheet's row limit.
ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV part files, each with a header row, and read the export back."""
    rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).mode(
        "overwrite"
    ).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with the given schema, failing on malformed records."""
    # The parser returns the null marker for empty fields. A unique marker keeps "" distinct from null.
    null_marker = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.option("nullValue", null_marker).csv(path)
