"""Column expressions shared by the operators. All use built-in Spark functions, with no Python UDFs."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-in functions accept."""
    return F.col(col) if isinstance(col, str) else col


def named_column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def isin_null_safe(col: ColumnOrName, values: Collection) -> Column:
    """Apply a null-safe ``isin``: None in ``values`` matches null, and the result is never null."""
    column = as_column(col)
    is_listed = column.isin(sorted(value for value in values if value is not None))
    return (
        column.isNull() | is_listed
        if None in values
        else column.isNotNull() & is_listed
    )
