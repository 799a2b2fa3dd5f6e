"""Exact money and quantity arithmetic, ratios and flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"
QUANTITY_TOTAL = "decimal(38,3)"
HOURS = "decimal(18,2)"
HOURS_TOTAL = "decimal(38,2)"


def round_money(col: ColumnOrName) -> Column:
    """Round a decimal to cents, with ties rounded away from zero."""
    return as_column(col).cast(MONEY)


def zero_if_null(col: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(col, F.lit(0))


def sum_money(col: ColumnOrName) -> Column:
    """Sum monetary amounts, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(col)).cast(MONEY_TOTAL)


def sum_quantity(col: ColumnOrName) -> Column:
    """Sum quantities, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(col)).cast(QUANTITY_TOTAL)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
