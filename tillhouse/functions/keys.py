"""Surrogate key generation for the data marts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return the MD5 of the columns as strings joined by ``||``. Nulls become empty strings and keep separators."""
    string_cols = [F.coalesce(as_column(col).cast("string"), F.lit("")) for col in cols]
    return F.md5(F.concat_ws("||", *string_cols))
