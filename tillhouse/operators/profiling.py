"""Source data profiling: table row counts, column statistics and freshness checks."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import named_column
from tillhouse.functions.clock import to_calendar_date
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators import union_by_name
from tillhouse.operators.sketches import distinct_sketch


def table_volumes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact row count of each table, ranked in descending order."""
    row_count = F.count("*").alias("row_count")
    counts = [
        df.agg(F.lit(name).alias("table_name"), row_count)
        for name, df in tables.items()
    ]
    # An unpartitioned window is safe here because there is only one row per table.
    rank_window = Window.orderBy(F.desc("row_count"), "table_name")
    return union_by_name(*counts).withColumn(
        "size_rank", F.row_number().over(rank_window)
    )


def preview(df: DataFrame, sort_key: str, num_rows: int = 5) -> DataFrame:
    """Return the rows with the smallest keys. Unlike an unordered limit, this is deterministic across runs."""
    return df.orderBy(F.asc_nulls_last(sort_key)).limit(num_rows)


def fingerprint(df: DataFrame) -> DataFrame:
    """Compute the ``row_count`` and a ``checksum`` of all values, independent of row order and partitioning."""
    columns = [named_column(name) for name in df.columns]
    # xxhash64 skips nulls, so also hash a null flag per column to capture their positions.
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns))
    return df.agg(
        F.count("*").alias("row_count"),
        F.sum(row_hash.cast("decimal(38,0)")).alias("checksum"),
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column, scanning each table once."""
    profiles = [
        df.agg(F.array(*map(_column_summary, df.columns)).alias("columns")).select(
            F.lit(name).alias("table_name"), "columns"
        )
        for name, df in tables.items()
    ]
    return union_by_name(*profiles).select("table_name", F.inline("columns"))


def _column_summary(name: str) -> Column:
    column = named_column(name)
    # Hash the values first, because HLL sketches support few data types and ignore empty strings.
    sketch = distinct_sketch(F.when(column.isNotNull(), F.xxhash64(column)))
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        (F.count("*") - F.count(column)).alias("null_count"),
        F.hll_sketch_estimate(sketch).alias("approx_distinct"),
    )


def freshness(
    tables: Mapping[str, tuple[DataFrame, str]],
    check_date: date,
    lookback_days: int = 30,
    max_age_days: int = 1,
) -> DataFrame:
    """Report the latest date in each table's date column, its age and the number of recent days with no rows.

    Rows dated after ``check_date`` are treated as clock errors and never count towards freshness.
    """
    day = F.col("day")
    is_recent = day.between(
        check_date - timedelta(days=lookback_days), check_date - timedelta(days=1)
    )
    metrics = [
        F.max(F.when(day <= check_date, day)).alias("latest_date"),
        zero_if_null(F.sum(F.when(day > check_date, F.col("count")))).alias(
            "future_rows"
        ),
        zero_if_null(F.sum(F.when(day.isNull(), F.col("count")))).alias("undated_rows"),
        (lookback_days - F.count_if(is_recent)).cast("int").alias("missing_days"),
    ]
    summaries = [
        df.groupBy(to_calendar_date(date_column).alias("day"))
        .count()
        .agg(F.lit(name).alias("table_name"), *metrics)
        for name, (df, date_column) in tables.items()
    ]
    age_days = F.datediff(F.lit(check_date), "latest_date")
    return union_by_name(*summaries).select(
        "table_name",
        "latest_date",
        age_days.alias("age_days"),
        "future_rows",
        "undated_rows",
        "missing_days",
        F.when(age_days <= max_age_days, "fresh").otherwise("stale").alias("status"),
    )
