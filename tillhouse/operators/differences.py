"""Row-level diffs between two versions of a table, compared as multisets."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import named_column
from tillhouse.operators.skew import aggregate_groups, estimate_partition_count


def compare_row_counts(
    before: DataFrame, after: DataFrame, ignore_columns: Collection[str] = ()
) -> DataFrame:
    """Count each distinct row's occurrences as ``times_before`` and ``times_after``, excluding ``ignore_columns``.

    The comparison is null-safe. It needs one shuffle, with duplicate rows partially aggregated beforehand.
    """
    return _count_by_side(_union_with_side_flag(before, after, ignore_columns))


def compare_stored_row_counts(
    before: DataFrame, after: DataFrame, ignore_columns: Collection[str] = ()
) -> DataFrame:
    """Compare two stored tables like ``compare_row_counts``, but with bounded task sizes. Triggers Spark jobs."""
    both = _union_with_side_flag(before, after, ignore_columns)
    return aggregate_groups(
        both, _comparison_columns(both), _count_by_side, estimate_partition_count(both)
    )


def _union_with_side_flag(
    before: DataFrame, after: DataFrame, ignore_columns: Collection[str]
) -> DataFrame:
    before = before.drop(*ignore_columns)
    after = after.drop(*ignore_columns)
    return before.withColumn("_is_before", F.lit(True)).unionByName(
        after.withColumn("_is_before", F.lit(False))
    )


def _comparison_columns(both: DataFrame) -> list[Column]:
    return [named_column(name) for name in both.columns if name != "_is_before"]


def _count_by_side(both: DataFrame) -> DataFrame:
    return both.groupBy(*_comparison_columns(both)).agg(
        F.count_if("_is_before").alias("times_before"),
        F.count_if(~F.col("_is_before")).alias("times_after"),
    )
