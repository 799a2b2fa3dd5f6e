"""Approximate distinct counts and quantiles using mergeable sketches."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName
from tillhouse.functions.clock import month_start
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.reports import category_month_grain
from tillhouse.operators.skew import skew_aware_dimension_join

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
_LOG2_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

_PERCENTILES = (50, 90, 99)


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(column, _LOG2_REGISTERS)


def daily_category_summaries(
    sales_lines: DataFrame, items: DataFrame, hot_item_ids: Collection = ()
) -> DataFrame:
    """Compute the line count and distinct ticket and item sketches per day and category.

    ``hot_item_ids`` are the items with too many lines for one task, as returned by ``skew.find_hot_keys``.
    """
    dated_lines = sales_lines.filter(F.col("receipt_date").isNotNull())
    return (
        skew_aware_dimension_join(
            dated_lines,
            items.select("item_id", "item_type_id"),
            "item_id",
            hot_item_ids,
            "document_id",
        )
        .groupBy(F.col("receipt_date").alias("sale_date"), "item_type_id")
        .agg(
            F.count("*").alias("line_count"),
            distinct_sketch("document_id").alias("ticket_sketch"),
            distinct_sketch("item_id").alias("item_sketch"),
        )
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct tickets and items per category and month, per category, per month and overall."""
    merge_aggs = [
        F.sum("line_count").alias("line_count"),
        F.hll_union_agg("ticket_sketch").alias("ticket_sketch"),
        F.hll_union_agg("item_sketch").alias("item_sketch"),
    ]
    # Pre-aggregate days into months so the cube replicates about 30x fewer sketches.
    return (
        summaries.groupBy("item_type_id", month_start("sale_date").alias("month_start"))
        .agg(*merge_aggs)
        .cube("item_type_id", "month_start")
        .agg(category_month_grain().alias("grain"), *merge_aggs)
        .select(
            "grain",
            "item_type_id",
            "month_start",
            "line_count",
            F.hll_sketch_estimate("ticket_sketch").alias("approx_tickets"),
            F.hll_sketch_estimate("item_sketch").alias("approx_items"),
        )
    )


def ticket_quantiles(tickets: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile ticket amounts per month, excluding returns."""
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    return (
        tickets.filter(F.col("receipt_date").isNotNull() & (F.col("is_return") == 0))
        .groupBy(month_start("receipt_date").alias("month_start"))
        .agg(
            F.count("*").alias("ticket_count"),
            F.percentile_approx(
                zero_if_null("ticket_amount"), quantiles, _QUANTILE_ACCURACY
            ).alias("amounts"),
        )
        .withColumns(
            {
                f"p{percentile}_amount": F.col("amounts")[i]
                for i, percentile in enumerate(_PERCENTILES)
            }
        )
        .drop("amounts")
    )
