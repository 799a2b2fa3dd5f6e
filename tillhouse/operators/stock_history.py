"""Derive stockout periods and SCD Type 2 stock history from nightly stock extracts.

Nights are consecutive if they are adjacent among the delivered extracts. An entirely missing extract
does not break a run, but an item that is absent from a delivered extract has its run ended.
"""

import json
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillhouse.operators.inventory import nightly_stock


def stockout_spells(raw_extracts: DataFrame) -> DataFrame:
    """Return each maximal run of consecutive nights on which an item had zero or negative stock."""
    stockout_nights = single_night_versions(raw_extracts).filter(
        F.col("stock_qty") <= 0
    )
    return (
        _group_consecutive_versions(stockout_nights, unchanged=F.lit(True))
        .agg(
            F.max("valid_from").alias("last_night"),
            F.count("*").cast("int").alias("night_count"),
            F.min("stock_qty").alias("lowest_stock_qty"),
            F.bool_or(F.col("valid_to").isNull()).alias("is_ongoing"),
        )
        .withColumnRenamed("run_start", "first_night")
    )


def single_night_versions(raw_extracts: DataFrame) -> DataFrame:
    """Build one stock version per item and night, valid until the next extract. The latest night is open-ended."""
    # One row per night, which keeps the unpartitioned window and the broadcast small.
    extract_dates = raw_extracts.select(F.col("extract_date").alias("night")).distinct()
    extract_dates = extract_dates.withColumn(
        "valid_to", F.lead("night").over(Window.orderBy("night"))
    )
    return (
        nightly_stock(raw_extracts)
        .join(F.broadcast(extract_dates), "night")
        .select("item_id", F.col("night").alias("valid_from"), "valid_to", "stock_qty")
    )


def merge_consecutive_versions(versions: DataFrame) -> DataFrame:
    """Merge each item's contiguous versions that have the same stock quantity."""
    return (
        _group_consecutive_versions(versions, unchanged=F.col("stock_qty"))
        .agg(
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.min("stock_qty").alias("stock_qty"),
        )
        .withColumnRenamed("run_start", "valid_from")
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def insert_nights(
    versions: DataFrame,
    raw_extracts: DataFrame,
    batch_dates: Collection[date],
    all_dates: Sequence[date],
) -> DataFrame:
    """Upsert the extracts for ``batch_dates`` into ``versions``. ``all_dates`` lists every extract date, sorted."""
    next_dates = dict(zip(all_dates, [*all_dates[1:], None]))
    # Existing versions remain valid for each range of dates outside the batch, so clip them to those ranges.
    runs = [
        list(run)
        for in_batch, run in groupby(all_dates, batch_dates.__contains__)
        if not in_batch
    ]
    retained_periods = _periods((run[0], next_dates[run[-1]]) for run in runs)
    retained_versions = (
        versions.select("*", F.inline(retained_periods))
        .selectExpr(
            "item_id",
            "greatest(valid_from, start) valid_from",
            "least(valid_to, end) valid_to",
            "stock_qty",
        )
        .filter("valid_to is null or valid_from < valid_to")
    )
    valid_to = F.map_from_entries(
        _periods((night, next_dates[night]) for night in batch_dates)
    )[F.col("night")]
    new_versions = nightly_stock(raw_extracts).select(
        "item_id", "night", valid_to, "stock_qty"
    )
    return merge_consecutive_versions(retained_versions.union(new_versions))


def _periods(bounds: Iterable[tuple[date, date | None]]) -> Column:
    periods_json = json.dumps(
        [{"start": start, "end": end} for start, end in bounds], default=str
    )
    return F.from_json(F.lit(periods_json), "array<struct<start: date, end: date>>")


def _group_consecutive_versions(versions: DataFrame, unchanged: Column) -> GroupedData:
    """Group versions by item and ``run_start`` (gaps and islands). A gap or a change in ``unchanged`` starts a run."""
    item_window = Window.partitionBy("item_id").orderBy("valid_from")
    is_contiguous = F.lag("valid_to").over(item_window) == F.col("valid_from")
    is_same_run = is_contiguous & (F.lag(unchanged).over(item_window) == unchanged)
    return (
        versions.withColumn(
            "run_start", F.when(is_same_run, None).otherwise(F.col("valid_from"))
        )
        .withColumn("run_start", F.max("run_start").over(item_window))
        .groupBy("item_id", "run_start")
    )
