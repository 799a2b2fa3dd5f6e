"""Joins, aggregations, sorts and window operations that stay parallel under data skew.

For inputs read directly from a table, sampling detects hot keys cheaply, and only those keys get
special handling. For inputs that are expensive to recompute, use ``adaptive_skew_join`` instead.
"""

import math
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, isin_null_safe
from tillhouse.functions.numbers import zero_if_null
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize

# Approximate row count at which a key is hot and gets split across tasks. The session config can override it.
HOT_KEY_ROWS = 100_000
HOT_KEY_SETTING = "spark.tillhouse.hotKeyRows"

# Caps the hot key list and the data broadcast for it. Any key past the cap holds under 1/10,000 of
# the rows and takes the regular path, which gives the same result.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the threshold, enough to estimate its size to within about 10%.
_SAMPLED_ROWS = 100

# Spark sizes tasks by compressed bytes, but narrow rows need many times that space once sorted or grouped.
# Large tables are therefore repartitioned to about this many rows per task. The session config can override it.
TASK_ROWS = 400_000
TASK_ROWS_SETTING = "spark.tillhouse.taskRows"


def find_hot_keys(df: DataFrame, key: str) -> set:
    """Return the values of ``key``, including null, with too many rows for one task. Triggers a Spark job.

    Sampling only selects each key's execution path. Every row is still processed, so results are unaffected.
    """
    threshold = int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    sample_threshold = min(_SAMPLED_ROWS, threshold)
    key_counts = (
        df.select(key).sample(sample_threshold / threshold, seed=0).groupBy(key).count()
    )
    return {
        row[0]
        for row in key_counts.filter(F.col("count") >= sample_threshold)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    }


def estimate_partition_count(df: DataFrame) -> int | None:
    """Return a partition count rounded up to a multiple of the cores, or None if one suffices. Triggers a Spark job."""
    spark = df.sparkSession
    min_partitions = df.count() / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(min_partitions / cores) * cores if min_partitions > 1 else None


def repartition_by_key(df: DataFrame, key: str, tasks: int | None) -> DataFrame:
    """Repartition by ``key`` into ``tasks`` partitions, or return ``df`` unchanged if ``tasks`` is None."""
    return df if tasks is None else df.repartition(tasks, key)


def aggregate_groups(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    aggregate: Callable[[DataFrame], DataFrame],
    tasks: int | None,
) -> DataFrame:
    """Apply ``aggregate``, which groups by ``keys``, over ``tasks`` partitions. If None, Spark picks the partitioning.

    When most groups are tiny, map-side aggregation saves little and holds a whole input partition in
    memory. Only hot keys are therefore pre-aggregated; all other rows are shuffled unaggregated.
    """
    if tasks is None:
        return aggregate(df)
    group_hash = F.xxhash64(*keys)
    hot_keys = find_hot_keys(df.select(group_hash.alias("group")), "group")
    if not hot_keys:
        return aggregate(df.repartition(tasks, *keys))
    is_hot = isin_null_safe(group_hash, hot_keys)
    return aggregate(df.filter(~is_hot).repartition(tasks, *keys)).union(
        aggregate(df.filter(is_hot))
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join two large tables, where ``lookup_df`` has at most one row per key.

    A side already partitioned by the join key is not reshuffled. Rows with hot keys skip the shuffle
    entirely: their few lookup rows are broadcast. ``how`` must be ``inner`` or ``left``.
    If the lookup was partitioned with ``repartition_by_key``, pass the same ``tasks`` value.
    """
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return repartition_by_key(df, key, tasks).join(
            lookup_df.hint("merge"), key, how
        )
    is_hot = isin_null_safe(key, hot_keys)
    non_hot_df = repartition_by_key(df.filter(~is_hot), key, tasks).join(
        lookup_df.hint("merge"), key, how
    )
    return non_hot_df.union(
        df.filter(is_hot).join(F.broadcast(lookup_df.filter(is_hot)), key, how)
    )


def salted_join(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Inner-join large tables, any of which may have duplicate join keys.

    Each hot key is salted in the first table where it is hot, and its rows in the other tables
    are replicated to every salt bucket.
    """
    spark = tables[0].sparkSession
    tables = [df.filter(F.col(key).isNotNull()) for df in tables]
    hot_key_sets = map_concurrently(spark, lambda df: find_hot_keys(df, key), tables)
    num_salts = 4 * spark.sparkContext.defaultParallelism

    def add_salt(index: int, df: DataFrame) -> DataFrame:
        row_salt = F.pmod(F.hash(*df.columns, F.spark_partition_id()), F.lit(num_salts))
        salts = (
            F.when(
                isin_null_safe(
                    key, hot_key_sets[index].difference(*hot_key_sets[:index])
                ),
                F.array(row_salt),
            )
            .when(
                isin_null_safe(key, set().union(*hot_key_sets)),
                F.sequence(F.lit(0), F.lit(num_salts - 1)),
            )
            .otherwise(F.array(F.lit(0)))
        )
        return df.withColumn("_salt", F.explode(salts))

    join_keys = [key]
    if any(hot_key_sets):
        tables, join_keys = [
            add_salt(*indexed_table) for indexed_table in enumerate(tables)
        ], [key, "_salt"]
    return reduce(
        lambda left, right: left.join(right.hint("merge"), join_keys), tables
    ).drop("_salt")


def skew_aware_dimension_join(
    df: DataFrame, dim_df: DataFrame, key: str, hot_keys: Collection, salt_by: str
) -> DataFrame:
    """Left-join a dimension of any size using precomputed ``hot_keys``, so ``df`` is evaluated only once.

    Spark broadcasts the dimension if it is small. Otherwise, salting on the ``salt_by`` column spreads
    each hot key across tasks, and its dimension rows are replicated to every salt bucket.
    """
    if not hot_keys:
        return df.join(dim_df, key, "left")
    num_salts = 4 * df.sparkSession.sparkContext.defaultParallelism
    is_hot = isin_null_safe(key, hot_keys)
    salted_df = df.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.hash(salt_by), F.lit(num_salts))).otherwise(0)
    )
    replicated_df = dim_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def adaptive_skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a single key so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and no downstream
    operator relies on the join's partitioning. This fails when the lookup was just grouped by the key,
    or the result is about to be. Joining on the bitwise complement of the key (or its hex string for
    binary keys) gives the same rows under a partitioning unique to the join, which meets both conditions.
    """
    lookup_df = lookup_df.withColumnRenamed(key, "_lookup_key")
    encode_key = F.hex if dict(df.dtypes)[key] == "binary" else F.bitwise_not
    return df.join(lookup_df, encode_key(key) == encode_key("_lookup_key"), how).drop(
        "_lookup_key"
    )


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort by ``key``. The extra sort columns only serve to spread a hot key across partitions."""
    return df.orderBy(key, F.xxhash64(*df.columns), F.spark_partition_id())


def with_adjacent_rows(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add ``previous`` and ``next`` structs holding the lag and lead rows within each non-null key.

    Rows are sorted ascending by ``order``, nulls last. Non-hot keys use a single window. Hot keys are
    range-partitioned and processed in parallel, even when all their rows are duplicates.
    """
    df = df.filter(F.col(key).isNotNull())
    hot_keys = find_hot_keys(df, key)
    is_hot = isin_null_safe(key, hot_keys)
    row = F.struct(*df.columns)
    sort_cols = [F.asc_nulls_last(column) for column in order]
    key_window = Window.partitionBy(key).orderBy(*sort_cols)
    adjacent_cols = {
        "previous": F.lag(row).over(key_window),
        "next": F.lead(row).over(key_window),
    }
    non_hot_df = df.filter(~is_hot).withColumns(adjacent_cols)
    return (
        non_hot_df.unionByName(
            _adjacent_rows_by_range(df.filter(is_hot), key, sort_cols, row)
        )
        if hot_keys
        else non_hot_df
    )


def _adjacent_rows_by_range(
    df: DataFrame, key: str, sort_cols: Sequence[Column], row: Column
) -> DataFrame:
    # The input partition ID separates duplicates and, unlike a random salt, is stable across task retries.
    partitioned_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(key, *sort_cols, "_origin")
        .withColumn("_range", F.spark_partition_id())
    )
    range_window = Window.partitionBy(key, "_range").orderBy(*sort_cols)
    adjacent_df = partitioned_df.withColumns(
        {
            "previous": F.lag(row).over(range_window),
            "next": F.lead(row).over(range_window),
            "_position": F.row_number().over(range_window),
        }
    )
    # Only the first and last row of each range still lack a neighbour, so only they share a per-key window.
    is_interior = F.col("previous").isNotNull() & F.col("next").isNotNull()
    boundary_window = Window.partitionBy(
        key, F.when(is_interior, F.col("_range"))
    ).orderBy("_range", "_position")
    return adjacent_df.select(
        *df.columns,
        F.coalesce("previous", F.lag(row).over(boundary_window)).alias("previous"),
        F.coalesce("next", F.lead(row).over(boundary_window)).alias("next"),
    )


def with_running_total(df: DataFrame, order: Sequence[Column], value: str) -> DataFrame:
    """Add a 1-based ``position`` and the ``running_total`` and ``grand_total`` of ``value`` over all rows.

    Rows are range-partitioned by ``order``, summed in parallel, then offset by the totals of preceding
    partitions. Range boundaries are sampled, so the partitioned data is materialized once for both uses.
    """
    partitioned_df = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")

    # One row per shuffle partition, which keeps the unpartitioned windows and the broadcast small.
    partition_totals = partitioned_df.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.sum(value).alias("_sum")
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_totals.select(
        "_range",
        zero_if_null(F.sum("_rows").over(preceding_window)).alias("_rows_before"),
        zero_if_null(F.sum("_sum").over(preceding_window)).alias("_sum_before"),
        F.sum("_sum").over(full_window).alias("grand_total"),
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(F.broadcast(offsets), "_range").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(running_window)).alias("position"),
        (F.col("_sum_before") + zero_if_null(F.sum(value).over(running_window))).alias(
            "running_total"
        ),
        "grand_total",
    )
