"""Key range filters for data skipping when reading a few keys from a large table.

Receipt and employee IDs are assigned sequentially, and the stored tables are sorted by those IDs. Filtering
on the ranges that cover the requested keys therefore lets Parquet's min/max statistics skip most historical data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of buckets of adjacent key values to collect to the driver.
_MAX_CELLS = 20_000


def build_key_range_filter(df: DataFrame, key: str, max_ranges: int = 32) -> Column:
    """Build a predicate matching every non-null integer ``key`` in ``df``, with few false positives.

    The closest ranges are merged until at most ``max_ranges`` remain, so the limit never drops a key.
    Triggers a Spark job.
    """
    keys = df.select(key).dropna()
    for shift_bits in range(4, 64, 8):
        buckets = keys.groupBy(F.shiftright(F.col(key).cast("long"), shift_bits)).agg(
            F.min(key), F.max(key)
        )
        bounds = sorted(bucket[1:] for bucket in buckets.take(_MAX_CELLS + 1))
        if len(bounds) <= _MAX_CELLS:
            break
    if not bounds:
        return F.lit(False)
    widest_gaps = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = [0, *sorted(widest_gaps[: max_ranges - 1]), len(bounds)]
    return F.expr(
        _ranges_predicate_sql(
            key,
            [
                (bounds[start][0], bounds[end - 1][1])
                for start, end in zip(splits, splits[1:])
            ],
        )
    )


def _ranges_predicate_sql(key: str, ranges: list[tuple[int, int]]) -> str:
    if len(ranges) == 1:
        return f"(`{key}` >= bigint('{ranges[0][0]}') and `{key}` <= bigint('{ranges[0][1]}'))"
    return f"({_ranges_predicate_sql(key, ranges[: len(ranges) // 2])} or {_ranges_predicate_sql(key, ranges[len(ranges) // 2 :])})"
