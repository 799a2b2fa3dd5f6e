"""Business transformations: functions that take DataFrames and return a DataFrame.

Most are lazy and only build a query plan. Those that detect hot keys, iterate or fit a model run Spark jobs when called.
"""

from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
