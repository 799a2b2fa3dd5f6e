"""Declarative data quality checks, the rows or values that fail them, and a suite runner."""

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators import union_by_name
from tillhouse.operators.skew import aggregate_groups, estimate_partition_count
from tillhouse.session import summarize_error, create_report_df, map_concurrently
from tillhouse.sources.areas import TableReader
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

REPORT_COLUMNS = "table_name string, column_name string, test_name string, failures bigint, status string, error string"


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on a single column."""

    table: str
    column: str
    name: ClassVar[str]

    def labels(self) -> list[Column]:
        """Return literal columns identifying the checked table and column."""
        return [
            F.lit(self.table).alias("table_name"),
            F.lit(self.column).alias("column_name"),
        ]

    @abstractmethod
    def failing_rows(self, read_table: TableReader) -> DataFrame:
        """Return the failing rows with all their columns."""


@dataclass(frozen=True)
class NotNull(Check):
    """Reports one failure per row in which the column is null."""

    name = "not_null"

    def failing_rows(self, read_table: TableReader) -> DataFrame:
        return read_table(self.table).filter(F.col(self.column).isNull())


@dataclass(frozen=True)
class ValueCheck(Check):
    """Base class for checks on distinct non-null values, which are pre-aggregated to avoid skew."""

    @abstractmethod
    def failing_values(self, read_table: TableReader) -> DataFrame:
        """Return each failing ``value`` with its ``row_count``."""

    def failing_rows(self, read_table: TableReader) -> DataFrame:
        # Materialize first so Spark can broadcast a small result, or split skewed partitions otherwise.
        invalid_values = materialize(
            self.failing_values(read_table).select(F.col("value").alias(self.column)),
            "failing-values",
        )
        return read_table(self.table).join(invalid_values, self.column, "left_semi")

    def failure_count(self) -> Column:
        """Return the aggregate over ``failing_values`` that the suite reports as the failure count."""
        return F.count("*")

    def _values(self, read_table: TableReader) -> DataFrame:
        return (
            read_table(self.table)
            .select(F.col(self.column).alias("value"))
            .filter("value is not null")
        )


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Reports one failure per duplicated value.

    Key columns have high cardinality, so values are counted in partitions of bounded size. Estimating the
    partition count scans the column twice more, which is cheap for a materialized table.
    """

    name = "unique"

    def failing_values(self, read_table: TableReader) -> DataFrame:
        values = self._values(read_table)
        return aggregate_groups(
            values, ["value"], _value_counts, estimate_partition_count(values)
        ).filter(F.col("row_count") > 1)


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Reports one failure per distinct value not in ``accepted``."""

    accepted: tuple
    name = "accepted_values"

    def failing_values(self, read_table: TableReader) -> DataFrame:
        return _value_counts(self._values(read_table)).filter(
            ~F.col("value").isin(*self.accepted)
        )


@dataclass(frozen=True)
class Relationship(ValueCheck):
    """Checks referential integrity, reporting one failure per row whose value is missing from the parent column."""

    parent_table: str
    parent_column: str
    name = "relationships"

    def failing_values(self, read_table: TableReader) -> DataFrame:
        # Union and aggregate instead of joining: Spark would push a join below the aggregation, and IDs
        # compress so well that it would underestimate the table's size and broadcast millions of them.
        parent_keys = read_table(self.parent_table).select(
            F.col(self.parent_column).alias("value"), F.lit(1).alias("parent")
        )
        return (
            union_by_name(self._values(read_table), parent_keys)
            .groupBy("value")
            .agg(F.count("*").alias("row_count"), F.count("parent").alias("parents"))
            .filter("parents = 0")
            .drop("parents")
        )

    def failure_count(self) -> Column:
        return zero_if_null(F.sum("row_count"))


def failing_values(
    checks: Sequence[ValueCheck], read_table: TableReader, value_type: str
) -> DataFrame:
    """Union the failing values of several checks, cast to a common type."""
    value = F.col("value").cast(value_type)
    return union_by_name(
        *(
            check.failing_values(read_table).select(*check.labels(), value, "row_count")
            for check in checks
        )
    )


def run_suite(
    spark: SparkSession, checks: Sequence[Check], read_table: TableReader
) -> DataFrame:
    """Run all checks and report each as ``pass`` or ``fail``, or as ``error`` if it couldn't be run.

    A table's not-null checks share one scan, and every other check is a separate Spark action. The actions
    run concurrently and independently, so an error in one table affects only its own results.
    """
    check_groups: dict[object, list[Check]] = defaultdict(list)
    for check in checks:
        check_groups[check.table if isinstance(check, NotNull) else check].append(check)

    def run_group(group: list[Check]) -> dict[Check, tuple]:
        try:
            counts = _count_failures(group, read_table)
        except Exception as error:
            log.exception("could not test %s", group[0].table)
            return dict.fromkeys(group, (None, "error", summarize_error(error)))
        return {
            check: (count, "fail" if count else "pass", None)
            for check, count in zip(group, counts)
        }

    results = {
        c: result
        for group_results in map_concurrently(spark, run_group, check_groups.values())
        for c, result in group_results.items()
    }
    return create_report_df(
        spark,
        [(c.table, c.column, c.name, *results[c]) for c in checks],
        REPORT_COLUMNS,
    )


def _value_counts(values: DataFrame) -> DataFrame:
    return values.groupBy("value").agg(F.count("*").alias("row_count"))


def _count_failures(checks: Sequence[Check], read_table: TableReader) -> Sequence[int]:
    first_check = checks[0]
    if isinstance(first_check, ValueCheck):
        return (
            first_check.failing_values(read_table)
            .agg(first_check.failure_count())
            .first()
        )
    return (
        read_table(first_check.table)
        .agg(*(F.count_if(F.col(check.column).isNull()) for check in checks))
        .first()
    )
