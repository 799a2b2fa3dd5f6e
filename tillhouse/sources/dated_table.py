"""Date-partitioned Parquet tables that support overwriting or appending to individual partitions."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from tillhouse.functions import isin_null_safe
from tillhouse.operators.differences import compare_row_counts
from tillhouse.session import map_concurrently
from tillhouse.sources import files
from tillhouse.sources.folder import (
    NULL_PARTITION,
    PARTITION_COLUMN,
    ParquetStore,
    rebalance_by_period,
    create_table_writer,
    with_partition_column,
)

# The date or integer that identifies a partition; None represents the null partition.
PartitionValue = date | int | None


class DatePartitionedTable:
    """A table in the ``folder`` store, partitioned by the date expression ``partition_expr``.

    Data is standard partitioned Parquet that any tool can read. Concurrent writers are not supported. Only
    partition values are collected to the driver, and the date range bounds their number. Files are sorted by
    the columns in ``order`` to enable data skipping for filters on those columns.
    """

    _PERIOD_TYPE = DateType()
    _parse_period = staticmethod(date.fromisoformat)

    def __init__(
        self,
        folder: ParquetStore,
        name: str,
        partition_expr: Column,
        order: Sequence[str] = (),
    ):
        self.spark = folder.spark
        self.folder = folder
        self.name = name
        self.period = partition_expr
        self._order = order
        self._path = folder.path(name)
        self._revised_rows = f"{self._path}/_revision/rows"
        self._revision_note = f"{self._path}/_revision/unpublished.json"
        self._backlog_note = f"{self._path}/_revision/backlog.json"
        self._remark_note = f"{self._path}/_revision/remark.json"
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has been written or has a pending revision."""
        return self.folder.has(self.name) or bool(self._unpublished())

    def periods(self) -> set[PartitionValue]:
        """Return the values of the existing partitions."""
        return self._parse_partitions(files.list_visible_names(self.spark, self._path))

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the table, pruning the scan to ``partitions`` if given."""
        if self._schema is None:
            self._schema = self.folder.read(self.name).schema
        read_schema = StructType(
            [*self._schema, StructField(PARTITION_COLUMN, self._PERIOD_TYPE)]
        )
        df = self.spark.read.schema(read_schema).parquet(self._path)
        return (
            df
            if partitions is None
            else df.filter(isin_null_safe(F.col(PARTITION_COLUMN), partitions))
        ).drop(PARTITION_COLUMN)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df`` and return the stored table."""
        self._schema = df.schema
        return self.folder.replace(
            self.name, self._sorted(rebalance_by_period(df, self.period))
        )

    def replace_periods(
        self, df: DataFrame, partitions: Collection[PartitionValue]
    ) -> None:
        """Overwrite ``partitions`` with the matching rows of ``df``, which must be derived from other tables."""
        df = df.filter(isin_null_safe(self.period, partitions))
        if self.exists():
            self._overwrite(rebalance_by_period(df, self.period), partitions)
        else:
            self.replace(df)

    def revise(
        self, df: DataFrame, partitions: Collection[PartitionValue], remark: Any = None
    ) -> set[PartitionValue]:
        """Overwrite ``partitions`` with ``df``, which is derived from this table, and return all changed partitions.

        Rows for other partitions are appended, so one outlying date doesn't force a month's rewrite. The data is
        written once to a staging directory, then its files are moved into the table. ``recover`` completes an
        interrupted commit, so the data and ``remark``, a small JSON metadata value, take effect together.
        """
        return self._revise(rebalance_by_period(df, self.period), partitions, remark)

    def upsert(
        self, df: DataFrame, key_col: str, partitions: Collection[PartitionValue]
    ) -> set[PartitionValue]:
        """Upsert ``df`` on ``key_col``. All existing rows with matching keys must be in ``partitions``."""
        return self._swap(df.select(key_col), df, partitions)

    def replace_keys(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        pruning_filter: Column,
        partitions: Collection[PartitionValue] | None = None,
        ignore_cols: Collection[str] = (),
    ) -> set[PartitionValue]:
        """Replace the rows matching ``keys_df`` with ``df``, searching only ``partitions`` if given.

        ``pruning_filter`` narrows the scan and must hold for every matching row. Only partitions where the old
        and new rows differ, excluding ``ignore_cols``, are written, so a rerun modifies no files.
        """
        self.recover()
        existing_df = (
            self.read(partitions)
            .filter(pruning_filter)
            .join(keys_df, keys_df.columns, "left_semi")
        )
        grouped_counts = compare_row_counts(existing_df, df, ignore_cols).groupBy(
            self.period
        )
        partition_flags_df = grouped_counts.agg(
            F.expr("any(times_before != times_after)"), F.expr("any(times_before > 0)")
        )
        changed_partitions = {
            partition: has_existing_rows
            for partition, has_changes, has_existing_rows in partition_flags_df.collect()
            if has_changes
        }
        if not changed_partitions:
            return set()
        return self._swap(
            keys_df,
            df.filter(isin_null_safe(self.period, changed_partitions)),
            list(filter(changed_partitions.get, changed_partitions)),
        )

    def remark(self) -> Any:
        """Return the most recently committed ``remark`` metadata, or None if there is none."""
        return files.read_json(self.spark, self._remark_note)

    def recover(self) -> None:
        """Commit the pending revision, if any. Jobs that revise the table must call this first."""
        if manifest := self._unpublished():
            self._publish(manifest)

    def backlog(self) -> set[PartitionValue]:
        """Return the partitions revised since the last full overwrite or ``clear_backlog`` call."""
        return self._parse_partitions(
            files.read_json(self.spark, self._backlog_note) or ()
        )

    def clear_backlog(self) -> None:
        """Record that downstream tables are up to date with this table's revisions."""
        files.write_json(self.spark, self._backlog_note, [])

    def _unpublished(self) -> dict | None:
        return files.read_json(self.spark, self._revision_note)

    def _swap(
        self, keys_df: DataFrame, df: DataFrame, partitions: Collection[PartitionValue]
    ) -> set[PartitionValue]:
        # Retained rows are most of the data. They span few partitions and don't need a shuffle by partition value.
        retained_df = with_partition_column(
            self.read(partitions).join(keys_df, keys_df.columns, "left_anti"),
            self.period,
        )
        return self._revise(
            rebalance_by_period(df, self.period).unionByName(retained_df), partitions
        )

    def _revise(
        self, df: DataFrame, partitions: Collection[PartitionValue], remark: Any = None
    ) -> set[PartitionValue]:
        if self._unpublished():
            raise RuntimeError(f"recover {self.name} before reading it for a revision")
        create_table_writer(self._sorted(df)).partitionBy(PARTITION_COLUMN).parquet(
            self._revised_rows
        )
        staged_names = files.list_visible_names(self.spark, self._revised_rows)
        changed_partitions = self._parse_partitions(staged_names).union(partitions)
        if changed_partitions:
            manifest = {
                "to_empty": _format_partition_names(partitions),
                "saved": staged_names,
                "backlog": _format_partition_names(changed_partitions | self.backlog()),
                "schema": df.schema.jsonValue(),
                "remark": remark,
            }
            files.write_json(self.spark, self._revision_note, manifest)
            self._publish(manifest)
        return changed_partitions

    def _publish(self, manifest: dict) -> None:
        # Once file moves have started, a retry must not truncate the target partitions again.
        move_marker_path = f"{self._revised_rows}/_moving.json"
        if not files.exists(self.spark, move_marker_path):
            self._empty(StructType.fromJson(manifest["schema"]), manifest["to_empty"])
            files.write_json(self.spark, move_marker_path, True)
        for partition_name in manifest["saved"]:
            files.move_files(
                self.spark,
                f"{self._revised_rows}/{partition_name}",
                f"{self._path}/{partition_name}",
            )
        if manifest["remark"] is not None:
            files.write_json(self.spark, self._remark_note, manifest["remark"])
        files.write_json(self.spark, self._backlog_note, manifest["backlog"])
        files.write_json(self.spark, self._revision_note, None)

    def _overwrite(self, df: DataFrame, partitions: Collection[PartitionValue]) -> None:
        old_file_by_partition = {
            name: files.find_first_visible_path(self.spark, f"{self._path}/{name}")
            for name in _format_partition_names(partitions)
        }
        writer = create_table_writer(self._sorted(df)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(PARTITION_COLUMN).parquet(self._path)
        # Dynamic partition overwrite skips partitions that receive no rows, leaving their old files in place.
        self._empty(
            df.schema,
            [
                name
                for name, file in old_file_by_partition.items()
                if file and files.exists(self.spark, file)
            ],
        )

    def _empty(self, schema: StructType, partition_names: Iterable[str]) -> None:
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in schema
            if field.name != PARTITION_COLUMN
        ]
        empty_df = self.spark.range(0, numPartitions=1).select(columns)
        paths = [f"{self._path}/{name}" for name in partition_names]
        map_concurrently(
            self.spark,
            lambda path: empty_df.write.mode("overwrite").parquet(path),
            paths,
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return (
            df.sortWithinPartitions(PARTITION_COLUMN, *self._order)
            if self._order
            else df
        )

    def _parse_partitions(self, names: Iterable[str]) -> set[PartitionValue]:
        values = (name.removeprefix(f"{PARTITION_COLUMN}=") for name in names)
        return {
            None if value == NULL_PARTITION else self._parse_period(value)
            for value in values
        }


class IntegerPartitionedTable(DatePartitionedTable):
    """A variant of ``DatePartitionedTable`` with integer partition values."""

    _PERIOD_TYPE = IntegerType()
    _parse_period = int


def collect_partition_values(
    df: DataFrame, partition_expr: Column
) -> set[PartitionValue]:
    """Collect the distinct values of ``partition_expr`` in ``df``."""
    return {row[0] for row in df.select(partition_expr).distinct().collect()}


def _format_partition_names(partitions: Iterable[PartitionValue]) -> list[str]:
    return sorted(
        f"{PARTITION_COLUMN}={NULL_PARTITION if partition is None else partition}"
        for partition in partitions
    )
