"""JDBC source and sink for a schema in a relational database, such as SQL Server or PostgreSQL."""

from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.sources.areas import TableStore

_DATE_PARTITION_COLUMN = "tillhouse_split_day"
_MAX_PARTITION_BOUND = 2**62 - 1


class JdbcSchema(TableStore):
    """The tables and views of one database schema, read and written over parallel connections.

    ``options``, including credentials, are passed to Spark's JDBC source unchanged. Each table is read
    in ``connections`` range partitions. ``split_columns`` maps a table to its partition column, which
    defaults to its first integer, decimal, date or timestamp column.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str,
        options: Mapping[str, str] | None = None,
        *,
        split_columns: Mapping[str, str] | None = None,
        connections: int = 16,
        batch_rows: int = 5_000,
    ):
        self.spark = spark
        self.url = url
        self.schema = schema
        self.split_columns = dict(split_columns or {})
        self._creating = Lock()
        self.options = {
            "url": url,
            "numPartitions": str(connections),
            "fetchsize": str(batch_rows),
            "batchsize": str(batch_rows),
            "preferTimestampNTZ": "true",
            **(options or {}),
        }

    @property
    def location(self) -> str:
        return f"{self.url}#{self.schema}"

    def relations(self) -> dict[str, str]:
        tables = self._load("INFORMATION_SCHEMA.TABLES").filter(
            F.col("table_schema") == self.schema
        )
        return dict(tables.select("table_name", "table_type").collect())

    def read(self, name: str) -> DataFrame:
        table = self._identifier(name)
        unpartitioned_df = self._load(table)
        partition_column = self.split_columns.get(name) or _find_partition_column(
            unpartitioned_df
        )
        if partition_column is None:
            return unpartitioned_df
        bounds_query = f"SELECT MIN({_quote_identifier(partition_column)}) AS low, MAX({_quote_identifier(partition_column)}) AS high FROM {table}"
        lower_bound, upper_bound = self._load(f"({bounds_query}) bounds").first()
        if lower_bound is None:
            return unpartitioned_df
        if isinstance(lower_bound, datetime):
            # Spark can't partition a JDBC read on a timestamp without time zone, so partition on its date.
            date_expr = f"CAST({_quote_identifier(partition_column)} AS DATE) AS {_quote_identifier(_DATE_PARTITION_COLUMN)}"
            subquery = f"(SELECT whole.*, {date_expr} FROM {table} whole) dated"
            return self._load_ranges(
                subquery, _DATE_PARTITION_COLUMN, lower_bound.date(), upper_bound.date()
            ).drop(_DATE_PARTITION_COLUMN)
        if isinstance(lower_bound, Decimal):
            lower_bound, upper_bound = (
                min(max(int(bound), -_MAX_PARTITION_BOUND), _MAX_PARTITION_BOUND)
                for bound in (lower_bound, upper_bound)
            )
        return self._load_ranges(table, partition_column, lower_bound, upper_bound)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        self._create_schema()
        writer = rows.write.format("jdbc").options(
            **self.options, dbtable=self._identifier(name)
        )
        writer.mode("overwrite").save()
        return self.read(name)

    def _create_schema(self) -> None:
        # Spark's JDBC writer only creates tables, so run the DDL through the reader's sessionInitStatement.
        with self._creating:
            if (
                self._load("INFORMATION_SCHEMA.SCHEMATA")
                .filter(F.col("schema_name") == self.schema)
                .isEmpty()
            ):
                statement = f"CREATE SCHEMA {_quote_identifier(self.schema)}"
                self._load(
                    "(SELECT 1 AS done) created",
                    sessionInitStatement=statement,
                    fetchsize="0",
                ).collect()

    def _load_ranges(
        self,
        table: str,
        partition_column: str,
        lower_bound: int | date,
        upper_bound: int | date,
    ) -> DataFrame:
        """Read a table in range partitions. The bounds only set the stride; out-of-range and null values are still read."""
        return self._load(
            table,
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
        )

    def _load(self, table: str, **options: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**(self.options | options), dbtable=table)
            .load()
        )

    def _identifier(self, name: str) -> str:
        return f"{_quote_identifier(self.schema)}.{_quote_identifier(name)}"


def _find_partition_column(df: DataFrame) -> str | None:
    supported_types = (
        IntegralType,
        DecimalType,
        DateType,
        TimestampType,
        TimestampNTZType,
    )
    return next(
        (
            field.name
            for field in df.schema
            if isinstance(field.dataType, supported_types)
        ),
        None,
    )


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
