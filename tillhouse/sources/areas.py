"""Common interface for table storage backends."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import create_report_df, map_concurrently

BASE_TABLE = "BASE TABLE"
VIEW = "VIEW"

# Reads a table by name.
TableReader = Callable[[str], DataFrame]


class TableNotFoundError(LookupError):
    """Raised when a table does not exist or its last write did not complete."""


class TableStore(ABC):
    """A collection of named tables: a Parquet directory, a catalog schema or a database schema."""

    spark: SparkSession

    @property
    @abstractmethod
    def location(self) -> str:
        """Canonical identifier, equal for stores that point to the same location."""

    @abstractmethod
    def relations(self) -> dict[str, str]:
        """Map each relation name in the store to its type, ``BASE_TABLE`` or ``VIEW``."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read all rows of a table or view."""

    @abstractmethod
    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, creating the store if needed, and return the stored table."""

    def table_names(self) -> list[str]:
        """Return the sorted base table names, excluding views."""
        return sorted(
            name
            for name, table_type in self.relations().items()
            if table_type == BASE_TABLE
        )

    def read_all(self, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """Read the named tables (all base tables by default), each with its actual stored schema."""
        names = self.table_names() if names is None else names
        return dict(zip(names, map_concurrently(self.spark, self.read, names)))


def list_relations(store: TableStore) -> DataFrame:
    """List the store's tables and views, numbered in order of type and then name."""
    sorted_relations = sorted(
        (table_type, name) for name, table_type in store.relations().items()
    )
    rows = [
        (name, table_type, position)
        for position, (table_type, name) in enumerate(sorted_relations, start=1)
    ]
    return create_report_df(
        store.spark, rows, "table_name string, table_type string, list_position int"
    )
