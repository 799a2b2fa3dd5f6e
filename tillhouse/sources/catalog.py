"""Table store backed by a schema in the session's catalog."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.areas import BASE_TABLE, VIEW, TableStore, TableNotFoundError


class CatalogSchema(TableStore):
    """The tables and views of one schema in the current Spark catalog."""

    def __init__(self, spark: SparkSession, schema: str):
        self.spark = spark
        self.schema = schema

    @property
    def location(self) -> str:
        return f"catalog:{self.schema.lower()}"

    def relations(self) -> dict[str, str]:
        if not self.spark.catalog.databaseExists(_quote_identifier(self.schema)):
            return {}
        views = self._show("VIEWS")
        return {
            name: VIEW if name in views else BASE_TABLE
            for name in self._show("TABLES") | views
        }

    def read(self, name: str) -> DataFrame:
        if not self.spark.catalog.tableExists(self._identifier(name)):
            raise TableNotFoundError(f"no table {name} in schema {self.schema}")
        return self.spark.table(self._identifier(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.schema)}")
        df.write.mode("overwrite").saveAsTable(self._identifier(name))
        return self.read(name)

    def _show(self, object_type: str) -> set[str]:
        rows = self.spark.sql(
            f"SHOW {object_type} IN {_quote_identifier(self.schema)}"
        ).collect()
        return {name for _, name, is_temporary in rows if not is_temporary}

    def _identifier(self, name: str) -> str:
        return f"{_quote_identifier(self.schema)}.{_quote_identifier(name)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
