"""Table addressing: optional catalog, schema and table name.

Missing or empty parts are dropped and the rest joined with dots, catalog first. A
session with only the built-in catalog cannot create one catalog per environment
(``CREATE CATALOG`` is not available for the session catalog), so an environment
catalog that the session does not know is folded into the schema name as a prefix:
``lake_dev`` + ``silver`` becomes schema ``lake_dev__silver``. Each part is
backtick-quoted when the name is used in SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

BUILTIN_CATALOG = "spark_catalog"


def _quote(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


def catalog_is_registered(spark: SparkSession, catalog: str) -> bool:
    if catalog == BUILTIN_CATALOG:
        return True
    return spark.conf.get(f"spark.sql.catalog.{catalog}", None) is not None


@dataclass(frozen=True)
class TableName:
    """A table's address. ``catalog`` may be None or empty."""

    table: str
    schema: str | None = None
    catalog: str | None = None

    def __post_init__(self):
        if not self.table:
            raise ValueError("a table name is required")

    @property
    def dotted(self) -> str:
        """The name as written by users: present parts joined with dots."""
        return ".".join(p for p in (self.catalog, self.schema, self.table) if p)

    def parts(self, spark: SparkSession) -> list[str]:
        """Name parts as the session resolves them."""
        catalog, schema = self.catalog or None, self.schema or None
        if catalog and not catalog_is_registered(spark, catalog):
            schema = f"{catalog}__{schema}" if schema else catalog
            catalog = None
        return [p for p in (catalog, schema, self.table) if p]

    def sql(self, spark: SparkSession) -> str:
        """Quoted multipart identifier for SQL text."""
        return ".".join(_quote(p) for p in self.parts(spark))

    def schema_parts(self, spark: SparkSession) -> list[str]:
        return self.parts(spark)[:-1]

    def schema_sql(self, spark: SparkSession) -> str | None:
        parts = self.schema_parts(spark)
        return ".".join(_quote(p) for p in parts) if parts else None

    def with_table(self, table: str) -> "TableName":
        return TableName(table, self.schema, self.catalog)


@dataclass(frozen=True)
class Environment:
    """One deployment environment (dev, test, prod): a catalog or schema prefix.

    ``tag`` further separates concurrent runs that share a catalog, such as tests.
    """

    catalog: str | None = None
    tag: str | None = None

    def schema_name(self, layer: str) -> str:
        return f"{layer}_{self.tag}" if self.tag else layer

    def table(self, layer: str, name: str) -> TableName:
        return TableName(name, self.schema_name(layer), self.catalog)
