"""Spark catalog tables stored as Parquet at a caller-specified location."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.storage import files


@dataclass(frozen=True)
class Database:
    """A catalog database that stores each table in a subdirectory of ``folder``."""

    spark: SparkSession
    name: str
    folder: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"A database name has only letters, digits and underscores: {self.name!r}"
            )

    def path(self, table: str) -> str:
        """Return the path of the table's data directory."""
        return f"{self._location}/{table}"

    def publish(self, table: str, df: DataFrame) -> None:
        """Create or replace a table."""
        self._create()
        df.write.saveAsTable(
            f"{self.name}.{table}", "parquet", "overwrite", path=self.path(table)
        )

    def adopt(self, table: str, schema: StructType) -> None:
        """Register existing files as an external table, or refresh the table if it is already registered.

        The table is registered without partition discovery, so subdirectories add no columns.
        """
        qualified_name = f"{self.name}.{table}"
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.catalog.refreshTable(qualified_name)
            return
        if not files.exists(self.spark, self.path(table)):
            raise FileNotFoundError(
                f"{qualified_name} has not been published to {self.folder}"
            )
        self._create()
        self.spark.catalog.createTable(
            qualified_name,
            self.path(table),
            "parquet",
            schema,
            recursiveFileLookup="true",
        )

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table by name, registering it first if needed, since the catalog may not persist across sessions."""
        if not self.spark.catalog.tableExists(f"{self.name}.{table}"):
            self.adopt(table, schema)
        return self.spark.table(f"{self.name}.{table}")

    def location_of(self, table: str) -> str:
        """Return the table's location in the catalog, which may differ from ``path`` in a shared database."""
        details = self.spark.sql(f"DESCRIBE EXTENDED `{self.name}`.`{table}`").collect()
        return {row.col_name: row.data_type for row in details}["Location"]

    def table_names(self) -> list[str]:
        """Return the sorted table names in this database, excluding temporary views."""
        tables = self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    @property
    def _location(self) -> str:
        # The catalog would resolve a relative path against its warehouse directory.
        return files.qualify_path(self.spark, self.folder)

    def _create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {{folder}}",
            folder=self._location,
        )
