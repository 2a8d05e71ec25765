"""A warehouse of Parquet tables in the Spark catalog, optionally replicated to a database.

No server is required. If a database is configured in the environment, every table is also loaded
there for downstream tools, while Spark jobs keep reading the Parquet files in parallel.
"""

import os
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from erario import descriptions
from erario.schemas import EXACT_TOTAL
from erario.sources import files
from erario.sources.database import Database
from erario.sources.datasets import VersionedDataset
from erario.sources.workspace import new_output_path

SCHEMAS = ("silver", "gold")

SILVER_TABLE = "silver.gastos"
LOOKUP_TABLE = "gold.de_para_orgaos"
FACT_TABLE = "gold.fato_gastos_por_orgao_ano"
DIMENSION_TABLE = "gold.dim_orgaos"

RECURSIVE_LOOKUP_CLAUSE = "OPTIONS (recursiveFileLookup true)"
MANAGE_PARTITIONS_SETTING = "spark.sql.hive.manageFilesourcePartitions"
YEAR = "ano"
YEAR_PARTITIONED_TABLES = (SILVER_TABLE, FACT_TABLE)


class Warehouse:
    """Tables named ``<schema>.<table>``, stored in ``<folder>/<schema>/<table>``.

    ``prefix`` is prepended to each schema name in the catalog. The helper column holding a mart's
    exact totals is excluded from both the catalog and the database.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: Database | None = None,
        prefix: str = "",
    ):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.database = database
        self.prefix = prefix
        self._sources: dict[str, VersionedDataset] = {}
        self._registered: set[str] = set()

    @classmethod
    def from_environment(
        cls,
        spark: SparkSession,
        folder: str | None,
        environment: Mapping[str, str] = os.environ,
    ) -> Self:
        """Call ``open`` with the database configured in the environment, if any."""
        return cls.open(spark, folder, Database.from_environment(spark, environment))

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str | None, database: Database | None = None
    ) -> Self:
        """Open the warehouse in ``folder``, or an empty scratch one in the shared folder if None.

        A scratch warehouse uses its own schemas, so it never replaces the real catalog tables.
        """
        if folder is not None:
            return cls(spark, folder, database)
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        return cls(spark, new_output_path(spark, "warehouse"), database, prefix)

    def add_source(self, name: str, dataset: VersionedDataset) -> None:
        """Map a table name to an external dataset until the table is replaced."""
        self._sources[name] = dataset
        self._registered.discard(name)

    def dataset(self, name: str) -> VersionedDataset:
        """Return the dataset backing a table."""
        return self._sources.get(name) or self._stored(name)

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot, which is unaffected by later overwrites."""
        return self.dataset(name).read()

    def catalog_name(self, name: str) -> str:
        """Register a table if needed and return the catalog name that tracks its latest version."""
        if name not in self._registered:
            dataset = self.dataset(name)
            if dataset.is_patched():
                # A catalog table has one location, so copy sources that span multiple folders.
                self.replace_table(name, dataset.read())
            else:
                self._register(name)
        return self.prefix + name

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table, including its schema, and return the stored rows."""
        return self._publish(name, df, keep_layout=False)

    def replace_rows(
        self, name: str, df: DataFrame, table_schema: StructType
    ) -> DataFrame:
        """Overwrite a table's rows, preserving its schema. A new table uses ``table_schema``."""
        dataset = self._stored(name)
        if dataset.version():
            table_schema = dataset.schema()
        return self._publish(name, df.to(table_schema), keep_layout=True)

    def replace_view(self, view: str, columns: Sequence[str], query: str) -> DataFrame:
        """Create or replace a gold view and a temporary view with the same unqualified name.

        ``query`` must reference tables by their ``catalog_name``.
        """
        columns_sql = ", ".join(
            f"{name} {_comment_clause(descriptions.COLUMNS, name)}" for name in columns
        )
        name = f"{self.prefix}gold.{view}"
        comment = _comment_clause(descriptions.RELATIONS, view)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} ({columns_sql}) {comment} AS {query}"
        )
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS TABLE {name}")
        return self.spark.table(name)

    def register_tables(self) -> list[str]:
        """Register previously stored tables in this session's catalog and return their names."""
        names = [
            f"{schema}.{table}"
            for schema in SCHEMAS
            for table in files.list_names(self.spark, f"{self.folder}/{schema}")
            if self._stored(f"{schema}.{table}").version()
        ]
        for name in names:
            self._register(name)
        return names

    def _stored(self, name: str) -> VersionedDataset:
        schema, table = name.split(".")
        return VersionedDataset(self.spark, f"{self.folder}/{schema}/{table}")

    def _publish(self, name: str, df: DataFrame, keep_layout: bool) -> DataFrame:
        partition_columns = (
            [YEAR] if name in YEAR_PARTITIONED_TABLES and YEAR in df.columns else []
        )
        stored_df = replace(self._stored(name), partition_by=partition_columns).replace(
            df
        )
        self._sources.pop(name, None)
        self._register(name)
        if self.database is not None:
            for schema in SCHEMAS:
                self.database.create_schema(schema)
            self.database.load(name, stored_df.drop(EXACT_TOTAL), keep_layout)
        return stored_df

    def _register(self, name: str) -> None:
        """Register the current version as a catalog table.

        Any existing table must be external so that dropping it does not delete data files.
        """
        spark = self.spark
        dataset = self.dataset(name)
        catalog_name = self.prefix + name
        for schema in () if self._registered else SCHEMAS:
            location = _quote_sql_string(f"{self.folder}/{schema}")
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{schema} LOCATION {location}"
            )
        if spark.catalog.tableExists(catalog_name):
            if spark.catalog.getTable(catalog_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"the catalog's {catalog_name} is not an external table; drop it first"
                )
            spark.sql(f"DROP TABLE {catalog_name}")

        path = files.qualify_path(spark, dataset.current_path())
        columns_sql = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()} "
            + _comment_clause(descriptions.COLUMNS, field.name)
            for field in dataset.schema()
            if field.name != EXACT_TOTAL
        )
        partition_column = files.detect_partition_column(spark, path)
        storage_clause = (
            f"PARTITIONED BY ({partition_column})"
            if partition_column
            else RECURSIVE_LOOKUP_CLAUSE
        )
        spark.sql(
            f"CREATE TABLE {catalog_name} ({columns_sql}) USING parquet {storage_clause} LOCATION {_quote_sql_string(path)} "
            + _comment_clause(descriptions.RELATIONS, name.split(".")[1])
        )
        if (
            partition_column
            and spark.conf.get(MANAGE_PARTITIONS_SETTING).lower() == "true"
        ):
            spark.sql(
                f"ALTER TABLE {catalog_name} ADD {_partition_clauses(spark, path, partition_column)}"
            )
        self._registered.add(name)


def _partition_clauses(spark: SparkSession, path: str, column: str) -> str:
    """Build explicit PARTITION clauses to avoid a partition recovery job that lists every file."""
    split_names = (name.partition("=") for name in files.list_names(spark, path))
    values = (
        _quote_sql_string(unquote(value))
        for name, _, value in split_names
        if name == column
    )
    return " ".join(f"PARTITION ({column} = {value})" for value in values)


def _comment_clause(comments: Mapping[str, str], name: str) -> str:
    return f"COMMENT {_quote_sql_string(comments[name])}" if name in comments else ""


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
