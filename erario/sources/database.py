"""Atomic loads of warehouse tables into a relational database over JDBC."""

import os
import uuid
from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.sources.workspace import is_local

# Maps each JDBC option to the environment variable that sets it.
CONNECTION_SETTINGS = {
    "url": "ERARIO_JDBC_URL",
    "driver": "ERARIO_JDBC_DRIVER",
    "user": "ERARIO_JDBC_USER",
    "password": "ERARIO_JDBC_PASSWORD",
    "numPartitions": "ERARIO_JDBC_CONNECTIONS",
}
DEFAULTS = {"numPartitions": "16", "batchsize": "10000", "fetchsize": "10000"}
JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
# Derby ships with Spark and runs in the driver process without opening a port.
EMBEDDED_URL = "jdbc:derby:memory:erario;create=true"
LOAD_ATTEMPTS = 3


class Database:
    """A JDBC database registered as a Spark catalog."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        self.options = {**DEFAULTS, **options}
        self.catalog = f"database_{uuid.uuid4().hex}"
        spark.conf.set(f"spark.sql.catalog.{self.catalog}", JDBC_CATALOG)
        for option, value in self.options.items():
            spark.conf.set(f"spark.sql.catalog.{self.catalog}.{option}", value)

    @classmethod
    def from_environment(
        cls, spark: SparkSession, environment: Mapping[str, str] = os.environ
    ) -> Self | None:
        """Return the database configured by environment variables, or None if no URL is set."""
        options = {
            option: environment[env_var]
            for option, env_var in CONNECTION_SETTINGS.items()
            if environment.get(env_var)
        }
        return cls(spark, options) if "url" in options else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> Self:
        """Return an embedded database. Requires local mode, as other processes cannot reach it."""
        if not is_local(spark):
            raise ValueError(
                f"set {CONNECTION_SETTINGS['url']} to a database that executors reach"
            )
        return cls(spark, {"url": EMBEDDED_URL})

    def create_schema(self, schema: str) -> None:
        """Create a schema if it does not exist."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.catalog}.{schema}")

    def read(self, name: str, partition_column: str | None = None) -> DataFrame:
        """Read a table, optionally in parallel by range-partitioning on an integer column."""
        df = self.spark.table(f"{self.catalog}.{name}")
        low, high = (
            df.agg(F.min(partition_column), F.max(partition_column)).first()
            if partition_column
            else (0, 0)
        )
        if low == high:
            return df
        options = {
            "partitionColumn": partition_column,
            "lowerBound": low,
            "upperBound": high + 1,
        }
        return self.spark.read.options(**options).table(f"{self.catalog}.{name}")

    def load(self, name: str, df: DataFrame, keep_layout: bool = False) -> None:
        """Create or replace a table. With ``keep_layout``, an existing table keeps its definition.

        Rows are written to a staging table and then swapped in within a single transaction, so a
        failed load leaves the existing rows intact.
        """
        self.create_schema(name.split(".")[0])
        staging = f"{name}_{uuid.uuid4().hex[:12]}"
        try:
            self._stage(staging, df)
            self._transaction(
                self._swap(staging, name, df.columns if keep_layout else None)
            )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog}.{staging}")

    def _stage(self, staging: str, df: DataFrame) -> None:
        """Write the staging table, retrying on a row count mismatch.

        A task that is lost just after committing is rerun and inserts duplicate rows.
        """
        expected_count = df.count()
        for _ in range(LOAD_ATTEMPTS):
            self._write(staging, df)
            actual_count = self.read(staging).count()
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{staging} holds {actual_count} rows after a load of {expected_count}"
        )

    def _write(self, name: str, df: DataFrame) -> None:
        df.writeTo(f"{self.catalog}.{name}").createOrReplace()

    @property
    def _sql_package(self):
        return self.spark._jvm.org.apache.spark.sql

    @property
    def _dialect(self):
        return self._sql_package.jdbc.JdbcDialects.get(self.options["url"])

    def _swap(
        self, staging: str, name: str, insert_columns: Sequence[str] | None
    ) -> list[str]:
        quote = self._dialect.quoteIdentifier
        source, target = (
            ".".join(map(quote, table.split("."))) for table in (staging, name)
        )
        rename_sql = self._dialect.renameTable(
            self._identifier(staging), self._identifier(name)
        )
        if self.options["url"].startswith("jdbc:derby:"):
            # Spark leaves the new name unquoted, so Derby would convert it to uppercase.
            rename_sql = f"RENAME TABLE {source} TO {quote(name.split('.')[1])}"
        if not self.spark.catalog.tableExists(f"{self.catalog}.{name}"):
            return [rename_sql]
        if insert_columns is None:
            return [f"DROP TABLE {target}", rename_sql]
        columns_sql = ", ".join(map(quote, insert_columns))
        insert_sql = (
            f"INSERT INTO {target} ({columns_sql}) SELECT {columns_sql} FROM {source}"
        )
        return [f"DELETE FROM {target}", insert_sql]

    def _identifier(self, name: str):
        namespace = self.spark.sparkContext._gateway.new_array(
            self.spark._jvm.java.lang.String, 1
        )
        namespace[0], table = name.split(".")
        return self._sql_package.connector.catalog.Identifier.of(namespace, table)

    def _transaction(self, statements: Sequence[str]) -> None:
        """Execute the statements in a single transaction.

        Uses a dedicated connection because Spark auto-commits each statement.
        """
        scala_map = self.spark._jvm.PythonUtils.toScalaMap(
            {**self.options, "dbtable": "unused"}
        )
        options = self._sql_package.execution.datasources.jdbc.JDBCOptions(scala_map)
        connection = self._dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
