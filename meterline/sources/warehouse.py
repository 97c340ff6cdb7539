"""Warehouse sinks for output tables: a Spark catalog or a SQL database."""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession

from meterline.functions.columns import quoted
from meterline.operators.cleaning import nan_to_null
from meterline.session import session_settings
from meterline.sources.csv_files import nested_as_json
from meterline.sources.paths import SharedPath
from meterline.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

# The partition column of a backing table, and the view property that holds that table's name.
_PARTITION_COLUMN = "stored_in"
_FILES_PROPERTY = "meterline.files"

# With one open writer per partition value, a task avoids a sort that would spill to disk.
# A task that sees more partition values than this falls back to sorting the remaining rows.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
_JDBC_DEFAULTS = {"batchsize": 10_000, "preferTimestampNTZ": True}
_STANDARD_RENAME = "ALTER TABLE {} RENAME TO {}"
_RENAME_STATEMENTS = {"derby": "RENAME TABLE {} TO {}", "db2": "RENAME TABLE {} TO {}"}


class Warehouse(ABC):
    """A set of named tables, each of which is loaded once."""

    # Whether executors can scan individual columns of a loaded table in parallel.
    is_columnar = False

    def __init__(self, spark: SparkSession, namespace: Sequence[str]) -> None:
        self.spark = spark
        self._namespace = tuple(namespace)

    def identifier(self, name: str) -> str:
        """Return the table's fully qualified name, quoted for use in SQL."""
        return ".".join(map(quoted, (*self._namespace, name)))

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.identifier(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.identifier(name))

    def load(self, name: str, df: DataFrame, partition: Column | None = None) -> bool:
        """Create and load a table, with NaN as null, unless it exists. Return True if loaded.

        Rows are written to a staging table that is published only once complete, so a failed load
        leaves no partial table for the next run to skip. `partition` is a low-cardinality
        expression, such as the month, to partition the files by. It adds no column to the table.
        """
        if self.has(name):
            log.info("table %s exists: load skipped", name)
            return False
        staging_table = (
            f"{'staging' if partition is None else 'files'}_{uuid.uuid4().hex}"
        )
        try:
            self._fill(staging_table, nan_to_null(df), partition)
            self._publish(staging_table, name)
        except BaseException:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier(staging_table)}")
            raise
        log.info("table %s loaded", name)
        return True

    @abstractmethod
    def _fill(self, name: str, df: DataFrame, partition: Column | None) -> None:
        """Create a new table containing exactly the rows of `df`, or raise."""

    @abstractmethod
    def _publish(self, name: str, new_name: str) -> None:
        """Atomically publish a table under an unused name."""


class CatalogWarehouse(Warehouse):
    """A database in the session catalog whose Parquet tables are stored under `warehouse_dir`.

    The tables are external, so renaming one or swapping a partition moves no files. A partitioned
    table is published as a view, which exposes the loaded columns and hides the internal ones.
    """

    is_columnar = True

    def __init__(self, spark: SparkSession, database: str, warehouse_dir: str) -> None:
        super().__init__(spark, ("spark_catalog", database))
        self._folder = SharedPath(spark, warehouse_dir).qualified()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {_location(self._folder)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> CatalogWarehouse:
        """Create an empty warehouse in the scratch directory."""
        return cls(
            spark, f"meterline_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def _fill(self, name: str, df: DataFrame, partition: Column | None) -> None:
        writer, settings = df.write, {}
        if partition is not None:
            writer = df.withColumn(_PARTITION_COLUMN, partition).write.partitionBy(
                _PARTITION_COLUMN
            )
            settings = _UNSORTED_WRITE_SETTINGS
        with session_settings(self.spark, settings):
            writer.saveAsTable(
                self.identifier(name), format="parquet", path=self._new_folder()
            )

    def _publish(self, name: str, new_name: str) -> None:
        target = f"{quoted(self._namespace[-1])}.{quoted(new_name)}"
        *data_cols, last_col = self.read(name).columns
        if last_col == _PARTITION_COLUMN:
            self.spark.sql(
                f"CREATE VIEW {target} TBLPROPERTIES ('{_FILES_PROPERTY}' = '{name}')"
                f" AS SELECT {', '.join(map(quoted, data_cols))} FROM {self.identifier(name)}"
            )
        else:
            self.spark.sql(f"ALTER TABLE {self.identifier(name)} RENAME TO {target}")

    def files_table(self, name: str) -> str:
        """Return the backing table name for a table that was loaded with a `partition`."""
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier(name)}").collect()
        )
        if _FILES_PROPERTY not in properties:
            raise ValueError(f"table {name} was not loaded in partitions")
        return properties[_FILES_PROPERTY]

    def read_partitions(
        self, name: str, partition_values: Collection[str]
    ) -> DataFrame:
        """Read the given partitions of the `files_table`, including columns added only there."""
        df = self.read(self.files_table(name))
        return df.filter(df[_PARTITION_COLUMN].isin(*partition_values)).drop(
            _PARTITION_COLUMN
        )

    def replace_partitions(
        self,
        name: str,
        partition: Column,
        partition_values: Collection[str],
        df: DataFrame,
    ) -> None:
        """Overwrite the given partitions with `df`. The swap is atomic per partition."""
        write_dir = SharedPath(self.spark, self._new_folder())
        rebalanced = df.withColumn(_PARTITION_COLUMN, partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced.write.partitionBy(_PARTITION_COLUMN).parquet(str(write_dir))
        alter = f"ALTER TABLE {self.identifier(self.files_table(name))}"
        written = write_dir.names()
        for value in partition_values:
            spec = f"PARTITION ({_PARTITION_COLUMN} = '{value}')"
            subdir = f"{_PARTITION_COLUMN}={value}"
            if subdir in written:
                location = _location(str(write_dir / subdir))
                self.spark.sql(f"{alter} ADD IF NOT EXISTS {spec} {location}")
                self.spark.sql(f"{alter} {spec} SET {location}")
            else:
                self.spark.sql(f"{alter} DROP IF EXISTS {spec}")

    def _new_folder(self) -> str:
        return f"{self._folder}/files-{uuid.uuid4().hex}"


def _location(path: str) -> str:
    return "LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


class JdbcWarehouse(Warehouse):
    """A SQL database such as PostgreSQL, written to over at most `connections` connections.

    `options` are Spark JDBC data source options, such as `user` and `password`. Arrays and other
    nested columns are stored as JSON strings for portability across databases.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        schema: str | None = None,
        connections: int = 16,
    ) -> None:
        catalog = f"jdbc_{uuid.uuid4().hex}"
        super().__init__(spark, (catalog, schema) if schema else (catalog,))
        self._url = url
        self._options = dict(options or {})
        settings = {
            "url": url,
            "numPartitions": connections,
            **_JDBC_DEFAULTS,
            **self._options,
        }
        spark.conf.set(f"spark.sql.catalog.{catalog}", _JDBC_CATALOG)
        for option, value in settings.items():
            spark.conf.set(f"spark.sql.catalog.{catalog}.{option}", value)

    def _fill(self, name: str, df: DataFrame, partition: Column | None) -> None:
        df = materialize(nested_as_json(df))
        df.writeTo(self.identifier(name)).create()
        # Each task commits independently, so a task retried after its commit inserts duplicates.
        expected_count = df.count()
        loaded_count = self.read(name).count()
        if loaded_count != expected_count:
            raise RuntimeError(
                f"the database received {loaded_count} rows instead of {expected_count}"
            )

    def _publish(self, name: str, new_name: str) -> None:
        # Spark's built-in rename leaves the new name unquoted, so the database would case-fold it.
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for option, value in self._options.items():
            properties.setProperty(option, str(value))
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            parts = (*self._namespace[1:], name, new_name)
            *old, new = (
                quote + part.replace(quote, 2 * quote) + quote for part in parts
            )
            statement = _RENAME_STATEMENTS.get(
                self._url.split(":")[1], _STANDARD_RENAME
            )
            connection.createStatement().executeUpdate(
                statement.format(".".join(old), new)
            )
