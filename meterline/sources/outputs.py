"""Versioned job outputs that are published atomically."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterline.session import run_concurrently
from meterline.sources.csv_files import read_csv, write_csv
from meterline.sources.paths import SharedPath

log = logging.getLogger(__name__)

# Written to a table's directory after its data, so it also serves as a success marker.
SCHEMA_FILE = "_schema.json"

_VERSION_PATTERN = re.compile(r"v\d{6}")


def save_metrics(spark: SparkSession, path: str, metrics: Mapping) -> None:
    """Log a job's metrics and save them to a new JSON file."""
    log.info("%s: %s", path, metrics)
    SharedPath(spark, path).write_text(json.dumps(metrics))


class VersionedOutput:
    """One or more tables that a job saves together, as `<path>/v000001/<table>/part-*`.

    Every save writes a new version directory, and readers see the latest version whose tables
    are all complete. A job that fails midway leaves the previous result readable, tables from
    different runs are never mixed, and nothing is ever overwritten or deleted. Concurrent writers
    to the same path are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Sequence[str] = ("rows",),
        file_format: str = "parquet",
    ) -> None:
        if file_format not in ("csv", "parquet"):
            raise ValueError(f"unknown file format {file_format!r}")
        self.spark = spark
        self.path = str(path)
        self.tables = tuple(tables)
        self.file_format = file_format
        self._root = SharedPath(spark, path)

    def is_complete(self) -> bool:
        return self._current_version() is not None

    def folder(self, table: str | None = None) -> SharedPath:
        """Return a table's directory in the current version. Defaults to the first table."""
        version_dir = self._current_version()
        if version_dir is None:
            raise FileNotFoundError(f"no complete output in {self.path}")
        return version_dir / (table or self.tables[0])

    def read(self, table: str | None = None) -> DataFrame:
        """Read the current version of a table. Defaults to the first table."""
        table_dir = self.folder(table)
        schema = StructType.fromJson(json.loads((table_dir / SCHEMA_FILE).read_text()))
        if self.file_format == "csv":
            return read_csv(self.spark, str(table_dir), schema)
        return self.spark.read.schema(schema).parquet(str(table_dir))

    def save(self, *dfs: DataFrame, gzip: Collection[str] = ()) -> VersionedOutput:
        """Save a new version from one DataFrame per table, writing the tables concurrently.

        `gzip` lists the tables to compress when saving as CSV. Parquet is always compressed.
        """
        version_dir = self._next_version()
        named_dfs = zip(self.tables, dfs, strict=True)
        writes = [
            partial(self.write, df, version_dir / name, name in gzip)
            for name, df in named_dfs
        ]
        run_concurrently(self.spark, *writes)
        return self

    def save_once(self, compute: Callable[[], Sequence[DataFrame]]) -> bool:
        """Compute and save the tables unless a complete version exists. Return True if saved."""
        if self.is_complete():
            return False
        self.save(*compute())
        return True

    def write(self, df: DataFrame, table_dir: SharedPath, gzip: bool = False) -> None:
        """Write one table of a new version and mark it complete."""
        if self.file_format == "csv":
            write_csv(df, str(table_dir), gzip=gzip)
        else:
            df.write.parquet(str(table_dir))
        (table_dir / SCHEMA_FILE).write_text(df.schema.json())

    def staging_folder(self) -> SharedPath:
        """Return a unique staging path whose files can be published with just a rename."""
        return self._root / "staging" / uuid.uuid4().hex

    def stage_split(
        self, df: DataFrame, condition: Column
    ) -> tuple[SharedPath, SharedPath]:
        """Stage matching and non-matching rows in separate Parquet directories, in one pass."""
        staging_dir = self.staging_folder()
        flagged = df.withColumn("meets_condition", condition.eqNullSafe(True))
        flagged.write.partitionBy("meets_condition").parquet(str(staging_dir))
        partition_dirs = (
            staging_dir / "meets_condition=true",
            staging_dir / "meets_condition=false",
        )
        for partition_dir in partition_dirs:
            partition_dir.make_folder()
        return partition_dirs

    def stage(self, df: DataFrame) -> tuple[SharedPath, StructType]:
        """Stage a DataFrame as Parquet for `publish`."""
        staging_dir = self.staging_folder()
        df.write.parquet(str(staging_dir))
        return staging_dir, df.schema

    def publish(self, *staged: tuple[SharedPath, StructType]) -> None:
        """Publish newly staged directories, one per table, as a new version."""
        version_dir = self._next_version()
        for name, (staging_dir, schema) in zip(self.tables, staged, strict=True):
            staging_dir.move_to(version_dir / name)
            (version_dir / name / SCHEMA_FILE).write_text(schema.json())

    def unused_folders(self) -> list[str]:
        """List superseded and incomplete versions, safe to delete while no job uses the path."""
        version_dirs = {str(self._root / name) for name in self._version_names()}
        return sorted(version_dirs - {str(self._current_version())})

    def _version_names(self) -> list[str]:
        return [name for name in self._root.names() if _VERSION_PATTERN.fullmatch(name)]

    def _next_version(self) -> SharedPath:
        max_version = max((int(name[1:]) for name in self._version_names()), default=0)
        return self._root / f"v{max_version + 1:06d}"

    def _current_version(self) -> SharedPath | None:
        for name in reversed(self._version_names()):
            if all(
                (self._root / name / table / SCHEMA_FILE).exists()
                for table in self.tables
            ):
                return self._root / name
        return None
