"""Partitioned Parquet tables that support batch appends and upserts."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.functions.columns import ColumnOrName, column
from meterline.functions.times import month_start
from meterline.operators.joins import anti_join
from meterline.session import session_settings
from meterline.sources.paths import SharedPath
from meterline.sources.tables import empty_table

_PARTITION_COLUMN = "part"

# Once a partition has this many directories of one generation, they are compacted into one of the
# next. Directory count and write amplification thus grow logarithmically with the number of appends.
FOLDERS_PER_MERGE = 8

# Opening a small file costs more than writing it, so spread small partitions across many tasks.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def date_partition(timestamp: ColumnOrName) -> Column:
    """Return an expression that partitions rows by calendar date."""
    return F.coalesce(column(timestamp).cast("date").cast("string"), F.lit("undated"))


def month_partition(timestamp: ColumnOrName) -> Column:
    """Return an expression that partitions rows by calendar month."""
    return date_partition(month_start(timestamp))


class AtomicPartitionedTable:
    """A table whose writes are atomic and touch only the affected partitions.

    Spark's built-in append and partition overwrite can fail midway, duplicating or losing rows.
    Here each write creates a new directory under `data/` and then one file under `commits/`, which
    lists the directories that now make up each partition. A commit can record a batch number,
    which makes replaying that batch idempotent. Concurrent writers are not supported.

    The first write sets the schema. `partition` computes each row's partition value and must have
    low cardinality, like a date.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition: Column | None = None
    ) -> None:
        self.spark = spark
        self._root = SharedPath(spark, path)
        self._label = (F.lit("all") if partition is None else partition).alias(
            _PARTITION_COLUMN
        )
        self._clustering = () if partition is None else (_PARTITION_COLUMN,)
        commits = [
            name for name in (self._root / "commits").names() if name.endswith(".json")
        ]
        self._version = int(commits[-1].removesuffix(".json")) if commits else 0

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""
        while self._commit_file(self._version + 1).exists():
            self._version += 1
        return self._version

    @property
    def last_batch(self) -> int | None:
        """The latest committed batch number."""
        return self._commit(self.version)["batch"]

    def exists(self) -> bool:
        return self.version > 0

    def has_batch(self, batch: int) -> bool:
        last_batch = self.last_batch
        return last_batch is not None and batch <= last_batch

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in `df`."""
        return [row[0] for row in df.select(self._label).distinct().collect()]

    def changed_since(self, version: int) -> list[str]:
        """List the partitions that have changed since `version`."""
        old = self._commit(version)["partitions"]
        new = self._commit(self.version)["partitions"]
        return sorted(part for part in {*old, *new} if old.get(part) != new.get(part))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), unaffected by later writes."""
        current = self._commit(self.version)["partitions"]
        selected = current if partitions is None else partitions
        return self._rows({part: current.get(part, []) for part in selected})

    def write(
        self,
        df: DataFrame,
        *,
        replacing: Collection[str] = (),
        batch: int | None = None,
    ) -> None:
        """Truncate the partitions in `replacing` and append `df`, unless `batch` is committed."""
        if batch is not None and self.has_batch(batch):
            return
        current = self._commit(self.version)["partitions"]
        self._change(df, {part: current.get(part, []) for part in replacing}, batch)
        generation = 0
        while to_compact := self._crowded(generation):
            generation += 1
            self._change(self._rows(to_compact), to_compact, generation=generation)

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], *, batch: int | None = None
    ) -> None:
        """Upsert rows by `key_cols`, which must determine the partition.

        `df` is evaluated several times, so it should be cached or materialized.
        """
        affected_partitions = self.partitions_of(df)
        if self.exists():
            df = df.unionByName(anti_join(self.read(affected_partitions), df, key_cols))
        self.write(df, replacing=affected_partitions, batch=batch)

    def compact(self) -> None:
        """Rewrite each partition that appends have fragmented across several directories."""
        partitions = self._commit(self.version)["partitions"]
        if fragmented := [
            part for part, write_ids in partitions.items() if len(write_ids) > 1
        ]:
            self.write(self.read(fragmented), replacing=fragmented)

    def unused_folders(self) -> list[str]:
        """List directories with no current rows, safe to delete while no job uses the table."""
        partitions = self._commit(self.version)["partitions"]
        referenced = {
            write_id for write_ids in partitions.values() for write_id in write_ids
        }
        data_dir = self._root / "data"
        return [
            str(data_dir / name) for name in data_dir.names() if name not in referenced
        ]

    def _rows(self, writes_by_partition: Mapping[str, Sequence[str]]) -> DataFrame:
        """Read the rows that the given writes added to each partition."""
        schema_json = self._commit(self.version)["schema"]
        if schema_json is None:
            raise FileNotFoundError(f"nothing has been written to {self._root}")
        schema = StructType.fromJson(schema_json)
        paths = [
            f"{self._root}/data/{write_id}/{_PARTITION_COLUMN}={part}"
            for part, write_ids in writes_by_partition.items()
            for write_id in write_ids
        ]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _change(
        self,
        df: DataFrame,
        superseded: Mapping[str, Sequence[str]],
        batch: int | None = None,
        generation: int = 0,
    ) -> None:
        """Write and commit `df`, replacing the `superseded` writes of each partition."""
        version = self.version
        previous_commit = self._commit(version)
        write_id = f"{generation}-{uuid.uuid4().hex}"
        write_dir = self._root / "data" / write_id
        schema = previous_commit["schema"] or df.schema.jsonValue()
        with_partition = df.select(
            *map(column, StructType.fromJson(schema).names), self._label
        )
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        rebalanced = with_partition.hint("rebalance", *self._clustering)
        with session_settings(
            df.sparkSession, _PARALLEL_WRITE_SETTINGS if self._clustering else {}
        ):
            rebalanced.write.partitionBy(_PARTITION_COLUMN).parquet(str(write_dir))

        partitions = {
            part: retained
            for part, write_ids in previous_commit["partitions"].items()
            if (
                retained := [
                    old_id
                    for old_id in write_ids
                    if old_id not in superseded.get(part, ())
                ]
            )
        }
        for name in write_dir.names():
            if name.startswith(f"{_PARTITION_COLUMN}="):
                partitions.setdefault(name.partition("=")[2], []).append(write_id)
        last_batch = previous_commit["batch"] if batch is None else batch
        commit = {"schema": schema, "batch": last_batch, "partitions": partitions}
        self._commit_file(version + 1).write_text(json.dumps(commit))

    def _crowded(self, generation: int) -> dict[str, list[str]]:
        """Return a generation's write IDs for each partition that has enough of them to compact."""
        candidates = {
            part: [
                write_id
                for write_id in write_ids
                if write_id.startswith(f"{generation}-")
            ]
            for part, write_ids in self._commit(self.version)["partitions"].items()
        }
        return {
            part: ids
            for part, ids in candidates.items()
            if len(ids) >= FOLDERS_PER_MERGE
        }

    def _commit_file(self, version: int) -> SharedPath:
        return self._root / "commits" / f"{version:010d}.json"

    def _commit(self, version: int) -> dict:
        if version == 0:
            return {"schema": None, "batch": None, "partitions": {}}
        return json.loads(self._commit_file(version).read_text())
