"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing here lives on an executor, so losing one never loses an intermediate result.
"""

from __future__ import annotations

import tempfile
import uuid
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from meterline.session import is_local
from meterline.sources.paths import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, which must be configured unless in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="meterline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active `ScratchScope`, or else under the scratch root."""
    return (
        f"{_scope_folder.get() or get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage like `checkpoint`, but by writing to Parquet and reading it back.

    This suits large or wide tables: the copy is compressed, later steps benefit from column
    pruning, and Spark plans with the copy's actual size instead of an inherited estimate.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "table"))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchScope:
    """A context manager that cleans up its scratch directories and materialized tables on exit.

    They are all stored under one directory created by the scope, and only that is deleted.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._own = SharedPath(spark, new_scratch_path(spark, "scope"))
        self._kept = new_scratch_path(spark, "kept")

    def __enter__(self) -> ScratchScope:
        self._own.make_folder()
        self._outer = _scope_folder.set(str(self._own))
        return self

    def __exit__(self, *exc_info: object) -> None:
        _scope_folder.reset(self._outer)
        self._own.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame so that it outlives the scope."""
        return _write_and_read_back(df, f"{self._kept}/{uuid.uuid4().hex}")
