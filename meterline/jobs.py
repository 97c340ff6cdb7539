"""Discover the built-in jobs and the reference SQL that defines their expected results.

A job is a public function of `(spark, data_dir)` that runs over the standard tables of a data
folder and returns a DataFrame. If its result can be expressed in SQL, the reference query is stored
next to the job's module as `sql/<job>.sql`. The queries are written for DuckDB, an independent
engine, and may use the common table expressions (CTEs) in `sql/shared.sql`.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

import meterline

Job = Callable[[SparkSession, str], DataFrame]

# Packages to scan for jobs that run on the trip tables.
JOB_PACKAGES = (
    "codes",
    "geo",
    "graph",
    "ingest",
    "models",
    "plans",
    "quality",
    "reports",
    "sketches",
    "steps",
    "streaming",
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs that run on the trip tables, keyed by name."""
    jobs = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and _is_job(inspect.signature(function)):
                jobs[name] = function
    return jobs


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"meterline.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def _is_job(signature: inspect.Signature) -> bool:
    has_job_parameters = list(signature.parameters) == ["spark", "data_dir"]
    return has_job_parameters and signature.return_annotation == "DataFrame"


def get_job_sql(job: Job) -> str | None:
    """Return a job's reference query, including the shared CTEs, or None if it has none."""
    sql_file = files(inspect.getmodule(job)) / "sql" / f"{job.__name__}.sql"
    return (
        prepend_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query."""
    shared_ctes = (files(meterline) / "sql" / "shared.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query})"
