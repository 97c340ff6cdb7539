"""General helpers for naming, comparing and counting columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Resolve a string as an exact column name, or return a Column unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def record(**fields: Column) -> Column:
    """Build a struct from the named fields."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def prevent_inlining(value: Column) -> Column:
    """Wrap a `withColumn` expression so that Spark cannot inline it into downstream filters.

    Predicate pushdown copies the expressions a filter depends on, so a parse referenced by
    several conditions would otherwise be evaluated once per condition.
    """
    return F.explode(F.array(value))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more expressions."""
    return reduce(operator.add, terms)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(cond, label) for label, cond in conditions.items()])
    )


def fingerprint(names: Iterable[ColumnOrName], seed: int = 0) -> Column:
    """Compute a null-aware 64-bit hash of the given columns.

    Spark's hash functions skip nulls, so each column's null flag is hashed too. Otherwise
    (null, 'a') and ('a', null) would always collide.
    """
    hash_inputs = [
        expr for name in names for expr in (column(name), column(name).isNull())
    ]
    return F.xxhash64(F.lit(seed), *hash_inputs)


def get_float_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns."""
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]
