"""One-hot encoding: one boolean column per value of a low-cardinality categorical column."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import column

# Column metadata key that stores the category value an indicator represents.
_INDICATOR_METADATA_KEY = "indicates"


def indicator_values(df: DataFrame, col_name: str) -> list[str]:
    """Collect the column's distinct non-null values in code-point order, to define the schema."""
    distinct_df = (
        df.select(column(col_name)).filter(column(col_name).isNotNull()).distinct()
    )
    return sorted(row[0] for row in distinct_df.collect())


def indicator_names(
    col_name: str, values: Sequence[str], other_cols: Iterable[str]
) -> list[str]:
    """Return a unique column name for each value, using the value itself where possible.

    Spark and most databases compare names case-insensitively. A value that is blank or has a
    case-insensitive collision with another name is prefixed with the source column's name.
    """
    used_names = {name.casefold() for name in other_cols}
    names = []
    for value in values:
        candidate = value
        while not candidate.strip() or candidate.casefold() in used_names:
            candidate = f"{col_name}_{candidate}"
        used_names.add(candidate.casefold())
        names.append(candidate)
    return names


def one_hot_encode(
    df: DataFrame, col_name: str, values: Sequence[str], reserved: Iterable[str] = ()
) -> DataFrame:
    """Replace a column with appended indicator columns, all false for null or unseen values.

    `reserved` lists column names that later steps will add and the indicators must not use.
    """
    other_cols = [name for name in df.columns if name != col_name]
    output_cols = indicator_names(col_name, values, [*other_cols, *reserved])
    indicators = [
        column(col_name)
        .eqNullSafe(value)
        .alias(output_col, metadata={_INDICATOR_METADATA_KEY: value})
        for value, output_col in zip(values, output_cols, strict=True)
    ]
    return df.select(*map(column, other_cols), *indicators)


def indicator_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns created by `one_hot_encode`."""
    return [
        field.name for field in df.schema if _INDICATOR_METADATA_KEY in field.metadata
    ]


def pack_indicators(
    df: DataFrame, indicator_cols: Sequence[str], output_col: str, before: str
) -> DataFrame:
    """Pack indicator columns into one array column, for consumers that need a fixed schema."""
    indicator_array = (
        F.array(*map(column, indicator_cols)).cast("array<boolean>").alias(output_col)
    )
    other_cols = [name for name in df.columns if name not in indicator_cols]
    insert_at = other_cols.index(before)
    return df.select(
        *map(column, other_cols[:insert_at]),
        indicator_array,
        *map(column, other_cols[insert_at:]),
    )
