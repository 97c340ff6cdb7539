"""Data cleaning for raw records: column names, missing values, duplicates and negative values."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import column, get_float_columns
from meterline.schema import SchemaError

# Defaults for missing values: assume one passenger and no extra charge.
DEFAULT_VALUES = {"passenger_count": 1.0, "extra": 0.0}

# Columns that are too sparsely populated to keep.
SPARSE_COLUMNS = ("congestion_surcharge",)


def normalize_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores, without trimming."""
    names = [name.lower().replace(" ", "_") for name in df.columns]
    duplicate_names = sorted(
        name for name, count in Counter(names).items() if count > 1
    )
    if duplicate_names:
        raise SchemaError(
            f"column names collide once normalized: {', '.join(duplicate_names)}"
        )
    return df.toDF(*names)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since NaN propagates through means and compares greater than 0."""
    null_value = F.lit(None)
    return df.withColumns(
        {n: F.nanvl(column(n), null_value) for n in get_float_columns(df)}
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """Convert NaN to null and deduplicate rows, treating nulls as equal.

    Partial aggregation removes duplicates before the shuffle, so heavily duplicated rows are cheap.
    """
    return nan_to_null(df).distinct()


def repair_signs(df: DataFrame) -> DataFrame:
    """Take the absolute value of every floating-point column. Other columns are unchanged."""
    return df.withColumns({name: F.abs(column(name)) for name in get_float_columns(df)})


def fill_defaults(df: DataFrame, *col_names: str) -> DataFrame:
    """Fill null and NaN from `DEFAULT_VALUES` in the given columns, or all that have a default."""
    return df.fillna(
        {name: DEFAULT_VALUES[name] for name in col_names or DEFAULT_VALUES}
    )


def drop_columns_strict(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, raise `SchemaError` if a column does not exist."""
    missing_cols = [name for name in col_names if name not in df.columns]
    if missing_cols:
        raise SchemaError(f"cannot drop absent columns: {', '.join(missing_cols)}")
    return df.drop(*col_names)


def clean_values(df: DataFrame) -> DataFrame:
    """Apply the stateless, row-level cleaning steps, which also work on streaming DataFrames."""
    return drop_columns_strict(fill_defaults(repair_signs(df)), *SPARSE_COLUMNS)


def deduplicate_and_clean(raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw trip records, then clean their values.

    Order matters: a record and its reversal differ in sign, so both survive deduplication and
    are identical after cleaning.
    """
    return clean_values(distinct_records(raw_df))
